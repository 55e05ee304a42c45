"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Row = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "variant",
    "count",
    "size",
    "score",
    "row",
    "position",
    "fingerprint",
    "copies",
    "budget",
    "word",
    "part",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n",
    "one",
    "  Two   WORDS \t\r\n",
    "İstanbul ΟΔΟΣ Straße é ́a ﬁ 日本語 🙂🙂 a b c\x85d\x00e\x1cf",
    "<s>x</s> <unk> <0x0A> a▁b ▁ c▁▁ d <|endoftext|>x<|startoftext|> a<|endoftext|>. <|ENDOFTEXT|> a≮",
    "it's they'RE 'll x.'s 12,345.6 f(x);\r\n});\r\n" + " " * 40 + "end ",
)


def prose(seed: int, words: int) -> str:
    """Generate sentences of random pseudo-words in which word trigrams rarely repeat."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ren", "tu", "sé", "bor", "an", "ith", "ul"]
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    ]
    return " ".join(
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, words, 9)
    )


def make_edge_case_rows(first_id: int = 1000) -> list[Row]:
    """Return rows with edge-case texts, a very long text, a duplicate row, an id with two texts, and a null id."""
    rows = [*enumerate([*EDGE_CASE_TEXTS, prose(1, 40_000)], first_id)]
    return [
        *rows,
        *[(-5, prose(2, 60))] * 2,
        (2**40, prose(3, 50)),
        (2**40, prose(4, 30)),
        (None, prose(5, 40)),
    ]


def normalize_rows(rows: Iterable[Row]) -> list[tuple[int, str]]:
    """Drop rows with a null id and replace null text with an empty string, as the operators do."""
    return [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]


def corpus(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a multi-partition DataFrame of id, text and extra string columns, plus ``CONFLICTING_COLUMN_NAMES``."""
    schema = pa.schema(
        {"doc_id": pa.int64(), **dict.fromkeys(("text", *extra_columns), pa.string())}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns({name: lit("other") for name in CONFLICTING_COLUMN_NAMES})
    )


def read_stored_rows(data_dir: str, table: str = "documents") -> list[tuple]:
    """Read the first two columns of a Parquet table as row tuples."""
    return list(
        zip(
            *(
                column.to_pylist()
                for column in pq.read_table(f"{data_dir}/{table}.parquet").columns[:2]
            )
        )
    )


def tokenize_lowercase(
    text: str | None, pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())
