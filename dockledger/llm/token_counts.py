"""Exact token counts, computed by encoding each distinct pre-token once instead of tokenizing every document."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from dockledger.llm.corpus import documents
from dockledger.llm.lexicon import COMMON_WORDS, sum_over_words, word_counts
from dockledger.llm.subwords import TokenizerFile
from dockledger.sources.scratch import materialize


def count_tokens(
    df: DataFrame, tokenizer_path: str, common_words: int = COMMON_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` (excluding BOS, EOS and padding) for each row.

    Token counts for the distinct pre-tokens are joined to each document's pre-token frequencies and summed.
    Null or empty text has zero tokens, duplicate rows are counted separately, and rows with a null id are dropped.
    """
    docs_df = documents(df)
    tokenizer_file = TokenizerFile.read(df.sparkSession, tokenizer_path)
    pretokenizer = tokenizer_file.load().pretokens

    def add_token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_file.load()
        for batch in batches:
            yield batch.append_column(
                "n_tokens", pa.array(tokenizer.encode(batch["word"])[1], pa.int64())
            )

    counts_df = materialize(
        word_counts(docs_df, pretokenizer).mapInArrow(
            add_token_counts, "word binary, count long, n_tokens long"
        )
    )
    return sum_over_words(
        docs_df, pretokenizer, counts_df, ["n_tokens"], common_words
    ).select("doc_id", "n_bytes", "n_tokens")
