"""Parse CSV lines into typed records, mapping columns by each file's header and quarantining malformed lines.

Files are scanned twice to avoid shuffling their text. The first scan finds each block's header and line offset.
The second joins that small metadata table to the lines and parses them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    first,
    get,
    lit,
    min_by,
    posexplode,
    struct,
    transform,
    when,
)

from dockledger.functions.csv_fields import (
    parse_header,
    is_blank,
    split_fields,
    cast_field,
    unquote,
)
from dockledger.operators.joins import broadcast_if_small
from dockledger.sources.csv_lines import BLOCK_KEY, CsvLines
from dockledger.sources.scratch import materialize
from dockledger.sources.tables import to_ddl_schema

ACCEPTED, QUARANTINED = "accepted", "quarantined"
RECORD_ORDER = ("file_name", "record_no")
# About 300 MB of block metadata, covering 128 TB of text at the usual split size. Above this, lines are shuffled.
MAX_BROADCAST_BLOCKS = 1_000_000


def describe_blocks(lines: CsvLines) -> DataFrame:
    """Return each block's ``file_name``, ``header``, ``blank_lines`` and count of non-blank ``lines_before`` it.

    The header is the file's first non-blank line, or null if there is none or its quoting is invalid. ``width`` is
    the number of header fields.
    """
    if lines.blocks is not None:
        return lines.blocks
    is_blank_line = is_blank(col("line"))
    non_blank_order = when(~is_blank_line, col("line_order"))
    df = lines.rows
    non_blank_count = count(non_blank_order)
    if lines.outline is not None:
        df = lines.outline
        non_blank_count = F.max("line_order")
    blocks = df.groupBy(*BLOCK_KEY).agg(
        count_if(is_blank_line).alias("blank_lines"),
        non_blank_count.alias("filled_lines"),
        F.min(non_blank_order).alias("first_order"),
        min_by("line", non_blank_order).alias("first_line"),
    )
    file_window = (
        Window.partitionBy("file_name")
        .orderBy(lines.block_order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    block_metadata = blocks.withColumn("file_name", lines.file_name).select(
        *BLOCK_KEY,
        "file_name",
        "blank_lines",
        "first_order",
        (F.sum("filled_lines").over(file_window) - col("filled_lines")).alias(
            "lines_before"
        ),
        parse_header(first("first_line", ignorenulls=True).over(file_window)).alias(
            "header"
        ),
    )
    return materialize(block_metadata.withColumn("width", array_size("header")))


def with_blocks(lines: CsvLines) -> CsvLines:
    """Attach block metadata to the lines so that header discovery and parsing share the first scan."""
    return replace(lines, blocks=describe_blocks(lines))


def split_records(lines: CsvLines, blocks: DataFrame) -> DataFrame:
    """Split each data line into ``fields``, adding ``record_no``, ``well_formed`` and its block's metadata.

    A line is malformed if it or its header has invalid quoting, or if it has more fields than the header.
    """
    follows_header = (col("lines_before") > 0) | (
        col("line_order") > col("first_order")
    )
    return (
        lines.rows.where(~is_blank(col("line")))
        .join(blocks, list(BLOCK_KEY))
        .withColumn("record_no", col("lines_before") + lines.place)
        .where(follows_header)
        .withColumn("fields", split_fields(col("line")))
        .withColumn(
            "well_formed", coalesce(array_size("fields") <= col("width"), lit(False))
        )
    )


def field_index(name: Column | str) -> Column:
    """Return the zero-based index of the first occurrence of ``name`` in the header, or -1 if it is missing."""
    return (array_position("header", name) - 1).cast("int")


def _trim_trailing_missing(indexes: Column) -> Column:
    """Drop the trailing indexes of fields that are missing from the header."""
    end_positions = transform(
        indexes, lambda index, position: when(index >= 0, position + 1).otherwise(0)
    )
    return F.slice(indexes, 1, array_max(end_positions))


def collect_header_names(lines: CsvLines) -> list[str]:
    """Return the distinct column names across all file headers, sorted by earliest position and then by name."""
    names = describe_blocks(lines).select(posexplode("header").alias("place", "name"))
    return [
        name
        for _, name in sorted(
            row[::-1] for row in names.groupBy("name").agg(F.min("place")).collect()
        )
    ]


def parse_records(
    lines: CsvLines,
    columns: Mapping[str, str],
    gathered: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Parse each data line into a row tagged with its ``outcome``.

    Accepted rows have the typed ``columns``, with null for missing fields; quarantined rows keep the raw ``line``.
    ``gathered`` maps an output column to the source fields to collect into it as a string array. The array ends at
    the last of those fields present in the file, so that one very wide file doesn't widen the rows of all others.
    """
    gathered = gathered or {}
    column_indexes = {
        name: transform(lit(list(gathered.get(name, [name]))), field_index)
        for name in columns
    }
    column_indexes |= {
        name: _trim_trailing_missing(column_indexes[name])
        for name in columns
        if name in gathered
    }
    blocks = broadcast_if_small(describe_blocks(lines), MAX_BROADCAST_BLOCKS)
    blocks = blocks.withColumn("indexes", array(*column_indexes.values())).drop(
        "header"
    )
    well_formed = col("well_formed")

    def extract_text(name: str, indexes: Column) -> Column:
        if name in gathered:
            return transform(
                indexes,
                lambda index: cast_field(unquote(get("fields", index)), "string"),
            )
        return unquote(get("fields", indexes[0]))

    untyped_df = split_records(lines, blocks).select(
        *RECORD_ORDER,
        *[
            when(well_formed, extract_text(name, col("indexes")[i])).alias(name)
            for i, name in enumerate(columns)
        ],
        when(~well_formed, col("line")).alias("line"),
        when(well_formed, ACCEPTED).otherwise(QUARANTINED).alias("outcome"),
    )
    casts = {
        name: cast_field(col(name), data_type)
        for name, data_type in columns.items()
        if name not in gathered
    }
    return untyped_df.withColumns(casts)


def accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the typed records that were parsed successfully."""
    return parsed_df.where(col("outcome") == ACCEPTED).drop("line", "outcome")


def quarantined(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed lines with their file name and record number."""
    return parsed_df.where(col("outcome") == QUARANTINED).select(*RECORD_ORDER, "line")


def as_raw_feed(parsed_df: DataFrame) -> DataFrame:
    """Return the accepted records with file name and record number as ``seq``, the sort key for deduplication."""
    return (
        accepted(parsed_df).withColumn("seq", struct(*RECORD_ORDER)).drop(*RECORD_ORDER)
    )


def read_ingested(
    spark: SparkSession, columns: Mapping[str, str], table_dir: str
) -> DataFrame:
    """Read the parsed lines written by ``ingest``."""
    schema = to_ddl_schema(
        {
            "file_name": "string",
            "record_no": "bigint",
            **columns,
            "line": "string",
            "outcome": "string",
        }
    )
    return spark.read.schema(schema).parquet(table_dir)


def ingest(
    lines: CsvLines,
    columns: Mapping[str, str],
    table_dir: str,
    gathered: Mapping[str, Sequence[str]] | None = None,
) -> None:
    """Parse the lines and write them to a new Parquet directory.

    Accepted and quarantined rows are two partitions of a single write, so the text is parsed only once.
    """
    parse_records(lines, columns, gathered).write.partitionBy("outcome").parquet(
        table_dir
    )
