"""Pre-load checks for landed CSV files: header drift, malformed lines and type drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    bool_or,
    coalesce,
    col,
    count_if,
    first,
    get,
    inline,
    lit,
    struct,
    transform,
    when,
)

from dockledger.feeds import Feed
from dockledger.functions.csv_fields import cast_field, unquote
from dockledger.sources.csv_lines import CsvLines
from dockledger.sources.csv_records import describe_blocks, field_index, split_records

_NUMBER_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"


def audit_files(lines: CsvLines, feed: Feed) -> DataFrame:
    """Report line counts by category and header drift from the feed schema per file, even if it has no records."""
    blocks = describe_blocks(lines)
    well_formed = col("well_formed")
    line_conditions = {
        "records": well_formed,
        "short_records": well_formed & (array_size("fields") < col("width")),
        "malformed_lines": ~well_formed,
    }
    line_counts = split_records(lines, blocks).groupBy("file_name")
    line_counts = line_counts.agg(
        *[
            count_if(condition).alias(name)
            for name, condition in line_conditions.items()
        ]
    )
    files = blocks.groupBy("file_name").agg(
        F.sum("blank_lines").alias("blank_lines"),
        coalesce(first("header", ignorenulls=True), array()).alias("header"),
    )
    expected = list(feed.columns)
    return files.join(line_counts, "file_name", "left").select(
        lit(feed.name).alias("feed"),
        "file_name",
        *[coalesce(name, lit(0)).alias(name) for name in line_conditions],
        "blank_lines",
        array_join(array_except(lit(expected), "header"), ",").alias("missing_columns"),
        array_size(F.filter("header", lambda name: ~name.isin(expected)))
        .cast("bigint")
        .alias("unknown_columns"),
    )


def infer_types(lines: CsvLines, feed: Feed) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) that fits all values, per file and column.

    A null widens an integer column to double, matching tools that have no nullable integer type.
    """
    columns = transform(
        array_distinct("header"),
        lambda name: struct(
            name.alias("column_name"), field_index(name).alias("index")
        ),
    )
    records = split_records(
        lines, describe_blocks(lines).withColumn("columns", columns)
    )
    cells = records.select(
        "file_name", "fields", inline(when(col("well_formed"), col("columns")))
    )
    value = col("value")
    inferred_type = (
        when(bool_or(~value.rlike(_NUMBER_PATTERN)), "string")
        .when(bool_or(value.isNull() | value.contains(".")), "double")
        .otherwise("bigint")
    )
    return (
        cells.withColumn("text", unquote(get("fields", col("index"))))
        .withColumn("value", cast_field(col("text"), "string"))
        .groupBy(lit(feed.name).alias("feed"), "file_name", "column_name")
        .agg(
            inferred_type.alias("inferred_type"),
            count_if(value.isNull()).alias("null_count"),
        )
    )
