"""Publish tables as directories of CSV files and read them back with their values preserved.

Every file has a header, and an empty table is a single header-only file. Nulls and empty strings are both
written as empty fields and read back as null.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from dockledger.functions.dates import ISO_DATE, ISO_TIMESTAMP
from dockledger.operators.ordered import number_rows_by_block
from dockledger.session import shuffle_partitions
from dockledger.sources.tables import to_ddl_schema
from dockledger.sources.versions import VersionedOutput

# Spark pads part file numbers to five digits; beyond that, file name order would no longer match row order.
MAX_ORDERED_FILES = 100_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": ISO_DATE,
    "timestampNTZFormat": ISO_TIMESTAMP,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame as CSV to a new directory without repartitioning it."""
    df.write.options(**_CSV_OPTIONS, emptyValue="").csv(path)


def export_in_order(
    df: DataFrame, path: str, columns: Iterable[str], order: str
) -> str:
    """Publish a new export at ``path`` whose rows are sorted by ``order`` when read in file name order.

    Returns the stable path of the current version.
    """
    too_many_files = shuffle_partitions(df.sparkSession) > MAX_ORDERED_FILES
    partitioned_df = (
        df.repartitionByRange(MAX_ORDERED_FILES, order)
        if too_many_files
        else df.repartitionByRange(order)
    )
    sorted_df = partitioned_df.sortWithinPartitions(order).select(*columns)
    return VersionedOutput(df.sparkSession, path).publish(partial(write_csv, sorted_df))


def write_report(report: DataFrame, path: str, order: Column) -> None:
    """Write a small table, such as one with a row per day or per check, as a single sorted file."""
    write_csv(report.repartition(1).sortWithinPartitions(order), path)


def read_csv(spark: SparkSession, path: str, columns: Mapping[str, str]) -> DataFrame:
    """Read CSV files written by this module, including multiline values. Headers must match the schema."""
    options = {
        **_CSV_OPTIONS,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return spark.read.schema(to_ddl_schema(columns)).options(**options).csv(path)


def read_csv_columns(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    projection: Mapping[str, str],
) -> DataFrame:
    """Read a subset of ``columns``, whose names may differ only by case. ``projection`` maps alias to source name."""
    positional_names = {
        name: f"column_{position}" for position, name in enumerate(columns)
    }
    reader = spark.read.schema(
        to_ddl_schema(
            {positional_names[name]: data_type for name, data_type in columns.items()}
        )
    )
    df = reader.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST").csv(path)
    return df.select(
        *[
            col(positional_names[name]).alias(alias)
            for alias, name in projection.items()
        ]
    )


def read_csv_in_order(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read like ``read_csv``, adding each record's one-based ``position`` with the files taken in name order."""
    records = read_csv(spark, path, columns).select(
        *columns,
        col("_metadata.file_name").alias("_file"),
        monotonically_increasing_id().alias("_place"),
    )
    return number_rows_by_block(records, col("_file"), ["_place"]).select(
        "position", *columns
    )
