"""Read stored feeds from a data directory with one ``<table>.parquet`` per table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from dockledger.feeds import DELIVERIES, ORDERS, Feed


def to_ddl_schema(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def feed_path(data_dir: str, feed: Feed) -> str:
    """Return the path of the Parquet file or directory holding a feed's raw records."""
    return f"{data_dir}/{feed.table}.parquet"


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's raw records."""
    return spark.read.schema(to_ddl_schema(feed.stored_columns)).parquet(
        feed_path(data_dir, feed)
    )


def read_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw orders and raw deliveries."""
    return read_feed(spark, data_dir, ORDERS), read_feed(spark, data_dir, DELIVERIES)


def read_line_archive(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's archived CSV exports, with one row per line of each file."""
    schema = "file_name string, line_no bigint, line string"
    return spark.read.schema(schema).parquet(f"{data_dir}/{feed.lines_table}.parquet")
