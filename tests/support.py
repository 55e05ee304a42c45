"""Test helpers for building small feeds and collecting results for comparison."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from fractions import Fraction
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from dockledger import crosscheck
from dockledger.feeds import DELIVERIES, FEEDS, MULTILINE_ORDERS, ORDERS, Feed
from dockledger.sources.tables import to_ddl_schema

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}
_LINE_SCHEMA = pa.schema(
    {"file_name": pa.string(), "line_no": pa.int64(), "line": pa.string()}
)


def order(order_id: str | None, **values: object) -> dict:
    """Build a raw order record with valid defaults, overridden by ``values``."""
    return {
        "order_id": order_id,
        "plant_id": "P1",
        "supplier_id": "S1",
        "material_id": "M1",
        "order_date": "2024-01-01 08:00:00",
        "expected_delivery_date": "2024-01-05",
        "quantity": 10,
        "status": "Open",
        "updated_at": "2024-01-01 09:00:00",
        "received_at": "2024-01-01 10:00:00",
        **values,
    }


def placed(order_id: str, day: str, **values: object) -> dict:
    """Build an ``order`` record placed on the given day of 2024, such as ``02-29``."""
    return order(order_id, order_date=f"2024-{day} 08:00:00", **values)


def delivery(delivery_id: str | None, order_id: str | None, **values: object) -> dict:
    """Build a raw delivery record that is valid and on time for ``order`` unless overridden by ``values``."""
    return {
        "delivery_id": delivery_id,
        "order_id": order_id,
        "delivery_date": "2024-01-05 08:00:00",
        "delivered_quantity": 10,
        "delivery_status": "Delivered",
        "updated_at": "2024-01-05 09:00:00",
        "received_at": "2024-01-05 10:00:00",
        **values,
    }


def make_feed_table(feed: Feed, records: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the feed's storage schema. ``seq`` defaults to the record's 1-based position."""
    schema = pa.schema(
        {
            name: _ARROW_TYPES[data_type]
            for name, data_type in feed.stored_columns.items()
        }
    )
    rows = [
        {
            "seq": seq,
            **record,
            "received_at": datetime.fromisoformat(str(record["received_at"])),
        }
        for seq, record in enumerate(records, start=1)
    ]
    return pa.Table.from_pylist(rows, schema)


def make_raw_feed_df(
    spark: SparkSession, feed: Feed, records: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        make_feed_table(feed, records), to_ddl_schema(feed.stored_columns)
    )


def make_df(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Build a DataFrame from the given columns, typing naive timestamps as ``timestamp_ntz``."""
    table = pa.table({name: list(values) for name, values in columns.items()})
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def write_feeds(
    folder: Path,
    orders: Iterable[Mapping] = (),
    deliveries: Iterable[Mapping] = (),
    order_lines: Iterable[tuple] = (),
    delivery_lines: Iterable[tuple] = (),
    multiline_lines: Iterable[tuple] = (),
) -> str:
    """Write the five input tables to ``folder`` as Parquet and return its path."""
    for feed, records in zip(FEEDS, (orders, deliveries)):
        pq.write_table(make_feed_table(feed, records), folder / f"{feed.table}.parquet")
    for feed, lines in (
        (ORDERS, order_lines),
        (DELIVERIES, delivery_lines),
        (MULTILINE_ORDERS, multiline_lines),
    ):
        lines_table = pa.Table.from_pylist(
            [dict(zip(_LINE_SCHEMA.names, line)) for line in lines], _LINE_SCHEMA
        )
        pq.write_table(lines_table, folder / f"{feed.lines_table}.parquet")
    return str(folder)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the feed tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for table in (name for feed in FEEDS for name in (feed.table, feed.lines_table)):
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def run_cross_check_query(data_dir: str, query_name: str) -> pd.DataFrame:
    """Run the named cross-check query in DuckDB and return the result as a pandas DataFrame."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(crosscheck.statement(query_name)).df()


def to_multiset(rows: Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset for order-independent comparison, rounding floats to 12 significant digits."""
    return Counter(
        tuple(
            float(f"{cell:.12g}") if isinstance(cell, float) else cell for cell in row
        )
        for row in rows
    )


def collect_row_multiset(df: DataFrame, *columns: str) -> Counter:
    return to_multiset(df.select(*columns or df.columns).collect())


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        row[-1] for row in df.select("*", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def compute_expected_clip_steps(values: list[int]) -> dict[int, int]:
    """Run iterative four-sigma clipping in exact arithmetic and map each outlier to the step that removes it."""
    removal_steps, step = {}, 1
    while True:
        mean = Fraction(sum(values), len(values))
        variance = sum((value - mean) ** 2 for value in values) / len(values)
        outliers = {value for value in values if (value - mean) ** 2 > 16 * variance}
        if not outliers:
            return removal_steps
        removal_steps |= dict.fromkeys(outliers, step)
        values, step = [value for value in values if value not in outliers], step + 1
