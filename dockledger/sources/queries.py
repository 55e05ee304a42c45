"""Queries that ingest, export and combine the feeds in a data directory."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import row_number

from dockledger.feeds import DELIVERIES, MULTILINE_ORDERS, ORDERS, Feed
from dockledger.operators.reshape import union_in_order
from dockledger.sources.csv_lines import (
    CsvLines,
    lines_from_archive,
    lines_from_files,
    restore_exports,
    restore_multiline_exports,
)
from dockledger.sources.csv_records import (
    RECORD_ORDER,
    accepted,
    ingest,
    parse_records,
    read_ingested,
)
from dockledger.sources.csv_tables import export_in_order, read_csv_in_order
from dockledger.sources.scratch import materialize, scratch_folder
from dockledger.sources.tables import read_feed, read_line_archive
from dockledger.sources.versions import VersionedOutput


def _ingest_lines(
    spark: SparkSession, lines: CsvLines, columns: Mapping[str, str]
) -> DataFrame:
    table_dir = f"{scratch_folder(spark, 'ingested')}/records"
    ingest(lines, columns, table_dir)
    return accepted(read_ingested(spark, columns, table_dir))


def _ingest_exports(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return _ingest_lines(
        spark,
        lines_from_files(spark, restore_exports(spark, data_dir, feed)),
        feed.columns,
    )


def ingest_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the order CSV exports as typed records, numbered in file order.

    Column order varies between exports, so each is parsed using its own header. Null markers such as ``NA`` and
    non-integer quantities become null; dates remain strings. Malformed lines are quarantined with their
    ``record_no`` so that the sender can locate them.
    """
    return _ingest_exports(spark, data_dir, ORDERS)


def ingest_deliveries_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivery CSV exports as typed records, numbered in file order.

    Parsing is the same as for order exports. No data quality rules are applied yet: duplicates, orphan records and
    negative quantities are all kept.
    """
    return _ingest_exports(spark, data_dir, DELIVERIES)


def ingest_multiline_csv(
    spark: SparkSession, data_dir: str, input_dir: str | None = None
) -> DataFrame:
    """Ingest order exports with line breaks in quoted values as typed records, numbered in file order.

    Reads ``input_dir``, which may be an export written by this library, or defaults to the archive in ``data_dir``.
    Quantities may be fractional, and the sender's remark is kept. Records with invalid quoting or extra fields are
    quarantined with their ``record_no``.
    """
    path = (
        VersionedOutput(spark, input_dir).current()
        if input_dir
        else restore_multiline_exports(spark, data_dir)
    )
    columns = {**MULTILINE_ORDERS.columns, "remark": "string"}
    return _ingest_lines(spark, lines_from_files(spark, path, multiline=True), columns)


def export_orders_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the raw orders to CSV in feed order and read them back.

    Deduplication depends on row order, so the export preserves it, and ``position`` is derived from the exported
    files. Dirty values pass through unchanged, except that empty strings are read back as null.
    """
    path = f"{output_dir or scratch_folder(spark, 'export')}/{ORDERS.table}"
    published_dir = export_in_order(
        read_feed(spark, data_dir, ORDERS), path, ORDERS.columns, "seq"
    )
    return read_csv_in_order(spark, published_dir, ORDERS.columns)


def append_order_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw order table with the order CSV exports in a single row order, table rows first.

    All rows are kept and tagged with their ``origin``. CSV records get the higher ``position``, so they take
    precedence if the result is deduplicated.
    """
    exports = parse_records(
        lines_from_archive(read_line_archive(spark, data_dir, ORDERS)), ORDERS.columns
    )
    feeds = {
        "TABLE": (read_feed(spark, data_dir, ORDERS), ["seq"]),
        "CSV": (materialize(accepted(exports)), RECORD_ORDER),
    }
    return union_in_order(feeds).select("position", "origin", *ORDERS.columns)


def preview_first_rows(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the first ``rows`` raw orders in feed order, regardless of storage layout.

    Each task keeps only its own top N rows, which avoids a full sort of the feed.
    """
    head_df = read_feed(spark, data_dir, ORDERS).orderBy("seq").limit(rows)
    return head_df.select(
        row_number().over(Window.orderBy("seq")).alias("position"),
        "seq",
        *ORDERS.columns,
    )
