"""Streaming jobs for CSV file ingestion and order deduplication."""

from __future__ import annotations

import warnings
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_seconds, when, window

from dockledger.feeds import ORDERS
from dockledger.functions.dates import hours, timestamp_literal
from dockledger.session import run_concurrently
from dockledger.sources.csv_lines import lines_from_scan, stream_text
from dockledger.sources.csv_records import accepted, parse_records, quarantined
from dockledger.sources.files import SharedPath
from dockledger.sources.store import Table
from dockledger.streaming.base import StoredStreamJob, event_time


class CsvIngest(StoredStreamJob):
    """Append the typed records of each new order CSV file to a table. Files must land atomically.

    Files in the watched folder with a leading underscore are treated as in-progress uploads and trigger a warning.
    """

    records = Table(
        "order_records",
        {"file_name": "string", "record_no": "bigint", **ORDERS.columns},
    )
    quarantine = Table(
        "quarantined_lines",
        {"file_name": "string", "record_no": "bigint", "line": "string"},
    )

    def plan(self) -> DataFrame:
        input_dir = f"{self.inbox}/{ORDERS.name}"
        if skipped_files := SharedPath(self.spark, input_dir).passed_over_files():
            warnings.warn(
                f"not ingested until they lose their leading underscore: {', '.join(skipped_files)}",
                stacklevel=2,
            )
        return stream_text(self.reader(), input_dir)

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        return parse_records(
            lines_from_scan(batch_df, f"{self.inbox}/{ORDERS.name}"), ORDERS.columns
        )

    def apply(self, batch_df: DataFrame) -> None:
        run_concurrently(
            self.spark,
            partial(self.store.append, self.records, accepted(batch_df)),
            partial(self.store.append, self.quarantine, quarantined(batch_df)),
        )

    def result(self) -> DataFrame:
        return self.store.read(self.records)


class DropResends(StoredStreamJob):
    """Emit each order record immediately, unless one with the same values arrived in the previous 24 hours.

    Dropped duplicates also restart the 24 hours, so a retry storm is suppressed for its whole duration, which
    Spark's built-in deduplication does not guarantee. State is keyed by record values and a two-day sliding
    window, and expires with the window. Only the first occurrence in the window's second day can be emitted;
    it is checked against the last occurrence in the first day.
    Input must be ordered by ``received_at`` and ``seq``.
    """

    output_mode = "update"
    quiet_hours = 24
    passed = Table("passed_orders", ORDERS.stored_columns)

    def plan(self) -> DataFrame:
        in_second_half = (
            unix_seconds("arrival") - unix_seconds("span.start")
            >= self.quiet_hours * 3600
        )
        windowed_df = (
            self.arrivals(ORDERS)
            .withColumn("arrival", event_time(col("received_at")))
            .withWatermark("arrival", "0 seconds")
            .withColumn(
                "span",
                window(
                    "arrival",
                    f"{2 * self.quiet_hours} hours",
                    f"{self.quiet_hours} hours",
                ),
            )
            .groupBy("span", *ORDERS.columns)
            .agg(
                F.min(when(in_second_half, struct("received_at", "seq"))).alias(
                    "first"
                ),
                F.max(when(~in_second_half, col("received_at"))).alias("last_before"),
            )
        )
        is_duplicate = col("first.received_at") <= col("last_before") + hours(
            self.quiet_hours
        )
        return windowed_df.where(
            col("first").isNotNull() & ~is_duplicate.eqNullSafe(True)
        ).select(*ORDERS.columns, "first.*")

    def apply(self, batch_df: DataFrame) -> None:
        """Append only records past the high-water mark, since a duplicate re-emits its first occurrence."""
        sort_key = struct("received_at", "seq")
        if high_water_mark := self.store.marks.get("last_passed"):
            received_at = timestamp_literal(high_water_mark["received_at"])
            seq = lit(high_water_mark["seq"]).cast("bigint")
            batch_df = batch_df.where(
                sort_key > struct(received_at.alias("received_at"), seq.alias("seq"))
            )
        if (
            latest := self.store.append(self.passed, batch_df)
            .agg(F.max(sort_key))
            .first()[0]
        ):
            self.store.marks["last_passed"] = {
                "received_at": str(latest.received_at),
                "seq": latest.seq,
            }

    def result(self) -> DataFrame:
        return self.store.read(self.passed)
