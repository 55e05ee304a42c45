"""Materialized views that match the batch result for the records received so far, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from dockledger.feeds import DELIVERIES, FEEDS, ORDERS
from dockledger.functions.numbers import total
from dockledger.incremental import tables
from dockledger.operators.reshape import constant_rows, union_all
from dockledger.plans.kpi import KPI_COLUMNS
from dockledger.quality import checks
from dockledger.sources.store import Table
from dockledger.streaming.base import StoredStreamJob


class _IncrementalMergeJob(StoredStreamJob):
    """Base class for jobs that incrementally merge new records from both feeds.

    An arbitrarily late correction can retract or move rows, which a stream-stream join does not support.
    """

    feeds = FEEDS

    def plan(self) -> DataFrame:
        return union_all(
            self.arrivals(feed).withColumn("feed", lit(feed.name)) for feed in FEEDS
        )

    @staticmethod
    def loads(batch_df: DataFrame) -> list[DataFrame]:
        """Split a batch into raw orders and raw deliveries."""
        return [
            batch_df.where(col("feed") == feed.name).select(*feed.stored_columns)
            for feed in FEEDS
        ]


class CleanOrders(_IncrementalMergeJob):
    """Maintain the clean table by upserting the orders affected by each batch."""

    def apply(self, batch_df: DataFrame) -> None:
        tables.upsert_clean(self.store, *self.loads(batch_df))

    def result(self) -> DataFrame:
        return self.store.read(tables.CLEAN)


class DailyKpi(_IncrementalMergeJob):
    """Maintain the daily KPIs by updating the dates affected by each batch."""

    def apply(self, batch_df: DataFrame) -> None:
        tables.merge_into_kpis(self.store, *self.loads(batch_df))

    def result(self) -> DataFrame:
        return self.store.read(tables.DAILY_KPI).select(*KPI_COLUMNS)


class QualityReport(StoredStreamJob):
    """Maintain the results of the four data quality checks, at a per-batch cost independent of history size.

    Spark's state holds row counts per order id. Each batch contains its new rows and the running totals for
    their ids, which is enough to compute those ids' failure counts before and after the batch.
    """

    feeds = FEEDS
    output_mode = "update"
    report = Table("dq_report", checks.RESULT_COLUMNS)

    def plan(self) -> DataFrame:
        indicators = checks.row_count_indicators(
            self.arrivals(ORDERS), self.arrivals(DELIVERIES)
        )
        totals = checks.sum_per_order_id(indicators)
        return totals.withColumn("is_total", lit(True)).unionByName(
            indicators.withColumn("is_total", lit(False))
        )

    def apply(self, batch_df: DataFrame) -> None:
        is_total = col("is_total")
        counts_df = batch_df.groupBy("order_id").agg(
            *[
                total(when(is_total, col(name))).alias(name)
                for name in checks.ROW_COUNTS
            ],
            *[
                total(when(~is_total, col(name))).alias(f"new_{name}")
                for name in checks.ROW_COUNTS
            ],
        )
        current = checks.failure_counts({name: col(name) for name in checks.ROW_COUNTS})
        previous = checks.failure_counts(
            {name: col(name) - col(f"new_{name}") for name in checks.ROW_COUNTS}
        )
        deltas = counts_df.agg(
            *[
                total(current[check] - previous[check]).alias(check)
                for check in checks.CHECKS
            ]
        ).first()
        self.store.marks["failed"] = {
            check: count + deltas[check] for check, count in self._failed().items()
        }
        self.store.replace(self.report, self._current_report())

    def result(self) -> DataFrame:
        return (
            self.store.read(self.report)
            if self.store.folders(self.report)
            else self._current_report()
        )

    def _failed(self) -> dict[str, int]:
        return self.store.marks.get("failed", dict.fromkeys(checks.CHECKS, 0))

    def _current_report(self) -> DataFrame:
        totals = {
            check: lit(count).cast("bigint") for check, count in self._failed().items()
        }
        return checks.results_from_totals(constant_rows(self.spark, [totals]))
