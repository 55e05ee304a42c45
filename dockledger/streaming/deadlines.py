"""Streaming jobs that detect records that have not arrived by a deadline.

Each feed must be in arrival order, but one may lag behind the other: a deadline expires only when both feeds
have advanced past it. Spark's state holds one small aggregate per order id, so a batch processes only its own
ids and the rows that are still pending.
"""

from __future__ import annotations

from abc import abstractmethod
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, struct, when

from dockledger.feeds import DELIVERIES, FEEDS, ORDERS
from dockledger.functions.dates import hours, timestamp_literal
from dockledger.operators.joins import join_lookup
from dockledger.operators.reshape import union_all
from dockledger.plans.layers import is_valid, parse_date_columns
from dockledger.sources.store import Table
from dockledger.streaming.base import StoredStreamJob

# Maps each feed's high-water mark to its arrival time column.
_CLOCK_COLUMNS = {"orders_clock": "order_at", "deliveries_clock": "delivery_at"}


class _DeadlineJob(StoredStreamJob):
    """Buffer rows in ``waiting`` until their ``deadline`` expires, then append them to ``notices``.

    A deadline is never earlier than its row's arrival time, so no row can arrive already expired.
    """

    feeds = FEEDS
    output_mode = "update"
    waiting: Table
    notices: Table

    @abstractmethod
    def still_waiting(self, pending_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        """Return the pending rows after adding the batch's new rows and removing those it resolves."""

    @abstractmethod
    def end_of_time(self) -> datetime:
        """Return the exclusive cutoff for expiring deadlines once the feeds have ended."""

    def summaries(self, *aggregates: Column) -> DataFrame:
        """Return running aggregates and the latest arrival time in each feed for every order id in a batch."""
        orders = parse_date_columns(self.arrivals(ORDERS), ORDERS).withColumnRenamed(
            "received_at", "order_at"
        )
        deliveries = self.arrivals(DELIVERIES).select(
            "order_id", col("received_at").alias("delivery_at")
        )
        last_arrivals = [
            F.max(arrival_col).alias(clock_col)
            for clock_col, arrival_col in _CLOCK_COLUMNS.items()
        ]
        return (
            union_all([orders, deliveries])
            .groupBy("order_id")
            .agg(*aggregates, *last_arrivals)
        )

    def clocks(self) -> list[datetime]:
        """Return the arrival time high-water mark of each feed."""
        return [self._mark(clock_col) for clock_col in _CLOCK_COLUMNS]

    def apply(self, batch_df: DataFrame) -> None:
        pending_df = self.still_waiting(self.store.read(self.waiting), batch_df)
        self.store.replace(self.waiting, pending_df.where(self._is_unreleased()))
        for clock_col, last_arrival in zip(
            _CLOCK_COLUMNS, batch_df.agg(*map(F.max, _CLOCK_COLUMNS)).first()
        ):
            self.store.marks[clock_col] = str(
                max(last_arrival or datetime.min, self._mark(clock_col))
            )
        self._release_before(min(self.clocks()))

    def finish(self) -> DataFrame:
        with self.store.transaction():
            self._release_before(self.end_of_time())
        return self.result()

    def result(self) -> DataFrame:
        return self.store.read(self.notices)

    def _mark(self, name: str) -> datetime:
        return datetime.fromisoformat(self.store.marks.get(name, str(datetime.min)))

    def _is_unreleased(self) -> Column:
        return col("deadline") >= timestamp_literal(self._mark("released_before"))

    def _release_before(self, cutoff: datetime) -> None:
        if cutoff > self._mark("released_before"):
            is_due = self._is_unreleased() & (
                col("deadline") < timestamp_literal(cutoff)
            )
            self.store.append(self.notices, self.store.read(self.waiting).where(is_due))
            self.store.marks["released_before"] = str(cutoff)


class OrphanWait(_DeadlineJob):
    """Report a delivery row as an orphan if its order has not arrived within 24 hours."""

    wait_hours = 24
    notices = Table(
        "orphans",
        {
            "seq": "bigint",
            "delivery_id": "string",
            "order_id": "string",
            "received_at": "timestamp_ntz",
        },
    )
    waiting = Table(
        "waiting_deliveries", {**notices.columns, "deadline": "timestamp_ntz"}
    )

    def plan(self) -> DataFrame:
        """Union the new delivery rows with the per-order aggregates. Only the delivery rows have a deadline."""
        deliveries = (
            self.arrivals(DELIVERIES)
            .where(col("order_id").isNotNull())
            .select(*self.notices.columns)
        )
        deliveries = deliveries.withColumn(
            "deadline", col("received_at") + hours(self.wait_hours)
        )
        return union_all(
            [deliveries, self.summaries(F.min("order_at").alias("first_order_at"))]
        )

    def still_waiting(self, pending_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        deliveries = pending_df.unionByName(
            batch_df.where(col("deadline").isNotNull()).select(*pending_df.columns)
        )
        joined_df = join_lookup(
            deliveries,
            batch_df.select("order_id", "first_order_at").dropna(),
            "order_id",
            "seq",
        )
        return joined_df.where(
            col("first_order_at").isNull() | (col("first_order_at") > col("deadline"))
        )

    def end_of_time(self) -> datetime:
        return datetime.max


class OverdueOrders(_DeadlineJob):
    """Emit a notice when no delivery row is received by the end of an order's due date.

    The order's first valid record sets the deadline: the end of the due date or the record's arrival time,
    whichever is later. Amendments don't change it.
    """

    notices = Table(
        "overdue_notices",
        {"order_id": "string", "supplier_id": "string", "deadline": "timestamp_ntz"},
    )
    waiting = Table("waiting_orders", notices.columns)

    def plan(self) -> DataFrame:
        deadline = greatest(col("expected_delivery_date") + hours(24), "order_at")
        terms = when(
            is_valid(ORDERS),
            struct("order_at", "seq", "supplier_id", deadline.alias("deadline")),
        )
        summaries = self.summaries(
            F.min(terms).alias("terms"), F.min("delivery_at").alias("first_delivery_at")
        )
        return summaries.select(
            "order_id",
            "terms.supplier_id",
            "terms.deadline",
            "first_delivery_at",
            *_CLOCK_COLUMNS,
        )

    def still_waiting(self, pending_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        unresolved_df = batch_df.where(
            col("first_delivery_at").isNull()
            | (col("first_delivery_at") >= col("deadline"))
        )
        return pending_df.join(batch_df, "order_id", "anti").unionByName(
            unresolved_df.select(*pending_df.columns)
        )

    def end_of_time(self) -> datetime:
        return max(self.clocks()) + timedelta(microseconds=1)
