"""Daily, sliding and session window aggregations over the order stream. Input must be in arrival order."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, session_window, window
from pyspark.sql.streaming import DataStreamWriter

from dockledger.alerts.volume import DROP_THRESHOLD, compare_with_previous, filter_drops
from dockledger.feeds import ORDERS
from dockledger.functions.dates import day_of, hours
from dockledger.operators.dedup import keep_last
from dockledger.operators.joins import salt_column
from dockledger.plans.layers import is_valid, parse_date_columns
from dockledger.quality.checks import has_invalid_quantity, is_missing_supplier
from dockledger.sources.files import SharedPath
from dockledger.sources.store import Table
from dockledger.sources.tables import to_ddl_schema
from dockledger.streaming.base import StoredStreamJob, StreamJob, event_time


class VolumeAlerts(StoredStreamJob):
    """Log each volume drop once, when its day closes: 48 hours after the day starts, measured in arrival time.

    A day's volume is the number of its distinct orders with a valid record that arrived before it closed.
    """

    open_hours = 48
    threshold = DROP_THRESHOLD
    volumes = Table("daily_volumes", {"date": "date", "total_orders": "bigint"})
    alerts = Table(
        "alert_log",
        {
            "date": "date",
            "current_value": "bigint",
            "previous_value": "bigint",
            "pct_change": "double",
        },
    )

    def plan(self) -> DataFrame:
        """Union the new orders for open days with the arrival times, which track stream progress.

        Spark uses the minimum watermark, so the arrival watermark prevents a mistyped future order date from
        closing days early. Deduplicating on a salted key first avoids skew from retry storms.
        """
        records = parse_date_columns(self.arrivals(ORDERS), ORDERS).withColumn(
            "date", day_of("order_date")
        )
        cutoff = col("date").cast("timestamp_ntz") + hours(self.open_hours)
        new_orders = (
            records.where(is_valid(ORDERS) & (col("received_at") < cutoff))
            .select(
                "order_id",
                "date",
                event_time(cutoff).alias("closes"),
                salt_column(self.spark, "seq").alias("salt"),
            )
            .withWatermark("closes", "0 seconds")
            .dropDuplicates(["order_id", "closes", "salt"])
            .dropDuplicates(["order_id", "closes"])
        )
        arrival_times = records.select(
            "received_at", event_time(col("received_at")).alias("arrival")
        )
        arrival_times = arrival_times.withWatermark("arrival", "0 seconds")
        return new_orders.select("date").unionByName(
            arrival_times.select("received_at"), allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame) -> None:
        new_orders = batch_df.select("date", lit(1).alias("total_orders")).dropna()
        volumes = self.store.read(self.volumes).unionByName(new_orders).groupBy("date")
        self.store.replace(
            self.volumes, volumes.agg(F.sum("total_orders").alias("total_orders"))
        )
        if last_arrival := batch_df.agg(F.max("received_at")).first()[0]:
            self._close_through(
                (last_arrival - timedelta(hours=self.open_hours)).date()
            )

    def finish(self) -> DataFrame:
        with self.store.transaction():
            self._close_through(date.max)
        return self.result()

    def result(self) -> DataFrame:
        return self.store.read(self.alerts)

    def _close_through(self, end_date: date) -> None:
        last_closed = self.store.marks.get("closed_through", str(date.min))
        if str(end_date) > last_closed:
            drops = filter_drops(
                compare_with_previous(self.store.read(self.volumes)), self.threshold
            )
            self.store.append(
                self.alerts,
                drops.where(
                    (col("date") > last_closed) & (col("date") <= str(end_date))
                ),
            )
            self.store.marks["closed_through"] = str(end_date)


class DefectWindows(StoredStreamJob):
    """Count records and defects per plant in 24-hour windows over order time, sliding every 6 hours.

    A record is eligible if it arrives 0 to 48 hours after its order time. Open windows are published with
    partial counts, and the watermark evicts a window's state once it can receive no more eligible records.
    """

    output_mode = "update"
    max_lag_hours = 48
    windows = Table(
        "defect_windows",
        {
            "plant_id": "string",
            "window_start": "timestamp_ntz",
            "records": "bigint",
            "missing_suppliers": "bigint",
            "invalid_quantities": "bigint",
        },
    )

    def plan(self) -> DataFrame:
        order_time = col("order_date")
        return (
            parse_date_columns(self.arrivals(ORDERS), ORDERS)
            .where(
                col("received_at").between(
                    order_time, order_time + hours(self.max_lag_hours)
                )
            )
            .withColumn("ordered", event_time(order_time))
            .withWatermark("ordered", f"{self.max_lag_hours} hours")
            .groupBy("plant_id", window("ordered", "24 hours", "6 hours"))
            .agg(
                count("*").alias("records"),
                count_if(is_missing_supplier()).alias("missing_suppliers"),
                count_if(has_invalid_quantity()).alias("invalid_quantities"),
            )
            .withColumn("window_start", col("window.start").cast("timestamp_ntz"))
            .select(*self.windows.columns)
        )

    def apply(self, batch_df: DataFrame) -> None:
        """Upsert the window counts. Counts only increase, so a window's latest version has the most records."""
        versions = self.store.read(self.windows).unionByName(batch_df)
        self.store.replace(
            self.windows, keep_last(versions, ["plant_id", "window_start"], "records")
        )

    def result(self) -> DataFrame:
        return self.store.read(self.windows)


class FeedSessions(StreamJob):
    """Group each plant's records into sessions that end after more than 30 minutes of inactivity."""

    gap = "30 minutes"
    columns = {
        "plant_id": "string",
        "session_start": "timestamp_ntz",
        "session_end": "timestamp_ntz",
        "records": "bigint",
    }

    def writer(self) -> DataStreamWriter:
        """Return a Parquet stream writer for closed sessions.

        The watermark delay is one second because a record exactly at the end of the gap extends the session.
        """
        sessions = (
            self.arrivals(ORDERS)
            .withColumn("arrival", event_time(col("received_at")))
            .withWatermark("arrival", "1 second")
            .groupBy("plant_id", session_window("arrival", self.gap))
            .agg(F.min("received_at"), F.max("received_at"), count("*"))
        )
        closed_sessions = sessions.drop("session_window").toDF(*self.columns)
        return closed_sessions.writeStream.format("parquet").option(
            "path", f"{self.folder}/sessions"
        )

    def result(self) -> DataFrame:
        """Return the closed sessions from the output table and the open sessions from the state store."""
        closed_sessions = self.spark.read.schema(to_ddl_schema(self.columns)).parquet(
            f"{self.folder}/sessions"
        )
        if not SharedPath(self.spark, f"{self.checkpoint}/commits").names():
            return closed_sessions
        open_sessions = (
            self.spark.read.load(self.checkpoint, "statestore")
            .select("value.*")
            .drop("session_window")
        )
        return closed_sessions.union(open_sessions)
