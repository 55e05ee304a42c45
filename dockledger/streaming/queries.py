"""Queries that replay historical data through the streaming jobs, restarting the job after each batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from dockledger.functions.numbers import total
from dockledger.quality.checks import is_missing_supplier
from dockledger.streaming import deadlines, intake, views, windows
from dockledger.streaming.replay import replay, replay_exports

DEFAULT_NUM_BATCHES = 3


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Summarize the records ingested from each order CSV file in the watched folder.

    Files are parsed as in batch ingestion, malformed lines are quarantined, and each file is ingested exactly once.
    """
    records = replay_exports(spark, data_dir, intake.CsvIngest, num_batches)
    return records.groupBy("file_name").agg(
        count("*").alias("records"),
        count_if(is_missing_supplier()).alias("missing_suppliers"),
        total("quantity").alias("total_quantity"),
    )


def stream_drop_resends(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Deduplicate the order stream, dropping resends and retry storms but keeping amendments.

    A record is dropped if one with identical raw values, dropped or not, arrived in the previous 24 hours.
    """
    return replay(spark, data_dir, intake.DropResends, num_batches)


def stream_clean_orders(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Incrementally maintain the clean table from both streams.

    Records may be arbitrarily late or out of order: after each micro-batch, the table matches the batch result
    for the records received so far.
    """
    return replay(spark, data_dir, views.CleanOrders, num_batches)


def stream_daily_kpi(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Incrementally maintain the daily KPIs as orders, deliveries and corrections arrive.

    A correction retracts the previous record's contribution, so the result matches the batch KPIs.
    """
    return replay(spark, data_dir, views.DailyKpi, num_batches)


def stream_dq_report(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Incrementally maintain the results of the four data quality checks on the live feeds.

    The report is published after every batch. The orphan count decreases when a missing order arrives late.
    """
    return replay(spark, data_dir, views.QualityReport, num_batches)


def stream_volume_alerts(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Return final volume-drop alerts, closing each day after a one-day grace period for late records.

    An order counts if any of its valid records arrives before its day closes. Alerts are logged once and never
    retracted, so they can differ from the batch alerts.
    """
    return replay(spark, data_dir, windows.VolumeAlerts, num_batches)


def stream_defect_windows(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Count records and defects per plant in 24-hour sliding windows over order time.

    The slide interval is six hours. Records that arrive before their order time, or more than 48 hours after it,
    are ignored.
    """
    return replay(spark, data_dir, windows.DefectWindows, num_batches)


def stream_feed_sessions(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Sessionize each plant's records to reveal gaps in its source system's activity.

    A session ends after more than 30 minutes without a record of any kind. Open sessions are included.
    """
    return replay(spark, data_dir, windows.FeedSessions, num_batches)


def stream_orphan_wait(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Return the deliveries that still had no matching order 24 hours after they were received.

    Deliveries often arrive before their orders, so the grace period avoids false positives. A reported orphan is
    not retracted if its order arrives later.
    """
    return replay(spark, data_dir, deadlines.OrphanWait, num_batches)


def stream_overdue_orders(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Return the orders whose due date passed with no delivery reported.

    The order's first valid record sets the deadline, so rescheduling can't delay a notice. Deadlines after the
    latest arrival time are not considered expired.
    """
    return replay(spark, data_dir, deadlines.OverdueOrders, num_batches)
