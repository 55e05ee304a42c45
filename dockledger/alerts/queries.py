"""Alert queries over the feeds in a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dockledger.alerts import analysis, baselines, volume
from dockledger.alerts.volume import DROP_THRESHOLD
from dockledger.feeds import ORDERS
from dockledger.plans.layers import dated_orders
from dockledger.plans.outcomes import order_outcomes
from dockledger.sources.tables import read_feed, read_feeds


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return dated_orders(read_feed(spark, data_dir, ORDERS))


def daily_volume_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's order count with the previous reported day's, whether or not it raises an alert."""
    return volume.with_pct_change(
        volume.compare_with_previous(volume.daily_volumes(_orders(spark, data_dir)))
    )


def volume_drop_alerts(
    spark: SparkSession,
    data_dir: str,
    threshold: float = DROP_THRESHOLD,
    run_time: datetime | None = None,
) -> DataFrame:
    """Return the days whose order count fell sharply from the previous reported day.

    An alert is raised if the unrounded relative change is strictly below ``threshold``. Each day is compared with
    the last day that had orders, so a day without orders raises no alert; the calendar alerts cover that case.
    """
    return volume.to_alert_log(
        volume.detect_volume_drops(_orders(spark, data_dir), threshold=threshold),
        threshold,
        run_time,
    )


def supplier_volume_alerts(
    spark: SparkSession, data_dir: str, threshold: float = DROP_THRESHOLD
) -> DataFrame:
    """Apply the volume-drop rule to each supplier's daily series.

    ``previous_date`` is the supplier's most recent prior day with orders. Low-volume suppliers are noisy, so filter
    on ``previous_value`` before paging anyone.
    """
    return volume.detect_volume_drops(
        _orders(spark, data_dir), "supplier_id", threshold=threshold
    )


def calendar_volume_alerts(
    spark: SparkSession, data_dir: str, threshold: float = DROP_THRESHOLD
) -> DataFrame:
    """Detect volume drops per plant over all calendar days, including days without orders.

    A day without orders is flagged as an ``outage``. A multi-day outage alerts once, as volume cannot drop from zero.
    """
    return baselines.day_on_day_drops(_orders(spark, data_dir), "plant_id", threshold)


def weekday_baseline_alerts(
    spark: SparkSession, data_dir: str, threshold: float = DROP_THRESHOLD
) -> DataFrame:
    """Detect plant volumes far below the baseline for their weekday.

    The ``baseline`` is the median of the same weekday over the previous four weeks, so normal weekends raise no
    alerts and a single outlier week doesn't skew it.
    """
    return baselines.weekday_drops(_orders(spark, data_dir), "plant_id", threshold)


def on_time_rate_alerts(
    spark: SparkSession, data_dir: str, threshold: float = DROP_THRESHOLD
) -> DataFrame:
    """Return the weeks in which a supplier's on-time rate fell sharply.

    Weeks start on Monday and are assigned by order date. Each is compared only with the immediately preceding week.
    """
    return baselines.on_time_rate_drops(
        order_outcomes(*read_feeds(spark, data_dir)), "supplier_id", threshold
    )


def alert_causes(
    spark: SparkSession, data_dir: str, top: int = 5, threshold: float = DROP_THRESHOLD
) -> DataFrame:
    """Return the plants, suppliers and materials with the largest drop in orders for each volume alert.

    ``share_of_drop`` is a member's drop divided by the day's overall drop. It can exceed 1 if other members grew.
    """
    return analysis.top_drop_contributors(_orders(spark, data_dir), top, threshold)


def alert_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    drop_percents: Sequence[int] = tuple(range(10, 100, 10)),
) -> DataFrame:
    """Count the alerts each drop threshold would have raised, for threshold tuning.

    The rule is backtested on the overall series and on each plant, supplier and material series. The result has a
    row for every scope and threshold, even if no alerts were raised.
    """
    return analysis.threshold_sweep(_orders(spark, data_dir), drop_percents)
