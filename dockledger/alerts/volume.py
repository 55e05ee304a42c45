"""Volume-drop detection: compare each day's order count with that of the previous day with orders.

Days without orders have no row, so a total outage raises no alert here; ``baselines`` covers that case.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, count, lag, lit

from dockledger.functions.dates import format_run_time
from dockledger.functions.numbers import relative_change, round_half_even

DROP_THRESHOLD = -0.4

# Alert type and message template for alert log entries.
ALERT_TYPE = "ORDER_VOLUME_DROP"
ALERT_MESSAGE = "Daily total_orders dropped by more than {percent:g}% compared with the previous day."

ALERT_COLUMNS = {
    "alert_time": "string",
    "alert_type": "string",
    "date": "date",
    "current_value": "bigint",
    "previous_value": "double",
    "pct_change": "double",
    "message": "string",
}


def daily_volumes(orders: DataFrame, *series_cols: str) -> DataFrame:
    """Count dated orders per series and ``date`` as ``total_orders``."""
    return orders.groupBy(*series_cols, col("order_day").alias("date")).agg(
        count("*").alias("total_orders")
    )


def compare_with_previous(
    volumes: DataFrame, *series_cols: str, tie_break: Sequence[str] = ()
) -> DataFrame:
    """Pair each day's volume with that of the previous row in its series. Null dates sort last.

    A series has one row per day, so the date range bounds the size of each window partition.
    """
    series_window = Window.partitionBy(*series_cols).orderBy(
        asc_nulls_last("date"), *tie_break
    )
    return volumes.select(
        *series_cols,
        "date",
        lag("date").over(series_window).alias("previous_date"),
        col("total_orders").alias("current_value"),
        lag("total_orders").over(series_window).alias("previous_value"),
    )


def with_pct_change(
    comparisons: DataFrame, against: str = "previous_value"
) -> DataFrame:
    """Add ``pct_change``, rounded to four decimal places. Despite its name, it is a fraction, not a percentage."""
    change = relative_change(col("current_value"), col(against))
    return comparisons.withColumn("pct_change", round_half_even(change, 4))


def filter_drops(
    comparisons: DataFrame,
    threshold: float = DROP_THRESHOLD,
    against: str = "previous_value",
) -> DataFrame:
    """Keep rows whose unrounded change is strictly below ``threshold`` and add the rounded ``pct_change``."""
    return with_pct_change(
        comparisons.where(
            relative_change(col("current_value"), col(against)) < threshold
        ),
        against,
    )


def detect_volume_drops(
    orders: DataFrame, *series_cols: str, threshold: float = DROP_THRESHOLD
) -> DataFrame:
    """Detect drops in the daily volume of dated orders, overall or per non-null value of ``series_cols``."""
    filtered_orders = orders.dropna(subset=list(series_cols)) if series_cols else orders
    return filter_drops(
        compare_with_previous(
            daily_volumes(filtered_orders, *series_cols), *series_cols
        ),
        threshold,
    )


def to_alert_log(
    drops: DataFrame,
    threshold: float = DROP_THRESHOLD,
    run_time: datetime | None = None,
) -> DataFrame:
    """Convert volume drops to the schema of the published alert log."""
    constants: dict[str, Column] = {
        "alert_time": format_run_time(run_time),
        "alert_type": lit(ALERT_TYPE),
        "message": lit(ALERT_MESSAGE.format(percent=0 - 100 * threshold)),
    }
    return drops.withColumns(constants).select(
        *[col(name).cast(dtype) for name, dtype in ALERT_COLUMNS.items()]
    )
