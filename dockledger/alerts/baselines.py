"""Alerts against calendar baselines: the previous day, the same-weekday median, and the previous week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    datediff,
    explode,
    get,
    lag,
    sequence,
    sort_array,
    struct,
    trunc,
    weekday,
)

from dockledger.alerts.volume import DROP_THRESHOLD, daily_volumes, filter_drops
from dockledger.functions.numbers import change_below
from dockledger.plans.kpi import aggregate_kpi_totals
from dockledger.sources.scratch import materialize

BASELINE_WEEKS = 4


def zero_filled_daily_volumes(orders: DataFrame, series_col: str) -> DataFrame:
    """Return daily ``total_orders`` per non-null ``series_col`` value, zero-filled over the overall date range."""
    volumes = materialize(daily_volumes(orders, series_col))
    calendar = volumes.agg(sequence(F.min("date"), F.max("date"))).scalar()
    date_spine = (
        volumes.select(series_col).dropna().distinct().withColumn("days", calendar)
    )
    date_spine = date_spine.select(series_col, explode("days").alias("date"))
    return date_spine.join(volumes, [series_col, "date"], "left").fillna(
        0, "total_orders"
    )


def day_on_day_drops(
    orders: DataFrame, series_col: str, threshold: float = DROP_THRESHOLD
) -> DataFrame:
    """Detect volume drops from the previous calendar day. An outage raises an alert only on its first day."""
    comparisons = zero_filled_daily_volumes(orders, series_col).select(
        series_col,
        "date",
        col("total_orders").alias("current_value"),
        lag("total_orders")
        .over(Window.partitionBy(series_col).orderBy("date"))
        .alias("previous_value"),
    )
    return filter_drops(comparisons, threshold).withColumn(
        "outage", col("current_value") == 0
    )


def weekday_drops(
    orders: DataFrame, series_col: str, threshold: float = DROP_THRESHOLD
) -> DataFrame:
    """Detect drops from the same weekday's median over the previous four weeks, avoiding false alerts on weekends."""
    baseline_window = (
        Window.partitionBy(series_col, weekday("date"))
        .orderBy("date")
        .rowsBetween(-BASELINE_WEEKS, -1)
    )
    prior_volumes = col("usual")
    median = (
        get(prior_volumes, (BASELINE_WEEKS - 1) // 2)
        + get(prior_volumes, BASELINE_WEEKS // 2)
    ) / 2
    comparisons = (
        zero_filled_daily_volumes(orders, series_col)
        .withColumn(
            "usual", sort_array(collect_list("total_orders").over(baseline_window))
        )
        .where(array_size(prior_volumes) == BASELINE_WEEKS)
        .select(
            series_col,
            "date",
            col("total_orders").alias("current_value"),
            median.alias("baseline"),
        )
    )
    return filter_drops(comparisons, threshold, against="baseline")


def on_time_rate_drops(
    outcomes: DataFrame, series_col: str, threshold: float = DROP_THRESHOLD
) -> DataFrame:
    """Detect on-time rate drops between consecutive weeks (starting Monday), comparing rates as exact fractions."""
    weekly = aggregate_kpi_totals(
        outcomes.where(col(series_col).isNotNull()),
        series_col,
        trunc("order_day", "week").alias("week_start"),
    )
    week = struct(
        "week_start", col("on_time_deliveries").alias("on_time"), "clean_rows"
    )
    comparisons = weekly.select(
        series_col,
        week.alias("now"),
        lag(week)
        .over(Window.partitionBy(series_col).orderBy("week_start"))
        .alias("before"),
    )
    current, previous = col("now"), col("before")
    is_drop = change_below(
        current["on_time"].cast("decimal(19,0)") * previous["clean_rows"],
        previous["on_time"].cast("decimal(19,0)") * current["clean_rows"],
        threshold,
    )
    return comparisons.where(
        (datediff(current["week_start"], previous["week_start"]) == 7) & is_drop
    ).select(
        series_col,
        current["week_start"].alias("week_start"),
        current["clean_rows"].alias("row_count"),
        (current["on_time"] / current["clean_rows"]).alias("current_rate"),
        (previous["on_time"] / previous["clean_rows"]).alias("previous_rate"),
    )
