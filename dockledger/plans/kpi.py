"""Semantic layer: order count, delivery count, on-time rate and mean delay, at any grain.

The four KPIs derive from five additive totals. Subtotals and rolling windows sum these totals and round last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    greatest,
    grouping_id,
    lag,
    lit,
    try_divide,
    unix_date,
    when,
)

from dockledger.functions.dates import month_of
from dockledger.functions.numbers import round_half_even, total
from dockledger.sources.scratch import materialize

KPI_MEASURES = {
    "total_orders": "bigint",
    "total_deliveries": "bigint",
    "on_time_delivery_rate": "double",
    "avg_delivery_delay_days": "double",
}
KPI_COLUMNS = {"date": "date", **KPI_MEASURES}
KPI_TOTALS = ("orders", "clean_rows", "deliveries", "on_time_deliveries", "delay_days")


def with_kpi_totals(outcomes: DataFrame) -> DataFrame:
    """Add the remaining per-order KPI totals to order outcomes. An undelivered order counts as one clean row."""
    return outcomes.withColumns(
        {"orders": lit(1), "clean_rows": greatest("deliveries", lit(1))}
    )


def aggregate_kpi_totals(outcomes: DataFrame, *keys: Column | str) -> DataFrame:
    """Group order outcomes by ``keys`` and sum the KPI totals."""
    return (
        with_kpi_totals(outcomes)
        .groupBy(*keys)
        .agg(*[F.sum(name).alias(name) for name in KPI_TOTALS])
    )


def _rounded_means(on_time_rate: Column, mean_delay: Column) -> list[Column]:
    return [
        round_half_even(on_time_rate, 4).alias("on_time_delivery_rate"),
        round_half_even(mean_delay, 2).alias("avg_delivery_delay_days"),
    ]


def kpi_columns_from_totals() -> list[Column]:
    """Build the four KPI expressions from the totals. The rate includes undelivered orders; the delay does not."""
    return [
        col("orders").alias("total_orders"),
        col("deliveries").alias("total_deliveries"),
        *_rounded_means(
            try_divide("on_time_deliveries", "clean_rows"),
            try_divide("delay_days", "deliveries"),
        ),
    ]


def kpis_from_totals(totals: DataFrame) -> DataFrame:
    """Replace the ``KPI_TOTALS`` columns with the four KPIs."""
    return totals.select(
        *[name for name in totals.columns if name not in KPI_TOTALS],
        *kpi_columns_from_totals(),
    )


def clean_row_kpis() -> list[Column]:
    """Build the four KPI aggregates for the clean table, where each delivery appears once."""
    return [
        count_distinct("order_id").alias("total_orders"),
        count("delivery_id").alias("total_deliveries"),
        *_rounded_means(avg("on_time_flag"), avg("delivery_delay_days")),
    ]


def compute_daily_kpis(outcomes: DataFrame) -> DataFrame:
    """Compute KPIs per order day. Days without valid orders are omitted."""
    return kpis_from_totals(
        aggregate_kpi_totals(outcomes, col("order_day").alias("date"))
    )


def compute_daily_kpis_from_clean(clean_df: DataFrame) -> DataFrame:
    """Compute the same result as ``compute_daily_kpis`` from an existing clean table."""
    return clean_df.groupBy(col("order_day").alias("date")).agg(*clean_row_kpis())


def cube(outcomes: DataFrame, *keys: str) -> DataFrame:
    """Compute KPIs for every combination of ``keys``; ``total_level`` has one bit set per rolled-up key.

    Orders are pre-aggregated to the finest grain, so the cube expands group totals rather than individual orders.
    """
    sums = [total(name).alias(name) for name in KPI_TOTALS]
    subtotals = (
        aggregate_kpi_totals(outcomes, *keys)
        .cube(*keys)
        .agg(grouping_id().cast("int").alias("total_level"), *sums)
    )
    return kpis_from_totals(subtotals).select("total_level", *keys, *KPI_MEASURES)


def compute_rolling_kpis(outcomes: DataFrame, dimension: str, days: int) -> DataFrame:
    """Compute KPIs over the trailing ``days`` calendar days for each ``dimension`` value and day with orders."""
    per_day = aggregate_kpi_totals(
        outcomes.where(col(dimension).isNotNull()),
        dimension,
        col("order_day").alias("date"),
    )
    window = (
        Window.partitionBy(dimension)
        .orderBy(unix_date("date"))
        .rangeBetween(1 - days, 0)
    )
    return kpis_from_totals(
        per_day.withColumns({name: F.sum(name).over(window) for name in KPI_TOTALS})
    )


def monthly_scorecard(outcomes: DataFrame, dimension: str) -> DataFrame:
    """Compute monthly KPIs per ``dimension`` value, with its current and previous-month rank by on-time rate.

    Ranks are derived from counts per rounded rate (at most 10,001 distinct rates per month), which avoids
    sorting all of a month's rows in a single task.
    """
    month = "order_month"
    rate = "on_time_delivery_rate"
    non_null = outcomes.where(col(dimension).isNotNull())
    monthly = materialize(
        kpis_from_totals(
            aggregate_kpi_totals(
                non_null, month_of("order_day").alias(month), dimension
            )
        )
    )
    higher_rate_window = (
        Window.partitionBy(month)
        .orderBy(desc(rate))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = coalesce(F.sum("count").over(higher_rate_window), lit(0)) + 1
    ranks = (
        monthly.groupBy(month, rate)
        .count()
        .select(month, rate, rank.alias("on_time_rank"))
    )
    history_window = Window.partitionBy(dimension).orderBy(month)
    is_consecutive_month = lag(month).over(history_window) == add_months(month, -1)
    previous_rank = when(is_consecutive_month, lag("on_time_rank").over(history_window))
    return monthly.join(ranks, [month, rate]).select(
        month,
        dimension,
        *KPI_MEASURES,
        "on_time_rank",
        previous_rank.alias("previous_rank"),
    )
