"""Root cause analysis and threshold tuning for volume alerts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    count_if,
    lit,
    row_number,
    try_divide,
    when,
)

from dockledger.alerts.volume import (
    DROP_THRESHOLD,
    compare_with_previous,
    daily_volumes,
    filter_drops,
)
from dockledger.feeds import DIMENSIONS
from dockledger.functions.numbers import total
from dockledger.operators.reshape import explode_rows, constant_rows, union_all
from dockledger.sources.scratch import materialize

OVERALL = "total"


def _daily_volumes_by_dimension(orders: DataFrame) -> DataFrame:
    """Count daily orders per ``dimension`` and ``member`` in one pass, with the overall total as an extra dimension."""
    members = {OVERALL: lit(OVERALL), **{name: col(name) for name in DIMENSIONS}}
    dimension_rows = explode_rows(
        {"dimension": dimension, "member": member}
        for dimension, member in members.items()
    )
    return daily_volumes(
        orders.select("order_day", dimension_rows), "dimension", "member"
    )


def top_drop_contributors(
    orders: DataFrame, top_n: int, threshold: float = DROP_THRESHOLD
) -> DataFrame:
    """Return the ``top_n`` plants, suppliers and materials with the largest drop in orders for each volume alert.

    The comparison dates are small enough to broadcast: two per alert, and at most one alert per calendar day.
    """
    volumes = materialize(_daily_volumes_by_dimension(orders))
    is_overall = col("dimension") == OVERALL
    drop = col("previous_value") - col("current_value")
    comparison_dates = filter_drops(
        compare_with_previous(volumes.where(is_overall)), threshold
    ).select(
        "date",
        drop.alias("whole_loss"),
        explode_rows(
            [
                {"day": col("date"), "is_now": True},
                {"day": col("previous_date"), "is_now": False},
            ]
        ),
    )
    rank_window = Window.partitionBy("date", "dimension").orderBy(
        drop.desc(), asc_nulls_last("member")
    )
    return (
        volumes.where(~is_overall)
        .withColumnRenamed("date", "day")
        .join(broadcast(comparison_dates), "day")
        .groupBy("date", "whole_loss", "dimension", "member")
        .agg(
            total(when(col("is_now"), col("total_orders"))).alias("current_value"),
            total(when(~col("is_now"), col("total_orders"))).alias("previous_value"),
        )
        .where(drop > 0)
        .withColumns(
            {
                "driver_rank": row_number().over(rank_window),
                "share_of_drop": try_divide(drop, "whole_loss"),
            }
        )
        .where(col("driver_rank") <= top_n)
        .select(
            "date",
            "dimension",
            "driver_rank",
            "member",
            "current_value",
            "previous_value",
            "share_of_drop",
        )
    )


def threshold_sweep(orders: DataFrame, drop_percents: Sequence[int]) -> DataFrame:
    """Count the alerts each threshold would have raised, overall and across each dimension's series."""
    previous = col("previous_value")
    drop = previous - col("current_value")
    alert_cols = {percent: f"alerts_{percent}" for percent in drop_percents}
    series_counts = (
        compare_with_previous(
            _daily_volumes_by_dimension(orders).dropna(subset="member"),
            "dimension",
            "member",
        )
        .groupBy("dimension", "member")
        .agg(
            count(previous).alias("comparisons"),
            *[
                count_if(100 * drop > percent * previous).alias(name)
                for percent, name in alert_cols.items()
            ],
        )
    )
    all_scopes = constant_rows(
        orders.sparkSession, ({"dimension": name} for name in (OVERALL, *DIMENSIONS))
    )
    threshold_rows = explode_rows(
        {
            "drop_percent": percent,
            "comparisons": total("comparisons"),
            "alerts": total(name),
            "series_alerted": count_if(col(name) > 0),
        }
        for percent, name in alert_cols.items()
    )
    return (
        union_all([series_counts, all_scopes])
        .groupBy(col("dimension").alias("scope"))
        .agg(threshold_rows)
    )
