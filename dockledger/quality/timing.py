"""Timestamp quality checks: timeline violations, unparseable dates and late-arriving records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from dockledger.feeds import Feed
from dockledger.functions.dates import day_of, hours, recover_timestamp, seconds_between
from dockledger.operators.ordered import (
    SlicedWindow,
    group_aggregate,
    running_max,
    running_sum,
    with_window_measures,
)
from dockledger.operators.percentiles import nearest_rank_percentile
from dockledger.operators.reshape import explode_rows
from dockledger.plans.layers import parse_date_column
from dockledger.sources.scratch import materialize


def find_timeline_violations(clean: DataFrame) -> DataFrame:
    """Return one row per violated rule for each order or delivery in the clean table.

    A rule is violated when its first timestamp is strictly before its second.
    """
    order_date = col("order_date")
    delivery_date = col("delivery_date")
    order_rules = {
        "DUE_BEFORE_ORDER": (
            col("expected_delivery_date"),
            col("order_day").cast("timestamp_ntz"),
        ),
        "UPDATED_BEFORE_ORDER": (col("updated_at_order"), order_date),
    }
    delivery_rules = {
        "DELIVERED_BEFORE_ORDER": (delivery_date, order_date),
        "UPDATED_BEFORE_DELIVERY": (col("updated_at_delivery"), delivery_date),
    }
    time_diffs = explode_rows(
        {
            "rule": rule,
            "delivery_id": delivery_id,
            "seconds_off": seconds_between(*timestamps),
        }
        for rules, delivery_id in (
            (order_rules, None),
            (delivery_rules, col("delivery_id")),
        )
        for rule, timestamps in rules.items()
    )
    violations = clean.select("order_id", time_diffs).where(col("seconds_off") > 0)
    return violations.select(
        "rule", "order_id", "delivery_id", "seconds_off"
    ).distinct()


def unreadable_dates(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return date strings the source layer cannot parse, with a recovered timestamp if a fallback format matches."""
    date_strings = explode_rows(
        {
            "column_name": name,
            "raw_text": when(parse_date_column(feed, name).isNull(), col(name)),
        }
        for name in feed.date_layouts
    )
    unparseable = raw.select(lit(feed.name).alias("feed"), "seq", date_strings).where(
        col("raw_text").isNotNull()
    )
    return unparseable.withColumn("recovered", recover_timestamp(col("raw_text")))


def arrival_lag(raw: DataFrame, feed: Feed, watermark_hours: int) -> DataFrame:
    """Compute exact update-to-arrival lag percentiles, in seconds, and the late row count per arrival day.

    A row is late if it is behind the watermark: the latest update among all earlier rows minus ``watermark_hours``.
    """
    updated_at = col("updated")
    row_count = col("rows")
    arrivals = raw.select(
        "seq", "received_at", parse_date_column(feed, "updated_at").alias("updated")
    )
    lag = seconds_between(updated_at, col("received_at"))
    is_late = updated_at + hours(watermark_hours) < col("newest")
    lag_counts = materialize(
        SlicedWindow(raw, [], ["seq"])
        .add(arrivals, newest=running_max(updated_at))
        .where(updated_at.isNotNull())
        .groupBy(day_of("received_at").alias("received_day"), lag.alias("lag"))
        .agg(count("*").alias("rows"), count_if(is_late).alias("behind"))
    )
    cumulative_counts = {
        "rows_through": running_sum(row_count),
        "rows_in_group": group_aggregate(F.sum, row_count),
    }
    return (
        with_window_measures(lag_counts, ["received_day"], ["lag"], **cumulative_counts)
        .groupBy(lit(feed.name).alias("feed"), "received_day")
        .agg(
            F.sum(row_count).alias("row_count"),
            nearest_rank_percentile("lag", 50).alias("median_lag"),
            nearest_rank_percentile("lag", 99).alias("p99_lag"),
            F.sum("behind").alias("behind_watermark"),
        )
    )
