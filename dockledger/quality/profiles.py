"""Data profiling for feed columns, status labels and order quantities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    struct,
    try_divide,
    when,
)

from dockledger.feeds import Feed
from dockledger.functions.dates import month_of
from dockledger.functions.labels import (
    UNKNOWN,
    nearest_label,
    standardize_label,
    normalize_label,
)
from dockledger.functions.numbers import total
from dockledger.operators.ordered import (
    group_aggregate,
    running_sum,
    with_window_measures,
)
from dockledger.operators.reshape import explode_rows, constant_rows
from dockledger.sources.scratch import materialize

MAX_LABEL_EDITS = 2


def profile_columns(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return null count, exact distinct count, max length and mode per business column, even for an empty feed."""
    value, row_count = col("value"), col("count")
    unpivoted = raw.select(
        explode_rows(
            {"column_name": name, "value": col(name).cast("string")}
            for name in feed.columns
        )
    )
    placeholder_rows = [
        {"column_name": name, "value": None, "count": 0} for name in feed.columns
    ]
    most_frequent = F.min(
        when(value.isNotNull(), struct((-row_count).alias("minus_rows"), value))
    )
    return (
        unpivoted.groupBy("column_name", "value")
        .count()
        .unionByName(constant_rows(raw.sparkSession, placeholder_rows))
        .groupBy(lit(feed.table).alias("table_name"), "column_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            total(when(value.isNull(), row_count)).alias("null_count"),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            coalesce(-most_frequent["minus_rows"], lit(0)).alias("top_count"),
        )
    )


def audit_status_labels(raw: DataFrame, feed: Feed) -> DataFrame:
    """Report how each status label is standardized, with fuzzy-match suggestions for unknown labels."""
    label = col("label")
    standard_status = col("standard_status")
    suggestion = when(
        standard_status == UNKNOWN,
        nearest_label(label, feed.status_labels, MAX_LABEL_EDITS),
    )
    return (
        raw.groupBy(feed.status)
        .count()
        .groupBy(normalize_label(col(feed.status)).alias("label"))
        .agg(F.sum("count").alias("row_count"), count(feed.status).alias("spellings"))
        .withColumns(
            {
                "feed": lit(feed.name),
                "standard_status": standardize_label(label, feed.status_labels),
            }
        )
        .select(
            "feed",
            label,
            standard_status,
            "row_count",
            "spellings",
            suggestion.alias("suggested_status"),
        )
    )


def status_contradictions(delivered: DataFrame) -> DataFrame:
    """Report per supplier how often the status of a delivered clean row contradicts its on-time flag."""
    status = col("delivery_status")
    is_on_time = col("on_time_flag") == 1
    labels = ("DELIVERED", "ON_TIME", "LATE", UNKNOWN)
    counts = delivered.groupBy("supplier_id").agg(
        *[
            count_if(status == label).alias(f"labelled_{label.lower()}")
            for label in labels
        ],
        count_if(status == when(is_on_time, "LATE").otherwise("ON_TIME")).alias(
            "contradictions"
        ),
    )
    comparable_count = col("labelled_on_time") + col("labelled_late")
    return counts.withColumn(
        "contradiction_rate", try_divide("contradictions", comparable_count)
    )


def quantity_drift(orders: DataFrame) -> DataFrame:
    """Compute the exact month-over-month Kolmogorov-Smirnov distance of each plant's order quantities."""
    keys = ["plant_id", "order_month"]
    month = month_of("order_date")
    periods = explode_rows(
        [
            {"order_month": month, "is_now": True},
            {"order_month": add_months(month, 1), "is_now": False},
        ]
    )
    counts = materialize(
        orders.where(col("plant_id").isNotNull())
        .select("plant_id", "quantity", periods)
        .groupBy(*keys, "quantity")
        .agg(count_if("is_now").alias("now"), count_if(~col("is_now")).alias("before"))
    )
    cumulative_counts = with_window_measures(
        counts,
        keys,
        ["quantity"],
        now_through=running_sum(col("now")),
        before_through=running_sum(col("before")),
        total_orders=group_aggregate(F.sum, col("now")),
        previous_orders=group_aggregate(F.sum, col("before")),
    )
    cdf_diff = F.abs(
        try_divide("now_through", "total_orders")
        - try_divide("before_through", "previous_orders")
    )
    distances = cumulative_counts.groupBy(*keys, "total_orders", "previous_orders").agg(
        F.max(cdf_diff).alias("distance")
    )
    return distances.where(col("distance").isNotNull())
