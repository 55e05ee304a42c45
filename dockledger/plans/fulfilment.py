"""Order fulfilment reports: fill rates, delivery progress, backlog, aging and delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    greatest,
    lead,
    lit,
    product,
    sequence,
    when,
)

from dockledger.functions.dates import day_of, timestamp_literal
from dockledger.operators.ordered import (
    running_count,
    running_sum,
    with_window_measures,
)
from dockledger.operators.percentiles import cumulative_counts, nearest_rank_percentile
from dockledger.operators.reshape import explode_rows
from dockledger.sources.scratch import materialize

DELAY_PERCENTS = (50, 90, 99)


def fill_rates(outcomes: DataFrame) -> DataFrame:
    """Compare delivered to ordered quantity for each order, counting split deliveries together."""
    return outcomes.select(
        "order_id",
        "quantity",
        "deliveries",
        "delivered_quantity",
        "on_time_quantity",
        (col("delivered_quantity") / col("quantity")).alias("fill_rate"),
        (col("on_time_quantity") >= col("quantity")).alias("on_time_in_full"),
        "first_delivery",
        "last_delivery",
    )


def progress(delivered_df: DataFrame) -> DataFrame:
    """Compute the order's running total for each delivered clean row, and flag the delivery that completes it."""
    sort_cols = ["delivery_date", "delivery_id"]
    deliveries = materialize(
        delivered_df.select("order_id", *sort_cols, "quantity", "delivered_quantity")
    )
    delivered_qty = col("delivered_quantity")
    remaining_qty = col("quantity") - col("cumulative_quantity")
    measures = {
        "delivery_no": running_count(),
        "cumulative_quantity": running_sum(delivered_qty),
    }
    return with_window_measures(deliveries, ["order_id"], sort_cols, **measures).select(
        "delivery_id",
        "order_id",
        "delivery_no",
        "cumulative_quantity",
        greatest(remaining_qty, lit(0)).alias("remaining_quantity"),
        ((remaining_qty <= 0) & (remaining_qty + delivered_qty > 0)).alias(
            "completes_order"
        ),
    )


def overdue_aging(outcomes: DataFrame, reporting_day: str) -> DataFrame:
    """Bucket overdue orders with no delivery by age, per plant and supplier, as of the start of ``reporting_day``."""
    as_of = timestamp_literal(reporting_day)
    is_undelivered = col("first_delivery").isNull() | (col("first_delivery") >= as_of)
    days_overdue = datediff(as_of.cast("date"), day_of("expected_delivery_date"))
    return (
        outcomes.where((col("expected_delivery_date") < as_of) & is_undelivered)
        .groupBy("plant_id", "supplier_id")
        .agg(
            count("*").alias("overdue_orders"),
            F.sum("quantity").alias("overdue_quantity"),
            count_if(days_overdue <= 7).alias("days_1_7"),
            count_if(days_overdue.between(8, 30)).alias("days_8_30"),
            count_if(days_overdue > 30).alias("days_over_30"),
            F.max(days_overdue).alias("oldest_days"),
        )
    )


def backlog(outcomes: DataFrame) -> DataFrame:
    """Count orders opened, first delivered and outstanding per plant and day, including days with no activity."""
    events = explode_rows(
        [
            {"day": col("order_day"), "opens": True},
            {"day": date_add("order_day", "lead_days"), "opens": False},
        ]
    )
    daily_counts = (
        outcomes.select("plant_id", events)
        .where(col("day").isNotNull())
        .groupBy("plant_id", "day")
        .agg(count_if("opens").alias("opened"), count_if(~col("opens")).alias("closed"))
    )
    plant_window = Window.partitionBy("plant_id").orderBy("day")
    intervals = daily_counts.withColumns(
        {
            "backlog": F.sum(col("opened") - col("closed")).over(plant_window),
            "quiet_until": coalesce(date_sub(lead("day").over(plant_window), 1), "day"),
        }
    )
    is_active = col("date") == col("day")
    return intervals.withColumn("date", explode(sequence("day", "quiet_until"))).select(
        "plant_id",
        "date",
        *[
            when(is_active, col(name)).otherwise(0).alias(name)
            for name in ("opened", "closed")
        ],
        "backlog",
    )


def delay_percentiles(delivered_df: DataFrame) -> DataFrame:
    """Compute exact delay percentiles per supplier. The window runs over counts per day of delay, not raw rows."""
    delay_col = "delivery_delay_days"
    return (
        cumulative_counts(delivered_df, ["supplier_id"], delay_col)
        .groupBy("supplier_id")
        .agg(
            F.sum("rows").alias("deliveries"),
            F.min(delay_col).alias("min_delay"),
            *[
                nearest_rank_percentile(delay_col, percent).alias(f"p{percent}")
                for percent in DELAY_PERCENTS
            ],
            F.max(delay_col).alias("max_delay"),
        )
    )


def coverage_curve(outcomes: DataFrame, reporting_day: str) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of orders delivered within each number of days, per plant.

    Orders undelivered at the start of ``reporting_day`` are right-censored: at risk for as long as they have waited.
    """
    as_of = timestamp_literal(reporting_day)
    is_delivered = col("first_delivery") < as_of
    wait_days = when(is_delivered, col("lead_days")).otherwise(
        datediff(as_of.cast("date"), "order_day") - 1
    )
    plant_window = Window.partitionBy("plant_id")
    survival_prob = product(1 - col("delivered") / col("at_risk")).over(
        plant_window.orderBy("wait_days")
    )
    return (
        outcomes.where(col("order_date") < as_of)
        .groupBy("plant_id", wait_days.alias("wait_days"))
        .agg(count("*").alias("orders"), count_if(is_delivered).alias("delivered"))
        .withColumn(
            "at_risk", F.sum("orders").over(plant_window.orderBy(desc("wait_days")))
        )
        .where(col("delivered") > 0)
        .select(
            "plant_id",
            "wait_days",
            "at_risk",
            "delivered",
            (1 - survival_prob).alias("delivered_share"),
        )
    )
