"""Order outcomes: one row per valid order, with its delivery totals.

Most reports count orders, not order-delivery pairs. At this grain their measures are additive, so Spark can
partially aggregate them before the shuffle. The clean table would require distinct counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, count, datediff, when

from dockledger.feeds import DELIVERIES, DIMENSIONS, ORDERS
from dockledger.functions.dates import day_of
from dockledger.functions.numbers import total
from dockledger.operators.joins import hint_shuffle_join
from dockledger.plans.layers import is_on_time, valid_records

_ORDER_COLUMNS = (*DIMENSIONS, "order_date", "expected_delivery_date", "quantity")


def delivery_totals(delivery_count: Column, delay: Column) -> list[Column]:
    """Build the delivery KPI aggregates. Each row represents ``delivery_count`` deliveries with the same ``delay``."""
    return [
        total(delivery_count).alias("deliveries"),
        total(when(is_on_time(delay), delivery_count)).alias("on_time_deliveries"),
        total(delay * delivery_count).alias("delay_days"),
    ]


def total_deliveries(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Aggregate valid deliveries into one outcome row per valid order.

    Deliveries are pre-aggregated by order and day, so even a blanket order contributes at most one row per
    calendar day to the join. Due dates are compared at day granularity, so an order's deliveries on the
    same day all have the same delay.
    """
    per_day = deliveries.groupBy(
        "order_id", day_of("delivery_date").alias("delivery_day")
    ).agg(
        count("*").alias("loads"),
        F.sum("delivered_quantity").alias("units"),
        F.min("delivery_date").alias("earliest"),
        F.max("delivery_date").alias("latest"),
    )
    delay = datediff("delivery_day", day_of("expected_delivery_date"))
    return (
        orders.join(hint_shuffle_join(per_day), "order_id", "left")
        .groupBy("order_id")
        .agg(
            *[any_value(name).alias(name) for name in _ORDER_COLUMNS],
            *delivery_totals(col("loads"), delay),
            total("units").alias("delivered_quantity"),
            total(when(is_on_time(delay), col("units"))).alias("on_time_quantity"),
            F.min("earliest").alias("first_delivery"),
            F.max("latest").alias("last_delivery"),
        )
        .withColumn("order_day", day_of("order_date"))
    )


def order_outcomes(orders_raw: DataFrame, deliveries_raw: DataFrame) -> DataFrame:
    """Build order outcomes from the raw feeds, with promised and actual lead times in calendar days.

    ``promised_days`` runs from the order day to the due date. ``lead_days`` runs from the order day to the
    first delivery, is floored at 0, and is null for an undelivered order.
    """
    outcomes = total_deliveries(
        valid_records(orders_raw, ORDERS), valid_records(deliveries_raw, DELIVERIES)
    )
    lead_days = datediff(day_of("first_delivery"), "order_day")
    return outcomes.withColumns(
        {
            "promised_days": datediff(day_of("expected_delivery_date"), "order_day"),
            "lead_days": when(lead_days < 0, 0).otherwise(lead_days),
        }
    )
