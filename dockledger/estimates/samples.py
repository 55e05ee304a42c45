"""KPI estimates based on sampling by order id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from dockledger.feeds import DELIVERIES, ORDERS
from dockledger.functions.dates import month_of
from dockledger.operators.dedup import keep_last
from dockledger.operators.sampling import RANDOM_KEY_BITS, ticket
from dockledger.plans.layers import parse_date_columns, valid_records, validate
from dockledger.plans.outcomes import total_deliveries


def estimate_monthly_kpis(
    orders_raw: DataFrame, deliveries_raw: DataFrame, one_in: int, seed: int
) -> DataFrame:
    """Estimate monthly order volume and the share of orders with an on-time delivery.

    One in every ``one_in`` order ids is sampled. Orders are sampled before any shuffle. Deliveries are sampled after
    deduplication, since a later record may reassign a delivery to an order outside the sample.
    """
    is_sampled = (
        ticket(["order_id"], seed, "estimate") <= (1 << RANDOM_KEY_BITS) // one_in - 1
    )
    orders = valid_records(orders_raw.where(is_sampled), ORDERS)
    latest_deliveries = keep_last(deliveries_raw, [DELIVERIES.key]).where(is_sampled)
    deliveries = validate(parse_date_columns(latest_deliveries, DELIVERIES), DELIVERIES)
    return (
        total_deliveries(orders, deliveries)
        .groupBy(month_of("order_day").alias("order_month"))
        .agg(
            count("*").alias("sampled_orders"),
            (count("*") * one_in).alias("estimated_orders"),
            (count_if(col("on_time_deliveries") > 0) / count("*")).alias(
                "on_time_share"
            ),
        )
    )
