"""Identifier checks: mistyped order ids, order number gaps and orders linked by reassigned deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nullif, substr, when

from dockledger.functions.labels import loose_id
from dockledger.operators.components import connected_components
from dockledger.operators.gaps import find_gaps
from dockledger.operators.joins import join_lookup, hint_shuffle_join
from dockledger.quality.checks import orphan_deliveries
from dockledger.sources.scratch import materialize

# A standard order id is this prefix followed by a sequential number.
ORDER_PREFIX = "PO"


def orphan_repairs(orders_raw: DataFrame, deliveries_raw: DataFrame) -> DataFrame:
    """Return orphan delivery rows, with a suggested order id if exactly one order has the same normalized id."""
    deliveries = deliveries_raw.select("seq", "delivery_id", "order_id").where(
        col("order_id").isNotNull()
    )
    normalized_id = loose_id(col("order_id"))
    orphans = materialize(
        orphan_deliveries(orders_raw, deliveries).withColumn(
            "loose_id", nullif(normalized_id, lit(""))
        )
    )
    candidate_matches = (
        orders_raw.select("order_id")
        .dropna()
        .distinct()
        .groupBy(normalized_id.alias("loose_id"))
        .agg(count("*").alias("candidates"), F.min("order_id").alias("candidate"))
    )
    return join_lookup(
        orphans, hint_shuffle_join(candidate_matches), "loose_id", "seq"
    ).select(
        *deliveries.columns,
        coalesce("candidates", lit(0)).alias("candidates"),
        when(col("candidates") == 1, col("candidate")).alias("suggested_order_id"),
    )


def number_gaps(orders_raw: DataFrame) -> DataFrame:
    """Find ranges of missing order numbers between the lowest and highest received."""
    numbered_orders = orders_raw.where(
        col("order_id").rlike(rf"\A{ORDER_PREFIX}[0-9]{{1,18}}\z")
    )
    return find_gaps(
        numbered_orders,
        substr("order_id", lit(len(ORDER_PREFIX) + 1)).try_cast("bigint"),
    )


def linked_orders(deliveries_raw: DataFrame) -> DataFrame:
    """Find connected components of orders that share delivery ids, each labeled with its lowest order id.

    Each of a delivery's orders is linked only to that delivery's lowest order id, which yields the same
    components as generating an edge for every pair.
    """
    assignments = deliveries_raw.select("seq", "delivery_id", "order_id").dropna()
    reassigned_deliveries = (
        assignments.groupBy("delivery_id")
        .agg(F.min("order_id").alias("lowest"), F.max("order_id").alias("highest"))
        .where(col("lowest") != col("highest"))
    )
    edges = join_lookup(
        assignments, reassigned_deliveries, "delivery_id", "seq", "inner"
    )
    groups = connected_components(edges, "order_id", "lowest").toDF(
        "order_id", "group_id"
    )
    group_sizes = groups.groupBy("group_id").agg(count("*").alias("group_size"))
    return join_lookup(groups, group_sizes, "group_id", "order_id")
