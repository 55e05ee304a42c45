"""Lead time models: supplier, plant and material effects, and percentile predictions for new orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, when

from dockledger.feeds import DIMENSIONS
from dockledger.operators.joins import join_lookup
from dockledger.operators.percentiles import cumulative_counts, nearest_rank_percentile
from dockledger.operators.ridge import fit_additive_effects
from dockledger.sources.scratch import materialize

EFFECT_PENALTY = 10
# Prior weight, in orders, that shrinks each supplier's delay towards the global delay.
PRIOR_ORDERS = 20


def adjusted_lead_times(outcomes: DataFrame) -> DataFrame:
    """Estimate the mean lead time of each supplier, plant and material, controlling for the other two dimensions."""
    return fit_additive_effects(
        outcomes, DIMENSIONS, "lead_days", EFFECT_PENALTY
    ).select(
        col("factor").alias("dimension"),
        "member",
        col("rows").alias("total_orders"),
        (col("mean") + col("effect")).alias("adjusted_days"),
    )


def predict_lead_times(
    outcomes: DataFrame, score_from: str, percentile: int
) -> DataFrame:
    """Predict the given ``percentile`` of days to first delivery for each order placed on or after ``score_from``.

    The prediction is the promised lead time plus that percentile of the supplier's historical delays. An order
    due before it was placed has no valid promised lead time and falls back to the percentile of all lead times.
    """
    orders = materialize(
        outcomes.select(
            "order_id", "supplier_id", "order_day", "promised_days", "lead_days"
        )
    )
    promised = col("promised_days")
    is_new = col("order_day") >= score_from
    training = orders.where(~is_new).withColumn(
        "slip", when(promised >= 0, col("lead_days") - promised)
    )
    duration_counts = cumulative_counts(
        training.unpivot([], ["lead_days", "slip"], "span", "days").dropna(),
        ["span"],
        "days",
    )
    global_stats = {"lead_days": 0, "slip": 0} | dict(
        duration_counts.groupBy("span")
        .agg(nearest_rank_percentile("days", percentile))
        .collect()
    )
    smoothed_delay = (
        nearest_rank_percentile("slip", percentile) * F.sum("rows")
        + global_stats["slip"] * PRIOR_ORDERS
    ) / (F.sum("rows") + PRIOR_ORDERS)
    delay_counts = cumulative_counts(
        training.dropna(subset="slip"), ["supplier_id"], "slip"
    )
    supplier_delays = delay_counts.groupBy("supplier_id").agg(
        smoothed_delay.alias("slip")
    )
    days = when(
        promised >= 0, promised + coalesce("slip", lit(global_stats["slip"]))
    ).otherwise(global_stats["lead_days"])
    scored = join_lookup(
        orders.where(is_new), supplier_delays, "supplier_id", "order_id"
    )
    return scored.select(
        "order_id", greatest(days, lit(0.0)).alias(f"p{percentile}_days")
    )
