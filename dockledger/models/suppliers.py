"""Mode imputation for orders with a missing supplier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from dockledger.operators.joins import join_lookups
from dockledger.sources.scratch import materialize

# Lookup keys in fallback order, from most to least predictive.
IMPUTATION_KEYS = ("material_id", "plant_id")


def _most_frequent_supplier() -> Column:
    """Return an aggregate that selects the supplier with the highest count, breaking ties by lowest id."""
    return F.min(struct((-col("count")).alias("minus_count"), "supplier_id"))[
        "supplier_id"
    ]


def impute_suppliers(orders: DataFrame, score_from: str) -> DataFrame:
    """Impute the most frequent supplier by material, falling back to the plant and then to the global mode.

    Trains on orders before ``score_from``. Returns predictions for every order with a missing supplier and, for
    validation, for all orders on or after that date.
    """
    is_training = col("supplier_id").isNotNull() & (col("order_day") < score_from)
    orders = materialize(
        orders.select(
            "order_id", "supplier_id", *IMPUTATION_KEYS, is_training.alias("trains")
        )
    )
    training = orders.where("trains")
    scored = orders.where(~col("trains"))
    counts = {
        key: training.dropna(subset=key).groupBy(key, "supplier_id").count()
        for key in IMPUTATION_KEYS
    }
    modes = {
        key: counts[key].groupBy(key).agg(_most_frequent_supplier().alias(f"by_{key}"))
        for key in IMPUTATION_KEYS
    }
    scored = join_lookups(scored, modes, "order_id")
    global_mode = (
        training.groupBy("supplier_id").count().agg(_most_frequent_supplier()).scalar()
    )
    prediction = coalesce(*[f"by_{key}" for key in IMPUTATION_KEYS], global_mode)
    return scored.select(
        "order_id", "supplier_id", prediction.alias("predicted_supplier")
    )
