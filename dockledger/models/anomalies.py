"""Multivariate anomaly scores for orders whose values are individually plausible but unusual in combination.

Each feature of an order is measured against the baseline for its material. The score is the Mahalanobis
distance of those features, so a combination is anomalous when it violates their correlations, such as many loads
for a small lot. Undelivered orders are scored on the order features only.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_size,
    asinh,
    avg,
    col,
    covar_pop,
    datediff,
    element_at,
    lit,
    log,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
)

from dockledger.functions.dates import day_of
from dockledger.models.features import log_quantity, to_decimal, with_group_totals
from dockledger.session import run_concurrently
from dockledger.sources.scratch import materialize

ORDER_FEATURES = ("lot_size", "promised_time", "supplier_choice")
ALL_FEATURES = (*ORDER_FEATURES, "lead_time", "fill_rate", "loads")
# Added to every variance so that small deviations in a near-constant feature don't produce extreme scores.
VARIANCE_FLOOR = 0.01


def _build_features(outcomes: DataFrame) -> DataFrame:
    """Build per-order features. Durations use ``asinh``, which is log-like but accepts zero and negative values."""
    sum_columns = {
        "orders": lit(1),
        "lot": log_quantity(),
        "promise": to_decimal(asinh("promised_days")),
    }
    base_columns = {
        **sum_columns,
        "source": xxhash64(to_json(struct("material_id", "supplier_id"))),
        "lead": asinh(datediff(day_of("first_delivery"), "order_day")),
        "fill_rate": log(col("delivered_quantity") / col("quantity")),
        "loads": log("deliveries"),
    }
    orders = materialize(
        outcomes.withColumns(base_columns).select(
            "order_id", "material_id", "supplier_id", *base_columns
        )
    )
    material_means = {
        name: col(f"{name}_by_material_id") / col("orders_by_material_id")
        for name in ("lot", "promise")
    }
    supplier_rarity = log(col("orders_by_material_id") / col("orders_by_source"))
    features = {
        "lot_size": col("lot") - material_means["lot"],
        "promised_time": col("promise") - material_means["promise"],
        "supplier_choice": when(
            col("supplier_id").isNotNull(), supplier_rarity
        ).otherwise(0.0),
        "lead_time": col("lead") - material_means["promise"],
    }
    orders_with_totals = with_group_totals(
        orders, ["material_id", "source"], sum_columns
    )
    return orders_with_totals.withColumns(features).select("order_id", *ALL_FEATURES)


def _fit_gaussian(
    traits: DataFrame, names: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the means and inverse covariance matrix of the named features, ignoring rows with missing values."""
    rows, columns = np.triu_indices(len(names))
    covariance_exprs = [
        covar_pop(names[row], names[column]) for row, column in zip(rows, columns)
    ]
    moments = (
        traits.dropna(subset=list(names))
        .agg(array(*map(avg, names)), array(*covariance_exprs))
        .first()
    )
    means, upper_triangle = (
        np.nan_to_num(np.array(values, dtype=float)).round(8) for values in moments
    )
    covariances = np.empty((len(names), len(names)))
    covariances[rows, columns] = covariances[columns, rows] = upper_triangle
    return means, np.linalg.inv(covariances + VARIANCE_FLOOR * np.eye(len(names)))


def _feature_contributions(traits: DataFrame, names: Sequence[str]) -> Column:
    """Return an array of each feature's contribution to an order's squared Mahalanobis distance."""
    means, precision = _fit_gaussian(traits, names)
    deviations = [col(name) - mean for name, mean in zip(names, means.tolist())]
    weighted_deviations = [
        sum(weight * dev for weight, dev in zip(weights, deviations))
        for weights in precision.tolist()
    ]
    return array(
        *[
            dev * weighted_dev
            for dev, weighted_dev in zip(deviations, weighted_deviations)
        ]
    )


def score_anomalies(outcomes: DataFrame) -> DataFrame:
    """Return each order's ``anomaly_score`` (typically about 1) and its top contributing feature, ``main_factor``."""
    features = materialize(_build_features(outcomes))
    undelivered_expr, delivered_expr = run_concurrently(
        features.sparkSession,
        *[
            partial(_feature_contributions, features, names)
            for names in (ORDER_FEATURES, ALL_FEATURES)
        ],
    )
    contributions = col("parts")
    mean_contribution = aggregate(
        contributions, lit(0.0), lambda acc, x: acc + x
    ) / array_size(contributions)
    top_feature_position = array_position(contributions, array_max(contributions)).cast(
        "int"
    )
    return features.withColumn(
        "parts", when(col("loads").isNull(), undelivered_expr).otherwise(delivered_expr)
    ).select(
        "order_id",
        F.round(sqrt(F.abs(mean_contribution)), 6).alias("anomaly_score"),
        element_at(lit(list(ALL_FEATURES)), top_feature_position).alias("main_factor"),
    )
