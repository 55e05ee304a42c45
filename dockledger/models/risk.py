"""Late delivery risk: the probability that an order has no on-time delivery.

A logistic regression uses target encodings of the order's supplier, plant and material, the lot size relative
to the material's average, and the promised lead time. It has six coefficients regardless of supplier and
material cardinality; the encodings stay in DataFrames.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    exp,
    lit,
    log,
    log1p,
    try_divide,
    when,
)

from dockledger.feeds import DIMENSIONS
from dockledger.functions.numbers import clamp
from dockledger.models.features import log_quantity, with_group_totals
from dockledger.sources.scratch import materialize

# Prior weight, in orders, that shrinks each target encoding towards the overall rate.
PRIOR_ORDERS = 20
# Lots beyond about 4.5 times the usual size, or promised lead times over two months, are likely data entry errors.
MAX_LOG_LOT_RATIO = 1.5
MAX_PROMISED_DAYS = 60
PENALTY = 1e-4


def _build_features(overall_rate: float) -> list[Column]:
    """Build the feature columns, using leave-one-out target encoding to prevent label leakage."""
    target_encodings = []
    for dimension in DIMENSIONS:
        missed_count = (
            col(f"missed_by_{dimension}") - col("missed") + PRIOR_ORDERS * overall_rate
        )
        order_count = col(f"trains_by_{dimension}") - col("trains") + PRIOR_ORDERS
        target_encodings.append(log(missed_count / (order_count - missed_count)))
    log_lot_ratio = coalesce(
        log("quantity") - try_divide("lot_by_material_id", "trains_by_material_id"),
        lit(0.0),
    )
    return [
        *target_encodings,
        clamp(log_lot_ratio, -MAX_LOG_LOT_RATIO, MAX_LOG_LOT_RATIO),
        log1p(clamp(col("promised_days"), 0, MAX_PROMISED_DAYS)),
        (col("promised_days") < 0).cast("double"),
    ]


def _fit_log_odds(training: DataFrame) -> Column:
    """Fit a logistic regression and return its log-odds expression.

    Coefficients are rounded so that predictions don't depend on task completion order.
    """
    regression = LogisticRegression(
        labelCol="missed", regParam=PENALTY, standardization=False
    )
    model = regression.fit(training.withColumn("features", array_to_vector("features")))
    terms = (
        round(float(weight), 4) * col("features")[i]
        for i, weight in enumerate(model.coefficients)
    )
    return sum(terms, lit(round(model.intercept, 4)))


def late_delivery_risk(outcomes: DataFrame, score_from: str) -> DataFrame:
    """Predict the ``risk`` of each order placed on or after ``score_from``, training on earlier orders."""
    is_training = col("order_day") < score_from
    sum_columns = {
        "trains": is_training.cast("int"),
        "missed": (is_training & (col("on_time_deliveries") == 0)).cast("int"),
        "lot": when(is_training, log_quantity()),
    }
    order_columns = ["order_id", *DIMENSIONS, "quantity", "promised_days"]
    orders = materialize(
        outcomes.withColumns(sum_columns).select(*order_columns, *sum_columns)
    )
    train_count, missed_count = orders.agg(
        count_if(col("trains") == 1), count_if(col("missed") == 1)
    ).first()
    overall_rate = (missed_count + 1) / (train_count + 2)
    if missed_count in (0, train_count):
        return orders.where(col("trains") == 0).select(
            "order_id", lit(overall_rate).alias("risk")
        )
    features = array(*_build_features(overall_rate)).alias("features")
    orders_with_totals = with_group_totals(orders, DIMENSIONS, sum_columns)
    examples = materialize(
        orders_with_totals.select("order_id", "trains", "missed", features)
    )
    log_odds = _fit_log_odds(examples.where(col("trains") == 1))
    return examples.where(col("trains") == 0).select(
        "order_id", (1 / (1 + exp(-log_odds))).alias("risk")
    )
