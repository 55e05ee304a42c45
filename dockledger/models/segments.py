"""Supplier segmentation by k-means on delivery, on-time and in-full rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, lit, stddev_pop

from dockledger.operators.kmeans import fit_centroids, nearest_centroid
from dockledger.sources.scratch import materialize

MIN_ORDERS = 10


def _supplier_rates(outcomes: DataFrame) -> DataFrame:
    conditions = {
        "delivered_share": col("deliveries") > 0,
        "on_time_share": col("on_time_deliveries") > 0,
        "filled_share": col("delivered_quantity") >= col("quantity"),
    }
    rates = [
        (count_if(condition) / count("*")).alias(name)
        for name, condition in conditions.items()
    ]
    suppliers = (
        outcomes.dropna(subset="supplier_id")
        .groupBy("supplier_id")
        .agg(count("*").alias("orders"), *rates)
    )
    return suppliers.where(col("orders") >= MIN_ORDERS).drop("orders")


def _standardize(df: DataFrame, columns: list[str]) -> list[Column]:
    moments = df.agg(
        *[
            array(F.round(avg(name), 12), F.round(stddev_pop(name), 12))
            for name in columns
        ]
    ).first()
    return [
        (col(name) - mean) / sigma if sigma else lit(0.0)
        for name, (mean, sigma) in zip(columns, moments)
    ]


def segment_suppliers(outcomes: DataFrame, segment_count: int) -> DataFrame:
    """Return the three rates and ``segment`` of each supplier with enough orders. Segment 0 performs best."""
    suppliers = materialize(_supplier_rates(outcomes))
    if suppliers.isEmpty():
        return suppliers.withColumn("segment", lit(0))
    features = array(*_standardize(suppliers, suppliers.columns[1:]))
    centroids = sorted(
        fit_centroids(suppliers, "supplier_id", features, segment_count),
        key=sum,
        reverse=True,
    )
    return suppliers.withColumn("segment", nearest_centroid(features, centroids))
