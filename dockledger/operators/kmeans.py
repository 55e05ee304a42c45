"""Deterministic k-means whose clusters do not depend on partitioning.

Several restarts run in parallel, so each initialization step and each Lloyd iteration is one aggregation over all
rows. Only the centroids are collected to the driver. Unlike in MLlib, initialization samples by a hash of the row id.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    log,
    min_by,
    transform,
    try_divide,
    zip_with,
)

from dockledger.operators.sampling import RANDOM_KEY_BITS, ticket

RESTARTS = 16

Centroids = list[list[float]]


def _array_literal(value: object, data_type: str) -> Column:
    """Encode nested lists as a single literal to avoid one expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def _squared_distances(point: Column, centroids: Column) -> Column:
    def squared_distance(centroid: Column) -> Column:
        return aggregate(
            zip_with(point, centroid, lambda a, b: a - b),
            lit(0.0),
            lambda acc, d: acc + d * d,
        )

    return transform(centroids, squared_distance)


def _argmin(values: Column | str) -> Column:
    return (array_position(values, array_min(values)) - 1).cast("int")


def nearest_centroid(point: Column, centroids: Centroids) -> Column:
    """Return the zero-based index of the centroid nearest to a point."""
    return _argmin(
        _squared_distances(point, _array_literal(centroids, "array<array<double>>"))
    )


def _assign_clusters_per_restart(
    points: DataFrame, restarts: dict[int, Centroids]
) -> DataFrame:
    """Return one row per point and ``restart``, with its ``nearest`` centroid and the ``squared`` distance to it."""
    records = [
        {"restart": restart, "centres": centroids}
        for restart, centroids in restarts.items()
    ]
    exploded = inline(
        _array_literal(
            records, "array<struct<restart: int, centres: array<array<double>>>>"
        )
    )
    distances = points.select("*", exploded).withColumn(
        "distances", _squared_distances(col("point"), col("centres"))
    )
    return distances.withColumns(
        {"nearest": _argmin("distances"), "squared": array_min("distances")}
    )


def _init_centroids(points: DataFrame, k: int, seed: int) -> dict[int, Centroids]:
    """Initialize centroids with k-means++, using exponential keys to sample in proportion to squared distance."""
    restarts = {restart: [] for restart in range(RESTARTS)}
    for step in range(k):
        uniform = (
            ticket(["id", "restart"], seed, f"centre {step}") + 1.0
        ) / 2.0**RANDOM_KEY_BITS
        sample_key = try_divide(-log(uniform), coalesce("squared", lit(1.0)))
        sampled = (
            _assign_clusters_per_restart(points, restarts)
            .groupBy("restart")
            .agg(min_by("point", sample_key).alias("point"))
        )
        for restart, point in sampled.dropna().collect():
            restarts[restart].append(point)
    return restarts


def fit_centroids(
    df: DataFrame, row_id: str, point: Column, k: int, seed: int = 0
) -> Centroids:
    """Fit up to ``k`` centroids to the numeric array column ``point``; fewer if there are fewer distinct points.

    A restart converges when an iteration no longer lowers its sum of squared distances, which is guaranteed to happen.
    """
    points = df.select(col(row_id).alias("id"), point.alias("point"))
    active = _init_centroids(points, k, seed)
    costs = defaultdict(lambda: math.inf)
    converged = []
    if not active[0]:
        return []
    mean = array(
        *[F.round(avg(col("point")[axis]), 9) for axis in range(len(active[0][0]))]
    )
    cost = F.sum(col("squared").cast("decimal(28,9)"))
    while active:
        clusters = defaultdict(list)
        grouped = _assign_clusters_per_restart(points, active).groupBy(
            "restart", "nearest"
        )
        for restart, _, *cluster in grouped.agg(mean, cost).collect():
            clusters[restart].append(cluster)
        for restart, stats in clusters.items():
            centroids = sorted(centroid for centroid, _ in stats)
            total_cost = sum(sse for _, sse in stats)
            if centroids == active.pop(restart) or total_cost >= costs[restart]:
                converged.append((total_cost, centroids))
            else:
                active[restart], costs[restart] = centroids, total_cost
    return min(converged)[1]
