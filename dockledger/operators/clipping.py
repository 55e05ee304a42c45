"""Iterative sigma clipping of integers per group, using exact arithmetic.

Clipping only removes a group's extremes, so Spark aggregates each group to its totals and its lowest and highest
values, and a small helper runs as many iterations as that summary allows. If all collected values at either tail
are removed, the group is re-aggregated from its remaining values. The helper runs in Python because the exact
comparison needs more than the 38 digits of a Spark decimal.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc,
    col,
    collect_list,
    desc,
    element_at,
    lit,
    row_number,
    shiftright,
    struct,
)

from dockledger.operators.joins import join_lookup
from dockledger.operators.reshape import union_all
from dockledger.sources.scratch import materialize

VALUES_PER_END = 256

_PROGRESS_SCHEMA = (
    "group string, limits array<struct<low: bigint, high: bigint>>, settled boolean"
)
_LIMITS_TYPE = pa.list_(pa.struct({"low": pa.int64(), "high": pa.int64()}))

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _run_clipping_steps(summary: dict, sigmas: int) -> dict:
    """Append bounds to a group's ``limits`` for each iteration that removes values; ``settled`` marks convergence."""
    row_count = summary["rows"]
    total = int(summary["total"])
    upper, cross, lower = (
        int(summary[term]) for term in ("upper_squares", "cross_terms", "lower_squares")
    )
    sum_squares = (upper << 64) + (cross << 33) + lower
    lowest, highest = (
        {entry["value"]: entry["rows"] for entry in summary[tail]}
        for tail in ("lowest", "highest")
    )
    tail_counts = lowest | highest
    tail_boundaries = (
        {max(lowest), min(highest)} if len(tail_counts) < summary["values"] else set()
    )
    limits = summary["limits"] or []
    while tail_boundaries <= tail_counts.keys():
        scaled_margin = math.isqrt(sigmas**2 * (row_count * sum_squares - total**2))
        low, high = max(min(tail_counts), -((scaled_margin - total) // row_count)), min(
            max(tail_counts), (total + scaled_margin) // row_count
        )
        outliers = [value for value in tail_counts if not low <= value <= high]
        if not outliers:
            return {"group": summary["group"], "limits": limits, "settled": True}
        limits.append({"low": low, "high": high})
        for value in outliers:
            count = tail_counts.pop(value)
            row_count = row_count - count
            total = total - count * value
            sum_squares = sum_squares - count * value**2
    return {"group": summary["group"], "limits": limits, "settled": False}


def _run_clipping_steps_in_batches(
    batches: Iterator[pa.RecordBatch], sigmas: int
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"group": pa.string(), "limits": _LIMITS_TYPE, "settled": pa.bool_()}
    )
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [_run_clipping_steps(summary, sigmas) for summary in batch.to_pylist()],
            schema,
        )


def _collect_extreme_values(
    counts: DataFrame, direction: Column, name: str
) -> DataFrame:
    ranked = counts.withColumn(
        "rank", row_number().over(Window.partitionBy("group").orderBy(direction))
    )
    extremes = ranked.where(col("rank") <= VALUES_PER_END)
    return extremes.groupBy("group").agg(
        collect_list(struct("value", "rows")).alias(name)
    )


def _summarize(counts: DataFrame) -> DataFrame:
    """Aggregate each group's totals and extremes. Squares are summed by 32-bit halves to avoid decimal overflow."""
    row_count = col("rows").cast("decimal(38,0)")
    upper = shiftright("value", 32)
    lower = col("value").bitwiseAND(0xFFFFFFFF)
    totals = counts.groupBy("group", "limits").agg(
        F.count("*").alias("values"),
        F.sum("rows").alias("rows"),
        F.sum(row_count * col("value")).alias("total"),
        F.sum(row_count * upper * upper).alias("upper_squares"),
        F.sum(row_count * upper * lower).alias("cross_terms"),
        F.sum(row_count * lower * lower).alias("lower_squares"),
    )
    lowest = _collect_extreme_values(counts, asc("value"), "lowest")
    highest = _collect_extreme_values(counts, desc("value"), "highest")
    return totals.join(lowest, "group").join(highest, "group")


def clip_outliers(
    df: DataFrame, key: str, value: str, row_id: str, sigmas: int
) -> DataFrame:
    """Return the rows removed by sigma clipping, with the 1-based ``step`` in which each was removed.

    Each iteration removes all values strictly more than ``sigmas`` population standard deviations from the
    mean of the group's remaining values, until convergence. Rows with a null key or value are ignored.
    """
    valid_rows = df.dropna(subset=[key, value]).withColumn(
        "group", col(key).cast("string")
    )
    grouped = valid_rows.groupBy("group", col(value).cast("bigint").alias("value"))
    counts = materialize(grouped.agg(F.count("*").alias("rows")))
    clip_batches = partial(_run_clipping_steps_in_batches, sigmas=sigmas)
    remaining = counts.withColumn("limits", lit(None).cast("string"))
    converged = []
    while True:
        progress = materialize(
            _summarize(remaining).mapInArrow(clip_batches, _PROGRESS_SCHEMA)
        )
        converged.append(progress.where("settled").drop("settled"))
        unconverged = progress.where(~col("settled")).drop("settled")
        if unconverged.isEmpty():
            break
        latest_limits = element_at("limits", -1)
        within_limits = col("value").between(latest_limits.low, latest_limits.high)
        remaining = join_lookup(counts, unconverged, "group", "value", "inner").where(
            within_limits
        )
    steps_passed = array_size(
        F.filter("limits", lambda limit: col(value).between(limit.low, limit.high))
    )
    return (
        join_lookup(valid_rows, union_all(converged), "group", row_id, "inner")
        .where(steps_passed < array_size("limits"))
        .select(*df.columns, (steps_passed + 1).alias("step"))
    )
