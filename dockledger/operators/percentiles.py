"""Exact percentiles computed from value counts, to avoid shuffling all of a group's rows to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when


def cumulative_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count ``rows`` per group and value, with the running total ``rows_through`` and group total ``rows_in_group``.

    Intended for low-cardinality values, such as whole days. Otherwise, compute the sums with ``with_window_measures``.
    """
    window = Window.partitionBy(*keys)
    sums = {
        "rows_through": F.sum("rows").over(window.orderBy(value_col)),
        "rows_in_group": F.sum("rows").over(window),
    }
    return df.groupBy(*keys, value_col).agg(count("*").alias("rows")).withColumns(sums)


def nearest_rank_percentile(value_col: str, percent: int) -> Column:
    """Aggregate a group's cumulative counts to the value at rank ``ceil(percent * n / 100)``."""
    return F.min(
        when(
            col("rows_through") * 100 >= col("rows_in_group") * percent, col(value_col)
        )
    )
