"""Deduplication with an explicit ordering to choose which row is kept. Null keys are grouped like any other value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, col, desc, row_number


def _keep_top(df: DataFrame, keys: Sequence[str], sort_order: Column) -> DataFrame:
    """Keep the top-ranked row per key.

    Spark also applies the rank filter before the shuffle, so each task shuffles at most one row per key.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(sort_order))
    return df.withColumn("_rank", rank).where(col("_rank") == 1).drop("_rank")


def keep_last(df: DataFrame, keys: Sequence[str], order: str = "seq") -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest value of ``order``."""
    return _keep_top(df, keys, desc(order))


def keep_first(df: DataFrame, keys: Sequence[str], order: str = "seq") -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the lowest value of ``order``."""
    return _keep_top(df, keys, asc(order))
