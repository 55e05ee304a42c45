"""Helpers to union DataFrames and to turn columns or constants into rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from dockledger.operators.ordered import running_count, with_window_measures


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator for ``select`` that emits one row per mapping of names to columns or constants."""
    return inline(
        array(
            *[
                struct(*[lit(value).alias(name) for name, value in row.items()])
                for row in rows
            ]
        )
    )


def constant_rows(
    spark: SparkSession, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame of literal rows, such as those a report includes even when its input is empty."""
    return spark.range(1, numPartitions=1).select(explode_rows(rows))


def union_in_order(feeds: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Union feeds in order and assign a consecutive, one-based ``position`` across the result.

    ``feeds`` maps each ``origin`` to its DataFrame and sort columns. The sort columns are dropped.
    """
    numbered_dfs, offset = [], 0
    for origin, (df, order) in feeds.items():
        ranked = with_window_measures(df, [], order, position=running_count()).drop(
            *order
        )
        numbered_dfs.append(
            ranked.withColumns(
                {"origin": lit(origin), "position": col("position") + offset}
            )
        )
        offset += df.count()
    return union_all(numbered_dfs)
