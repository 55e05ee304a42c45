"""Many-to-one joins that handle data skew by salting hot keys.

Adaptive query execution cannot split the nullable side of an outer join, or a join whose other side comes
directly from an aggregation. Those are the joins that a blanket order or a retry storm skews. Hot keys are
therefore detected in a sample and salted, and only their matching rows on the other side are replicated.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    grouping,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from dockledger.session import shuffle_partitions, num_work_units

# A key is hot if it alone would fill this fraction of an average task and has at least this many rows per salt.
HOT_SHARE_OF_TASK, HOT_ROWS_PER_SALT = 0.5, 8

_SALT = "_salt"


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left equi-join, keeping one copy of the join keys."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table that grows with the feeds.

    Spark decides whether to broadcast by compressed file size, which can be small even for millions of ids.
    """
    return df.hint("merge")


def broadcast_if_small(materialized_df: DataFrame, max_rows: int) -> DataFrame:
    """Count a materialized table and hint a broadcast join if it is within ``max_rows``, else a shuffle join."""
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= max_rows
        else hint_shuffle_join(materialized_df)
    )


def salt_column(spark: SparkSession, row_id: Column | str) -> Column:
    """Return a zero-based salt that distributes rows evenly over all tasks and is stable across task retries."""
    return pmod(xxhash64(row_id), lit(num_work_units(spark))).cast("int")


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], row_id: Column | str
) -> dict[str, list]:
    """Find the hot values of each key column in one pass over a sample. Each column has at most two per task.

    The sample consists of the rows with salt 0, so every hot key is guaranteed to have a row with that salt.
    """
    num_tasks = shuffle_partitions(df.sparkSession)
    sample = df.where(salt_column(df.sparkSession, row_id) == 0)
    key_name = coalesce(*[when(grouping(key) == 0, key) for key in keys]).alias(
        "_column"
    )
    counts = sample.groupingSets([[], *[[key] for key in keys]], *keys).agg(
        key_name, count("*").alias("_sampled")
    )
    frequent = counts.where(col("_sampled") >= HOT_ROWS_PER_SALT).orderBy(
        desc("_sampled"), "_column"
    )
    top_rows = frequent.limit(
        1 + len(keys) * math.ceil(num_tasks / HOT_SHARE_OF_TASK)
    ).collect()
    hot_rows = [
        row
        for row in top_rows
        if row["_sampled"] >= HOT_SHARE_OF_TASK * top_rows[0]["_sampled"] / num_tasks
    ]
    return {
        key: [row[key] for row in hot_rows if row["_column"] == key] for key in keys
    }


def _is_one_of(key: str, values: list) -> Column:
    in_values = col(key).isin([value for value in values if value is not None])
    return in_values | col(key).isNull() if None in values else in_values


def _salt_join_sides(
    many_df: DataFrame,
    one_df: DataFrame,
    key: str,
    row_id: Column | str,
    hot_keys: list | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt both sides and return them with their join keys. Without hot keys, both sides are unchanged."""
    salt = salt_column(many_df.sparkSession, row_id)
    if hot_keys is None:
        hot_keys = find_hot_keys(many_df, [key], row_id)[key]
    if not hot_keys:
        return many_df, one_df, [key]
    is_hot = _is_one_of(key, hot_keys)
    salt_values = sequence(
        lit(0), when(is_hot, num_work_units(many_df.sparkSession) - 1).otherwise(0)
    )
    return (
        many_df.withColumn(_SALT, when(is_hot, salt).otherwise(0)),
        one_df.withColumn(_SALT, explode(salt_values)),
        [key, _SALT],
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    row_id: Column | str,
    how: str = "left",
    hot_keys: list | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table with one or a few rows per key, using null-safe equality.

    ``row_id`` is a column that varies among the rows of one key. ``how`` is ``left``, ``inner``, ``semi``
    or ``anti``. Pass the ``hot_keys`` of a base table if ``df`` is expensive to compute or is joined repeatedly.
    """
    df, lookup, join_keys = _salt_join_sides(df, lookup, key, row_id, hot_keys)
    return join_null_safe(df, lookup, join_keys, how).drop(_SALT)


def join_lookups(
    df: DataFrame, lookups: Mapping[str, DataFrame], row_id: Column | str
) -> DataFrame:
    """Left-join ``df`` to one lookup table per key column, sampling for hot keys only once."""
    for key, hot_keys in find_hot_keys(df, list(lookups), row_id).items():
        df = join_lookup(df, lookups[key], key, row_id, hot_keys=hot_keys)
    return df


def join_children(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    child_id: str,
    how: str = "left",
    hot_keys: list | None = None,
) -> DataFrame:
    """Return one row per parent-child pair and, if ``how`` is ``left``, one per unmatched parent.

    For a left join, any ``hot_keys`` passed in must have been computed from this same ``children`` DataFrame.
    """
    children, parents, join_keys = _salt_join_sides(
        children, parents, key, child_id, hot_keys
    )
    if _SALT not in join_keys:
        return parents.join(children, join_keys, how)
    joined = parents.join(children.withColumn("_matched", lit(True)), join_keys, how)
    return joined.where(col("_matched") | (col(_SALT) == 0)).drop(_SALT, "_matched")
