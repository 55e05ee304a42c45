"""Change data capture (CDC) between two snapshots of a keyed table. Key comparisons are null-safe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from dockledger.operators.joins import join_null_safe

INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"


def find_changes(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per changed key, with its ``change`` type and new values, or old values for a delete."""
    before, after = col("before"), col("after")
    joined = old.select(struct(*new.columns).alias("before")).join(
        new.select(struct(*new.columns).alias("after")),
        [before[key].eqNullSafe(after[key]) for key in keys],
        "full",
    )
    change_type = (
        when(before.isNull(), INSERT).when(after.isNull(), DELETE).otherwise(UPDATE)
    )
    return (
        joined.where(~before.eqNullSafe(after))
        .select(change_type.alias("change"), coalesce(after, before).alias("row"))
        .select("change", "row.*")
    )


def apply_changes(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``target`` with the upserts and deletes in ``changes`` applied. The merge is idempotent."""
    unchanged = join_null_safe(target, changes.select(*keys), keys, "anti")
    return unchanged.unionByName(
        changes.where(col("change") != DELETE).select(*target.columns)
    )
