"""Incremental loading of raw feeds into a store, tracked by a persisted watermark.

The watermark is the latest arrival time processed. It is committed atomically with the load's changes, so each
load is applied exactly once, even if retried. Rows must become visible in ``received_at`` order, and rows with the
same arrival time must become visible together. A store has one watermark, so each job needs its own store.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc

from dockledger.functions.dates import month_of, timestamp_literal
from dockledger.operators.reshape import union_all
from dockledger.sources.scratch import materialize_partitioned, scratch_scope
from dockledger.sources.store import Store

# Number of months staged per feed scan. Limits scratch space and the number of open files per task.
MONTHS_PER_SCAN = 12

_MONTH = "arrival_month"


def received_before(df: DataFrame, cutoff: str | None) -> DataFrame:
    """Return the raw rows received before ``cutoff``, or all rows if no cutoff is given."""
    return df.where(col("received_at") < timestamp_literal(cutoff)) if cutoff else df


def received_between(
    df: DataFrame, after: str | None, through: str | None
) -> DataFrame:
    """Return the raw rows where ``after < received_at <= through``. Either bound may be ``None``."""
    received_at = col("received_at")
    filtered = df.where(received_at > timestamp_literal(after)) if after else df
    return (
        filtered.where(received_at <= timestamp_literal(through))
        if through
        else filtered
    )


def pending_months(store: Store, feeds: Sequence[DataFrame]) -> list[datetime]:
    """Return the latest arrival time of each calendar month with rows after the watermark, in ascending order."""
    pending = received_between(union_all(feeds), store.marks.get("watermark"), None)
    months = pending.groupBy(month_of("received_at")).agg(
        F.max("received_at").alias("last")
    )
    return sorted(row["last"] for row in months.collect())


def apply_load(
    store: Store,
    feeds: Sequence[DataFrame],
    new_watermark: datetime,
    merge_fn: Callable[..., None],
) -> None:
    """Call ``merge_fn(store, *loads)`` with each feed's unprocessed rows up to and including ``new_watermark``."""
    watermark = store.marks.get("watermark")
    if watermark and str(new_watermark) <= watermark:
        return
    with scratch_scope(), store.transaction():
        store.marks["watermark"] = str(new_watermark)
        merge_fn(
            store,
            *[received_between(df, watermark, str(new_watermark)) for df in feeds],
        )


def _stage_pending_months(
    df: DataFrame, watermark: str | None, months: Sequence[datetime]
) -> DataFrame:
    """Stage a feed's rows for the next pending ``months`` in scratch storage, partitioned by month."""
    pending = received_between(df, watermark, str(months[-1]))
    return materialize_partitioned(
        pending.withColumn(_MONTH, month_of("received_at")), _MONTH, len(months)
    )


def catch_up_by_month(
    store: Store, feeds: Sequence[DataFrame], merge_fn: Callable[..., None]
) -> None:
    """Apply all rows after the watermark, with one load per calendar month of arrival.

    A merge may read its load many times, so months are staged first to avoid scanning the full history for each load.
    """
    pending = pending_months(store, feeds)
    for offset in range(0, len(pending), MONTHS_PER_SCAN):
        months = pending[offset : offset + MONTHS_PER_SCAN]
        with scratch_scope():
            staged_feeds = [
                _stage_pending_months(df, store.marks.get("watermark"), months)
                for df in feeds
            ]
            for new_watermark in months:
                in_month = col(_MONTH) == trunc(
                    timestamp_literal(new_watermark).cast("date"), "month"
                )
                apply_load(
                    store,
                    [df.where(in_month).drop(_MONTH) for df in staged_feeds],
                    new_watermark,
                    merge_fn,
                )


def catch_up_in_one_load(
    store: Store, feeds: Sequence[DataFrame], merge_fn: Callable[..., None]
) -> None:
    """Apply all rows after the watermark as a single load."""
    if months := pending_months(store, feeds):
        apply_load(store, feeds, months[-1], merge_fn)
