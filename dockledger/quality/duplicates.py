"""Duplicate order analysis: conflicting records, stale overwrites and double entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, max_by, struct, when

from dockledger.feeds import DIMENSIONS, ORDERS
from dockledger.functions.dates import seconds_between
from dockledger.operators.joins import join_lookup
from dockledger.operators.ordered import lag, with_window_measures
from dockledger.plans.layers import parse_date_column
from dockledger.sources.scratch import materialize


def _has_multiple_values(column: str) -> Column:
    """Return an aggregate that checks whether a column has multiple distinct values, counting null as a value."""
    return (F.min(column) != F.max(column)) | count(column).between(1, count("*") - 1)


def find_conflicting_duplicates(orders_raw: DataFrame) -> DataFrame:
    """Report the record count, distinct version count and differing columns for each duplicated order.

    Duplicates are first identified by id alone, so only their records need a column-by-column comparison.
    """
    orders_with_id = orders_raw.where(col("order_id").isNotNull())
    duplicate_ids = orders_with_id.groupBy("order_id").count().where(col("count") > 1)
    versions = (
        join_lookup(orders_with_id, duplicate_ids, "order_id", "seq", "semi")
        .groupBy(*ORDERS.columns)
        .agg(
            count("*").alias("copies"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )
    differing_columns = [
        when(_has_multiple_values(name), name)
        for name in ORDERS.columns
        if name != "order_id"
    ]
    return versions.groupBy("order_id").agg(
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
        concat_ws(",", *differing_columns).alias("differing_columns"),
    )


def stale_overwrites(orders_raw: DataFrame) -> DataFrame:
    """Find orders whose last record in the feed, kept by deduplication, has an older ``updated_at`` than another."""
    records = orders_raw.where(col("order_id").isNotNull()).select(
        "order_id",
        struct(
            parse_date_column(ORDERS, "updated_at").alias("updated"),
            "seq",
            struct("order_date", "expected_delivery_date", "quantity").alias("values"),
        ).alias("copy"),
    )
    return (
        records.groupBy("order_id")
        .agg(max_by("copy", "copy.seq").alias("kept"), F.max("copy").alias("newest"))
        .where(col("kept.updated") < col("newest.updated"))
        .select(
            "order_id",
            col("kept.seq").alias("kept_seq"),
            col("newest.seq").alias("newest_seq"),
            seconds_between(col("kept.updated"), col("newest.updated")).alias(
                "seconds_behind"
            ),
            (col("kept.values") != col("newest.values")).alias("changes_values"),
        )
    )


def find_double_entries(orders: DataFrame, within_seconds: int) -> DataFrame:
    """Find valid orders placed shortly after another with the same plant, supplier, material and quantity.

    Each order is compared only with the previous matching order, so a burst of n orders yields n - 1 rows.
    """
    match_keys = [*DIMENSIONS, "quantity"]
    sort_keys = ["order_date", "order_id"]
    candidates = materialize(orders.select(*match_keys, *sort_keys).dropna())
    return (
        with_window_measures(
            candidates, match_keys, sort_keys, before=lag(struct(*sort_keys))
        )
        .select(
            "order_id",
            col("before.order_id").alias("previous_order_id"),
            seconds_between(col("before.order_date"), col("order_date")).alias(
                "seconds_apart"
            ),
        )
        .where(col("seconds_apart") <= within_seconds)
    )
