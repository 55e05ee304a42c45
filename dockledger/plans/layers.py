"""Build the clean table from the raw feeds: parse dates, deduplicate by id, validate and join."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from dockledger.feeds import DELIVERIES, FEEDS, ORDERS, Feed
from dockledger.functions.dates import (
    day_of,
    days_between,
    format_timestamp,
    parse_timestamp,
)
from dockledger.functions.labels import standardize_label
from dockledger.operators.dedup import keep_last
from dockledger.operators.joins import join_children, hint_shuffle_join

CLEAN_KEY = ("order_id", "delivery_id")
CLEAN_COLUMNS = {
    "order_id": "string",
    "plant_id": "string",
    "supplier_id": "string",
    "material_id": "string",
    "order_date": "timestamp_ntz",
    "expected_delivery_date": "timestamp_ntz",
    "quantity": "bigint",
    "status": "string",
    "updated_at_order": "timestamp_ntz",
    "delivery_id": "string",
    "delivery_date": "timestamp_ntz",
    "delivered_quantity": "bigint",
    "delivery_status": "string",
    "updated_at_delivery": "timestamp_ntz",
    "delivery_delay_days": "bigint",
    "on_time_flag": "int",
    "has_delivery": "int",
    "order_day": "date",
}


def convert_date_formats(
    raw: DataFrame, feed: Feed, source_formats: Mapping[str, str]
) -> DataFrame:
    """Convert date strings from per-column ``source_formats`` to the feed's. Non-matching values are unchanged."""
    for name in sorted(source_formats.keys() & feed.date_layouts.keys()):
        converted = format_timestamp(
            parse_timestamp(col(name), source_formats[name]), feed.date_layouts[name]
        )
        raw = raw.withColumn(name, coalesce(converted, name))
    return raw


def parse_date_column(feed: Feed, column: str) -> Column:
    """Parse a raw date column as a timestamp, returning null for unparseable values."""
    return parse_timestamp(col(column), feed.date_layouts[column])


def parse_date_columns(raw: DataFrame, feed: Feed) -> DataFrame:
    """Source layer: parse date strings as timestamps, or null if unparseable. No rows are dropped."""
    return raw.withColumns(
        {name: parse_date_column(feed, name) for name in feed.date_layouts}
    )


def has_positive_quantity(feed: Feed) -> Column:
    """Return whether a record's quantity is positive; false if it is null."""
    return col(feed.quantity).isNotNull() & (col(feed.quantity) > 0)


def has_required_fields(feed: Feed) -> Column:
    """Return whether all of the feed's required fields are non-null. Expects parsed dates."""
    return reduce(operator.and_, [col(name).isNotNull() for name in feed.required])


def is_valid(feed: Feed) -> Column:
    """Return whether a record passes row-level validation. Expects parsed dates and is never null."""
    return has_positive_quantity(feed) & has_required_fields(feed)


def standardize_status(records: DataFrame, feed: Feed) -> DataFrame:
    """Map the status to its standard form. Not idempotent: ``IN_PROGRESS`` is not a recognized input label."""
    return records.withColumn(
        feed.status, standardize_label(col(feed.status), feed.status_labels)
    )


def validate(latest_records: DataFrame, feed: Feed) -> DataFrame:
    """Filter to valid records and standardize their status. Expects the latest record per id, with parsed dates."""
    return standardize_status(latest_records.where(is_valid(feed)), feed).select(
        *feed.columns, "seq"
    )


def valid_records(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest record for each id, if it is valid.

    Deduplication runs before validation, so an id is dropped if its last record in the feed is invalid.
    """
    return validate(keep_last(parse_date_columns(raw, feed), [feed.key]), feed)


def dated_orders(orders_raw: DataFrame) -> DataFrame:
    """Return the valid orders with an added ``order_day`` column."""
    return valid_records(orders_raw, ORDERS).withColumn(
        "order_day", day_of("order_date")
    )


def is_on_time(delay_days: Column) -> Column:
    """Return whether a delivery arrived by the end of its due date, regardless of status."""
    return delay_days <= 0


def join_deliveries(
    orders: DataFrame,
    deliveries: DataFrame,
    how: str = "left",
    feeds: Sequence[Feed] = FEEDS,
    hot_keys: list | None = None,
) -> DataFrame:
    """Join valid orders and valid deliveries into clean rows; ``inner`` excludes undelivered orders.

    Any non-standard columns in the two ``feeds`` are appended after the standard ones.
    """
    extra_columns = [
        name
        for feed, base in zip(feeds, FEEDS)
        for name in feed.columns
        if name not in base.columns
    ]
    joined = join_children(
        hint_shuffle_join(orders)
        .select(*feeds[0].columns)
        .withColumnRenamed("updated_at", "updated_at_order"),
        deliveries.select(*feeds[1].columns).withColumnRenamed(
            "updated_at", "updated_at_delivery"
        ),
        key="order_id",
        child_id="delivery_id",
        how=how,
        hot_keys=hot_keys,
    )
    delay = days_between(col("expected_delivery_date"), col("delivery_date"))
    derived_columns = {
        "delivery_delay_days": delay,
        "on_time_flag": when(is_on_time(delay), 1).otherwise(0),
        "has_delivery": col("delivery_id").isNotNull().cast("int"),
        "order_day": day_of("order_date"),
    }
    return joined.withColumns(derived_columns).select(*CLEAN_COLUMNS, *extra_columns)


def build_clean_table(
    orders_raw: DataFrame, deliveries_raw: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Prepare layer: build one row per valid order-delivery pair, plus one per undelivered valid order."""
    return join_deliveries(
        valid_records(orders_raw, feeds[0]),
        valid_records(deliveries_raw, feeds[1]),
        feeds=feeds,
    )


def delivered_rows(orders_raw: DataFrame, deliveries_raw: DataFrame) -> DataFrame:
    """Return the clean table rows that have a delivery."""
    return join_deliveries(
        valid_records(orders_raw, ORDERS),
        valid_records(deliveries_raw, DELIVERIES),
        "inner",
    )
