"""Persistent ledgers of the latest order and delivery records. The highest ``seq`` wins regardless of arrival order.

A record that becomes the latest for its key is appended with ``sign`` 1, and the record it supersedes is retracted by
a copy with ``sign`` -1. Writes are therefore proportional to the load size, and a sum over the latest records is a
signed sum over the ledger. Files are sorted by key, so a load reads only the pages that overlap its key ranges.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from dockledger.feeds import DELIVERIES, FEEDS, ORDERS, Feed
from dockledger.functions.dates import day_of
from dockledger.operators.dedup import keep_last
from dockledger.operators.joins import find_hot_keys, join_lookup
from dockledger.operators.key_ranges import in_ranges_of
from dockledger.operators.reshape import explode_rows, union_all
from dockledger.plans.layers import is_valid, parse_date_columns
from dockledger.session import run_concurrently
from dockledger.sources.store import Store, Table


def active_records(entries: DataFrame, feed: Feed) -> DataFrame:
    """Return the records that have not been retracted."""
    with_sort_key = entries.withColumn("posting", struct("seq", col("sign") < 0))
    return (
        keep_last(with_sort_key, [feed.key], "posting")
        .where(col("sign") > 0)
        .drop("posting")
    )


def _net_entries(entries: DataFrame, amount: str = "sign") -> DataFrame:
    """Sum ``amount`` across loads for otherwise identical entries, dropping those that net to zero."""
    grouped = entries.groupBy(
        *[name for name in entries.columns if name not in (amount, "load_no")]
    )
    return grouped.agg(
        F.sum(amount).alias(amount), F.max("load_no").alias("load_no")
    ).where(col(amount) != 0)


def ledger_table(feed: Feed) -> Table:
    """Return the table definition of a feed's ledger, which stores date columns as parsed timestamps."""
    timestamp_cols = dict.fromkeys(feed.date_layouts, "timestamp_ntz")
    metadata_cols = {"seq": "bigint", "load_no": "bigint", "sign": "int"}
    return Table(
        f"{feed.name}_ledger",
        {**feed.columns, **timestamp_cols, **metadata_cols},
        sorted_by=feed.key,
        fold=_net_entries,
    )


# ``loads`` is each load's delta to the valid delivery count per order and day. Even a blanket order has few rows here.
DELIVERY_COUNTS = Table(
    "delivery_tallies",
    {"order_id": "string", "came": "date", "load_no": "bigint", "loads": "bigint"},
    sorted_by="order_id",
    fold=partial(_net_entries, amount="loads"),
)
# Secondary index of the valid delivery ledger entries, used to look up all deliveries of an amended order.
DELIVERIES_BY_ORDER = replace(
    ledger_table(DELIVERIES), name="deliveries_by_order", sorted_by="order_id"
)


@dataclass(frozen=True)
class AffectedOrders:
    """The orders whose clean rows a load may have changed.

    ``order_entries`` and ``delivery_entries`` are the entries the load appended for valid records. ``orders`` and
    ``tallies`` hold the valid order entries and delivery counts of the affected orders across all loads, with
    ``is_new`` flagging this load's rows. ``near_amended`` is a predicate for the key ranges of ``order_entries``.
    """

    order_entries: DataFrame
    delivery_entries: DataFrame
    orders: DataFrame
    tallies: DataFrame
    near_amended: Column


def _key_range_filter(store: Store, feed: Feed, load: DataFrame) -> Column:
    """Build a predicate for a load's key ranges. The ranges are not computed if the ledger is empty."""
    return (
        in_ranges_of(load, feed.key) if store.folders(ledger_table(feed)) else lit(True)
    )


def _deduplicate_hot_keys(load: DataFrame, key: str) -> DataFrame:
    """Keep only the latest record for keys that are frequent enough to cause data skew."""
    hot_keys = find_hot_keys(load, [key], "seq")[key]
    is_hot_key = col(key).isin(hot_keys)
    return (
        load.where(~is_hot_key).union(keep_last(load.where(is_hot_key), [key]))
        if hot_keys
        else load
    )


def _build_entries(ledger: DataFrame, load: DataFrame, feed: Feed) -> DataFrame:
    """Build the ledger entries for a load of raw rows: at most one new record and one retraction per key.

    A single range repartition both colocates each key's versions and matches the storage layout.
    """
    value_cols = [name for name in (*feed.columns, "seq") if name != feed.key]
    keyed_rows = load.dropna(subset=feed.key)
    incoming = parse_date_columns(_deduplicate_hot_keys(keyed_rows, feed.key), feed)
    existing = ledger.join(keyed_rows.select(feed.key).distinct(), feed.key, "semi")
    versions = union_all(
        df.select(feed.key, struct(*value_cols).alias(side))
        for side, df in (("new", incoming), ("old", existing))
    ).repartitionByRange(feed.key)
    latest = versions.groupBy(feed.key).agg(
        *[max_by(side, f"{side}.seq").alias(side) for side in ("new", "old")]
    )
    entries = explode_rows(
        {**{name: col(f"{side}.{name}") for name in value_cols}, "sign": sign}
        for side, sign in (("new", 1), ("old", -1))
    )
    return (
        latest.where("old IS NULL OR new.seq > old.seq")
        .select(feed.key, entries)
        .dropna(subset="seq")
    )


def _post_entries(
    store: Store,
    feed: Feed,
    load: DataFrame,
    load_no: int,
    key_filter: Column | str = "true",
) -> DataFrame:
    ledger = ledger_table(feed)
    entries = _build_entries(
        store.read(ledger).where(key_filter), load, feed
    ).withColumn("load_no", lit(load_no))
    return store.append(ledger, entries, in_ranges=True).where(is_valid(feed))


def post_load(
    store: Store, orders_load: DataFrame, deliveries_load: DataFrame
) -> AffectedOrders:
    """Apply both feeds' raw rows to their ledgers. A reassigned delivery affects both its old and new order."""
    load_no = store.marks["loads"] = store.marks.get("loads", 0) + 1

    def post_feed(feed: Feed, load: DataFrame) -> tuple[DataFrame, Column]:
        key_filter = _key_range_filter(store, feed, load)
        return _post_entries(store, feed, load, load_no, key_filter), key_filter

    feed_loads = zip(FEEDS, (orders_load, deliveries_load))
    new_entries, (amended_filter, _) = zip(
        *run_concurrently(
            store.spark, *[partial(post_feed, feed, load) for feed, load in feed_loads]
        )
    )
    order_ids = union_all(entries.select("order_id") for entries in new_entries)
    deltas = new_entries[1].select(
        "order_id",
        day_of("delivery_date").alias("came"),
        "load_no",
        col("sign").alias("loads"),
    )
    append_counts = partial(
        store.append, DELIVERY_COUNTS, _net_entries(deltas, "loads")
    )
    if load_no == 1:
        # All stored rows come from this load, so no lookup is needed.
        orders, delivery_counts = (
            df.withColumn("is_new", lit(True))
            for df in (new_entries[0], append_counts())
        )
        return AffectedOrders(*new_entries, orders, delivery_counts, amended_filter)
    delivered_filter, _ = run_concurrently(
        store.spark, partial(in_ranges_of, new_entries[1], "order_id"), append_counts
    )
    orders, delivery_counts = (
        df.where(amended_filter | delivered_filter)
        .join(order_ids.distinct(), "order_id", "semi")
        .withColumn("is_new", col("load_no") == load_no)
        for df in (
            store.read(ledger_table(ORDERS)).where(is_valid(ORDERS)),
            store.read(DELIVERY_COUNTS),
        )
    )
    return AffectedOrders(*new_entries, orders, delivery_counts, amended_filter)


def index_deliveries_by_order(store: Store, affected: AffectedOrders) -> DataFrame:
    """Index a load's delivery entries by order. Return its amended orders' earlier deliveries that are still active."""
    amended_ids = affected.order_entries.select("order_id")
    candidates = store.read(DELIVERIES_BY_ORDER).where(affected.near_amended)
    store.append(DELIVERIES_BY_ORDER, affected.delivery_entries)
    existing = join_lookup(
        candidates, amended_ids.distinct(), "order_id", "seq", "semi"
    )
    return active_records(
        existing.unionByName(affected.delivery_entries.where("sign < 0")), DELIVERIES
    )
