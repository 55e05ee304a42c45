"""Incremental jobs that run over the historical data in a data directory.

Each job writes its tables to ``store_dir``, so a later call can resume. If omitted, a scratch directory is used.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from dockledger.alerts.volume import detect_volume_drops
from dockledger.feeds import ORDERS
from dockledger.incremental import latest, loads, tables
from dockledger.plans.kpi import clean_row_kpis
from dockledger.plans.layers import dated_orders
from dockledger.sources.scratch import scratch_folder
from dockledger.sources.store import Store
from dockledger.sources.tables import read_feed, read_feeds

STORED_BEFORE = "2024-03-01"


def _open_store(spark: SparkSession, store_dir: str | None) -> Store:
    return Store(spark, store_dir or scratch_folder(spark, "store"))


def incremental_order_upsert(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert orders month by month and return each order's latest record and record count.

    Records are stored raw, without validation, and a lower ``seq`` never replaces a higher one. The watermark is
    committed with each load, so a restart neither skips nor double-counts records.
    """
    store = _open_store(spark, store_dir)
    loads.catch_up_by_month(
        store, [read_feed(spark, data_dir, ORDERS)], latest.register_orders
    )
    return latest.read_register(store)


def incremental_kpi_refresh(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Refresh the daily KPIs month by month, tracking each day's revision count and when it last changed.

    After every load, the stored table matches a full recompute over all rows so far. Late-arriving deliveries,
    changed order dates and reassigned deliveries all update the affected days.
    """
    store = _open_store(spark, store_dir)
    loads.catch_up_by_month(store, read_feeds(spark, data_dir), tables.merge_into_kpis)
    return store.read(tables.DAILY_KPI)


def clean_change_merge(
    spark: SparkSession,
    data_dir: str,
    stored_before: str = STORED_BEFORE,
    store_dir: str | None = None,
) -> DataFrame:
    """Return the clean table's inserts, updates and deletes caused by records received from ``stored_before`` onward.

    Changes are merged into the stored table and logged for downstream replicas. Rows are keyed by order and delivery,
    so an order's first delivery deletes its undelivered row. Delete records contain the old values.
    """
    store = _open_store(spark, store_dir)
    feeds = read_feeds(spark, data_dir)
    loads.catch_up_in_one_load(
        store,
        [loads.received_before(df, stored_before) for df in feeds],
        tables.upsert_clean,
    )
    last_merge_no = store.marks.get("merges", 0)
    loads.catch_up_in_one_load(store, feeds, tables.merge_into_clean)
    return tables.read_changes_after(store, last_merge_no).drop("merge_no")


def backfill_clean_days(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "2024-02-15",
    last_day: str = "2024-03-07",
    stored_before: str = STORED_BEFORE,
    store_dir: str | None = None,
) -> DataFrame:
    """Backfill a date range of the clean table from the full feeds and return a daily summary of the whole table.

    An empty store is first initialized from the records received before ``stored_before``.
    """
    store = _open_store(spark, store_dir)
    feeds = read_feeds(spark, data_dir)
    start_date = date.fromisoformat(first_day)
    end_date = date.fromisoformat(last_day)
    if not store.folders(tables.CLEAN):
        tables.rebuild_clean(
            store, *[loads.received_before(df, stored_before) for df in feeds]
        )
    tables.backfill_clean(store, *feeds, start_date, end_date)
    day = col("order_day")
    by_day = store.read(tables.CLEAN).groupBy(
        day.alias("date"), day.between(start_date, end_date).alias("rebuilt")
    )
    return by_day.agg(count("*").alias("row_count"), *clean_row_kpis())


def alert_log_merge(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[str | None] = ("2023-12-01 12:00:00", "2024-02-01 12:00:00", None),
    store_dir: str | None = None,
) -> DataFrame:
    """Run alert detection as of each given time and return the persistent alert log. ``None`` includes all records.

    Each date is logged once, with the first and last run that raised it. If later records invalidate the alert,
    for example when a partially loaded day is completed, it stays in the log as ``WITHDRAWN``.
    """
    store = _open_store(spark, store_dir)
    orders = read_feed(spark, data_dir, ORDERS)
    for run_no, run_time in enumerate(runs, start=1):
        tables.merge_alerts(
            store,
            run_no,
            detect_volume_drops(dated_orders(loads.received_before(orders, run_time))),
        )
    return store.read(tables.ALERTS)
