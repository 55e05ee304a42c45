"""Incremental maintenance of the stored KPI table, clean table and alert log."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lit, struct, trunc, when

from dockledger.feeds import DELIVERIES, ORDERS
from dockledger.functions.dates import day_of
from dockledger.functions.numbers import total
from dockledger.incremental.ledger import (
    AffectedOrders,
    index_deliveries_by_order,
    post_load,
    active_records,
)
from dockledger.incremental.loads import received_between
from dockledger.operators.changes import INSERT, apply_changes, find_changes
from dockledger.operators.joins import find_hot_keys, hint_shuffle_join
from dockledger.operators.reshape import explode_rows, union_all
from dockledger.plans import kpi
from dockledger.plans.layers import (
    CLEAN_COLUMNS,
    CLEAN_KEY,
    build_clean_table,
    dated_orders,
    join_deliveries,
    valid_records,
    validate,
)
from dockledger.plans.outcomes import delivery_totals
from dockledger.session import run_concurrently
from dockledger.sources.scratch import materialize
from dockledger.sources.store import Store, Table

_ALERT_METRICS = {
    "current_value": "bigint",
    "previous_value": "double",
    "pct_change": "double",
}
_ALERT_HISTORY = {"first_run": "int", "last_run": "int", "state": "string"}
_KPI_HISTORY = {"revisions": "int", "last_changed": "date"}

DAILY_KPI = Table("daily_factory_kpi", {**kpi.KPI_COLUMNS, **_KPI_HISTORY})
# The KPI table plus its underlying counts. Days with no orders left are kept so their history survives if they refill.
DAILY_COUNTS = Table(
    "daily_tallies", {**DAILY_KPI.columns, **dict.fromkeys(kpi.KPI_TOTALS, "bigint")}
)
CLEAN = Table("factory_orders_clean", CLEAN_COLUMNS, "order_day", "day")
CLEAN_CHANGES = Table(
    "clean_changes", {"merge_no": "int", "change": "string", **CLEAN_COLUMNS}
)
ALERTS = Table("alert_log", {"date": "date", **_ALERT_HISTORY, **_ALERT_METRICS})


def _before_after_counts(name: str, amount: str) -> list[Column]:
    """Build aggregates that sum signed amounts into record counts before and after the load."""
    previous_amount = when(~col("is_new"), col(amount))
    return [
        total(previous_amount).alias(f"{name}_before"),
        F.sum(amount).alias(f"{name}_after"),
    ]


def _count_deltas(affected: AffectedOrders) -> DataFrame:
    """Return each affected order's ``date`` and counts before the load (``sign`` -1) and after it (``sign`` 1).

    Deliveries are pre-aggregated by order and day, so a blanket order's cost scales only with its delivery days.
    """
    orders = (
        affected.orders.repartition("order_id")
        .groupBy(
            "order_id",
            day_of("order_date").alias("date"),
            day_of("expected_delivery_date").alias("due"),
        )
        .agg(*_before_after_counts("orders", "sign"))
    )
    deliveries = affected.tallies.groupBy("order_id", "came").agg(
        *_before_after_counts("loads", "loads")
    )
    states = explode_rows(
        {
            "sign": sign,
            "stands": col(f"orders_{suffix}") > 0,
            "loads": col(f"loads_{suffix}"),
        }
        for suffix, sign in (("before", -1), ("after", 1))
    )
    outcomes = (
        orders.join(hint_shuffle_join(deliveries), "order_id", "left")
        .select("order_id", "date", datediff("came", "due").alias("delay"), states)
        .where("stands")
        .groupBy("order_id", "date", "sign")
        .agg(*delivery_totals(col("loads"), col("delay")))
    )
    return kpi.with_kpi_totals(outcomes)


def merge_into_kpis(
    store: Store, orders_load: DataFrame, deliveries_load: DataFrame
) -> None:
    """Update the KPIs of the order days affected by a load, deleting days with no valid orders left.

    Each day stores its underlying counts, so only affected orders are recomputed. If a day is new or its rounded KPIs
    change, ``revisions`` is incremented and ``last_changed`` is set to the month of the store's watermark, if any.
    """
    deltas = _count_deltas(post_load(store, orders_load, deliveries_load))
    measures = struct(*kpi.KPI_MEASURES)
    existing = store.read(DAILY_COUNTS).withColumns(
        {"sign": lit(1), "published": measures}
    )
    daily_totals = (
        union_all([existing, deltas])
        .groupBy("date")
        .agg(
            *[F.sum(col("sign") * col(name)).alias(name) for name in kpi.KPI_TOTALS],
            *[F.max(name).alias(name) for name in ("published", *_KPI_HISTORY)],
        )
    )
    load_month = trunc(lit(store.marks.get("watermark")).cast("date"), "month")
    has_orders = col("orders") > 0
    has_changed = has_orders & ~col("published").eqNullSafe(measures)
    history_cols = {
        "revisions": coalesce("revisions", lit(0)) + has_changed.cast("int"),
        "last_changed": when(has_changed, load_month).otherwise(col("last_changed")),
    }
    store.replace(
        DAILY_COUNTS,
        daily_totals.select("*", *kpi.kpi_columns_from_totals()).withColumns(
            history_cols
        ),
    )
    store.replace(DAILY_KPI, store.read(DAILY_COUNTS).where(has_orders))


def _build_clean_rows(
    orders: DataFrame, deliveries: DataFrame, delivery_counts: DataFrame, hot_keys: list
) -> DataFrame:
    """Build clean rows for the given deliveries, and for orders with no deliveries according to ``delivery_counts``."""
    valid_orders = validate(active_records(orders, ORDERS), ORDERS)
    matched = join_deliveries(
        valid_orders, validate(deliveries, DELIVERIES), "inner", hot_keys=hot_keys
    )
    delivered = (
        delivery_counts.groupBy("order_id")
        .agg(F.sum("loads").alias("loads"))
        .where("loads > 0")
    )
    return matched.union(
        join_deliveries(
            valid_orders.join(delivered, "order_id", "anti"),
            deliveries.limit(0),
            hot_keys=[],
        )
    )


def _is_first_load(store: Store) -> bool:
    return store.marks["loads"] == 1


def _compute_clean_changes(store: Store, affected: AffectedOrders) -> DataFrame:
    """Compute a load's changes to the clean table using only the ledgers.

    Only amended orders are rejoined to all their deliveries. For other orders, such as a blanket order with one more
    delivery, only this load's deliveries are processed. The first load has no existing rows to diff against.

    Only rows from earlier loads are looked up and materialized. This load's rows are read from the files it just wrote.
    """
    delivery_entries = affected.delivery_entries
    unchanged = index_deliveries_by_order(store, affected)
    if _is_first_load(store):
        clean_rows = join_deliveries(
            validate(affected.order_entries, ORDERS),
            validate(delivery_entries, DELIVERIES),
        )
        return clean_rows.select(lit(INSERT).alias("change"), "*")
    previous_dfs = [
        df.where("NOT is_new") for df in (affected.orders, affected.tallies)
    ]
    to_materialize = (
        unchanged.unionByName(delivery_entries.where("sign < 0")),
        *previous_dfs,
    )
    deliveries, orders, delivery_counts = run_concurrently(
        store.spark, *[partial(materialize, df) for df in to_materialize]
    )
    new_deliveries = delivery_entries.where("sign > 0")
    hot_keys = find_hot_keys(
        deliveries.unionByName(new_deliveries), ["order_id"], "delivery_id"
    )["order_id"]
    old_rows = _build_clean_rows(orders, deliveries, delivery_counts, hot_keys)
    new_rows = _build_clean_rows(
        union_all([orders, affected.order_entries]),
        union_all([deliveries.where("sign > 0"), new_deliveries]),
        union_all(
            [
                delivery_counts,
                delivery_entries.select("order_id", col("sign").alias("loads")),
            ]
        ),
        hot_keys,
    )
    return find_changes(old_rows, new_rows, CLEAN_KEY)


def _apply_to_clean(store: Store, affected: AffectedOrders, changes: DataFrame) -> None:
    """Rewrite day partitions that have updates or deletes, and append a new file to those that only have inserts.

    The first load overwrites the table, because the ledgers do not track rows written by an earlier backfill.
    """
    if _is_first_load(store):
        store.replace(CLEAN, changes)
        return
    superseded_days = affected.order_entries.where("sign < 0").select(
        day_of("order_date").alias("order_day")
    )
    modified_days = (
        changes.where(col("change") != INSERT)
        .select("order_day")
        .union(superseded_days)
    )
    days = CLEAN.periods_in(modified_days) | store.scattered_periods(CLEAN)
    store.replace_periods(
        CLEAN,
        apply_changes(store.read(CLEAN, days), changes, CLEAN_KEY),
        days,
        add_rest=True,
    )


def upsert_clean(
    store: Store, orders_load: DataFrame, deliveries_load: DataFrame
) -> None:
    """Apply a load's inserts, updates and deletes to the clean table, leaving all other files untouched."""
    affected = post_load(store, orders_load, deliveries_load)
    changes = _compute_clean_changes(store, affected)
    _apply_to_clean(
        store, affected, changes if _is_first_load(store) else materialize(changes)
    )


def merge_into_clean(
    store: Store, orders_load: DataFrame, deliveries_load: DataFrame
) -> None:
    """Apply a load like ``upsert_clean``, and append its changes to the change log under the next ``merge_no``."""
    affected = post_load(store, orders_load, deliveries_load)
    merge_no = store.marks["merges"] = store.marks.get("merges", 0) + 1
    changes = _compute_clean_changes(store, affected).withColumn(
        "merge_no", lit(merge_no)
    )
    _apply_to_clean(store, affected, store.append(CLEAN_CHANGES, changes))


def read_changes_after(store: Store, merge_no: int) -> DataFrame:
    """Read the changes logged after ``merge_no``, the last merge that the consumer has processed."""
    return store.read(CLEAN_CHANGES).where(col("merge_no") > merge_no)


def rebuild_clean(
    store: Store, orders_raw: DataFrame, deliveries_raw: DataFrame
) -> None:
    """Rebuild the entire clean table from the raw feeds, partitioned by order day."""
    with store.transaction():
        store.replace(CLEAN, build_clean_table(orders_raw, deliveries_raw))


def backfill_clean(
    store: Store,
    orders_raw: DataFrame,
    deliveries_raw: DataFrame,
    first_day: date,
    last_day: date,
) -> None:
    """Rebuild an inclusive range of order days, leaving all other partitions untouched.

    The date filter is applied after deduplication, since an amendment may move an order into or out of the range.
    If the store has a watermark, rows received after it are left for the next load.
    """
    if last_day < first_day:
        raise ValueError(f"the last day, {last_day}, is before the first, {first_day}")
    days = [
        first_day + timedelta(offset)
        for offset in range((last_day - first_day).days + 1)
    ]
    watermark = store.marks.get("watermark")
    orders_raw, deliveries_raw = (
        received_between(df, None, watermark) for df in (orders_raw, deliveries_raw)
    )
    orders = dated_orders(orders_raw).where(
        col("order_day").between(first_day, last_day)
    )
    with store.transaction():
        store.replace_periods(
            CLEAN,
            join_deliveries(orders, valid_records(deliveries_raw, DELIVERIES)),
            days,
        )


def merge_alerts(store: Store, run_no: int, alerts: DataFrame) -> None:
    """Upsert a run's alerts into the alert log. Dates that no longer alert are marked ``WITHDRAWN``, not deleted."""
    if run_no <= store.marks.get("alert_runs", 0):
        return
    alert_struct = struct(
        lit(run_no).alias("last_run"),
        *[col(name).cast(dtype).alias(name) for name, dtype in _ALERT_METRICS.items()],
    )
    merged_cols = {
        "first_run": coalesce("first_run", lit(run_no)),
        "state": when(col("raised").isNull(), "WITHDRAWN").otherwise("ACTIVE"),
        **{
            name: coalesce(f"raised.{name}", name)
            for name in ("last_run", *_ALERT_METRICS)
        },
    }
    alert_log = store.read(ALERTS).join(
        alerts.select("date", alert_struct.alias("raised")), "date", "full"
    )
    with store.transaction():
        store.replace(ALERTS, alert_log.withColumns(merged_cols))
        store.marks["alert_runs"] = run_no
