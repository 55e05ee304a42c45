"""Point-in-time analysis: order version history, promised due dates and KPI snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    lit,
    row_number,
    struct,
    when,
)

from dockledger.feeds import DELIVERIES, DIMENSIONS, ORDERS, Feed
from dockledger.functions.dates import day_of
from dockledger.functions.numbers import total
from dockledger.operators import ordered
from dockledger.operators.dedup import keep_last
from dockledger.operators.joins import hint_shuffle_join
from dockledger.operators.reshape import explode_rows, union_all
from dockledger.plans.kpi import kpis_from_totals
from dockledger.plans.layers import (
    is_valid,
    parse_date_columns,
    standardize_status,
    valid_records,
)
from dockledger.plans.outcomes import delivery_totals
from dockledger.sources.scratch import materialize

VERSIONED_COLUMNS = (
    *DIMENSIONS,
    "order_date",
    "expected_delivery_date",
    "quantity",
    "status",
)


def order_versions(orders_raw: DataFrame) -> DataFrame:
    """Build an SCD Type 2 order history, with validity intervals based on arrival time.

    A record starts a new version if it differs from the previous one after date parsing and status
    standardization, so resends and formatting-only changes do not create versions.
    """
    orders_with_id = orders_raw.where(col("order_id").isNotNull())
    window = ordered.SlicedWindow(orders_with_id, ["order_id"], ["seq"])
    values = struct(*VERSIONED_COLUMNS)
    changes = materialize(
        window.add(
            standardize_status(parse_date_columns(orders_with_id, ORDERS), ORDERS),
            before=ordered.lag(values),
        )
        .where(~col("before").eqNullSafe(values))
        .select(
            "order_id",
            "seq",
            *VERSIONED_COLUMNS,
            col("received_at").alias("valid_from"),
        )
    )
    versions = window.add(
        changes,
        version_no=ordered.running_count(),
        valid_to=ordered.lead(col("valid_from")),
    )
    return versions.select(
        "order_id", "version_no", "seq", *VERSIONED_COLUMNS, "valid_from", "valid_to"
    )


def delays_against_promises(
    orders_raw: DataFrame, deliveries_raw: DataFrame
) -> DataFrame:
    """Compute each clean delivery's delay against the original, as-of-delivery and final due dates.

    Order records and deliveries are unioned into one timeline per order and the due date is forward-filled,
    which avoids a many-to-many join for orders with many records and many deliveries.
    """
    due_date = day_of("expected_delivery_date").alias("due")
    order_events = parse_date_columns(
        orders_raw.where(col("order_id").isNotNull()), ORDERS
    ).select(
        "order_id",
        col("received_at").alias("time"),
        lit(False).alias("is_delivery"),
        "seq",
        due_date,
        is_valid(ORDERS).alias("valid"),
    )
    delivery_events = valid_records(deliveries_raw, DELIVERIES).select(
        "order_id",
        col("delivery_date").alias("time"),
        lit(True).alias("is_delivery"),
        "seq",
        "delivery_id",
    )
    promise = when(col("due").isNotNull(), struct("time", "seq", "due"))
    timeline = ordered.with_window_measures(
        materialize(union_all([order_events, delivery_events])),
        ["order_id"],
        ["time", "is_delivery", "seq"],
        first=ordered.group_aggregate(F.min, promise),
        known=ordered.running_max(promise),
        final=ordered.group_aggregate(
            F.max, when(~col("is_delivery"), struct("seq", "valid", "due"))
        ),
    )
    return timeline.where(col("is_delivery") & col("final.valid")).select(
        "delivery_id",
        "order_id",
        col("first.due").alias("first_due"),
        col("known.due").alias("known_due"),
        *[
            datediff(day_of("time"), f"{name}.due")
            .cast("bigint")
            .alias(f"{name}_delay")
            for name in ("first", "known", "final")
        ],
    )


def _validity_intervals(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return valid records that were the latest for their id at some midnight, with their validity intervals.

    The ``spell`` column holds the record's arrival day and the first day a higher ``seq`` arrived. Only the
    last record per id and day can qualify, which limits each window partition to one row per day.
    """
    arrivals = parse_date_columns(raw, feed).withColumn(
        "arrived", day_of("received_at")
    )
    higher_seq_window = (
        Window.partitionBy(feed.key)
        .orderBy(desc("seq"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        keep_last(arrivals, [feed.key, "arrived"])
        .withColumn("replaced", F.min("arrived").over(higher_seq_window))
        .where(
            is_valid(feed)
            & (col("replaced").isNull() | (col("arrived") < col("replaced")))
        )
        .withColumn("spell", struct("arrived", "replaced"))
    )


def _is_valid_at_start_of(day: Column) -> Column:
    return (col("spell.arrived") < day) & (
        col("spell.replaced").isNull() | (day <= col("spell.replaced"))
    )


def _delivery_deltas(deliveries_raw: DataFrame) -> DataFrame:
    """Compute the net change in valid deliveries (``loads``) per order, ``delivery_day`` and arrival day (``since``).

    ``served`` is 1 when an order's delivery count becomes positive and -1 when it stops being positive, so its running
    sum indicates whether the order had any deliveries on a given day. ``is_further`` flags rows after an order's first.
    """
    deltas = explode_rows(
        [
            {"since": col("spell.arrived"), "step": 1},
            {"since": col("spell.replaced"), "step": -1},
        ]
    )
    window = (
        Window.partitionBy("order_id")
        .orderBy("since", "delivery_day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    count_after = col("balance")
    count_before = col("balance") - col("loads")
    return (
        _validity_intervals(deliveries_raw, DELIVERIES)
        .select("order_id", day_of("delivery_date").alias("delivery_day"), deltas)
        .dropna(subset="since")
        .groupBy("order_id", "since", "delivery_day")
        .agg(F.sum("step").alias("loads"))
        .withColumns(
            {
                "balance": F.sum("loads").over(window),
                "is_further": row_number().over(window) > 1,
            }
        )
        .withColumn(
            "served", (count_after > 0).cast("int") - (count_before > 0).cast("int")
        )
    )


def point_in_time_kpis(
    orders_raw: DataFrame, deliveries_raw: DataFrame, ages: Sequence[int]
) -> DataFrame:
    """Compute each order day's KPIs from the records received before the start of the day ``age_days`` later.

    The feeds are read once for all days and ages: a record counts at every cutoff in its validity interval.
    Deliveries are netted at interval boundaries, so even a blanket order has at most one row per arrival day and
    delivery day. All totals are additive, so each task keeps aggregation state per day and age, not per order.
    """
    cutoff = date_add("date", "age_days")
    orders = (
        _validity_intervals(orders_raw, ORDERS)
        .withColumns(
            {"date": day_of("order_date"), "due": day_of("expected_delivery_date")}
        )
        .withColumn("age_days", explode(lit(sorted(set(ages)))))
        .where(_is_valid_at_start_of(cutoff))
        .select("order_id", "date", "age_days", "due")
    )
    delivery_delta, served_delta = (
        when(col("since") < cutoff, col(name)) for name in ("loads", "served")
    )
    order_count = count("*") - count_if("is_further")
    totals = (
        orders.join(
            hint_shuffle_join(_delivery_deltas(deliveries_raw)), "order_id", "left"
        )
        .groupBy("date", "age_days")
        .agg(
            order_count.alias("orders"),
            (order_count - total(served_delta) + total(delivery_delta)).alias(
                "clean_rows"
            ),
            *delivery_totals(delivery_delta, datediff("delivery_day", "due")),
        )
    )
    return kpis_from_totals(totals)
