"""A star schema for dashboards: a fact table built from the clean table, and dimensions with stable surrogate keys."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    day,
    greatest,
    least,
    month,
    quarter,
    struct,
    unix_date,
    weekday,
    weekofyear,
    year,
)

from dockledger.feeds import DIMENSIONS
from dockledger.operators.joins import join_null_safe, join_lookups
from dockledger.operators.ordered import running_count, with_window_measures
from dockledger.operators.reshape import constant_rows, union_all
from dockledger.plans.layers import CLEAN_COLUMNS, CLEAN_KEY
from dockledger.session import run_concurrently
from dockledger.sources.scratch import materialize, scratch_scope
from dockledger.sources.store import Store, Table

_SURROGATE_KEYS = {member: member.replace("_id", "_key") for member in DIMENSIONS}
_DAY_KEYS = {
    "order_day_key": "order_date",
    "due_day_key": "expected_delivery_date",
    "delivery_day_key": "delivery_date",
}
_MEASURES = (
    "quantity",
    "delivered_quantity",
    "delivery_delay_days",
    "on_time_flag",
    "has_delivery",
)

DIMENSION_TABLES = {
    member: Table(
        f"dim_{member.removesuffix('_id')}", {key: "bigint", member: "string"}
    )
    for member, key in _SURROGATE_KEYS.items()
}
CALENDAR = Table(
    "dim_calendar",
    {
        "day_key": "int",
        "date": "date",
        **dict.fromkeys(("year", "quarter", "month", "iso_week", "iso_weekday"), "int"),
    },
)
FACTS = Table(
    "fact_order_deliveries",
    {
        **dict.fromkeys(CLEAN_KEY, "string"),
        **dict.fromkeys(_SURROGATE_KEYS.values(), "bigint"),
        **dict.fromkeys(_DAY_KEYS, "int"),
        **{name: CLEAN_COLUMNS[name] for name in _MEASURES},
    },
)


def _day_key(date_col: str) -> Column:
    return year(date_col) * 10_000 + month(date_col) * 100 + day(date_col)


def _add_members(store: Store, clean: DataFrame, member: str) -> None:
    """Append new dimension members, assigning keys in name order after the current maximum. Key 0 represents null."""
    table = DIMENSION_TABLES[member]
    key = _SURROGATE_KEYS[member]
    existing_df = store.read(table)
    max_key = existing_df.agg(F.max(key)).first()[0]
    new_df = materialize(
        join_null_safe(
            clean.select(member).dropna().distinct(),
            existing_df.select(member),
            [member],
            "anti",
        )
    )
    keyed_df = with_window_measures(
        new_df, [], [member], place=running_count()
    ).withColumn(key, col("place") + (max_key or 0))
    if max_key is None:
        store.append(
            table, union_all([keyed_df, constant_rows(store.spark, [{key: 0}])])
        )
    elif not new_df.isEmpty():
        store.append(table, keyed_df)


def _extend_calendar(store: Store, clean: DataFrame) -> None:
    """Extend the calendar dimension to cover every day between the earliest and latest dates across all runs."""
    epoch_day_cols = [unix_date(col(name).cast("date")) for name in _DAY_KEYS.values()]
    required_range = clean.agg(
        F.min(least(*epoch_day_cols)), F.max(greatest(*epoch_day_cols))
    ).first()
    current_range = store.marks.get("calendar", [])
    bounds = [
        epoch_day
        for epoch_day in (*required_range, *current_range)
        if epoch_day is not None
    ]
    if not bounds or [min(bounds), max(bounds)] == current_range:
        return
    dates_df = store.spark.range(min(bounds), max(bounds) + 1).select(
        date_from_unix_date("id").alias("date")
    )
    attributes = {
        "day_key": _day_key("date"),
        "year": year("date"),
        "quarter": quarter("date"),
        "month": month("date"),
        "iso_week": weekofyear("date"),
        "iso_weekday": weekday("date") + 1,
    }
    store.replace(CALENDAR, dates_df.withColumns(attributes))
    store.marks["calendar"] = [min(bounds), max(bounds)]


def publish_mart(store: Store, clean: DataFrame) -> None:
    """Overwrite the fact table from a clean table and add new dimension members and dates in one transaction."""
    with scratch_scope(), store.transaction():
        source_df = materialize(
            clean.select(*CLEAN_KEY, *DIMENSIONS, *_DAY_KEYS.values(), *_MEASURES)
        )
        dimension_tasks = [
            partial(_add_members, store, source_df, member) for member in DIMENSIONS
        ]
        run_concurrently(
            store.spark, partial(_extend_calendar, store, source_df), *dimension_tasks
        )
        dimensions = {
            member: store.read(table) for member, table in DIMENSION_TABLES.items()
        }
        keyed_df = join_lookups(source_df, dimensions, struct(*CLEAN_KEY))
        store.replace(
            FACTS,
            keyed_df.withColumns(
                {key: _day_key(date_col) for key, date_col in _DAY_KEYS.items()}
            ),
        )


def read_facts(store: Store) -> DataFrame:
    """Read the fact table joined to the plant, supplier and material dimensions."""
    dimensions = {
        _SURROGATE_KEYS[member]: store.read(table)
        for member, table in DIMENSION_TABLES.items()
    }
    joined_df = join_lookups(store.read(FACTS), dimensions, struct(*CLEAN_KEY))
    return joined_df.select(
        *CLEAN_KEY, *_SURROGATE_KEYS.values(), *DIMENSIONS, *_DAY_KEYS, *_MEASURES
    )
