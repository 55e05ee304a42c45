"""Rejected rows with their reject reasons, and reconciliation across the cleaning stages."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    max_by,
    struct,
    when,
)

from dockledger.feeds import DELIVERIES, FEEDS, ORDERS, Feed
from dockledger.functions.numbers import total
from dockledger.operators.joins import find_hot_keys, join_lookup, hint_shuffle_join
from dockledger.operators.reshape import explode_rows, union_all
from dockledger.plans.layers import (
    has_positive_quantity,
    has_required_fields,
    is_valid,
    parse_date_column,
    parse_date_columns,
)

STAGES = ("raw", "deduplicated", "positive", "complete", "matched")


def _first_reject_reason(reject_conditions: Mapping[str, Column]) -> Column:
    return coalesce(
        *[when(condition, reason) for reason, condition in reject_conditions.items()]
    )


def _with_copies(raw: DataFrame, feed: Feed) -> DataFrame:
    """Add each id's ``last_seq`` and ``any_valid`` flag to its raw rows. Both are null for ids without duplicates."""
    duplicate_stats = (
        parse_date_columns(raw.where(col(feed.key).isNotNull()), feed)
        .groupBy(feed.key)
        .agg(
            count("*").alias("copies"),
            F.max("seq").alias("last_seq"),
            bool_or(is_valid(feed)).alias("any_valid"),
        )
        .where(col("copies") > 1)
    )
    return join_lookup(raw, duplicate_stats.drop("copies"), feed.key, "seq")


def _common_reject_conditions(feed: Feed) -> dict[str, Column]:
    return {
        "MISSING_ID": col(feed.key).isNull(),
        "SUPERSEDED": col("seq") < col("last_seq"),
        "BAD_QUANTITY": ~has_positive_quantity(feed),
    }


def rejected_orders(orders_raw: DataFrame) -> DataFrame:
    """Return the raw order rows dropped by cleaning, each with the first ``reason`` that applies.

    ``hides_valid_copy`` flags an invalid last record that causes the order to be dropped despite an earlier valid one.
    """
    reject_conditions = {
        **_common_reject_conditions(ORDERS),
        "BAD_ORDER_DATE": parse_date_column(ORDERS, "order_date").isNull(),
        "BAD_EXPECTED_DATE": parse_date_column(
            ORDERS, "expected_delivery_date"
        ).isNull(),
    }
    hides_valid_copy = col("reason").startswith("BAD") & col("any_valid").eqNullSafe(
        True
    )
    return (
        _with_copies(orders_raw, ORDERS)
        .withColumn("reason", _first_reject_reason(reject_conditions))
        .where(col("reason").isNotNull())
        .select(
            *orders_raw.columns, "reason", hides_valid_copy.alias("hides_valid_copy")
        )
    )


def rejected_deliveries(orders_raw: DataFrame, deliveries_raw: DataFrame) -> DataFrame:
    """Return the raw delivery rows excluded from the clean table, each with the first ``reason`` that applies."""
    is_order_valid = max_by(is_valid(ORDERS), "seq").alias("order_kept")
    order_validity = hint_shuffle_join(
        parse_date_columns(orders_raw, ORDERS).groupBy("order_id").agg(is_order_valid)
    )
    reject_conditions = {
        **_common_reject_conditions(DELIVERIES),
        "MISSING_ORDER_ID": col("order_id").isNull(),
        "BAD_DATE": parse_date_column(DELIVERIES, "delivery_date").isNull(),
        "ORPHAN": col("order_kept").isNull(),
        "ORDER_REJECTED": ~col("order_kept"),
    }
    hot_keys = find_hot_keys(deliveries_raw, ["order_id"], "seq")["order_id"]
    return (
        join_lookup(
            _with_copies(deliveries_raw, DELIVERIES),
            order_validity,
            "order_id",
            "seq",
            hot_keys=hot_keys,
        )
        .select(
            *deliveries_raw.columns,
            _first_reject_reason(reject_conditions).alias("reason"),
        )
        .where(col("reason").isNotNull())
    )


def _stage_totals_per_id(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return, per id, the last row's order id and the row count and quantity at each stage through ``complete``."""
    record = struct(
        "order_id",
        col(feed.quantity).alias("units"),
        has_positive_quantity(feed).alias("positive"),
        has_required_fields(feed).alias("complete"),
    )
    per_id = (
        parse_date_columns(raw, feed)
        .groupBy(feed.key)
        .agg(
            count("*").alias("rows"),
            F.sum(feed.quantity).alias("units"),
            max_by(record, "seq").alias("last"),
        )
    )
    stage_filters = {
        "deduplicated": lit(True),
        "positive": col("last.positive"),
        "complete": col("last.positive") & col("last.complete"),
    }
    return per_id.select(
        "last.order_id",
        col("rows").alias(f"{feed.name}_raw_rows"),
        col("units").alias(f"{feed.name}_raw_units"),
        *[
            when(condition, 1).alias(f"{feed.name}_{stage}_rows")
            for stage, condition in stage_filters.items()
        ],
        *[
            when(condition, col("last.units")).alias(f"{feed.name}_{stage}_units")
            for stage, condition in stage_filters.items()
        ],
    )


def reconcile_stages(orders_raw: DataFrame, deliveries_raw: DataFrame) -> DataFrame:
    """Return row count and quantity per feed and cleaning stage (always ten rows), scanning each feed once."""
    per_id = union_all(
        [
            _stage_totals_per_id(orders_raw, ORDERS),
            _stage_totals_per_id(deliveries_raw, DELIVERIES),
        ]
    )
    metric_columns = [name for name in per_id.columns if name != "order_id"]
    per_order = per_id.groupBy("order_id").agg(
        *[F.sum(name).alias(name) for name in metric_columns]
    )
    is_matched = (col("orders_complete_rows") > 0) & (
        col("deliveries_complete_rows") > 0
    )
    matched_totals = [
        total(when(is_matched, col(name))).alias(name.replace("complete", "matched"))
        for name in metric_columns
        if "complete" in name
    ]
    stage_rows = explode_rows(
        {
            "feed": feed.name,
            "stage": stage,
            "row_count": col(f"{feed.name}_{stage}_rows"),
            "total_quantity": col(f"{feed.name}_{stage}_units"),
            "rows_removed": col(f"{feed.name}_{previous_stage}_rows")
            - col(f"{feed.name}_{stage}_rows"),
        }
        for feed in FEEDS
        for previous_stage, stage in zip((STAGES[0], *STAGES), STAGES)
    )
    return per_order.agg(
        *[total(name).alias(name) for name in metric_columns], *matched_totals
    ).select(stage_rows)
