"""Impact analysis of the cleaning rules: compare published daily KPIs with KPIs under alternative rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from dockledger.feeds import DELIVERIES, ORDERS, Feed
from dockledger.functions.dates import format_timestamp, recover_timestamp
from dockledger.plans import kpi
from dockledger.plans.layers import parse_date_column
from dockledger.plans.outcomes import order_outcomes
from dockledger.quality.identifiers import orphan_repairs
from dockledger.sources.scratch import materialize

RawFeeds = tuple[DataFrame, DataFrame]


def resequence_by_updated_at(raw: DataFrame, feed: Feed) -> DataFrame:
    """Rewrite ``seq`` to sort by ``updated_at``. Unparseable timestamps sort first, and feed order breaks ties."""
    return raw.withColumn(
        "seq", struct(parse_date_column(feed, "updated_at").alias("updated_at"), "seq")
    )


def with_dates_repaired(raw: DataFrame, feed: Feed) -> DataFrame:
    """Rewrite padded or differently formatted dates in the feed's expected format."""
    for name, date_format in feed.date_layouts.items():
        reformatted = format_timestamp(recover_timestamp(col(name)), date_format)
        raw = raw.withColumn(
            name,
            when(parse_date_column(feed, name).isNull(), reformatted).otherwise(
                col(name)
            ),
        )
    return raw


def with_order_ids_repaired(
    deliveries_raw: DataFrame, orders_raw: DataFrame
) -> DataFrame:
    """Correct the order id of each orphan delivery that has exactly one candidate order."""
    repairs = materialize(
        orphan_repairs(orders_raw, deliveries_raw)
        .select("seq", "suggested_order_id")
        .dropna()
    )
    repaired = deliveries_raw.join(repairs, "seq", "left")
    return repaired.withColumn(
        "order_id", coalesce("suggested_order_id", "order_id")
    ).select(*deliveries_raw.columns)


def compare_kpis(baseline: RawFeeds, scenario: RawFeeds, prefix: str) -> DataFrame:
    """Return baseline KPIs, prefixed scenario KPIs and a ``differs`` flag for each order day in either input."""
    rename_map = {name: f"{prefix}_{name}" for name in kpi.KPI_MEASURES}
    scenario_kpis = kpi.compute_daily_kpis(
        order_outcomes(*scenario)
    ).withColumnsRenamed(rename_map)
    is_equal = struct(*rename_map).eqNullSafe(struct(*rename_map.values()))
    return (
        kpi.compute_daily_kpis(order_outcomes(*baseline))
        .join(scenario_kpis, "date", "full")
        .withColumn("differs", ~is_equal)
    )


def latest_update_impact(orders_raw: DataFrame, deliveries_raw: DataFrame) -> DataFrame:
    """Compare the published KPIs with those from keeping the most recently updated record per id."""
    scenario = resequence_by_updated_at(orders_raw, ORDERS), resequence_by_updated_at(
        deliveries_raw, DELIVERIES
    )
    return compare_kpis((orders_raw, deliveries_raw), scenario, "newest")


def repair_impact(orders_raw: DataFrame, deliveries_raw: DataFrame) -> DataFrame:
    """Compare the KPIs before and after repairing dates and mistyped order ids."""
    repaired_deliveries = with_order_ids_repaired(deliveries_raw, orders_raw)
    scenario = with_dates_repaired(orders_raw, ORDERS), with_dates_repaired(
        repaired_deliveries, DELIVERIES
    )
    return compare_kpis((orders_raw, deliveries_raw), scenario, "repaired")
