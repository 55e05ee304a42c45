"""Approximate queries over the feeds in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dockledger.estimates import samples, sketches
from dockledger.feeds import DELIVERIES, ORDERS
from dockledger.operators import bloom
from dockledger.operators.reshape import union_all
from dockledger.plans.layers import delivered_rows
from dockledger.sources.scratch import scratch_folder
from dockledger.sources.tables import read_feed, read_feeds
from dockledger.sources.versions import publish_table

_KEY_COLUMNS = (
    (ORDERS, ("order_id", "supplier_id", "material_id")),
    (DELIVERIES, ("order_id",)),
)


def approx_distinct_rollup(
    spark: SparkSession, data_dir: str, summary_dir: str | None = None
) -> DataFrame:
    """Estimate distinct orders and materials per plant and period from daily sketches, which are stored for reuse.

    Distinct counts are not additive, but sketches are mergeable, so the monthly and overall rollups don't rescan the
    feed. Expect an error of about 1%.
    """
    output_dir = summary_dir or scratch_folder(spark, "summaries")
    summaries = sketches.daily_summaries(read_feed(spark, data_dir, ORDERS))
    return sketches.roll_up_summaries(
        publish_table(summaries, f"{output_dir}/daily_plant_sketches")
    )


def approx_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 order-to-delivery lead time for each plant.

    Lead times are in seconds, one per delivery in the clean table. Each quantile is within 0.05% of its true rank.
    """
    return sketches.lead_time_quantiles(
        delivered_rows(*read_feeds(spark, data_dir)), (50, 90, 99)
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """The ids that dominate the raw feeds, such as a main supplier or a blanket order.

    Every id with at least ``share`` of its column is reported, and possibly some just below. These are the keys
    that skew a join.
    """
    reports = []
    for feed, columns in _KEY_COLUMNS:
        heavy_hitters = sketches.find_heavy_hitters(
            read_feed(spark, data_dir, feed), columns, share
        )
        reports.append(heavy_hitters.select(lit(feed.name).alias("feed"), "*"))
    return union_all(reports)


def approx_orphan_screen(
    spark: SparkSession, data_dir: str, summary_dir: str | None = None
) -> DataFrame:
    """Find orphan deliveries using a stored Bloom filter of order ids.

    Every reported delivery is a true orphan, but about 0.4% of orphaned ids are missed. The filter uses two bytes
    per order record.
    """
    output_dir = summary_dir or scratch_folder(spark, "summaries")
    orders, deliveries = read_feeds(spark, data_dir)
    bloom_filter = publish_table(
        bloom.build_bloom_filter(orders, "order_id"), f"{output_dir}/order_id_filter"
    )
    return bloom.filter_definitely_absent(
        deliveries.select("seq", "delivery_id", "order_id"),
        "order_id",
        "seq",
        bloom_filter,
    )


def sampled_kpi_estimate(
    spark: SparkSession, data_dir: str, one_in: int = 10, seed: int = 42
) -> DataFrame:
    """Estimate monthly order volume and on-time share from a reproducible sample of order ids.

    One in every ``one_in`` order ids is sampled with all its records and deliveries, since row-level sampling would
    separate amendments from their orders. An order is on time if any of its deliveries is.
    """
    return samples.estimate_monthly_kpis(*read_feeds(spark, data_dir), one_in, seed)
