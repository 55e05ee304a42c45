"""Sampling, shuffling and defect injection queries over the feeds in a data directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dockledger.drills import corruption
from dockledger.drills.corruption import DEFAULT_SEED
from dockledger.feeds import DELIVERIES, ORDERS, Feed
from dockledger.operators.sampling import sample_fraction, shuffle_rows
from dockledger.session import run_concurrently
from dockledger.sources.csv_tables import write_csv
from dockledger.sources.scratch import materialize, scratch_folder
from dockledger.sources.tables import read_feed, read_feeds
from dockledger.sources.versions import VersionedOutput


def _export(corrupted: DataFrame, feed: Feed, output_dir: str | None) -> DataFrame:
    """Publish a CSV and materialize the result. Rows are already sorted by position, so both share one shuffle."""
    spark = corrupted.sparkSession
    output = VersionedOutput(
        spark, f"{output_dir or scratch_folder(spark, 'corrupted')}/{feed.table}"
    )
    corrupted.persist()
    try:
        publish = partial(
            output.publish, partial(write_csv, corrupted.select(*feed.columns))
        )
        return run_concurrently(spark, publish, partial(materialize, corrupted))[1]
    finally:
        corrupted.unpersist()


def corrupt_orders_job(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a corrupted, shuffled copy of the order feed as CSV and return it with per-row defect flags.

    Exact fractions of the rows are duplicated or given a null supplier, a negative quantity or a nonstandard status.
    Duplicates are added first, so they can differ from their originals. The result depends only on the seed and the
    input rows.
    """
    corrupted = corruption.corrupt_and_shuffle(
        read_feed(spark, data_dir, ORDERS), corruption.ORDER_CORRUPTION, seed
    )
    columns = [
        "source_seq",
        "is_copy",
        "position",
        *ORDERS.columns,
        "nulled",
        "negated",
        "relabelled",
    ]
    return _export(corrupted.select(columns), ORDERS, output_dir)


def corrupt_deliveries_job(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a corrupted, shuffled copy of the delivery feed as CSV and return it with per-row defect flags.

    Duplicates and orphan deliveries are added first, then exact fractions of all rows are given a negative quantity
    or a nonstandard status.
    """
    orders, deliveries = read_feeds(spark, data_dir)
    corrupted = corruption.corrupt_and_shuffle(
        deliveries, corruption.DELIVERY_CORRUPTION, seed, orders
    )
    columns = [
        "position",
        "origin",
        "source_seq",
        *DELIVERIES.columns,
        "negated",
        "relabelled",
    ]
    return _export(corrupted.select(columns), DELIVERIES, output_dir)


def defect_detection_drill(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Report whether each quality check detects exactly the defects injected into defect-free feeds.

    For a correct check, ``failed_before`` is 0 and ``failed_after`` equals ``injected``, regardless of the seed.
    """
    return corruption.run_detection_drill(
        *corruption.build_baseline_feeds(*read_feeds(spark, data_dir)), seed
    )


def seeded_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.03, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible, exact-size audit sample of the raw orders.

    Sampling is uniform, and the same seed selects the same rows regardless of partitioning.
    """
    return sample_fraction(
        read_feed(spark, data_dir, ORDERS), ["seq"], fraction, seed
    ).select("seq", *ORDERS.columns)


def seeded_shuffle(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the raw deliveries in a reproducible random order.

    Use ``position`` in place of ``seq`` to test how sensitive a result is to arrival order.
    """
    shuffled = shuffle_rows(read_feed(spark, data_dir, DELIVERIES), ["seq"], seed)
    return shuffled.select("seq", "position", *DELIVERIES.columns)
