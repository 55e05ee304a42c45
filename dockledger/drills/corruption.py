"""Defect injection for any table, and a drill that compares the quality report with the injected defect counts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, log, make_dt_interval, struct, when

from dockledger.feeds import DELIVERIES, ORDERS, Feed
from dockledger.functions.dates import seconds_between, timestamp_literal
from dockledger.functions.labels import map_lookup
from dockledger.operators import defects
from dockledger.operators.dedup import keep_last
from dockledger.operators.joins import join_lookup, hint_shuffle_join
from dockledger.operators.sampling import sample_size, shuffle_rows
from dockledger.plans.layers import is_valid, parse_date_columns
from dockledger.quality import checks
from dockledger.session import run_concurrently
from dockledger.sources.scratch import materialize

DEFAULT_SEED = 42

_ROW_ID = ("origin", "row_no")


@dataclass(frozen=True)
class CorruptionConfig:
    """Defects to inject into a table. Duplicates and orphans are added first, so their values can be corrupted too."""

    copy_share: float
    damages: Sequence[defects.DefectSpec]
    orphans: defects.OrphanSpec | None = None

    def copies(self, row_count: int) -> int:
        """Return the number of duplicates to add to a table of ``row_count`` rows."""
        return sample_size(row_count, self.copy_share)

    def orphan_rows(self, row_count: int) -> int:
        """Return the number of orphans to add, based on ``row_count`` plus the added duplicates."""
        return (
            self.orphans.count(row_count + self.copies(row_count))
            if self.orphans
            else 0
        )

    def final_rows(self, row_count: int) -> int:
        """Return the total row count after adding duplicates and orphans."""
        return row_count + self.copies(row_count) + self.orphan_rows(row_count)

    def damaged_rows(self, row_count: int, flag: str) -> int:
        """Return the number of rows affected by the defect with the given flag."""
        return sum(
            sample_size(self.final_rows(row_count), spec.share)
            for spec in self.damages
            if spec.flag == flag
        )


def plausible_delivery(
    deliveries: DataFrame, chance: Callable[[str], Column]
) -> dict[str, Column]:
    """Generate valid column values for a synthetic delivery: a date within the feed's range and a typical quantity."""
    min_date = F.min("delivery_date")
    max_date = F.max("delivery_date")
    geometric_mean = exp(avg(log(DELIVERIES.quantity).cast("decimal(8,6)")))
    parsed = parse_date_columns(deliveries, DELIVERIES)
    start, span_seconds, mean_quantity = parsed.agg(
        min_date.cast("string"), seconds_between(min_date, max_date), geometric_mean
    ).first()
    offset = make_dt_interval(secs=chance("time") % ((span_seconds or 0) + 1))
    timestamp = (timestamp_literal(start or "1970-01-01 00:00:00") + offset).cast(
        "string"
    )
    return {
        "delivery_date": timestamp,
        "delivered_quantity": 1 + chance("quantity") % round(2 * (mean_quantity or 1)),
        "delivery_status": defects.random_choice(
            list(DELIVERIES.status_labels), chance("status")
        ),
        "updated_at": timestamp,
    }


# Default defects for each feed: injection rates, nonstandard status spellings and synthetic id prefixes.
ORDER_CORRUPTION = CorruptionConfig(
    copy_share=0.03,
    damages=(
        defects.null_defect("supplier_id", 0.02),
        defects.negative_defect("quantity", 0.01),
        defects.label_noise_defect(
            "status", 0.03, ("created ", " open", "confirmed", "In Progress")
        ),
    ),
)
DELIVERY_CORRUPTION = CorruptionConfig(
    copy_share=0.025,
    orphans=defects.OrphanSpec(
        key="delivery_id",
        foreign_key="order_id",
        share=0.01,
        minimum=5,
        key_prefix="DELX",
        foreign_prefix="ORDX",
        values=plausible_delivery,
    ),
    damages=(
        defects.negative_defect("delivered_quantity", 0.01),
        defects.label_noise_defect(
            "delivery_status", 0.03, ("delivered", " delivered ", "completed", "ONTIME")
        ),
    ),
)


def inject_defects(
    df: DataFrame,
    config: CorruptionConfig,
    seed: int = DEFAULT_SEED,
    parents: DataFrame | None = None,
) -> DataFrame:
    """Append duplicates and orphans, then corrupt values. ``df`` needs a unique ``seq``, renamed to ``source_seq``.

    ``origin`` labels each row ORIGINAL, COPY or ORPHAN. Orphans require ``parents``, the table they must not match.
    """
    augmented, row_count = defects.append_duplicates(
        df, ["seq"], config.copy_share, seed
    )
    augmented = augmented.withColumn("row_no", col("seq"))
    if config.orphans:
        if parents is None:
            raise ValueError("orphans need the table of their parents")
        augmented = defects.append_orphans(
            augmented,
            parents,
            config.orphans,
            config.orphan_rows(row_count),
            seed,
            "row_no",
        )
    origin = (
        when(col("is_copy"), "COPY")
        .when(~col("is_copy"), "ORIGINAL")
        .otherwise("ORPHAN")
    )
    with_origin = augmented.withColumn("origin", origin).withColumnRenamed(
        "seq", "source_seq"
    )
    return defects.damage_values(
        with_origin, _ROW_ID, config.damages, config.final_rows(row_count), seed
    )


def corrupt_and_shuffle(
    df: DataFrame,
    config: CorruptionConfig,
    seed: int = DEFAULT_SEED,
    parents: DataFrame | None = None,
) -> DataFrame:
    """Apply ``inject_defects`` and assign each row a random ``position``. Rows are partitioned in that order."""
    return shuffle_rows(inject_defects(df, config, seed, parents), _ROW_ID, seed).drop(
        "row_no"
    )


def _valid_raw_records(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return the records that pass deduplication and validation, with their original raw values."""
    latest = keep_last(raw, [feed.key]).withColumn("sent", struct("seq", *feed.columns))
    return parse_date_columns(latest, feed).where(is_valid(feed)).select("sent.*")


def build_baseline_feeds(
    orders_raw: DataFrame, deliveries_raw: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build raw feeds that pass every check: valid orders with a supplier, and their valid deliveries."""
    orders = materialize(
        _valid_raw_records(orders_raw, ORDERS).where(col("supplier_id").isNotNull())
    )
    order_ids = hint_shuffle_join(orders.select("order_id"))
    deliveries = join_lookup(
        _valid_raw_records(deliveries_raw, DELIVERIES),
        order_ids,
        "order_id",
        "delivery_id",
        "semi",
    )
    return orders, materialize(deliveries)


def run_detection_drill(
    orders: DataFrame, deliveries: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Inject defects into defect-free feeds and report each check's injected count and failures before and after."""
    order_count, delivery_count, baseline_failures, *corrupted_feeds = run_concurrently(
        orders.sparkSession,
        orders.count,
        deliveries.count,
        lambda: dict(
            checks.check_results(orders, deliveries)
            .select("check_name", "failed_count")
            .collect()
        ),
        lambda: inject_defects(orders, ORDER_CORRUPTION, seed),
        lambda: inject_defects(deliveries, DELIVERY_CORRUPTION, seed, orders),
    )
    injected_counts = {
        checks.DUPLICATE_ORDERS: ORDER_CORRUPTION.copies(order_count),
        checks.MISSING_SUPPLIERS: ORDER_CORRUPTION.damaged_rows(order_count, "nulled"),
        checks.INVALID_QUANTITIES: ORDER_CORRUPTION.damaged_rows(
            order_count, "negated"
        ),
        checks.ORPHAN_DELIVERIES: DELIVERY_CORRUPTION.orphan_rows(delivery_count),
    }
    return checks.check_results(*corrupted_feeds).select(
        "check_name",
        map_lookup(col("check_name"), baseline_failures)
        .cast("bigint")
        .alias("failed_before"),
        map_lookup(col("check_name"), injected_counts).cast("bigint").alias("injected"),
        col("failed_count").alias("failed_after"),
    )
