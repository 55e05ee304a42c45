"""Data quality checks and profiles for the feeds in a data directory."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dockledger.feeds import DELIVERIES, FEEDS, ORDERS, Feed
from dockledger.operators.reshape import union_all
from dockledger.plans.layers import build_clean_table, delivered_rows, valid_records
from dockledger.quality import (
    checks,
    csv_files,
    duplicates,
    identifiers,
    impact,
    profiles,
    rejects,
    rules,
    timing,
)
from dockledger.session import run_concurrently
from dockledger.sources.csv_lines import CsvLines, lines_from_archive
from dockledger.sources.scratch import scratch_folder
from dockledger.sources.tables import read_feed, read_feeds, read_line_archive
from dockledger.sources.versions import publish_table


def _for_both_feeds(
    spark: SparkSession,
    data_dir: str,
    report_fn: Callable[..., DataFrame],
    *args: object,
) -> DataFrame:
    actions = [
        partial(report_fn, read_feed(spark, data_dir, feed), feed, *args)
        for feed in FEEDS
    ]
    return union_all(run_concurrently(spark, *actions))


def _for_both_exports(
    spark: SparkSession, data_dir: str, report_fn: Callable[[CsvLines, Feed], DataFrame]
) -> DataFrame:
    actions = [
        partial(
            report_fn,
            lines_from_archive(read_line_archive(spark, data_dir, feed)),
            feed,
        )
        for feed in FEEDS
    ]
    return union_all(run_concurrently(spark, *actions))


def _publish_rejected(
    rejected: DataFrame, feed: Feed, output_dir: str | None
) -> DataFrame:
    quarantine_dir = output_dir or scratch_folder(rejected.sparkSession, "quarantine")
    return publish_table(rejected, f"{quarantine_dir}/rejected_{feed.name}")


def dq_report(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Run pass/fail checks for duplicate orders, missing suppliers, invalid quantities and orphan deliveries.

    The checks count raw rows, so they measure source data quality before cleaning. The report always has four
    rows, and a single failing record fails a check.
    """
    return checks.quality_report(*read_feeds(spark, data_dir), run_time)


def dq_failed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that fail the quality report's checks, so they can be fixed upstream.

    A row is listed once for each check that it fails. The first record of an order is not a duplicate; all later
    ones are.
    """
    return checks.failed_rows(*read_feeds(spark, data_dir))


def orphan_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all columns of the raw deliveries that have no matching order in the order feed.

    A delivery with a null order id is also an orphan, unless an order record has a null id too.
    """
    return checks.orphan_deliveries(*read_feeds(spark, data_dir))


def dq_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each quality check by arrival day to show when a feed degraded.

    Rows are checked against the full history: a delivery whose order arrived a day later is not an orphan. The
    daily counts therefore sum to the quality report's totals.
    """
    return checks.daily_trend(*read_feeds(spark, data_dir))


def order_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the raw orders dropped by cleaning, with their values and reject reason.

    Rejected and valid orders together account for every raw row. ``hides_valid_copy`` flags the orders to review
    first: those dropped only because their last record is invalid.
    """
    quarantine = _publish_rejected(
        rejects.rejected_orders(read_feed(spark, data_dir, ORDERS)), ORDERS, output_dir
    )
    return quarantine.select("seq", "order_id", "reason", "hides_valid_copy")


def delivery_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the raw deliveries excluded from the clean table, with their values and reject reason.

    An otherwise valid delivery can be rejected as ``ORPHAN`` or ``ORDER_REJECTED``. The quality report does not
    cover the latter.
    """
    quarantine = _publish_rejected(
        rejects.rejected_deliveries(*read_feeds(spark, data_dir)),
        DELIVERIES,
        output_dir,
    )
    return quarantine.select("seq", "delivery_id", "order_id", "reason")


def row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and quantities from the raw feeds through each cleaning stage.

    Each feed has a row per stage: ``raw``, ``deduplicated``, ``positive`` (quantity above 0), ``complete``
    (required fields present) and ``matched`` (joins to the other feed).
    """
    return rejects.reconcile_stages(*read_feeds(spark, data_dir))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate orders, distinguishing exact duplicates from conflicting records.

    Raw values are compared. An order with one version was only resent; for the others, ``differing_columns``
    lists the columns that changed.
    """
    return duplicates.find_conflicting_duplicates(read_feed(spark, data_dir, ORDERS))


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders for which deduplication keeps a stale record instead of a more recently updated one.

    This happens when an old record is resent after an update. ``changes_values`` indicates whether the order
    date, due day or quantity differ.
    """
    return duplicates.stale_overwrites(read_feed(spark, data_dir, ORDERS))


def suspected_double_entries(
    spark: SparkSession, data_dir: str, within_seconds: int = 600
) -> DataFrame:
    """Find orders that appear to have been entered twice under different ids.

    The duplicate check only detects identical ids. This finds valid orders placed at most ``within_seconds`` after
    one with the same plant, supplier, material and quantity.
    """
    return duplicates.find_double_entries(
        valid_records(read_feed(spark, data_dir, ORDERS), ORDERS), within_seconds
    )


def orphan_repair_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphan deliveries, with a suggested order where the order id appears mistyped.

    Ids are compared ignoring case, spaces and punctuation. An order is suggested only if the match is unique.
    """
    return identifiers.orphan_repairs(*read_feeds(spark, data_dir))


def order_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the order number sequence, which can indicate lost records.

    Invalid records count as received, and ids in other formats are ignored. Each gap is one row, whatever its size.
    """
    return identifiers.number_gaps(read_feed(spark, data_dir, ORDERS))


def linked_order_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of orders linked by reassigned deliveries, so each can be handled as one case.

    Two orders are linked if the same delivery was ever booked to both, and links are transitive. Each group is
    identified by its lowest order id.
    """
    return identifiers.linked_orders(read_feed(spark, data_dir, DELIVERIES))


def timeline_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that pass cleaning but have chronologically inconsistent dates.

    An order cannot be due, updated or delivered before it was placed, nor a delivery updated before its delivery
    date. ``seconds_off`` helps distinguish clock skew from an incorrect date.
    """
    return timing.find_timeline_violations(
        build_clean_table(*read_feeds(spark, data_dir))
    )


def recover_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unparseable date strings in both feeds, recovering those that match a fallback format.

    Handles padding, slashes, day-first dates with dots, a ``T`` separator and missing seconds.
    ``recovered`` is null for anything else.
    """
    return _for_both_feeds(spark, data_dir, timing.unreadable_dates)


def feed_arrival_lag(
    spark: SparkSession, data_dir: str, watermark_hours: int = 24
) -> DataFrame:
    """Measure late and out-of-order arrivals to help choose a safe watermark.

    Reports, per feed and arrival day, the median and p99 lag in seconds from update to arrival, and how many rows
    would be dropped by a watermark ``watermark_hours`` behind the latest update.
    """
    return _for_both_feeds(spark, data_dir, timing.arrival_lag, watermark_hours)


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the CSV exports for header drift, malformed lines and empty files.

    Ingestion is permissive: a missing column or a short line produces nulls. This reports per file what would be
    tolerated and what would be quarantined.
    """
    return _for_both_exports(spark, data_dir, csv_files.audit_files)


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in each CSV export from all of its values.

    Ingestion uses declared types. This shows what schema inference would produce, and therefore which files would
    break a downstream reader.
    """
    return _for_both_exports(spark, data_dir, csv_files.infer_types)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, distinct count, max length and most frequent value of each business column.

    All counts are exact and computed over raw rows, with values compared as strings.
    """
    return _for_both_feeds(spark, data_dir, profiles.profile_columns)


def status_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each raw status value is standardized, with fuzzy-match suggestions for unknown labels.

    Values that differ only in case or padding count as one label. An unknown label within edit distance 2 of a
    known one gets that label's status as a suggestion, to help extend the feed's status mapping.
    """
    return _for_both_feeds(spark, data_dir, profiles.audit_status_labels)


def status_versus_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per supplier how often the reported delivery status contradicts the dates.

    The rate covers only deliveries labelled late or on time, since other statuses say nothing about timeliness.
    The KPIs use only the dates.
    """
    return profiles.status_contradictions(delivered_rows(*read_feeds(spark, data_dir)))


def quantity_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in each plant's order quantities, for example after a change of units.

    ``distance`` is the Kolmogorov-Smirnov statistic of the two months' valid orders: 0 if the distributions are
    identical, 1 if they do not overlap.
    """
    return profiles.quantity_drift(
        valid_records(read_feed(spark, data_dir, ORDERS), ORDERS)
    )


def suggest_quality_rules(
    spark: SparkSession, data_dir: str, new_from: str = "2024-03-01"
) -> DataFrame:
    """Infer quality rules from records received before ``new_from`` and validate later records against them.

    Returns one row per feed, column and rule type: required, key, format, vocabulary or range. ``worsened`` flags
    rules that new records violate significantly more often, and ``example`` is one violating value.
    """
    return _for_both_feeds(spark, data_dir, rules.suggest_and_check, new_from)


def newest_copy_kpi_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how the daily KPIs would change if deduplication used update time instead of arrival order.

    Each order day has its KPIs, the same measures prefixed ``newest_``, and a ``differs`` flag. This quantifies
    the impact of stale overwrites in both feeds.
    """
    return impact.latest_update_impact(*read_feeds(spark, data_dir))


def repair_kpi_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how the daily KPIs would change if recoverable dates and mistyped order ids were repaired.

    Each order day has its KPIs, the same measures prefixed ``repaired_``, and a ``differs`` flag. This quantifies
    the avoidable data loss caused by the strict cleaning rules.
    """
    return impact.repair_impact(*read_feeds(spark, data_dir))
