"""Layer and report queries over the feeds in a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dockledger.feeds import DELIVERIES, ORDERS
from dockledger.operators.dedup import keep_first, keep_last
from dockledger.plans import fulfilment, history, kpi, layers
from dockledger.plans.outcomes import order_outcomes
from dockledger.sources.tables import read_feed, read_feeds

REPORTING_DAY = "2024-04-01"


def source_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw orders with their date strings parsed as timestamps.

    Values that are not valid timestamps in the feed's exact format become null, as do placeholders such as the year
    9999. No rows are dropped, so downstream steps can report a rejection reason.
    """
    return layers.parse_date_columns(read_feed(spark, data_dir, ORDERS), ORDERS).drop(
        "received_at"
    )


def source_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw deliveries with their date strings parsed as timestamps.

    Dates are parsed with the same strict rules as for orders, and no rows are dropped.
    """
    return layers.parse_date_columns(
        read_feed(spark, data_dir, DELIVERIES), DELIVERIES
    ).drop("received_at")


def valid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each order, if it is valid.

    The latest record is determined by ``seq``, not ``updated_at``. A valid record has an id, parseable order and due
    dates and a positive quantity. If it is invalid, the order is dropped with no fallback to an older record. The
    status is mapped to its standard form, or to ``UNKNOWN``.
    """
    return layers.valid_records(read_feed(spark, data_dir, ORDERS), ORDERS)


def valid_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each delivery, if it is valid.

    The same rules apply as for orders. A delivery needs both ids, a parseable date and a positive quantity, but its
    order need not exist.
    """
    return layers.valid_records(read_feed(spark, data_dir, DELIVERIES), DELIVERIES)


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate orders, keeping the first record and ignoring amendments and resends.

    Values are raw and not validated. Rows with a null id are treated as duplicates of each other.
    """
    return keep_first(read_feed(spark, data_dir, ORDERS), ["order_id"]).drop(
        "received_at"
    )


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate orders, keeping the last raw record, valid or not. This is the record that cleaning validates."""
    return keep_last(read_feed(spark, data_dir, ORDERS), ["order_id"]).drop(
        "received_at"
    )


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analysis-ready table of valid orders with their valid deliveries, delay and flags.

    An order has one row per delivery, or one row with null delivery columns. The delay is in whole days and negative
    if early, so any time on the due date counts as on time. Deliveries without a valid order are excluded.
    """
    return layers.build_clean_table(*read_feeds(spark, data_dir))


def daily_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order count, delivery count, on-time rate and mean delay per order day.

    Deliveries are attributed to their order day. Both means are taken over rows of the clean table: an undelivered
    order lowers the on-time rate but has no delay, and a split order counts once per delivery.
    """
    return kpi.compute_daily_kpis(order_outcomes(*read_feeds(spark, data_dir)))


def preview_first_kpis(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the KPIs for the earliest order days, sorted by date."""
    return daily_kpi(spark, data_dir).orderBy("date").limit(rows)


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs by order day, plant and supplier, with all subtotals.

    Rolled-up columns are null. The ``total_level`` bitmask distinguishes them from missing ids: 4
    for the day, 2 for the plant and 1 for the supplier.
    """
    return kpi.cube(
        order_outcomes(*read_feeds(spark, data_dir)),
        "order_day",
        "plant_id",
        "supplier_id",
    )


def rolling_supplier_kpi(
    spark: SparkSession, data_dir: str, days: int = 28
) -> DataFrame:
    """Compute rolling KPIs per supplier to smooth out daily noise.

    There is one row for each day on which a supplier has orders. The window covers the last ``days`` calendar days,
    including days without orders, and the means are weighted by daily volume.
    """
    return kpi.compute_rolling_kpis(
        order_outcomes(*read_feeds(spark, data_dir)), "supplier_id", days
    )


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank suppliers by monthly on-time rate and include the previous month's rank.

    Suppliers with the same rounded rate share a rank. ``previous_rank`` is null after a month without orders.
    """
    return kpi.monthly_scorecard(
        order_outcomes(*read_feeds(spark, data_dir)), "supplier_id"
    )


def order_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's fill rate and whether it was delivered on time in full (OTIF).

    The daily KPIs evaluate individual deliveries; here they are summed per order first. Over-delivery gives a
    fill rate above 1.
    """
    return fulfilment.fill_rates(order_outcomes(*read_feeds(spark, data_dir)))


def delivery_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each order's progress per delivery, including deliveries after the order is complete.

    Deliveries are ordered by date, then by id, with the cumulative delivered quantity and the outstanding quantity.
    """
    return fulfilment.progress(layers.delivered_rows(*read_feeds(spark, data_dir)))


def overdue_order_aging(
    spark: SparkSession, data_dir: str, reporting_day: str = REPORTING_DAY
) -> DataFrame:
    """Build an aging report of overdue, undelivered orders per plant and supplier, for expediting.

    An order is overdue if, at the start of ``reporting_day``, its due date has passed and nothing has been delivered.
    Its age is measured from the due date.
    """
    return fulfilment.overdue_aging(
        order_outcomes(*read_feeds(spark, data_dir)), reporting_day
    )


def daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders per plant still awaiting their first delivery at the end of each day.

    An order enters the backlog on its order day and leaves on the day of its first delivery, but never before it
    entered. Days without activity are filled in, so the series can be plotted directly.
    """
    return fulfilment.backlog(order_outcomes(*read_feeds(spark, data_dir)))


def delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact delay percentiles per supplier to show the tail of the distribution.

    Every delivery counts once. Percentiles use the nearest-rank method, so each is an observed delay.
    """
    return fulfilment.delay_percentiles(
        layers.delivered_rows(*read_feeds(spark, data_dir))
    )


def delivery_coverage_curve(
    spark: SparkSession, data_dir: str, reporting_day: str = REPORTING_DAY
) -> DataFrame:
    """Compute a Kaplan-Meier curve per plant of the share of orders delivered within each number of days.

    Using only delivered orders would overstate a plant's performance, so orders still undelivered on
    ``reporting_day`` are included as right-censored observations.
    """
    return fulfilment.coverage_curve(
        order_outcomes(*read_feeds(spark, data_dir)), reporting_day
    )


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each order with its validity interval.

    Records are processed in feed order, valid or not. Resends and formatting-only changes do not create a new
    version. A version is effective from its own arrival time until that of the next.
    """
    return history.order_versions(read_feed(spark, data_dir, ORDERS))


def delay_against_known_promise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delays against the original and as-of-delivery due dates, so rescheduling can't hide lateness.

    Any order record with a parseable due date counts as a promise from its arrival time. ``known_due`` is null if the
    delivery preceded all such records; ``final_delay`` matches the delay in the clean table.
    """
    return history.delays_against_promises(*read_feeds(spark, data_dir))


def kpi_restatements(
    spark: SparkSession, data_dir: str, ages: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Compute point-in-time snapshots of each day's KPIs to show when the figures stabilize.

    Each of the ``ages`` is an offset in days from the order day. Only records received before the start of that later
    day are included, as if the KPI job had run at that midnight.
    """
    return history.point_in_time_kpis(*read_feeds(spark, data_dir), ages)
