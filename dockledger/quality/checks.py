"""The four data-quality checks. They run on raw rows, including duplicates, and treat null ids as equal."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, when

from dockledger.feeds import DELIVERIES, ORDERS
from dockledger.functions.dates import day_of, format_run_time
from dockledger.functions.labels import map_lookup
from dockledger.functions.numbers import total
from dockledger.operators.joins import join_lookup, hint_shuffle_join
from dockledger.operators.reshape import explode_rows, union_all

DUPLICATE_ORDERS = "duplicate_order_id_check"
MISSING_SUPPLIERS = "missing_supplier_id_check"
INVALID_QUANTITIES = "invalid_order_quantity_check"
ORPHAN_DELIVERIES = "orphan_delivery_check"

# Maps each check to the table it applies to, in report order.
CHECKS = {
    DUPLICATE_ORDERS: ORDERS.table,
    MISSING_SUPPLIERS: ORDERS.table,
    INVALID_QUANTITIES: ORDERS.table,
    ORPHAN_DELIVERIES: DELIVERIES.table,
}
RESULT_COLUMNS = {
    "check_name": "string",
    "table_name": "string",
    "failed_count": "bigint",
    "status": "string",
}
REPORT_COLUMNS = {**RESULT_COLUMNS, "check_time": "string"}
ROW_COUNTS = ("order_rows", "missing_suppliers", "invalid_quantities", "delivery_rows")


def is_missing_supplier() -> Column:
    """Return whether an order row's supplier is null. An empty string does not count as missing."""
    return col("supplier_id").isNull()


def has_invalid_quantity() -> Column:
    """Return whether an order row's quantity is zero or negative; false if it is null."""
    return col("quantity").isNotNull() & (col("quantity") <= 0)


def report_order() -> Column:
    """Return a sort key that orders report rows by their position in ``CHECKS``."""
    return map_lookup(
        col("check_name"), {name: index for index, name in enumerate(CHECKS)}
    )


def _status() -> Column:
    return when(col("failed_count") == 0, "PASS").otherwise("FAIL")


def row_count_indicators(orders_raw: DataFrame, deliveries_raw: DataFrame) -> DataFrame:
    """Map each row of both feeds to its ``order_id`` and a 0/1 indicator for each of the ``ROW_COUNTS``."""

    def select_indicators(raw: DataFrame, *flags: Column | bool) -> DataFrame:
        return raw.select(
            "order_id",
            *[
                lit(flag).cast("bigint").alias(name)
                for name, flag in zip(ROW_COUNTS, flags)
            ],
        )

    orders = select_indicators(
        orders_raw, True, is_missing_supplier(), has_invalid_quantity(), False
    )
    return orders.unionByName(
        select_indicators(deliveries_raw, False, False, False, True)
    )


def sum_per_order_id(counts: DataFrame) -> DataFrame:
    """Sum the ``ROW_COUNTS`` columns per order id."""
    return counts.groupBy("order_id").agg(
        *[F.sum(name).alias(name) for name in ROW_COUNTS]
    )


def failure_counts(counts: Mapping[str, Column]) -> dict[str, Column]:
    """Return each check's failed row count for one order id, given that id's ``ROW_COUNTS``."""
    return {
        DUPLICATE_ORDERS: greatest(counts["order_rows"] - 1, lit(0)),
        MISSING_SUPPLIERS: counts["missing_suppliers"],
        INVALID_QUANTITIES: counts["invalid_quantities"],
        ORPHAN_DELIVERIES: when(
            counts["order_rows"] == 0, counts["delivery_rows"]
        ).otherwise(0),
    }


def results_from_totals(totals: DataFrame) -> DataFrame:
    """Unpivot a single row of failure counts into one row per check, with a pass/fail status."""
    rows = explode_rows(
        {"check_name": name, "table_name": table, "failed_count": col(name)}
        for name, table in CHECKS.items()
    )
    return totals.select(rows).withColumn("status", _status())


def check_results(orders_raw: DataFrame, deliveries_raw: DataFrame) -> DataFrame:
    """Run the checks, always returning four rows. Both feeds share one aggregation by order id, avoiding a join."""
    per_id = sum_per_order_id(row_count_indicators(orders_raw, deliveries_raw))
    failures = failure_counts({name: col(name) for name in ROW_COUNTS})
    return results_from_totals(
        per_id.agg(*[total(count).alias(name) for name, count in failures.items()])
    )


def quality_report(
    orders_raw: DataFrame, deliveries_raw: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Return the check results with the run timestamp. Failed checks do not stop the pipeline."""
    return check_results(orders_raw, deliveries_raw).withColumn(
        "check_time", format_run_time(run_time)
    )


def orphan_deliveries(orders_raw: DataFrame, deliveries_raw: DataFrame) -> DataFrame:
    """Return the raw delivery rows whose order id has no match in the raw orders."""
    known_ids = hint_shuffle_join(orders_raw.select("order_id").distinct())
    return join_lookup(deliveries_raw, known_ids, "order_id", "seq", "anti")


def _flag_failed_rows(orders_raw: DataFrame, deliveries_raw: DataFrame) -> DataFrame:
    """Union both feeds and add a failure flag per check. A flag only applies to rows from that check's table.

    Ids with exactly one order row cannot be duplicates or orphans, so they are excluded from the lookup.
    """
    rows = union_all(
        [
            orders_raw.withColumn("table_name", lit(ORDERS.table)),
            deliveries_raw.withColumn("table_name", lit(DELIVERIES.table)),
        ]
    )
    order_seq = when(col("table_name") == ORDERS.table, col("seq"))
    duplicate_or_orphan_ids = (
        rows.groupBy("order_id")
        .agg(
            F.count(order_seq).alias("order_rows"), F.min(order_seq).alias("first_seq")
        )
        .where(col("order_rows") != 1)
    )
    failure_flags = {
        DUPLICATE_ORDERS: col("seq") > col("first_seq"),
        MISSING_SUPPLIERS: is_missing_supplier(),
        INVALID_QUANTITIES: has_invalid_quantity(),
        ORPHAN_DELIVERIES: col("order_rows") == 0,
    }
    return join_lookup(rows, duplicate_or_orphan_ids, "order_id", "seq").withColumns(
        failure_flags
    )


def _unpivot_checks(df: DataFrame, value_name: str) -> DataFrame:
    """Unpivot the check columns, keeping only the checks that apply to each row's table."""
    rows = explode_rows(
        {"check_name": name, "checked": table, value_name: col(name)}
        for name, table in CHECKS.items()
    )
    return df.select("*", rows).where(col("checked") == col("table_name"))


def failed_rows(orders_raw: DataFrame, deliveries_raw: DataFrame) -> DataFrame:
    """Return one row per raw row and failed check. Every record after an order's first counts as a duplicate."""
    row_results = _unpivot_checks(
        _flag_failed_rows(orders_raw, deliveries_raw), "failed"
    )
    return row_results.where("failed").select(
        "check_name", "table_name", "seq", "order_id"
    )


def daily_trend(orders_raw: DataFrame, deliveries_raw: DataFrame) -> DataFrame:
    """Return check results by arrival day. Checks run on the full feeds, so daily counts sum to the report totals."""
    per_day = (
        _flag_failed_rows(orders_raw, deliveries_raw)
        .groupBy("table_name", day_of("received_at").alias("received_day"))
        .agg(
            F.count("*").alias("rows_checked"),
            *[count_if(name).alias(name) for name in CHECKS],
        )
    )
    return _unpivot_checks(per_day, "failed_count").select(
        "received_day",
        "check_name",
        "rows_checked",
        "failed_count",
        (col("failed_count") / col("rows_checked")).alias("failed_share"),
        _status().alias("status"),
    )
