"""Tests for the data quality reports, using synthetic edge cases with hand-computed expected results."""

from dockledger.feeds import DELIVERIES, ORDERS
from dockledger.quality import rejects
from tests.support import (
    to_multiset,
    delivery,
    order,
    placed,
    make_raw_feed_df,
    collect_row_multiset,
)

NEXT_DAY = "2024-01-02 00:00:00"
DIRTY_ORDERS = [
    order("A", status="raw "),
    order("A", quantity=20),
    order("B"),
    order("B", quantity=-5, supplier_id=None, order_date="soon", received_at=NEXT_DAY),
    order("C", order_date="soon", expected_delivery_date=None),
    order("D", expected_delivery_date="2024-02-30"),
    order(None, quantity=None),
    order("E", quantity=1),
]
DIRTY_DELIVERIES = [
    delivery("d1", "Z", delivered_quantity=0),
    delivery("d1", "A"),
    delivery("d2", None, delivered_quantity=-1),
    delivery("d3", None, delivery_date=None),
    delivery("d4", "Z", delivery_date="later"),
    delivery("d5", "a"),
    delivery("d6", "B"),
    delivery(None, "A"),
]


def test_failed_rows_treat_null_ids_as_equal_and_null_quantities_as_valid(run):
    assert collect_row_multiset(
        run("dq_failed_rows", DIRTY_ORDERS, DIRTY_DELIVERIES), "check_name", "seq"
    ) == to_multiset(
        [("duplicate_order_id_check", 2), ("duplicate_order_id_check", 4)]
        + [("missing_supplier_id_check", 4), ("invalid_order_quantity_check", 4)]
        + [("orphan_delivery_check", seq) for seq in (1, 5, 6)]
    )
    assert collect_row_multiset(
        run("orphan_deliveries", DIRTY_ORDERS[:6], DIRTY_DELIVERIES), "seq"
    ) == to_multiset(zip((1, 3, 4, 5, 6)))


def test_daily_trend_counts_duplicate_on_its_received_day(run):
    trend = run("dq_daily_trend", DIRTY_ORDERS, DIRTY_DELIVERIES).where(
        "check_name NOT LIKE 'invalid%'"
    )
    actual = trend.selectExpr(
        "day(received_day)",
        "left(check_name, 6)",
        "rows_checked",
        "failed_share",
        "status",
    )
    assert collect_row_multiset(actual) == to_multiset(
        [
            (1, "duplic", 7, 1 / 7, "FAIL"),
            (1, "missin", 7, 0.0, "PASS"),
            (2, "duplic", 1, 1.0, "FAIL"),
            (2, "missin", 1, 1.0, "FAIL"),
            (5, "orphan", 8, 0.375, "FAIL"),
        ]
    )


def test_every_order_row_is_valid_or_rejected_for_first_failed_check(run):
    assert collect_row_multiset(
        run("valid_orders", DIRTY_ORDERS), "seq"
    ) == to_multiset([(2,), (8,)])
    assert collect_row_multiset(
        run("order_rejects", DIRTY_ORDERS), "seq", "reason", "hides_valid_copy"
    ) == to_multiset(
        [
            (1, "SUPERSEDED", False),
            (3, "SUPERSEDED", False),
            (4, "BAD_QUANTITY", True),
            (5, "BAD_ORDER_DATE", False),
            (6, "BAD_EXPECTED_DATE", False),
            (7, "MISSING_ID", False),
        ]
    )


def test_every_delivery_row_is_valid_or_rejected_for_first_failed_check(run):
    reasons = [
        "SUPERSEDED",
        "BAD_QUANTITY",
        "MISSING_ORDER_ID",
        "BAD_DATE",
        "ORPHAN",
        "ORDER_REJECTED",
        "MISSING_ID",
    ]
    rejected_df = run("delivery_rejects", DIRTY_ORDERS, DIRTY_DELIVERIES)
    assert collect_row_multiset(rejected_df, "seq", "reason") == to_multiset(
        zip((1, 3, 4, 5, 6, 7, 8), reasons)
    )


def test_rejected_rows_keep_their_raw_values(spark):
    orders = make_raw_feed_df(spark, ORDERS, DIRTY_ORDERS)
    deliveries = make_raw_feed_df(spark, DELIVERIES, DIRTY_DELIVERIES)
    assert collect_row_multiset(
        rejects.rejected_orders(orders), *orders.columns
    ) == collect_row_multiset(orders.where("seq NOT IN (2, 8)"))
    rejected_df = rejects.rejected_deliveries(orders, deliveries)
    assert collect_row_multiset(
        rejected_df, *deliveries.columns
    ) == collect_row_multiset(deliveries.where("seq <> 2"))


def test_row_counts_and_quantities_reconcile_across_stages(run):
    stages = ("raw", "deduplicated", "positive", "complete", "matched")
    expected_totals = {
        "orders": [(8, 56, 0), (6, 36, 2), (4, 41, 2), (2, 21, 2), (1, 20, 1)],
        "deliveries": [(8, 59, 0), (7, 59, 1), (6, 60, 1), (3, 30, 3), (1, 10, 2)],
    }
    assert collect_row_multiset(
        run("row_reconciliation", DIRTY_ORDERS, DIRTY_DELIVERIES)
    ) == to_multiset(
        (feed, stage, *row)
        for feed, rows in expected_totals.items()
        for stage, row in zip(stages, rows)
    )


def test_detects_injected_defects_with_counts_rounded_half_to_even(run):
    orders = [order(f"O{n}") for n in range(150)] + DIRTY_ORDERS[2:7]
    report = run("defect_detection_drill", orders, [delivery("d", "O1")])
    assert collect_row_multiset(
        report.selectExpr(
            "left(check_name, 6)", "failed_before", "injected", "failed_after"
        )
    ) == to_multiset(
        [
            ("duplic", 0, 4, 4),
            ("missin", 0, 3, 3),
            ("invali", 0, 2, 2),
            ("orphan", 0, 5, 5),
        ]
    )


def test_duplicate_conflicts_list_differing_columns(run):
    orders = [order("A", plant_id=None)] * 2 + [
        order("B"),
        order("B", status="open", plant_id=None),
        order("B"),
    ]
    conflicts = run(
        "duplicate_conflicts", [*orders, order("C"), order(None), order(None)]
    )
    assert collect_row_multiset(conflicts) == to_multiset(
        [("A", 2, 1, 1, 2, ""), ("B", 3, 2, 3, 5, "plant_id,status")]
    )


def test_overwrite_is_stale_only_if_last_record_is_strictly_older(run):
    newer = {"updated_at": "2024-01-01 09:00:01"}
    orders = [
        order("A", **newer),
        order("A", quantity=None, **newer),
        order("A"),
        order("B", status="x", **newer),
    ]
    orders += [
        order("B"),
        order("C"),
        order("C"),
        order("D", **newer),
        order("D", updated_at="?"),
    ]
    assert collect_row_multiset(run("stale_overwrites", orders)) == to_multiset(
        [("A", 3, 2, 1, True), ("B", 5, 4, 1, False)]
    )


def test_suspected_double_entries_are_at_most_600_seconds_apart(run):
    times = {"B": "08:00:00", "A": "08:00:00", "C": "08:10:00", "D": "08:20:01"}
    orders = [
        order(order_id, order_date=f"2024-01-01 {time}")
        for order_id, time in times.items()
    ]
    orders += [
        order("E", quantity=11),
        order("F", plant_id=None),
        order("G", plant_id=None),
        order("A"),
    ]
    assert collect_row_multiset(run("suspected_double_entries", orders)) == to_multiset(
        [("B", "A", 0), ("C", "B", 600)]
    )


def test_orphan_repair_is_suggested_only_for_unique_match(run):
    orders = [
        order("PO1"),
        order("PO1"),
        order("PO2"),
        order("po-2", quantity=0),
        order("--"),
    ]
    deliveries = [
        delivery("d", order_id) for order_id in (" po-1", "PO 2", "?", "PO1", None)
    ]
    repairs = run("orphan_repair_candidates", orders, deliveries)
    assert collect_row_multiset(
        repairs, "seq", "candidates", "suggested_order_id"
    ) == to_multiset([(1, 1, "PO1"), (2, 2, None), (3, 0, None)])


def test_timeline_checks_flag_only_strictly_out_of_order_timestamps(run):
    orders = [
        order(
            "A", expected_delivery_date="2023-12-31", updated_at="2024-01-01 07:59:58"
        ),
        order("B", expected_delivery_date="2024-01-01", updated_at=None),
    ]
    deliveries = [
        delivery("d1", "A", delivery_date="2024-01-01 07:59:59"),
        delivery("d2", "A", updated_at="2024-01-05 07:59:00"),
        delivery("d3", "B", delivery_date="2024-01-01 08:00:00"),
    ]
    assert collect_row_multiset(
        run("timeline_checks", orders, deliveries)
    ) == to_multiset(
        [
            ("DUE_BEFORE_ORDER", "A", None, 86400),
            ("UPDATED_BEFORE_ORDER", "A", None, 2),
            ("DELIVERED_BEFORE_ORDER", "A", "d1", 1),
            ("UPDATED_BEFORE_DELIVERY", "A", "d2", 60),
        ]
    )


def test_record_is_behind_watermark_when_lag_exceeds_24_hours(run):
    update_times = [
        "2024-01-01 10:00:05",
        "2023-12-31 10:00:05",
        "2023-12-31 10:00:04",
        "2024-01-01 09:59:00",
        "never",
    ]
    lags = run(
        "feed_arrival_lag",
        [order("A", updated_at=updated_at) for updated_at in update_times],
    )
    assert collect_row_multiset(lags.drop("received_day")) == to_multiset(
        [("orders", 4, 60, 86396, 1)]
    )


def test_infers_double_for_integers_with_nulls_and_string_for_padded_values(run):
    lines = [
        ("a.csv", line_number, line)
        for line_number, line in enumerate(
            ["a,b,c,d,a", "1,2,3.5, 4,x", "-1,NA,3,4", 'x,"']
        )
    ]
    types = run("infer_csv_types", order_lines=[*lines, ("empty.csv", 1, "a")])
    assert collect_row_multiset(
        types, "column_name", "inferred_type", "null_count"
    ) == to_multiset(
        [("a", "bigint", 0), ("b", "double", 1), ("c", "double", 0), ("d", "string", 0)]
    )


def test_column_profile_compares_values_as_strings(run):
    orders = [
        order("", quantity=9, status=None),
        order("📦📦", quantity=10, status=None),
        order(None, quantity=None),
    ]
    profile = {row[:2]: row[2:] for row in run("column_profile", orders).collect()}
    assert len(profile) == 15
    assert profile[ORDERS.table, "order_id"] == (3, 1, 2, 2, "", 1)
    assert profile[ORDERS.table, "quantity"] == (3, 1, 2, 2, "10", 1)
    assert profile[DELIVERIES.table, "order_id"] == (0, 0, 0, None, None, 0)


def test_status_audit_suggests_known_label_within_edit_distance_two(run):
    audit = run(
        "status_label_audit",
        [order("A", status=status) for status in ("Open", " open", "op", "o", None)],
    )
    assert collect_row_multiset(audit.drop("feed")) == to_multiset(
        [
            ("open", "OPEN", 2, 2, None),
            ("op", "UNKNOWN", 1, 1, "OPEN"),
            ("o", "UNKNOWN", 1, 1, None),
            (None, "UNKNOWN", 1, 0, None),
        ]
    )


def test_flags_late_status_on_due_date_and_on_time_status_after_due_date(run):
    status_days = [("Late", 5), ("Late", 6), ("On Time", 5), ("ONTIME", 6), ("lost", 6)]
    deliveries = [
        delivery(
            f"d{i}",
            "A",
            delivery_status=status,
            delivery_date=f"2024-01-0{day} 23:00:00",
        )
        for i, (status, day) in enumerate(status_days)
    ]
    report = run(
        "status_versus_delay",
        [order("A"), order("B", supplier_id=None)],
        [*deliveries, delivery("x", "B")],
    )
    assert collect_row_multiset(report) == to_multiset(
        [("S1", 0, 2, 2, 1, 2, 0.5), (None, 1, 0, 0, 0, 0, None)]
    )


def test_quantity_drift_compares_adjacent_months_and_handles_ties(run):
    quantities = {"01": [1, 2, 2, 3], "02": [2, 2], "04": [9]}
    orders = [
        placed(f"{month}{i}", f"{month}-01", quantity=quantity)
        for month in quantities
        for i, quantity in enumerate(quantities[month])
    ]
    assert collect_row_multiset(
        run("quantity_drift", orders), "total_orders", "previous_orders", "distance"
    ) == to_multiset([(2, 4, 0.25)])
