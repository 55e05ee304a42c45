"""Edge-case tests for the fulfilment reports, using small synthetic datasets and hand-calculated results."""

from datetime import date, datetime

from tests.support import to_multiset, delivery, order, placed, collect_row_multiset


def came(delivery_id, order_id, day, time="08:00:00", **overrides):
    return delivery(
        delivery_id, order_id, delivery_date=f"2024-{day} {time}", **overrides
    )


def test_dedup_keeps_first_record_even_if_invalid_and_groups_null_ids(run):
    orders = [order("A", seq=5), order("A", seq=2, quantity=0), order("a", seq=3)]
    orders += [order(None, seq=9), order(None, seq=7)]
    assert collect_row_multiset(
        run("dedup_keep_first", orders), "seq", "order_id"
    ) == to_multiset([(2, "A"), (3, "a"), (7, None)])


def test_previews_return_first_five_rows_by_position_and_date(run):
    orders = [placed(f"O{day}", f"01-0{day}", seq=100 - day) for day in range(1, 8)]
    first_rows = [(1, "O7"), (2, "O6"), (3, "O5"), (4, "O4"), (5, "O3")]
    assert collect_row_multiset(
        run("preview_first_rows", orders), "position", "order_id"
    ) == to_multiset(first_rows)
    assert [row.date.day for row in run("preview_first_kpis", orders).collect()] == [
        1,
        2,
        3,
        4,
        5,
    ]


def test_csv_exports_are_appended_after_table_rows_in_file_name_order(run):
    lines = [("a.csv", 1, "order_id"), ("a.csv", 2, "A")]
    lines += [("B.csv", 1, "x,order_id"), ("B.csv", 2, '"'), ("B.csv", 3, ",C")]
    appended_df = run(
        "append_order_feeds", [order("A", seq=8), order("Z", seq=4)], order_lines=lines
    )
    expected = [(1, "TABLE", "Z"), (2, "TABLE", "A"), (3, "CSV", "C"), (4, "CSV", "A")]
    assert collect_row_multiset(
        appended_df, "position", "origin", "order_id"
    ) == to_multiset(expected)


def test_cube_distinguishes_null_supplier_from_grand_total(run):
    orders = [order("A"), order("B", supplier_id=None)]
    cube_df = run(
        "kpi_cube", orders, [came("d1", "A", "01-05"), came("d2", "A", "01-08")]
    )
    assert collect_row_multiset(cube_df.where("total_level >= 6")) == to_multiset(
        [
            (6, None, None, "S1", 1, 2, 0.5, 1.5),
            (6, None, None, None, 1, 0, 0.0, None),
            (7, None, None, None, 2, 2, 0.3333, 1.5),
        ]
    )


def test_rolling_window_includes_day_28_and_excludes_day_29(run):
    orders = [
        order("A"),
        placed("B", "01-28"),
        placed("C", "01-29"),
        order("D", supplier_id=None),
    ]
    assert collect_row_multiset(
        run("rolling_supplier_kpi", orders, [came("d1", "A", "01-04")])
    ) == to_multiset(
        [
            ("S1", date(2024, 1, 1), 1, 1, 1.0, -1.0),
            ("S1", date(2024, 1, 28), 2, 1, 0.5, -1.0),
            ("S1", date(2024, 1, 29), 2, 0, 0.0, None),
        ]
    )


def test_tied_suppliers_share_rank_and_previous_rank_is_null_after_skipped_month(run):
    order_dates = {
        "A1": "01-01",
        "B2": "01-01",
        "C3": "01-01",
        "D3": "02-01",
        "E1": "03-01",
    }
    orders = [
        placed(key[0], day, supplier_id=f"S{key[1]}")
        for key, day in order_dates.items()
    ]
    scorecard_df = run(
        "supplier_scorecard", orders, [delivery("d1", "A"), delivery("d2", "B")]
    )
    assert collect_row_multiset(
        scorecard_df.selectExpr(
            "month(order_month)", "supplier_id", "on_time_rank", "previous_rank"
        )
    ) == to_multiset(
        [
            (1, "S1", 1, None),
            (1, "S2", 1, None),
            (1, "S3", 3, None),
            (2, "S3", 1, 3),
            (3, "S1", 1, None),
        ]
    )


def test_partial_deliveries_are_summed_and_complete_order_once(run):
    orders = [order("A"), order("B"), order("C")]
    deliveries = [
        came("d9", "A", "01-05", "23:59:59", delivered_quantity=4),
        came("d10", "A", "01-05", "23:59:59", delivered_quantity=6),
        came("d2", "A", "01-06", delivered_quantity=5),
        came("d3", "B", "01-06", "00:00:00"),
    ]
    fulfilment_df = run("order_fulfilment", orders, deliveries).drop(
        "first_delivery", "last_delivery"
    )
    assert collect_row_multiset(fulfilment_df) == to_multiset(
        [
            ("A", 10, 3, 15, 10, 1.5, True),
            ("B", 10, 1, 10, 0, 1.0, False),
            ("C", 10, 0, 0, 0, 0.0, False),
        ]
    )
    assert collect_row_multiset(
        run("delivery_progress", orders, deliveries).drop("order_id")
    ) == to_multiset(
        [
            ("d10", 1, 6, 4, False),
            ("d9", 2, 10, 0, True),
            ("d2", 3, 15, 0, False),
            ("d3", 1, 10, 0, True),
        ]
    )


def test_overdue_aging_buckets_have_inclusive_bounds(run):
    due_dates = ("04-01", "03-25", "03-24", "03-02", "03-01", "02-01")
    orders = [
        order(day, expected_delivery_date=f"2024-{day}", supplier_id=None)
        for day in due_dates
    ]
    deliveries = [
        came("d1", "03-01", "04-01", "00:00:00"),
        came("d2", "02-01", "03-31", "23:59:59"),
    ]
    assert collect_row_multiset(
        run("overdue_order_aging", orders, deliveries)
    ) == to_multiset([("P1", None, 4, 40, 1, 2, 1, 31)])


def test_backlog_fills_date_gaps_and_never_closes_order_before_order_date(run):
    orders = [order("A"), order("B"), placed("C", "01-02")]
    deliveries = [
        came("d1", "A", "01-04"),
        came("d2", "A", "01-09"),
        came("d3", "C", "01-01"),
    ]
    backlog_df = run("daily_backlog", orders, deliveries)
    assert collect_row_multiset(
        backlog_df.selectExpr("day(date)", "opened", "closed", "backlog")
    ) == to_multiset([(1, 2, 0, 2), (2, 1, 1, 2), (3, 0, 0, 2), (4, 0, 1, 1)])


def test_delay_percentiles_use_nearest_rank_method(run):
    deliveries = [
        came(f"d{n}", "A", f"01-{day:02d}")
        for n, day in enumerate((3, 5, 5, 5, 6, 8, 8, 9, 12, 25))
    ]
    percentiles_df = run(
        "delay_percentiles", [order("A", supplier_id=None)], deliveries
    )
    assert collect_row_multiset(percentiles_df) == to_multiset(
        [(None, 10, -2, 1, 7, 20, 20)]
    )


def test_coverage_curve_censors_undelivered_orders_at_current_age(run):
    orders = [
        order("A"),
        order("B"),
        order("C"),
        placed("D", "03-29"),
        placed("E", "04-01"),
    ]
    curve_df = run(
        "delivery_coverage_curve",
        orders,
        [came("d1", "A", "01-03"), came("d2", "B", "01-04")],
    )
    assert collect_row_multiset(curve_df) == to_multiset(
        [("P1", 2, 4, 1, 0.25), ("P1", 3, 2, 1, 0.625)]
    )


def test_order_history_ignores_status_formatting_but_versions_reverted_values(run):
    changes = [{}, {"status": " OPEN"}, {"supplier_id": None}, {}]
    orders = [
        order("A", received_at=f"2024-01-0{day}", **change)
        for day, change in enumerate(changes, 1)
    ]
    jan_1, jan_3, jan_4 = (datetime(2024, 1, day) for day in (1, 3, 4))
    assert collect_row_multiset(
        run("order_history", orders), "version_no", "seq", "valid_from", "valid_to"
    ) == to_multiset([(1, 1, jan_1, jan_3), (2, 3, jan_3, jan_4), (3, 4, jan_4, None)])


def test_promised_date_is_effective_from_received_at_inclusive(run):
    orders = [
        order("A"),
        order(
            "A", expected_delivery_date="2024-01-10", received_at="2024-01-07 08:00:00"
        ),
    ]
    deliveries = [
        came("d1", "A", "01-01"),
        came("d2", "A", "01-07", "07:59:59"),
        came("d3", "A", "01-07"),
    ]
    delays_df = run("delay_against_known_promise", orders, deliveries)
    assert collect_row_multiset(
        delays_df, "delivery_id", "first_delay", "known_delay", "final_delay"
    ) == to_multiset([("d1", -4, None, -9), ("d2", 2, 2, -3), ("d3", 2, -3, -3)])


def test_record_received_exactly_at_cutoff_counts_toward_next_cutoff(run):
    orders = [order("A"), order("B", received_at="2024-01-02")]
    orders += [order("B", quantity=0, received_at="2024-01-28 23:59:59")]
    restated_df = run(
        "kpi_restatements", orders, [came("d1", "A", "01-04", received_at="2024-01-08")]
    )
    assert collect_row_multiset(restated_df.drop("date")) == to_multiset(
        [(1, 1, 0, 0.0, None), (7, 2, 0, 0.0, None), (28, 1, 1, 1.0, -1.0)]
    )
