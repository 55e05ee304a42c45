"""Boundary tests for the alert rules, using synthetic time series and hand-computed expected results."""

from datetime import date

from tests.support import to_multiset, delivery, placed, collect_row_multiset


def make_daily_orders(volumes, **overrides):
    """Build order records from a mapping of day to order count."""
    return [
        placed(f"{day} {n} {overrides}", day, **overrides)
        for day, volume in volumes.items()
        for n in range(volume)
    ]


def test_logs_every_volume_drop_over_40_percent(run):
    volumes = {
        "01-17": 51,
        "01-18": 28,
        "02-04": 44,
        "02-05": 10,
        "02-06": 56,
        "02-07": 33,
        "02-23": 38,
        "02-24": 18,
    }
    alerts = run("volume_drop_alerts", make_daily_orders(volumes))
    assert collect_row_multiset(
        alerts, "date", "current_value", "previous_value", "pct_change"
    ) == to_multiset(
        [
            (date(2024, 1, 18), 28, 51.0, -0.451),
            (date(2024, 2, 5), 10, 44.0, -0.7727),
            (date(2024, 2, 7), 33, 56.0, -0.4107),
            (date(2024, 2, 24), 18, 38.0, -0.5263),
        ]
    )


def test_supplier_volume_is_compared_with_its_previous_active_day(run):
    orders = make_daily_orders(
        {"01-01": 5, "01-02": 3, "01-20": 1}
    ) + make_daily_orders({"01-01": 9, "01-19": 1}, supplier_id=None)
    expected = [("S1", date(2024, 1, 20), date(2024, 1, 2), 1, 3, -0.6667)]
    assert collect_row_multiset(run("supplier_volume_alerts", orders)) == to_multiset(
        expected
    )


def test_outage_alerts_only_on_first_day(run):
    orders = make_daily_orders({"01-01": 4, "01-02": 2}) + make_daily_orders(
        {"01-05": 1}, plant_id=None
    )
    assert collect_row_multiset(run("calendar_volume_alerts", orders)) == to_multiset(
        [
            ("P1", date(2024, 1, 2), 2, 4, -0.5, False),
            ("P1", date(2024, 1, 3), 0, 2, -1.0, True),
        ]
    )


def test_weekday_baseline_is_four_week_median_starting_on_day_29(run):
    alerts = run(
        "weekday_baseline_alerts",
        make_daily_orders({"01-01": 9, "01-08": 4, "01-15": 3, "01-29": 2}),
    )
    assert collect_row_multiset(alerts) == to_multiset(
        [("P1", date(2024, 1, 29), 2, 3.5, -0.4286)]
    )


def test_weekly_on_time_rate_drop_of_exactly_40_percent_does_not_alert(run):
    weeks = {"01-07": (1, 1), "01-08": (5, 3), "01-15": (3, 1), "01-29": (1, 0)}
    orders = {
        day: make_daily_orders({day: volume}) for day, (volume, _) in weeks.items()
    }
    on_time_ids = [
        record["order_id"]
        for day, (_, on_time) in weeks.items()
        for record in orders[day][:on_time]
    ]
    alerts = run(
        "on_time_rate_alerts",
        sum(orders.values(), []),
        [delivery(order_id, order_id) for order_id in on_time_ids],
    )
    assert collect_row_multiset(alerts) == to_multiset(
        [("S1", date(2024, 1, 15), 3, 1 / 3, 0.6)]
    )


def test_alert_causes_rank_top_five_drops_with_nulls_last_on_ties(run):
    drops = {"A": 1, "B": 1, "C": 1, "D": 1, None: 3, "Z": 3}
    orders = [
        record
        for plant, drop in drops.items()
        for record in make_daily_orders({"01-01": drop}, plant_id=plant)
    ]
    causes = run(
        "alert_causes", orders + make_daily_orders({"01-03": 2}, plant_id="new")
    ).where("dimension = 'plant_id'")
    assert collect_row_multiset(
        causes, "driver_rank", "member", "share_of_drop"
    ) == to_multiset(
        [
            (1, "Z", 0.375),
            (2, None, 0.375),
            (3, "A", 0.125),
            (4, "B", 0.125),
            (5, "C", 0.125),
        ]
    )


def test_sweep_counts_drops_strictly_exceeding_each_threshold(run):
    sweep = run(
        "alert_threshold_sweep",
        make_daily_orders({"01-01": 10, "01-02": 5, "01-09": 4}, material_id=None),
    ).collect()
    alert_counts = {10: 2, 20: 1, 30: 1, 40: 1}
    assert to_multiset(sweep) == to_multiset(
        (
            scope,
            percent,
            *(
                (0, 0, 0)
                if scope == "material_id"
                else (2, alert_counts.get(percent, 0), percent in alert_counts)
            ),
        )
        for scope in ("total", "plant_id", "supplier_id", "material_id")
        for percent in range(10, 100, 10)
    )
