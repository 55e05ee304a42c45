"""Tests for the KPI impact of alternative cleaning rules, using synthetic records and hand-computed results."""

from datetime import date

from dockledger.feeds import DELIVERIES, ORDERS
from dockledger.quality import impact
from tests.support import (
    to_multiset,
    delivery,
    order,
    make_raw_feed_df,
    collect_row_multiset,
)


def test_latest_update_rule_ignores_stale_duplicates(spark):
    orders = [
        order(
            "A", expected_delivery_date="2024-01-03", updated_at="2024-01-02 00:00:00"
        ),
        order("A"),
        order("A", updated_at=None),
        order("B", order_date="2024-01-02 08:00:00"),
    ]
    feeds = make_raw_feed_df(spark, ORDERS, orders), make_raw_feed_df(
        spark, DELIVERIES, [delivery("d1", "A")]
    )
    assert collect_row_multiset(impact.latest_update_impact(*feeds)) == to_multiset(
        [
            (date(2024, 1, 1), 1, 1, 1.0, 0.0, 1, 1, 0.0, 2.0, True),
            (date(2024, 1, 2), 1, 0, 0.0, None, 1, 0, 0.0, None, False),
        ]
    )


def test_repairs_recover_malformed_order_date_and_delivery_join_key(spark):
    orders = make_raw_feed_df(
        spark,
        ORDERS,
        [order("PO1", order_date="01.01.2024 08:00"), order("PO2", order_date="tbd")],
    )
    deliveries = make_raw_feed_df(
        spark, DELIVERIES, [delivery("d1", "po-1"), delivery("d2", "PO3")]
    )
    assert collect_row_multiset(
        impact.repair_impact(orders, deliveries)
    ) == to_multiset([(date(2024, 1, 1), None, None, None, None, 1, 1, 1.0, 0.0, True)])
