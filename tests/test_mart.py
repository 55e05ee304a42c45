"""Tests for publishing the dashboard mart across multiple runs."""

from dockledger.feeds import DELIVERIES, ORDERS
from dockledger.jobs import mart, queries
from dockledger.plans.layers import build_clean_table
from dockledger.plans.queries import clean_orders
from dockledger.sources.store import Store
from tests.support import (
    to_multiset,
    delivery,
    order,
    make_raw_feed_df,
    collect_row_multiset,
)


def test_surrogate_keys_are_stable_and_publish_is_idempotent(spark, tmp_path):
    def publish(*orders):
        deliveries = make_raw_feed_df(
            spark,
            DELIVERIES,
            [delivery("d1", "B", delivery_date="2024-01-07 23:00:00")],
        )
        mart.publish_mart(
            Store(spark, str(tmp_path)),
            build_clean_table(make_raw_feed_df(spark, ORDERS, orders), deliveries),
        )
        return Store(spark, str(tmp_path))

    publish(
        order("A", supplier_id="S5", order_date="2023-12-31 08:00:00"),
        order("C", supplier_id="gone"),
    )
    for _ in range(2):
        store = publish(
            order("A", supplier_id="S5"),
            order("B", supplier_id="S1"),
            order("C", supplier_id=None),
        )
    assert collect_row_multiset(
        store.read(mart.DIMENSION_TABLES["supplier_id"])
    ) == to_multiset([(0, None), (1, "S5"), (2, "gone"), (3, "S1")])
    assert collect_row_multiset(store.read(mart.CALENDAR), "day_key") == to_multiset(
        zip([20231231, *range(20240101, 20240108)])
    )
    assert collect_row_multiset(
        mart.read_facts(store),
        "order_id",
        "supplier_key",
        "supplier_id",
        "delivery_day_key",
    ) == to_multiset(
        [("A", 1, "S5", None), ("B", 3, "S1", 20240107), ("C", 0, None, None)]
    )


def test_fact_table_matches_clean_table(spark, awkward_dir):
    facts_df = queries.dashboard_mart_job(spark, awkward_dir)
    clean_df = clean_orders(spark, awkward_dir)
    shared_columns = [name for name in facts_df.columns if name in clean_df.columns]
    assert collect_row_multiset(facts_df, *shared_columns) == collect_row_multiset(
        clean_df, *shared_columns
    )


def test_empty_feeds_produce_empty_fact_table(spark, empty_dir):
    assert queries.dashboard_mart_job(spark, empty_dir, runs=[None]).count() == 0
