"""Tests that each estimate matches the exact result within its stated error bound."""

import math

import pytest
from pyspark.sql.functions import lit

from dockledger import catalog
from dockledger.estimates import queries
from dockledger.feeds import ORDERS
from dockledger.operators.sampling import RANDOM_KEY_BITS, ticket
from dockledger.sources.tables import read_feed
from tests.support import (
    to_multiset,
    connect_duckdb,
    collect_row_multiset,
    run_cross_check_query,
)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = connect_duckdb(data_dir).sql("""
        SELECT plant_id, period, period_start, count(*), count(DISTINCT order_id), count(DISTINCT material_id)
        FROM (
            SELECT *, unnest(['day', 'month', 'all']) AS period,
                   unnest([received_at::DATE, date_trunc('month', received_at)::DATE, NULL]) AS period_start
            FROM factory_orders_raw
        )
        GROUP BY ALL
        """)
    expected = {
        row[:3]: (
            row[3],
            *[pytest.approx(n, abs=0.05 * n + 1) if n else 0 for n in row[4:]],
        )
        for row in exact.fetchall()
    }
    assert {
        row[:3]: row[3:]
        for row in queries.approx_distinct_rollup(spark, data_dir).collect()
    } == expected


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    clean = run_cross_check_query(data_dir, "clean_orders").query("has_delivery == 1")
    lead_times = (
        (clean.delivery_date - clean.order_date)
        .dt.total_seconds()
        .groupby(clean.plant_id.map(repr))
        .agg(sorted)
    )
    estimates = queries.approx_lead_time_quantiles(spark, data_dir).collect()
    assert {repr(row.plant_id): row.deliveries for row in estimates} == lead_times.map(
        len
    ).to_dict()
    for row in estimates:
        values = lead_times[repr(row.plant_id)]
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[2:]):
            min_rank = max(1, math.floor((quantile - 0.005) * len(values)))
            max_rank = min(len(values), math.ceil((quantile + 0.005) * len(values)))
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


@pytest.mark.parametrize("share", [0.01, 0.0002])
def test_reports_all_heavy_hitters_and_no_infrequent_keys(spark, data_dir, share):
    exact = connect_duckdb(data_dir).sql("""
        SELECT feed, name, key, count(*), sum(count(*)) OVER (PARTITION BY feed, name)
        FROM (
            SELECT 'orders' AS feed, name, key
            FROM factory_orders_raw UNPIVOT (key FOR name IN (order_id, supplier_id, material_id))
            UNION ALL
            SELECT 'deliveries', 'order_id', order_id FROM factory_deliveries_raw WHERE order_id IS NOT NULL
        )
        GROUP BY feed, name, key
        """)
    counts = {row[:3]: row[3:] for row in exact.fetchall()}
    reported = {
        row[:3]: row[3:]
        for row in queries.approx_heavy_keys(spark, data_dir, share).collect()
    }
    assert {
        key for key, (count, total) in counts.items() if count >= share * total
    } <= reported.keys()
    for key, estimate in reported.items():
        count, total = counts[key]
        assert count >= 0.8 * share * total
        assert estimate == (pytest.approx(count, abs=0.2 * share * total), total)


def test_orphan_screen_has_no_false_positives_and_high_recall(spark, data_dir):
    orphans = run_cross_check_query(data_dir, "orphan_deliveries").dropna(
        subset="order_id"
    )
    detected = queries.approx_orphan_screen(spark, data_dir).toPandas()
    assert sorted(detected.seq) == sorted(
        orphans.seq[orphans.order_id.isin(detected.order_id)]
    )
    assert detected.order_id.nunique() >= 0.98 * orphans.order_id.nunique() - 3


def test_kpi_estimate_matches_exact_result_for_sampled_orders(spark, data_dir):
    random_value = ticket(["order_id"], 42, "estimate") / lit(2.0**RANDOM_KEY_BITS)
    sampled_ids = (
        read_feed(spark, data_dir, ORDERS)
        .where(random_value < 0.1)
        .select("order_id")
        .toPandas()
        .order_id
    )
    orders = run_cross_check_query(data_dir, "first_deliveries")
    orders["month"] = [day.date().replace(day=1) for day in orders.order_day]
    sample = (
        orders[orders.order_id.isin(sampled_ids)]
        .groupby("month")
        .any_on_time.agg(["size", "mean"])
    )
    expected = to_multiset(
        (month, size, 10 * size, on_time_rate)
        for month, size, on_time_rate in sample.itertuples()
    )
    assert (
        collect_row_multiset(queries.sampled_kpi_estimate(spark, data_dir)) == expected
    )
    for month, total_orders in orders.groupby("month").size().items():
        assert (
            abs(sample["size"].get(month, 0) - total_orders / 10)
            <= 1.5 * math.sqrt(total_orders) + 2
        )


@pytest.mark.parametrize("name", catalog.discover_queries("estimates"))
def test_empty_feeds_produce_no_estimates(spark, empty_dir, name):
    assert getattr(queries, name)(spark, empty_dir).collect() == []
