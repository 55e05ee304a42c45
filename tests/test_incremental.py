"""Tests for incremental table loads with corrections, failures and replays."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit, pmod, udf

from dockledger import crosscheck
from dockledger.feeds import DELIVERIES, ORDERS
from dockledger.incremental import latest, ledger, loads, tables
from dockledger.plans.layers import build_clean_table
from dockledger.sources.store import Store
from dockledger.sources.tables import read_feeds
from tests.support import (
    to_multiset,
    connect_duckdb,
    delivery,
    make_df,
    order,
    make_raw_feed_df,
    collect_row_multiset,
)

FEBRUARY = "2024-02-01 00:00:00"


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


@pytest.fixture
def feeds(spark):
    """Return feeds whose February updates change order B's date and reassign delivery d1 from order A to C."""
    orders = [
        order("A"),
        order("B", order_date="2024-01-02 08:00:00"),
        order("C", order_date="2024-01-03 08:00:00"),
        order("D", order_date="2023-12-30 08:00:00"),
        order("B", order_date="2024-01-04 08:00:00", received_at=FEBRUARY),
    ]
    deliveries = [delivery("d1", "A"), delivery("d1", "C", received_at=FEBRUARY)]
    return make_raw_feed_df(spark, ORDERS, orders), make_raw_feed_df(
        spark, DELIVERIES, deliveries
    )


@pytest.fixture
def january(feeds):
    return [loads.received_before(raw_df, FEBRUARY) for raw_df in feeds]


def test_load_is_applied_exactly_once_after_crash_and_replay(
    spark, tmp_path, store, feeds
):
    def crash_in_second_load(store, batch_df):
        latest.register_orders(store, batch_df)
        if store.marks["watermark"] == FEBRUARY:
            raise OSError("stopped")

    with pytest.raises(OSError, match="stopped"):
        loads.catch_up_by_month(store, feeds[:1], crash_in_second_load)
    resumed_store = Store(spark, str(tmp_path))
    assert loads.pending_months(resumed_store, feeds[:1]) == [datetime(2024, 2, 1)]
    for _ in range(2):
        loads.apply_load(
            resumed_store, feeds[:1], datetime(2024, 2, 1), latest.register_orders
        )
    latest_orders = collect_row_multiset(
        latest.read_register(resumed_store), "order_id", "seq", "copies"
    )
    assert latest_orders == to_multiset(
        [("A", 1, 1), ("B", 5, 2), ("C", 3, 1), ("D", 4, 1)]
    )


def test_kpi_merge_recomputes_only_affected_days_and_deletes_empty_days(store, feeds):
    loads.catch_up_by_month(store, feeds, tables.merge_into_kpis)
    assert collect_row_multiset(
        store.read(tables.DAILY_KPI),
        "date",
        "total_deliveries",
        "revisions",
        "last_changed",
    ) == to_multiset(
        [
            (date(2023, 12, 30), 0, 1, date(2024, 1, 1)),
            (date(2024, 1, 1), 0, 2, date(2024, 2, 1)),
            (date(2024, 1, 3), 1, 2, date(2024, 2, 1)),
            (date(2024, 1, 4), 0, 1, date(2024, 2, 1)),
        ]
    )


def test_monthly_loads_scan_feeds_twice_in_total(spark, store, feeds):
    rows_scanned = spark.sparkContext.accumulator(0)
    counting_udf = udf(
        lambda seq: rows_scanned.add(1) or True, "boolean"
    ).asNondeterministic()
    loads.catch_up_by_month(
        store,
        [raw_df.where(counting_udf("seq")) for raw_df in feeds],
        tables.merge_into_kpis,
    )
    assert rows_scanned.value == 2 * sum(raw_df.count() for raw_df in feeds)


def test_monthly_loads_assign_edge_case_rows_to_correct_batch(
    spark, store, monkeypatch
):
    monkeypatch.setattr(loads, "MONTHS_PER_SCAN", 2)
    monthly_orders = [
        [
            order(None, seq=1),
            order("", seq=2, quantity=None, received_at="2024-01-31 23:59:59.999999"),
        ],
        [order("A", seq=3, order_date=None, received_at=FEBRUARY)] * 2,
        [order("A", seq=4, received_at="2025-01-01 00:00:00")],
    ]
    monthly_deliveries = [[], [delivery(None, None, seq=1, received_at=FEBRUARY)], []]
    monthly_feeds = ((ORDERS, monthly_orders), (DELIVERIES, monthly_deliveries))
    feeds = [
        make_raw_feed_df(spark, feed, sum(months, [])) for feed, months in monthly_feeds
    ]
    batches = []
    for _ in range(2):
        loads.catch_up_by_month(
            store,
            feeds,
            lambda _, *dfs: batches.append([collect_row_multiset(df) for df in dfs]),
        )
    assert batches == [
        [
            collect_row_multiset(make_raw_feed_df(spark, feed, months[i]))
            for feed, months in monthly_feeds
        ]
        for i in range(3)
    ]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_initial_load_skips_ledger_lookups(store, january, monkeypatch):
    lookup_keys = []
    monkeypatch.setattr(
        ledger, "in_ranges_of", lambda df, key: lookup_keys.append(key) or lit(True)
    )
    loads.catch_up_in_one_load(store, january, tables.merge_into_kpis)
    assert lookup_keys == []
    assert collect_row_multiset(
        store.read(tables.DAILY_KPI), "date", "total_orders", "total_deliveries"
    ) == to_multiset(
        [
            (date(2023, 12, 30), 1, 0),
            (date(2024, 1, 1), 1, 1),
            (date(2024, 1, 2), 1, 0),
            (date(2024, 1, 3), 1, 0),
        ]
    )


def test_reinserted_day_retains_earlier_revisions(spark, store):
    orders = [
        order("A"),
        order("A", quantity=0, received_at=FEBRUARY),
        order("A", received_at="2024-03-01 00:00:00"),
    ]
    feeds = make_raw_feed_df(spark, ORDERS, orders), make_raw_feed_df(
        spark, DELIVERIES, []
    )
    loads.catch_up_by_month(store, feeds, tables.merge_into_kpis)
    assert collect_row_multiset(
        store.read(tables.DAILY_KPI), "revisions", "last_changed"
    ) == to_multiset([(2, date(2024, 3, 1))])


def test_merge_logs_changes_and_rewrites_only_affected_partitions(
    store, feeds, january
):
    loads.catch_up_in_one_load(store, january, tables.merge_into_clean)
    unaffected_dirs = store.folders(tables.CLEAN, [date(2023, 12, 30)])
    for _ in range(2):
        loads.catch_up_in_one_load(store, feeds, tables.merge_into_clean)
    assert collect_row_multiset(
        tables.read_changes_after(store, 1), "change", "order_id", "delivery_id"
    ) == to_multiset(
        [
            ("DELETE", "A", "d1"),
            ("INSERT", "A", None),
            ("UPDATE", "B", None),
            ("DELETE", "C", None),
            ("INSERT", "C", "d1"),
        ]
    )
    assert collect_row_multiset(store.read(tables.CLEAN)) == collect_row_multiset(
        build_clean_table(*feeds)
    )
    assert store.folders(tables.CLEAN, [date(2023, 12, 30)]) == unaffected_dirs


@pytest.mark.parametrize("merge", [tables.upsert_clean, tables.merge_into_clean])
def test_initial_load_writes_clean_rows_without_materializing_intermediates(
    store, feeds, monkeypatch, merge
):
    materialize_calls = []
    monkeypatch.setattr(
        tables, "materialize", lambda df: materialize_calls.append(df.columns) or df
    )
    loads.catch_up_in_one_load(store, feeds, merge)
    expected = collect_row_multiset(build_clean_table(*feeds))
    assert materialize_calls == []
    assert collect_row_multiset(store.read(tables.CLEAN)) == expected
    inserts = collect_row_multiset(
        tables.read_changes_after(store, 0).where("change = 'INSERT'"),
        *tables.CLEAN.columns,
    )
    assert inserts == (
        expected if merge is tables.merge_into_clean else to_multiset([])
    )


def test_incremental_load_skips_materializing_new_records_and_computes_key_ranges_once(
    spark, store, feeds, monkeypatch
):
    loads.catch_up_in_one_load(store, feeds, tables.upsert_clean)
    materialize = tables.materialize
    in_ranges_of = ledger.in_ranges_of
    materialized_dfs = []
    lookup_keys = []
    monkeypatch.setattr(
        tables,
        "materialize",
        lambda df: materialized_dfs.append(result := materialize(df)) or result,
    )
    monkeypatch.setattr(
        ledger,
        "in_ranges_of",
        lambda df, key: lookup_keys.append(key) or in_ranges_of(df, key),
    )
    orders = make_raw_feed_df(spark, ORDERS, [order("E", seq=6)])
    deliveries = make_raw_feed_df(
        spark, DELIVERIES, [delivery("d2", "E", seq=3), delivery("d3", "D", seq=4)]
    )
    with store.transaction():
        tables.upsert_clean(store, orders, deliveries)
    [materialized_row] = [
        row
        for df in materialized_dfs
        if "change" not in df.columns
        for row in df.collect()
    ]
    assert materialized_row.order_id == "D"
    assert sorted(lookup_keys) == ["delivery_id", "order_id", "order_id"]


def test_clean_table_matches_batch_result_after_edge_case_loads(spark, store):
    first_orders = [
        order("A", seq=1),
        order("B", seq=2),
        order("", seq=3),
        order(None, seq=4),
    ]
    later_orders = [
        order("A", seq=5, plant_id=None),
        order("", seq=6, quantity=None),
        order("late", seq=7),
    ]
    first_deliveries = [
        delivery(f"d{seq}", key, seq=seq)
        for seq, key in enumerate(["A", "A", "B", "", "late", None])
    ]
    later_deliveries = [
        delivery("d0", None, seq=6),
        delivery("d2", "late", seq=7),
        delivery(None, "B", seq=8),
    ]
    for orders, deliveries in (
        (first_orders, first_deliveries),
        (later_orders * 2, later_deliveries * 2),
        ([], []),
    ):
        with store.transaction():
            tables.upsert_clean(
                store,
                make_raw_feed_df(spark, ORDERS, orders),
                make_raw_feed_df(spark, DELIVERIES, deliveries),
            )
    assert collect_row_multiset(
        store.read(tables.CLEAN), "order_id", "plant_id", "delivery_id"
    ) == to_multiset(
        [
            ("A", None, "d1"),
            ("B", "P1", None),
            ("late", "P1", "d2"),
            ("late", "P1", "d4"),
        ]
    )


def test_backfill_overwrites_only_partitions_in_date_range(store, feeds, january):
    tables.rebuild_clean(store, *january)
    unaffected_dirs = store.folders(tables.CLEAN, [date(2024, 1, 1)])
    for _ in range(2):
        tables.backfill_clean(store, *feeds, date(2024, 1, 2), date(2024, 1, 3))
    assert collect_row_multiset(
        store.read(tables.CLEAN), "order_id", "delivery_id"
    ) == to_multiset([("A", "d1"), ("C", "d1"), ("D", None)])
    assert store.folders(tables.CLEAN, [date(2024, 1, 1)]) == unaffected_dirs


def test_backfill_ignores_records_past_watermark(store, feeds, january):
    loads.catch_up_in_one_load(store, january, tables.upsert_clean)
    tables.backfill_clean(store, *feeds, date(2024, 1, 2), date(2024, 1, 4))
    assert collect_row_multiset(store.read(tables.CLEAN)) == collect_row_multiset(
        build_clean_table(*january)
    )


def test_load_after_backfilling_empty_store_creates_no_duplicates(store, feeds):
    tables.backfill_clean(store, *feeds, date(2024, 1, 1), date(2024, 1, 4))
    loads.catch_up_in_one_load(store, feeds, tables.upsert_clean)
    assert collect_row_multiset(store.read(tables.CLEAN)) == collect_row_multiset(
        build_clean_table(*feeds)
    )


def test_alerts_are_withdrawn_and_reactivated_without_duplicates(spark, store):
    def make_alerts_df(run_no, *days):
        metrics = {"current_value": run_no, "previous_value": 9, "pct_change": -0.5}
        columns = {name: [value] * len(days) for name, value in metrics.items()}
        return make_df(spark, date=[date(2024, 1, day) for day in days], **columns)

    for run_no, days in ((1, (1, 2)), (2, (2, 3)), (2, (2, 3)), (3, (1, 3))):
        tables.merge_alerts(store, run_no, make_alerts_df(run_no, *days))
    assert collect_row_multiset(
        store.read(tables.ALERTS), "first_run", "last_run", "state", "current_value"
    ) == to_multiset([(1, 3, "ACTIVE", 3), (1, 2, "WITHDRAWN", 2), (2, 3, "ACTIVE", 3)])


def test_load_appends_only_changes_to_ledger(spark, store, feeds, january):
    loads.catch_up_in_one_load(store, january, tables.merge_into_kpis)
    orders_ledger = ledger.ledger_table(ORDERS)
    initial_dirs = store.folders(orders_ledger)
    stale_duplicate_df = make_raw_feed_df(
        spark, ORDERS, [order("C", seq=0, received_at=FEBRUARY)]
    )
    loads.catch_up_in_one_load(
        store, [feeds[0].union(stale_duplicate_df), feeds[1]], tables.merge_into_kpis
    )
    assert set(initial_dirs) < set(store.folders(orders_ledger))
    appended_dfs = [
        store.read(ledger.ledger_table(feed)).where("load_no = 2")
        for feed in (ORDERS, DELIVERIES)
    ]
    assert [
        collect_row_multiset(df, "order_id", "seq", "sign") for df in appended_dfs
    ] == [
        to_multiset([("B", 2, -1), ("B", 5, 1)]),
        to_multiset([("A", 1, -1), ("C", 2, 1)]),
    ]


def test_ledger_write_uses_single_shuffle(store, feeds, monkeypatch, capsys):
    original_write = type(feeds[0]).write
    monkeypatch.setattr(
        type(feeds[0]),
        "write",
        property(lambda df: df.explain() or original_write.fget(df)),
    )
    appended_df = ledger._post_entries(store, ORDERS, feeds[0], 1)
    assert capsys.readouterr().out.count("Exchange") == 1
    assert collect_row_multiset(appended_df, "order_id", "seq") == to_multiset(
        [("A", 1), ("B", 5), ("C", 3), ("D", 4)]
    )


def test_only_hot_keys_are_deduplicated_to_latest_record(spark):
    batch_df = make_raw_feed_df(
        spark, ORDERS, [order("A"), *[order("storm")] * 2_000, order("A")]
    )
    deduplicated_df = ledger._deduplicate_hot_keys(batch_df, "order_id")
    assert collect_row_multiset(deduplicated_df, "order_id", "seq") == to_multiset(
        [("A", 1), ("storm", 2_001), ("A", 2_002)]
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("merge", "table", "statement"),
    [
        (tables.merge_into_kpis, tables.DAILY_KPI, "daily_kpi"),
        (tables.upsert_clean, tables.CLEAN, "clean_orders"),
    ],
    ids=["KPIs", "clean table"],
)
def test_overlapping_loads_converge_to_batch_result(
    spark, store, awkward_dir, monkeypatch, merge, table, statement
):
    monkeypatch.setattr("dockledger.sources.store.FOLDERS_PER_MERGE", 2)
    for remainders in ([2], [0, 2], [1]):
        load_filter = pmod("seq", lit(3)).isin(remainders)
        with store.transaction():
            merge(
                store,
                *[
                    raw_df.where(load_filter)
                    for raw_df in read_feeds(spark, awkward_dir)
                ],
            )
    with connect_duckdb(awkward_dir) as connection:
        expected = connection.sql(crosscheck.statement(statement))
        assert collect_row_multiset(
            store.read(table), *expected.columns
        ) == to_multiset(expected.fetchall())
