"""Tests for sampling, shuffling and defect injection: exact counts, uniform selection and no unintended changes."""

import math

import numpy as np
import pytest

from dockledger.drills import corruption, queries
from dockledger.feeds import DELIVERIES, ORDERS
from dockledger.operators import defects
from dockledger.operators.sampling import sample_size
from dockledger.plans.layers import parse_date_columns
from dockledger.sources.csv_tables import read_csv_in_order
from dockledger.sources.tables import read_feed
from dockledger.sources.versions import VersionedOutput
from tests.support import (
    to_multiset,
    delivery,
    make_df,
    order,
    make_raw_feed_df,
    collect_row_multiset,
)


def read_records_by_seq(spark, data_dir, feed):
    return {row.seq: row for row in read_feed(spark, data_dir, feed).collect()}


def assert_uniform_sample(sampled_seqs, all_seqs):
    decile_by_seq = {
        seq: 10 * rank // len(all_seqs) for rank, seq in enumerate(sorted(all_seqs))
    }
    expected_count = len(sampled_seqs) / 10
    decile_counts = np.bincount(
        [decile_by_seq[seq] for seq in sampled_seqs], minlength=10
    )
    assert (
        np.abs(decile_counts - expected_count).max()
        <= 5 * math.sqrt(expected_count) + 1
    )


def assert_written_in_order(spark, output_dir, feed, rows):
    written_df = read_csv_in_order(
        spark,
        VersionedOutput(spark, f"{output_dir}/{feed.table}").current(),
        feed.columns,
    )
    assert collect_row_multiset(written_df) == to_multiset(
        [None if row[name] == "" else row[name] for name in written_df.columns]
        for row in rows
    )


def negated(quantity):
    return None if quantity is None else -abs(quantity)


def test_sample_has_exact_size_is_uniform_and_preserves_rows(spark, medium_dir):
    source = read_records_by_seq(spark, medium_dir, ORDERS)
    sample = queries.seeded_sample(spark, medium_dir).collect()
    assert (
        len({row.seq for row in sample})
        == len(sample)
        == sample_size(len(source), 0.03)
    )
    assert all(tuple(row) == source[row.seq][:-1] for row in sample)
    assert_uniform_sample([row.seq for row in sample], source)
    assert collect_row_multiset(
        queries.seeded_sample(spark, medium_dir, seed=43)
    ) != to_multiset(sample)


def test_shuffle_is_permutation_uncorrelated_with_feed_order(spark, medium_dir):
    positions = np.array(
        [
            row.position
            for row in queries.seeded_shuffle(spark, medium_dir)
            .orderBy("seq")
            .collect()
        ]
    )
    ranks = np.arange(1, read_feed(spark, medium_dir, DELIVERIES).count() + 1)
    assert np.array_equal(np.sort(positions), ranks)
    assert abs(np.corrcoef(positions, ranks)[0, 1]) < 5 / math.sqrt(len(ranks))
    assert (np.diff(positions) == 1).sum() <= 10


def test_corrupted_orders_differ_from_source_only_as_flagged(
    spark, awkward_dir, tmp_path
):
    source = read_records_by_seq(spark, awkward_dir, ORDERS)
    rows = queries.corrupt_orders_job(
        spark, awkward_dir, output_dir=str(tmp_path)
    ).collect()
    assert sorted(row.source_seq for row in rows if not row.is_copy) == sorted(source)
    duplicated_seqs = {row.source_seq for row in rows if row.is_copy}
    assert (
        len(duplicated_seqs)
        == len(rows) - len(source)
        == sample_size(len(source), 0.03)
    )
    assert sorted(row.position for row in rows) == list(range(1, len(rows) + 1))
    for flag, fraction in {"nulled": 0.02, "negated": 0.01, "relabelled": 0.03}.items():
        flagged_seqs = [row.source_seq for row in rows if row[flag]]
        assert len(flagged_seqs) == sample_size(len(rows), fraction)
        assert_uniform_sample(flagged_seqs, source)
    assert {row.status for row in rows if row.relabelled} == {
        "created ",
        " open",
        "confirmed",
        "In Progress",
    }
    for row in rows:
        expected = source[row.source_seq].asDict()
        expected |= {"supplier_id": None} if row.nulled else {}
        expected |= {"quantity": negated(expected["quantity"])} if row.negated else {}
        expected |= {"status": row.status} if row.relabelled else {}
        assert all(row[name] == expected[name] for name in ORDERS.columns)
    assert_written_in_order(spark, tmp_path, ORDERS, rows)


def test_delivery_corruption_injects_duplicates_then_orphans_then_defects(
    spark, awkward_dir, tmp_path
):
    source = read_records_by_seq(spark, awkward_dir, DELIVERIES)
    rows = queries.corrupt_deliveries_job(
        spark, awkward_dir, output_dir=str(tmp_path)
    ).collect()
    num_duplicates = sample_size(len(source), 0.025)
    origin_counts = {
        ("ORIGINAL",): len(source),
        ("COPY",): num_duplicates,
        ("ORPHAN",): (len(source) + num_duplicates) // 100,
    }
    assert to_multiset([row.origin] for row in rows) == origin_counts
    assert sorted(row.position for row in rows) == list(range(1, len(rows) + 1))
    assert sum(row.negated for row in rows) == sample_size(len(rows), 0.01)
    assert sum(row.relabelled for row in rows) == sample_size(len(rows), 0.03)
    for row in (row for row in rows if row.origin != "ORPHAN"):
        expected = source[row.source_seq].asDict()
        expected |= (
            {"delivered_quantity": negated(expected["delivered_quantity"])}
            if row.negated
            else {}
        )
        expected |= {"delivery_status": row.delivery_status} if row.relabelled else {}
        assert all(row[name] == expected[name] for name in DELIVERIES.columns)
    assert_written_in_order(spark, tmp_path, DELIVERIES, rows)


@pytest.mark.parametrize(
    "taken", [[], ["0", "1", "02", ""]], ids=["empty feeds", "already corrupted feeds"]
)
def test_orphans_have_unused_ids_and_no_other_defects(spark, taken):
    orders = make_raw_feed_df(
        spark, ORDERS, [order(f"ORDX{suffix}") for suffix in taken]
    )
    deliveries = make_raw_feed_df(
        spark, DELIVERIES, [delivery(f"DELX{suffix}", "A") for suffix in taken]
    )
    corrupted_df = corruption.inject_defects(
        deliveries, corruption.DELIVERY_CORRUPTION, parents=orders
    )
    orphans = parse_date_columns(
        corrupted_df.where("origin = 'ORPHAN'"), DELIVERIES
    ).collect()
    assert (
        len(
            {row.delivery_id for row in orphans} - {f"DELX{suffix}" for suffix in taken}
        )
        == len(orphans)
        == 5
    )
    assert all(
        row.order_id.startswith("ORDX") and row.order_id[4:] not in taken
        for row in orphans
    )
    assert all(
        row.delivery_date and row.updated_at and row.delivered_quantity > 0
        for row in orphans
    )


def test_corruption_is_independent_of_partitioning(spark):
    source_df = make_df(spark, seq=range(500), weight=[-(2**63), *range(499)])
    defect_specs = [
        defects.negative_defect("weight", 1.0),
        defects.null_defect("weight", 0.2),
    ]
    config = corruption.CorruptionConfig(copy_share=0.1, damages=defect_specs)
    baseline, repartitioned = (
        collect_row_multiset(corruption.corrupt_and_shuffle(df, config, 9))
        for df in (source_df, source_df.repartition(7))
    )
    assert baseline == repartitioned
    assert baseline.total() == 550


@pytest.mark.parametrize(("rows", "expected"), [(200, 5), (2000, 20)])
def test_orphan_injection_supports_custom_schema(spark, rows, expected):
    invoices = make_df(
        spark,
        seq=range(rows),
        invoice_no=range(rows),
        payer=["C1"] * rows,
        cents=[7] * rows,
    )
    customers = make_df(spark, customer=["C1", "GONE0", "GONE12"])
    keys = {
        "key": "invoice_no",
        "foreign_key": "payer",
        "parent_key": "customer",
        "foreign_prefix": "GONE",
    }
    orphan_spec = defects.OrphanSpec(
        **keys,
        share=0.01,
        minimum=5,
        values=lambda _, random_key: {"cents": random_key("cents") % 3},
    )
    config = corruption.CorruptionConfig(
        copy_share=0.025, damages=[], orphans=orphan_spec
    )
    corrupted_rows = corruption.corrupt_and_shuffle(
        invoices, config, parents=customers
    ).collect()
    orphans = [row for row in corrupted_rows if row.origin == "ORPHAN"]
    assert len(corrupted_rows) == config.final_rows(rows)
    assert (
        len({row.invoice_no for row in orphans} - set(range(rows)))
        == len(orphans)
        == expected
    )
    assert all(
        row.payer.startswith("GONE") and row.payer not in ("GONE0", "GONE12")
        for row in orphans
    )
    assert all(row.cents < 3 for row in orphans)
    with pytest.raises(ValueError, match="parents"):
        corruption.inject_defects(invoices, config)
