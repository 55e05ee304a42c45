"""Tests comparing the generic operators with brute-force implementations on skewed data."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    lag,
    lead,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from dockledger.operators import bloom, clipping, ordered, ridge, sampling
from dockledger.operators.changes import apply_changes, find_changes
from dockledger.operators.components import connected_components
from dockledger.operators.gaps import find_gaps
from dockledger.operators.joins import join_children, join_null_safe, join_lookup
from dockledger.operators.key_ranges import in_ranges_of
from tests.support import (
    to_multiset,
    compute_expected_clip_steps,
    make_df,
    largest_partition_share,
    collect_row_multiset,
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 6,000 rows, of which about half have the key ``hot`` and a quarter have a null key."""
    rng = random.Random(3)
    keys = [
        rng.choice(["hot", "hot", None, f"k{rng.randrange(300)}"]) for _ in range(6000)
    ]
    values = [rng.choice([None, rng.randrange(-50, 50)]) for _ in keys]
    return make_df(
        spark, id=rng.sample(range(10**6), len(keys)), key=keys, value=values
    ).repartition(3)


@pytest.fixture(scope="module")
def names(spark):
    keys = ["hot", None, "childless", *[f"k{i}" for i in range(0, 300, 2)]]
    return make_df(spark, key=keys, name=[f"name of {key}" for key in keys])


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_join_lookup_matches_plain_join(skewed, names, how):
    assert collect_row_multiset(
        join_lookup(skewed, names, "key", "id", how)
    ) == collect_row_multiset(join_null_safe(skewed, names, ["key"], how))


@pytest.mark.parametrize("how", ["left", "inner"])
def test_join_children_matches_plain_join(skewed, names, how):
    assert collect_row_multiset(
        join_children(names, skewed, "key", "id", how)
    ) == collect_row_multiset(names.join(skewed, "key", how))


def test_join_children_emits_no_unmatched_rows_for_empty_salt_buckets(spark, names):
    single_salt_df = (
        spark.range(5000)
        .where(pmod(xxhash64("id"), lit(64)) == 0)
        .withColumn("key", lit("hot"))
    )
    assert collect_row_multiset(
        join_children(names, single_salt_df, "key", "id")
    ) == collect_row_multiset(names.join(single_salt_df, "key", "left"))


def test_joins_distribute_hot_key_across_partitions(skewed, names, as_if_large):
    assert largest_partition_share(skewed.join(names, "key", "left")) > 0.45
    assert largest_partition_share(join_lookup(skewed, names, "key", "id")) < 0.25
    assert largest_partition_share(join_children(names, skewed, "key", "id")) < 0.25


@pytest.mark.parametrize(
    "keys",
    [[], ["key"], ["id"]],
    ids=["whole table", "hot groups", "small groups only"],
)
def test_window_measures_match_native_window_functions(skewed, keys):
    window = Window.partitionBy(*keys).orderBy("id")
    value = col("value")
    cases = {
        "place": (row_number().over(window), ordered.running_count()),
        "ids": (F.sum("id").over(window), ordered.running_sum(col("id"))),
        "highest": (F.max(value).over(window), ordered.running_max(value)),
        "before": (lag(value).over(window), ordered.lag(value)),
        "after": (lead(value).over(window), ordered.lead(value)),
        "whole": (
            F.sum(value).over(Window.partitionBy(*keys)),
            ordered.group_aggregate(F.sum, value),
        ),
    }
    expected = skewed.withColumns(
        {name: native_expr for name, (native_expr, _) in cases.items()}
    )
    measures = {name: measure for name, (_, measure) in cases.items()}
    assert collect_row_multiset(
        ordered.with_window_measures(skewed, keys, ["id"], **measures)
    ) == collect_row_multiset(expected)


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_window_measures_distribute_hot_group_across_partitions(
    skewed, keys, as_if_large
):
    assert (
        largest_partition_share(
            ordered.with_window_measures(
                skewed, keys, ["id"], place=ordered.running_count()
            )
        )
        < 0.3
    )


def test_finds_gaps_within_and_across_bitmap_words(spark):
    rng = random.Random(4)
    numbers = [
        *range(-70, -60),
        *range(0, 192),
        255,
        256,
        10**18,
        *[rng.randrange(300, 900) for _ in range(500)],
    ]
    expected = [
        (low + 1, high - 1, high - low - 1)
        for low, high in pairwise(sorted(set(numbers)))
        if high > low + 1
    ]
    assert collect_row_multiset(
        find_gaps(make_df(spark, number=[*numbers, None]), col("number"))
    ) == to_multiset(expected)


@pytest.mark.parametrize("rows", [0, 1, 180, 5999, 6000])
def test_sample_selects_rows_with_lowest_hashes(skewed, rows):
    expected = skewed.orderBy(sampling.ticket(["id"], 7, "sample")).limit(rows)
    assert collect_row_multiset(
        sampling.sample_rows(skewed, ["id"], rows, 7)
    ) == collect_row_multiset(expected)


def test_sample_size_rounds_exact_product_half_to_even():
    assert [
        sampling.sample_size(row_count, 0.03) for row_count in (0, 50, 150, 250, 1650)
    ] == [0, 2, 4, 8, 50]


def test_sample_rejects_oversized_requests_and_non_unique_keys(skewed):
    with pytest.raises(ValueError, match="more rows"):
        sampling.sample_rows(skewed, ["id"], 6001, 7)
    with pytest.raises(ValueError, match="identify each row"):
        sampling.sample_rows(skewed.where(col("key") == "hot"), ["key"], 5, 7)


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(5).sample(range(1000, 2000), 120)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, leaf) for leaf in range(100, 900)],
        (1, 2),
        (2, 3),
        (3, 1),
        (2, 1),
        (7, 7),
    ]
    expected = [
        *[(node, min(chain)) for node in chain],
        *[(node, 100) for node in (*range(100, 900), 999)],
    ]
    components = connected_components(
        make_df(spark, **dict(zip("ab", zip(*edges)))), "a", "b"
    )
    assert collect_row_multiset(components) == to_multiset(
        [*expected, (1, 1), (2, 1), (3, 1)]
    )


@pytest.mark.parametrize("values_per_end", [3, clipping.VALUES_PER_END])
def test_clipping_is_exact_regardless_of_summary_size(
    spark, monkeypatch, values_per_end
):
    monkeypatch.setattr(clipping, "VALUES_PER_END", values_per_end)
    groups = {
        "nested errors": [
            *range(100, 400),
            10**4,
            10**4,
            10**7,
            10**10,
            10**13,
            2**63 - 1,
            -(10**9),
            -(2**63),
        ],
        "exactly four sigmas": [5] * 16 + [900],
        "just beyond": [5] * 17 + [900],
        "beyond double precision": [2**62] * 30 + [2**62 + 1],
        "constant": [7] * 40,
    }
    pairs = [(key, value) for key, values in groups.items() for value in values]
    df = make_df(
        spark, id=range(len(pairs)), **dict(zip(("key", "value"), zip(*pairs)))
    )
    steps = {key: compute_expected_clip_steps(values) for key, values in groups.items()}
    expected = to_multiset(
        (key, value, steps[key][value]) for key, value in pairs if value in steps[key]
    )
    assert (
        collect_row_multiset(
            clipping.clip_outliers(df, "key", "value", "id", 4), "key", "value", "step"
        )
        == expected
    )


def test_key_ranges_cover_all_keys_and_exclude_gaps(spark):
    stored_df = spark.range(100_000).select(format_string("PO%06d", "id").alias("key"))
    edge_case_keys = ["", "P", "PO", "é" * 40, "PO000007"]
    recent_keys = [f"PO{i:06d}" for i in range(99_000, 100_000)]
    for keys, expected_matches in (
        ([None], 0),
        (edge_case_keys, 1),
        (edge_case_keys + recent_keys, 1001),
    ):
        lookup_df = make_df(spark, key=keys).select(col("key").cast("string"))
        condition = in_ranges_of(lookup_df, "key")
        assert (
            lookup_df.where(~condition).dropna().count(),
            stored_df.where(condition).count(),
        ) == (0, expected_matches)


def test_key_ranges_are_computed_without_exploding_prefixes(spark, monkeypatch, capsys):
    keys = spark.range(10_000).select(format_string("PO%010d", "id").alias("key"))
    original_collect = type(keys).collect
    monkeypatch.setattr(
        type(keys), "collect", lambda df: df.explain() or original_collect(df)
    )
    assert keys.where(in_ranges_of(keys, "key")).count() == 10_000
    plans = capsys.readouterr().out
    assert "Aggregate" in plans and "Generate" not in plans


def test_key_ranges_cover_rare_keys_in_skewed_data(spark):
    key = when(col("id") < 3_000, format_string("PO%06d", col("id") * 7)).otherwise(
        "blanket order"
    )
    keys = spark.range(300_000).select(key.alias("key"))
    condition = in_ranges_of(keys, "key")
    assert keys.where(~condition).count() == 0
    assert (
        make_df(spark, key=["A", "PO001000", "PO999999", "z"]).where(condition).count()
        == 0
    )


def test_ridge_solver_matches_closed_form_solution(spark):
    rng = np.random.default_rng(1)
    train = pd.DataFrame(
        {"a": rng.choice(["x", "y=1", ""], 200), "b": rng.choice(["x", "z"], 200)}
    )
    train["days"] = rng.integers(0, 5, 200) + 6 * (train.a == "x")
    design = pd.get_dummies(train[["a", "b"]], dtype=float)
    expected = np.linalg.solve(
        design.T @ design + 10 * np.eye(5), design.T @ (train.days - train.days.mean())
    )
    effects = ridge.fit_additive_effects(
        make_df(spark, **train), ["a", "b"], "days", 10
    ).collect()
    actual = {f"{row.factor}_{row.member}": row.effect for row in effects}
    assert actual == pytest.approx(dict(zip(design, expected)), abs=1e-9)


def test_ridge_solver_avoids_broadcasts_and_matrix_shuffles(spark, monkeypatch, capsys):
    original_materialize = ridge.materialize
    plans = []

    def explain_and_materialize(df):
        df.explain()
        plans.append(capsys.readouterr().out)
        return original_materialize(df)

    monkeypatch.setattr(ridge, "materialize", explain_and_materialize)
    monkeypatch.setattr(ridge, "ENTRIES_PER_PART", 4, raising=False)
    train = pd.DataFrame(
        {"a": ["x", "x", "x", "y"], "b": ["u", "u", "v", "v"], "days": [1, 2, 4, 9]}
    )
    design = pd.get_dummies(train[["a", "b"]], dtype=float)
    expected = np.linalg.solve(
        design.T @ design + 10 * np.eye(4), design.T @ (train.days - train.days.mean())
    )
    effects = explain_and_materialize(
        ridge.fit_additive_effects(make_df(spark, **train), ["a", "b"], "days", 10)
    ).collect()
    actual = {f"{row.factor}_{row.member}": row.effect for row in effects}
    assert actual == pytest.approx(dict(zip(design, expected)), abs=1e-9)
    assert "Broadcast" not in "".join(plans)
    plan_above_scan, matrix_scan, _ = (
        plans[-2].partition("ShuffledHashJoin")[2].partition("InMemoryTableScan")
    )
    assert matrix_scan and "Exchange" not in plan_above_scan


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    ids = spark.range(40_000).withColumn("key", concat(lit("PO"), "id"))
    absent_df = bloom.filter_definitely_absent(
        ids, "key", "id", bloom.build_bloom_filter(ids.where("id < 20000"), "key")
    )
    counts_by_absence = Counter(row.id >= 20_000 for row in absent_df.collect())
    assert counts_by_absence[False] == 0
    assert counts_by_absence[True] > 0.99 * 20_000


def test_apply_changes_reproduces_new_table_idempotently(spark):
    old_df = make_df(
        spark, key=["same", "changed", "gone", None], value=[None, 1, 2, 3]
    )
    new_df = make_df(
        spark, key=["same", "changed", "added", None], value=[None, None, 4, 3]
    )
    changes = find_changes(old_df, new_df, ["key"])
    assert collect_row_multiset(changes) == to_multiset(
        [("UPDATE", "changed", None), ("DELETE", "gone", 2), ("INSERT", "added", 4)]
    )
    assert collect_row_multiset(
        apply_changes(apply_changes(old_df, changes, ["key"]), changes, ["key"])
    ) == collect_row_multiset(new_df)
