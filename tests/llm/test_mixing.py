import pytest

from dockledger.llm import queries
from dockledger.llm.mixing import plan_mix
from tests.llm.corpora import (
    make_edge_case_rows,
    corpus,
    tokenize_lowercase,
    normalize_rows,
)
from tests.support import to_multiset, collect_row_multiset


def make_ten_word_rows(words_by_source):
    sources = [
        source
        for source, n_words in words_by_source.items()
        for _ in range(n_words // 10)
    ]
    return [(doc_id, "w " * 10, source) for doc_id, source in enumerate(sources)]


def test_excess_budget_of_capped_sources_is_redistributed_iteratively(spark):
    rows = make_ten_word_rows({"B": 100, "a": 5000, "é": 1600, None: 3300}) + [
        (-1, None, "z")
    ]
    decisions = plan_mix(corpus(spark, rows, "source"), (3, 1, 2), [1.5], 2).decisions()
    # The weights are 3, 1, 2, 3 and 1. B and z hit their caps first, then é; the other two split 11,600 words.
    expected = {"B": 200, "a": 5800, "z": 0, "é": 3200, None: 5800}
    assert {row.source: row.target for row in decisions.collect()} == pytest.approx(
        expected
    )
    sampled_words = (
        decisions.selectExpr("source", "size * copies AS words")
        .groupBy("source")
        .sum("words")
    )
    assert dict(sampled_words.collect()) == expected


def test_samples_are_nested_across_budgets_and_independent_of_partitioning(spark):
    docs = corpus(
        spark,
        make_ten_word_rows({"web": 60_000, "code": 30_000, "spam": 10_000}),
        "source",
    )
    mix = plan_mix(docs, {"web": 1, "code": 1}, [0.1, 0.4, 5.0])
    small, large, full = (
        collect_row_multiset(mix.take(docs, budget), "doc_id")
        for budget in (0.1, 0.4, 5.0)
    )
    assert (small.total(), large.total(), full.total()) == (1000, 4000, 9000)
    assert small <= large <= full
    assert (
        collect_row_multiset(
            plan_mix(docs.repartition(7), {"web": 1, "code": 1}, [0.1]).take(docs, 0.1),
            "doc_id",
        )
        == small
    )


def test_edge_case_rows_are_sized_and_upsampled_with_all_columns(spark):
    rows = make_edge_case_rows()
    docs = corpus(spark, [(*row, None) for row in rows], "source")
    mix = plan_mix(docs, [1], [2.0], 2)
    expected = [
        (doc_id, len(tokenize_lowercase(text)), 2)
        for doc_id, text in normalize_rows(rows)
    ]
    assert collect_row_multiset(
        mix.decisions(), "doc_id", "size", "copies"
    ) == to_multiset(expected)
    single_epoch = collect_row_multiset(docs.dropna(subset="doc_id"))
    assert collect_row_multiset(mix.take(docs, 2.0)) == single_epoch + single_epoch


def test_empty_corpus_returns_no_rows(spark):
    assert plan_mix(corpus(spark, [], "source"), [1]).decisions().count() == 0


def test_each_source_is_within_half_a_document_of_target(spark, medium_dir):
    report = queries.source_mix(spark, medium_dir).toPandas()
    sources = (
        report.groupby(["source_size", "target"])
        .agg({"taken": "sum", "size": "max"})
        .reset_index()
    )
    assert sources.target.sum() == pytest.approx(1.5 * report["size"].sum())
    assert ((sources.taken - sources.target).abs() <= sources["size"] / 2 + 1).all()
    assert (report.taken <= 2 * report["size"]).all()
