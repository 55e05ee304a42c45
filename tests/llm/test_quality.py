from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from dockledger.llm import queries
from dockledger.llm.arrays import ByteStrings
from dockledger.llm.line_crf import forward_backward
from dockledger.llm.line_features import line_features, split_lines
from dockledger.llm.quality import drop_low_quality, fit_quality_model, quality_scores
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    corpus,
    prose,
    read_stored_rows,
    normalize_rows,
)
from tests.support import make_df, collect_row_multiset


def junk(seed, words):
    """Generate deliberately corrupted prose to use as low-quality text."""
    return prose(seed, words).upper().replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            "\n".join(
                (prose if n % 2 else junk)(10 * n + line_no, 30) for line_no in range(3)
            ),
        )
        for n in range(80)
    ]
    labels = make_df(
        spark,
        doc_id=[*range(80), 1, 2, None, 999],
        quality=[*[0, 1] * 40, None, 1, 1, 0],
    )
    return fit_quality_model(
        corpus(spark, rows + rows[:3]), labels, max_documents=70, max_lines=200
    )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 1, 8, 10])
    emissions = rng.normal(0, 2, 10)
    transitions = rng.normal(0, 1, (2, 2))
    expected, log_partition = [], 0
    for start, end in pairwise(offsets):
        paths = np.array(list(product((0, 1), repeat=end - start)))
        weights = np.exp(
            paths @ emissions[start:end]
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        expected += list(weights @ paths / weights.sum())
        log_partition += np.log(weights.sum())
    pair_marginals, actual_log_partition = forward_backward(
        emissions, transitions, offsets
    )
    assert [*pair_marginals[:, 1].sum(axis=0), actual_log_partition] == pytest.approx(
        [*expected, log_partition]
    )


def test_features_are_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS[1:], "a b c a b c\na b c", "a b c", "a b c"]
    unbatched = np.vstack(
        [
            line_features(split_lines(ByteStrings.from_arrow(pa.array([text]))))
            for text in texts
        ]
    )
    assert np.array_equal(
        line_features(split_lines(ByteStrings.from_arrow(pa.array(texts)))), unbatched
    )
    assert 0 <= unbatched.min() and unbatched.max() <= 1


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    lines = [prose(1, 60), prose(2, 60), junk(3, 20), junk(4, 20), prose(5, 60)]
    [row] = quality_scores(corpus(spark, [(1, "\n".join(lines))]), model).collect()
    assert [score > 0.5 for score in row.line_scores] == [
        True,
        True,
        False,
        False,
        True,
    ]
    assert row.score == pytest.approx(
        np.average(row.line_scores, weights=[len(x.encode()) + 1 for x in lines])
    )


def test_edge_case_rows_are_scored_and_filter_preserves_columns(spark, model):
    rows = [*make_edge_case_rows(), (1, junk(1, 40)), (2, "x\n" * 50_000)]
    docs = corpus(spark, rows)
    scores = quality_scores(docs, model).select("doc_id", "score").collect()
    assert len(scores) == len(normalize_rows(rows)) and all(
        0 <= score <= 1 for _, score in scores
    )
    passing_ids = [doc_id for doc_id, score in scores if score >= 0.5]
    assert -5 in passing_ids and 1 not in passing_ids
    assert collect_row_multiset(drop_low_quality(docs, model)) == collect_row_multiset(
        docs.where(docs.doc_id.isin(passing_ids))
    )


def test_scores_default_to_one_half_without_matching_labels(spark):
    docs = corpus(spark, [(1, "a\nb\nc"), (2, None)])
    untrained_model = fit_quality_model(docs, make_df(spark, doc_id=[7], quality=[1]))
    assert [row.score for row in quality_scores(docs, untrained_model).collect()] == [
        0.5,
        0.5,
    ]
    assert quality_scores(corpus(spark, []), untrained_model).count() == 0


def test_held_out_accuracy_exceeds_97_percent(spark, medium_dir):
    labels = dict(read_stored_rows(medium_dir, "labels"))
    predictions = [
        row
        for row in queries.document_quality(spark, medium_dir).collect()
        if row.held_out
    ]
    assert (
        np.mean(
            [
                row.predicted == labels[row.doc_id]
                for row in predictions
                if row.doc_id in labels
            ]
        )
        > 0.97
    )
