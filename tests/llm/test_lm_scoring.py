import math
import zlib
from collections import Counter

import numpy as np
import pytest

from dockledger.llm import queries
from dockledger.llm.attention import (
    Adam,
    AttentionModel,
    Batch,
    ModelConfig,
    Vocabulary,
    windows,
)
from dockledger.llm.lm_scoring import (
    TokenizedCorpus,
    attention_scores,
    train_attention_model,
    unigram_scores,
)
from dockledger.llm.recipe import PIECE_TOKENIZER, in_fold, read_table, tokenizer_path
from tests.llm.corpora import (
    make_edge_case_rows,
    corpus,
    tokenize_lowercase,
    prose,
    read_stored_rows,
    normalize_rows,
)

TINY_SHAPE = ModelConfig(width=8, context=6, overlap=2, classes=5, embedded=8)


def make_tiny_model():
    model = AttentionModel.untrained(np.arange(12.0), TINY_SHAPE)
    return model.with_weights(np.random.default_rng(1).normal(0, 0.5, len(model.flat)))


def compute_expected_unigram_scores(rows, train_rows):
    counts = Counter(
        token
        for _, text in normalize_rows(train_rows)
        for token in [*tokenize_lowercase(text), None]
    )
    total = counts.total()
    for doc_id, text in normalize_rows(rows):
        frequencies = [counts[token] for token in [*tokenize_lowercase(text), None]]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1)) for count in frequencies
        )
        yield doc_id, len(frequencies), np.count_nonzero(frequencies), total, score


def assert_unigram_scores_match(result_df, expected):
    actual = sorted(
        result_df.select(
            "doc_id", "n_tokens", "n_known", "train_tokens", "base_score"
        ).collect()
    )
    expected = sorted(expected)
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4] for row in actual] == pytest.approx(
        [row[4] for row in expected], rel=1e-9
    )


def test_gradient_matches_finite_differences():
    model = make_tiny_model()
    ids = np.random.default_rng(0).integers(12, size=20)
    [batch] = windows(ids, np.array([0, 3, 20]), TINY_SHAPE.context, TINY_SHAPE.overlap)

    def loss(weights):
        return -model.with_weights(weights).log_chances(batch)[batch.counted].mean()

    numeric_grad = [
        (loss(model.flat + delta) - loss(model.flat - delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(model.flat))
    ]
    assert model.gradient(batch) == pytest.approx(numeric_grad, abs=1e-7)


def test_probabilities_sum_to_one_and_ignore_future_tokens():
    inputs = np.tile([1, 2, 3, 4, 5, 6], (12, 1))
    targets = np.repeat(np.arange(12)[:, None], 6, axis=1)
    probs = np.exp(make_tiny_model().log_chances(Batch(None, inputs, targets, None)))
    assert probs.sum(axis=0) == pytest.approx(1)
    inputs[:, 3] = 11
    perturbed_probs = np.exp(
        make_tiny_model().log_chances(Batch(None, inputs, targets, None))
    )
    assert np.isclose(perturbed_probs, probs).all(axis=0).tolist() == [
        True,
        True,
        True,
        False,
        False,
        False,
    ]


def test_scores_and_gradients_are_finite_with_extreme_weights():
    model = make_tiny_model()
    model = model.with_weights(10 * model.flat.astype(np.float32))
    [batch] = windows(
        np.arange(24) % 12, np.array([0, 24]), TINY_SHAPE.context, TINY_SHAPE.overlap
    )
    assert (
        np.isfinite(model.log_chances(batch)).all()
        and np.isfinite(model.gradient(batch)).all()
    )


def test_float32_and_float64_log_probabilities_match():
    model = make_tiny_model()
    [batch] = windows(
        np.arange(24) % 12, np.array([0, 24]), TINY_SHAPE.context, TINY_SHAPE.overlap
    )
    float32_model = model.with_weights(model.flat.astype(np.float32))
    assert float32_model.log_chances(batch) == pytest.approx(
        model.log_chances(batch), abs=1e-4
    )


def test_tokens_with_same_predecessors_share_a_class():
    counts = np.arange(8.0, 0, -1)
    predecessors = [0, 1, 2, 3, 4, 3, 3, 0]
    vocabulary = Vocabulary.from_counts(
        counts, TINY_SHAPE, np.eye(5)[predecessors] * counts[:, None]
    )
    assert vocabulary.classes.tolist() == predecessors
    assert np.bincount(
        vocabulary.classes, np.exp(vocabulary.within_class)
    ) == pytest.approx(1)


def test_inputs_are_targets_shifted_by_one():
    ids = np.array([1, 2, 3, 4, 5, 6, 9, 9, 7, 9])
    [batch] = windows(ids, np.array([0, 7, 8, 10]), 4, 1)
    assert batch.inputs[batch.counted].tolist() == [9, *ids[:-1]]


def test_overlapping_windows_count_each_token_once():
    offsets = np.cumsum([0, *range(1, 40), 5000])
    batches = windows(np.arange(offsets[-1]), offsets, 8, 3)
    assert np.concatenate(
        [batch.targets[batch.counted] for batch in batches]
    ).tolist() == list(range(offsets[-1]))


def test_attention_learns_dependencies_beyond_previous_token():
    first_ids = np.random.default_rng(0).integers(2, size=300)
    ids = np.column_stack(
        [first_ids, *np.full((2, 300), 2), first_ids, np.full(300, 3), np.full(300, 4)]
    ).ravel()
    model = AttentionModel.untrained(np.bincount(ids), TINY_SHAPE)
    optimizer, [batch] = Adam(model.flat, 0.03), windows(ids, np.arange(301) * 6, 6, 0)
    for _ in range(300):
        optimizer.step(model.gradient(batch))
    assert np.exp(model.log_chances(batch)[:, 3]).min() > 0.9


@pytest.mark.parametrize(
    "training",
    [[(1, prose(1, 300)), (2, None), (2, None), (3, "ONE one"), (None, "x")], []],
)
def test_unigram_and_attention_models_score_edge_case_rows(spark, training):
    rows = make_edge_case_rows()
    path = tokenizer_path(PIECE_TOKENIZER)
    docs = corpus(spark, rows)
    train_docs = corpus(spark, training)
    assert_unigram_scores_match(
        unigram_scores(docs, train_docs),
        compute_expected_unigram_scores(rows, training),
    )
    model = train_attention_model(TokenizedCorpus.build(train_docs, path))
    scores = attention_scores(TokenizedCorpus.build(docs, path), model).collect()
    assert sorted(row.doc_id for row in scores) == sorted(
        doc_id for doc_id, _ in normalize_rows(rows)
    )
    assert all(-math.inf < row.score < 0 for row in scores)
    assert (
        attention_scores(TokenizedCorpus.build(corpus(spark, []), path), model).count()
        == 0
    )


def test_attention_outperforms_subword_unigram_baseline_on_held_out_data(
    spark, medium_dir
):
    tokenized = TokenizedCorpus.build(
        read_table(spark, medium_dir, "documents"), tokenizer_path(PIECE_TOKENIZER)
    )
    training = tokenized.where(~in_fold(2, 7))
    held_out = tokenized.where(in_fold(2, 7))
    train_ids, held_out_ids = (
        np.frombuffer(b"".join(row.ids for row in split.table.collect()), np.uint16)
        for split in (training, held_out)
    )
    counts = np.bincount(train_ids, minlength=tokenized.size) + 0.1
    score = (
        attention_scores(held_out, train_attention_model(training))
        .toPandas()
        .score.sum()
    )
    assert score > 0.8 * np.log10(counts[held_out_ids] / counts.sum()).sum()


def test_report_trains_on_six_of_seven_folds(spark, small_dir):
    rows = read_stored_rows(small_dir)
    held_out = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    report = queries.language_model_scores(spark, small_dir)
    assert_unigram_scores_match(
        report,
        compute_expected_unigram_scores(
            rows, [row for row in rows if row[0] not in held_out]
        ),
    )
    assert {row.doc_id for row in report.collect() if row.held_out} == held_out
