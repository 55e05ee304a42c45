import math

import numpy as np
import pytest

from dockledger.llm import top_k
from dockledger.llm.top_k import top_k_candidates, quantize, top_inner_products
from tests.support import to_multiset, make_df, collect_row_multiset


@pytest.mark.parametrize(
    ("rows", "width", "limit"),
    [(1, 3, 5), (7, 1, 2), (500, 4, 3), (400, 64, 30), (99, 2, 2**30)],
)
def test_top_k_candidates_match_full_sort(rows, width, limit):
    rng = np.random.default_rng(rows)
    queries = rng.integers(-limit, limit, (50, width))
    vectors = rng.integers(-limit, limit, (rows, width))
    products = queries @ vectors.T
    top_indices, scores = top_k_candidates(queries, vectors, 10)
    assert np.array_equal(
        top_indices, np.argsort(-products, axis=1, kind="stable")[:, :10]
    )
    assert np.array_equal(scores, np.take_along_axis(products, top_indices, 1))


def test_scan_stops_early_when_no_unseen_candidate_can_qualify(monkeypatch):
    chunk_reads, read_lists = [], top_k._read_lists
    monkeypatch.setattr(
        top_k,
        "_read_lists",
        lambda vectors: (chunk_reads.append(1) or x for x in read_lists(vectors)),
    )
    top_indices, _ = top_k_candidates(
        np.array([[1, 2], [-1, -1]]), np.arange(200).reshape(100, 2), 2
    )
    assert (top_indices.tolist(), len(chunk_reads)) == ([[99, 98], [0, 1]], 1)


def test_merged_block_results_match_exact_top_k(spark):
    rng = np.random.default_rng(0)
    valid_vectors = dict(enumerate(rng.normal(0, 0.05, (150, 3)).tolist()))
    valid_vectors |= dict.fromkeys(range(200, 260), [0.5, -0.001, 0.25]) | {
        300: [],
        310: [1.0],
    }
    invalid_rows = [
        (320, None),
        (330, [None, 1.0]),
        (340, [math.nan]),
        (350, [-math.inf]),
        (360, [1e30]),
        (None, [1.0]),
    ]
    ids, embeddings = zip(
        *valid_vectors.items(), *invalid_rows, (310, [1.0]), (310, [0.5])
    )
    vectors = quantize(
        make_df(spark, vec_id=ids, embedding=embeddings, vector=ids, score=ids, row=ids)
    )

    def compute_expected_top_k(query_id):
        products = (
            (
                sum(
                    math.floor(64 * x) * math.floor(64 * y)
                    for x, y in zip(valid_vectors[query_id], vector)
                ),
                candidate_id,
            )
            for candidate_id, vector in valid_vectors.items()
            if candidate_id != query_id
        )
        top_matches = sorted(products, key=lambda pair: (-pair[0], pair[1]))[:5]
        return [
            (query_id, rank, candidate_id, score)
            for rank, (score, candidate_id) in enumerate(top_matches, 1)
        ]

    result_df = top_inner_products(
        vectors.where("vec_id % 10 = 0"), vectors, 5, query_block=7, candidate_block=40
    )
    assert collect_row_multiset(result_df) == to_multiset(
        row
        for query_id in valid_vectors
        if query_id % 10 == 0
        for row in compute_expected_top_k(query_id)
    )


def test_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    vectors = quantize(make_df(spark, vec_id=[0, 1], embedding=[[1.0], [-0.5]]))
    assert collect_row_multiset(
        top_inner_products(vectors.limit(1), vectors, 20)
    ) == to_multiset([(0, 1, 1, -2048)])
    assert top_inner_products(vectors, vectors.limit(0), 20).count() == 0
    assert top_inner_products(vectors.limit(0), vectors, 20).count() == 0
