"""Exact top-k search by inner product, using the no-random-access (NRA) algorithm of Fagin, Lotem and Naor (2001).

Candidates and queries are partitioned into blocks, and each task processes one block of each. It builds a sorted
list per dimension and scans all lists inward from both ends, since query weights may have either sign. An unread
value lies between the last two read from its list, which gives a lower and an upper bound on every score. A query
terminates once no other candidate can enter its top k, and only those k are scored exactly. Spark then merges the
per-block results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from dockledger.llm.arrays import list_values_and_offsets
from dockledger.sources.scratch import materialize

CANDIDATE_BLOCK = 8192
QUERY_BLOCK = 1024
# Scan depths, as fractions of each sorted list, at which the score bounds are checked.
_DEPTHS = (0.5, 0.75, 0.9, 0.97, 1.0)
_QUERIES_PER_STEP = 32


def quantize(
    rows: DataFrame,
    id_column: str = "vec_id",
    column: str = "embedding",
    scale: int = 64,
) -> DataFrame:
    """Return ``vec_id`` and ``vector``, with each component x quantized to the integer floor(scale * x).

    Drops rows with a null id, null vectors, vectors with a null or non-finite component, and vectors whose
    squared norm would not fit in 62 bits.
    """
    scaled = transform(column, lambda x: x.cast("double") * scale)
    vectors = rows.select(
        col(id_column).cast("long").alias("vec_id"), scaled.alias("vector")
    )
    # A null component makes the norm null, and a non-finite one makes it compare greater than any finite number.
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x * x)
    valid_vectors = vectors.where(col("vec_id").isNotNull() & (squared_norm < 2.0**62))
    return valid_vectors.withColumn("vector", transform("vector", lambda x: floor(x)))


def _read_lists(vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Scan the sorted lists, yielding the midpoint and half-width of each component's bounds at every depth."""
    size = len(vectors)
    sort_indices = np.argsort(vectors, axis=0, kind="stable")
    values = np.take_along_axis(vectors, sort_indices, 0).astype(float)
    known = np.zeros(vectors.shape)
    unread = np.ones(vectors.shape, bool)
    prev_depth = 0
    for depth in sorted({int(np.ceil(fraction * size / 2)) for fraction in _DEPTHS}):
        for scan_range in (
            slice(prev_depth, depth),
            slice(size - depth, size - prev_depth),
        ):
            np.put_along_axis(known, sort_indices[scan_range], values[scan_range], 0)
            np.put_along_axis(unread, sort_indices[scan_range], False, 0)
        prev_depth = depth
        lower = values[depth - 1]
        upper = values[size - depth]
        yield np.where(unread, (lower + upper) / 2, known), unread * (upper - lower) / 2


def top_k_candidates(
    queries: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and scores of each query's top k vectors, breaking ties by lowest row index."""
    k = min(k, len(vectors))
    indices, scores = np.zeros((2, len(queries), k), np.int64)
    weights = queries.astype(float)
    # The bounds are computed in floating point, so widen them by the worst-case rounding error.
    tolerance = (
        np.abs(weights)
        @ np.abs(vectors).max(axis=0)
        * (8 * vectors.shape[1] * np.finfo(float).eps)
    )
    is_active = np.ones(len(queries), bool)
    for midpoint, half_width in _read_lists(vectors):
        active = np.flatnonzero(is_active)
        exhausted = not half_width.any()
        for start in range(0, len(active), _QUERIES_PER_STEP):
            batch = active[start : start + _QUERIES_PER_STEP]
            estimate = weights[batch] @ midpoint.T
            error_bound = np.abs(weights[batch]) @ half_width.T
            lower = estimate - error_bound
            upper = estimate + error_bound
            lower.partition(-k, axis=1)
            candidate_mask = upper >= (lower[:, -k] - tolerance[batch])[:, None]
            resolved = exhausted | (np.count_nonzero(candidate_mask, axis=1) == k)
            for query, rows in zip(
                batch[resolved], map(np.flatnonzero, candidate_mask[resolved])
            ):
                exact_scores = vectors[rows] @ queries[query]
                top_k = np.argsort(-exact_scores, kind="stable")[:k]
                indices[query], scores[query], is_active[query] = (
                    rows[top_k],
                    exact_scores[top_k],
                    False,
                )
        if not is_active.any():
            break
    return indices, scores


def _to_padded_matrices(*columns: pa.ChunkedArray) -> Iterator[np.ndarray]:
    """Convert vector columns to zero-padded matrices of equal width."""
    flattened = [list_values_and_offsets(column) for column in columns]
    width = max(np.diff(offsets).max(initial=1) for _, offsets in flattened)
    for values, offsets in flattened:
        matrix = np.zeros((len(offsets) - 1, width), np.int64)
        matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
        yield matrix


def _hash_block_id(id_column: str, blocks: int) -> Column:
    return pmod(xxhash64(id_column), lit(blocks))


def _explode_block_ids(blocks: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(blocks - 1)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    query_block: int = QUERY_BLOCK,
    candidate_block: int = CANDIDATE_BLOCK,
) -> DataFrame:
    """Return up to k top candidates per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs must be in the format returned by ``quantize``. Self-matches are excluded, and ties are broken by
    lowest id. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the vector that sorts last.
    The result is empty if either input is empty.
    """
    query_df = materialize(
        queries.groupBy(col("vec_id").alias("query_id")).agg(
            F.max("vector").alias("weights")
        )
    )
    candidate_df = materialize(
        candidates.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    )
    grid_rows = query_df.count() // query_block + 1
    grid_cols = candidate_df.count() // candidate_block + 1

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        if not (len(query_table) and len(candidate_table)):
            return pa.table(
                dict.fromkeys(("query_id", "vec_id", "score"), np.zeros(0, np.int64))
            )
        candidate_table = candidate_table.sort_by("vec_id")
        # Fetch k + 1 candidates, since one of them may be a self-match.
        indices, scores = top_k_candidates(
            *_to_padded_matrices(query_table["weights"], candidate_table["vector"]),
            k + 1,
        )
        query_ids = np.repeat(query_table["query_id"].to_numpy(), indices.shape[1])
        vec_ids = candidate_table["vec_id"].to_numpy()[indices.ravel()]
        pairs = pa.table(
            {"query_id": query_ids, "vec_id": vec_ids, "score": scores.ravel()}
        )
        return pairs.filter(query_ids != vec_ids)

    tile_keys = ("row", "column")
    query_df = query_df.select(
        "*",
        _hash_block_id("query_id", grid_rows).alias("row"),
        _explode_block_ids(grid_cols).alias("column"),
    )
    candidate_df = candidate_df.select(
        "*",
        _explode_block_ids(grid_rows).alias("row"),
        _hash_block_id("vec_id", grid_cols).alias("column"),
    )
    cogrouped = query_df.groupBy(*tile_keys).cogroup(candidate_df.groupBy(*tile_keys))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        cogrouped.applyInArrow(search_tile, "query_id long, vec_id long, score long")
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(col("rank") <= k)
    )
