"""Near-duplicate detection with SimHash, exact for the given Hamming distance.

Fingerprints are deduplicated first. Two fingerprints within Hamming distance ``radius`` match on at least one of any
``radius + 1`` disjoint sets of bits, so only those sharing such a bucket are compared. Oversized buckets are split
recursively on their remaining bits, which bounds the work per task without missing any pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from dockledger.llm.arrays import (
    list_values_and_offsets,
    segment_ids,
    run_starts,
    chunk_spans,
)
from dockledger.llm.bit_slices import BITS, unpack_bits, find_close_pairs, pack_bits
from dockledger.llm.corpus import (
    DOCUMENT_KEY,
    DOCUMENT_SCHEMA,
    documents,
    lower_words,
    keep_documents,
    exclude_documents,
)
from dockledger.llm.memory import releases_memory
from dockledger.operators.components import connected_components
from dockledger.operators.joins import join_lookup
from dockledger.session import shuffle_partitions
from dockledger.sources.scratch import materialize

SHINGLE_WORDS = 3
RADIUS = 2
BUCKET_SIZE = 4096
_ROWS_PER_SHARD = 20_000
_HASHES_PER_STEP = 1 << 17


def _hash_shingles(words: Column, size: int) -> Column:
    def hash_shingle(start: Column) -> Column:
        return xxhash64(
            concat_ws(" ", *(get(words, start + offset) for offset in range(size)))
        )

    starts = sequence(lit(0), greatest(F.size(words) - size, lit(0)))
    return when(F.size(words) > 0, transform(starts, hash_shingle))


def _majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the bits set in more than half of each document's hashes, counted using per-byte histograms."""
    bin_offsets = segment_ids(offsets) * 256
    num_docs = len(offsets) - 1
    byte_bits = unpack_bits(np.arange(256))[:, :8].astype(float)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * num_docs).reshape(num_docs, 256)
        @ byte_bits
        for byte in hashes.astype("<i8").view(np.uint8).reshape(-1, 8).T
    ]
    return pack_bits(2 * np.hstack(bit_counts) > np.diff(offsets)[:, None]).view(
        np.int64
    )


@releases_memory
def _simhash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in chunk_spans(
            np.diff(list_values_and_offsets(batch["hashes"])[1]), _HASHES_PER_STEP
        ):
            chunk = batch.slice(start, end - start)
            fingerprints = pa.array(
                _majority_bits(*list_values_and_offsets(chunk["hashes"]))
            )
            yield chunk.select(DOCUMENT_KEY).append_column("fingerprint", fingerprints)


def compute_fingerprints(
    df: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Compute each row's 64-bit ``fingerprint``. Text shorter than a shingle is one shingle; no words gives 0."""
    words = documents(df).select(*DOCUMENT_KEY, lower_words("text").alias("words"))
    hashes = words.select(
        *DOCUMENT_KEY, _hash_shingles(col("words"), shingle_words).alias("hashes")
    )
    return hashes.mapInArrow(_simhash_batches, f"{DOCUMENT_SCHEMA}, fingerprint long")


def _refine_mask(mask: int, radius: int) -> list[int]:
    """Return ``radius + 1`` signed 64-bit masks, each extending ``mask`` with a disjoint subset of its unset bits."""
    unset_bits = [
        -(1 << bit) if bit == BITS - 1 else 1 << bit
        for bit in range(BITS)
        if not mask >> bit & 1
    ]
    return [mask + sum(unset_bits[band :: radius + 1]) for band in range(radius + 1)]


def _candidate_buckets(
    fingerprints: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Assign fingerprints to buckets (``mask``, ``key``) of two or more, so every pair within ``radius`` shares one."""
    pending, masks, final_buckets = (
        fingerprints.select("fingerprint", lit(0).cast("long").alias("mask")),
        [0],
        [],
    )
    while masks:
        refined_masks = coalesce(
            *(
                when(col("mask") == mask, lit(_refine_mask(mask, radius)))
                for mask in masks
            )
        )
        keyed = pending.select(
            "fingerprint", explode(refined_masks.cast("array<long>")).alias("mask")
        )
        keyed = keyed.withColumn("key", col("fingerprint").bitwiseAND(col("mask")))
        sizes = materialize(keyed.groupBy("mask", "key").count().where("count > 1"))
        needs_split = (col("count") > bucket_size) & (BITS - bit_count("mask") > radius)
        members = materialize(keyed.join(sizes, ["mask", "key"]))
        final_buckets.append(members.where(~needs_split))
        pending = members.where(needs_split)
        masks = [
            row.mask
            for row in sizes.where(needs_split).select("mask").distinct().collect()
        ]
    return reduce(DataFrame.unionByName, final_buckets).drop("count")


def _connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the lowest node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        edge_roots = roots[src[unmerged]], roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _spanning_edges(buckets: DataFrame, radius: int) -> DataFrame:
    """Return edges that preserve the connectivity of all pairs within ``radius``, at most one per bucket member."""

    def build_edges(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [(name, "ascending") for name in ("mask", "key", "fingerprint")]
        )
        values = shard["fingerprint"].to_numpy()
        is_bucket_start = run_starts(shard["mask"].to_numpy(), shard["key"].to_numpy())
        bucket_starts = np.flatnonzero(is_bucket_start)[np.cumsum(is_bucket_start) - 1]
        roots = values[
            _connected_components(
                len(values),
                *find_close_pairs(values.view(np.uint64), bucket_starts, radius),
            )
        ]
        return pa.table({"fingerprint": values, "root": roots}).filter(roots != values)

    num_shards = max(
        shuffle_partitions(buckets.sparkSession), buckets.count() // _ROWS_PER_SHARD
    )
    sharded = buckets.withColumn(
        "shard", pmod(xxhash64("mask", "key"), lit(num_shards))
    )
    return sharded.groupBy("shard").applyInArrow(
        build_edges, "fingerprint long, root long"
    )


def find_near_duplicates(
    df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return each row's ``fingerprint`` and ``component_id``, the lowest document id in its connected component.

    Fingerprints are connected if they are within Hamming distance ``radius``. ``is_first`` marks each group's
    representative document, and ``n_first`` is the number of rows containing that document. Null, empty and blank
    texts all have fingerprint 0 and therefore form one group. Rows with a null id are dropped.
    """
    fingerprints = materialize(compute_fingerprints(df, shingle_words))
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint", *DOCUMENT_KEY)
        .count()
        .groupBy("fingerprint")
        .agg(F.min(struct(*DOCUMENT_KEY, "count")).alias("first"))
    )
    edges = _spanning_edges(
        _candidate_buckets(distinct_fingerprints, radius, bucket_size), radius
    )
    components = connected_components(edges, "fingerprint", "root").withColumnRenamed(
        "node", "fingerprint"
    )
    members = materialize(
        distinct_fingerprints.join(components, "fingerprint", "left").withColumn(
            "component", coalesce("component", "fingerprint")
        )
    )
    representatives = members.groupBy("component").agg(F.min("first").alias("first"))
    representative_lookup = materialize(
        join_lookup(members.drop("first"), representatives, "component", "fingerprint")
    )
    return join_lookup(
        fingerprints, representative_lookup, "fingerprint", "doc_id"
    ).select(
        *DOCUMENT_KEY,
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        (
            (col("doc_id") == col("first.doc_id"))
            & (col("variant") == col("first.variant"))
        ).alias("is_first"),
        col("first.count").alias("n_first"),
    )


def drop_near_duplicates(
    df: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group, preserving all columns.

    If several rows contain that document, keep the one whose other columns sort first as JSON.
    """
    groups = materialize(find_near_duplicates(df, shingle_words, radius))
    unique_rows = exclude_documents(df, groups.where("NOT is_first OR n_first > 1"))
    duplicate_rows = keep_documents(
        df, groups.where("is_first AND n_first > 1")
    ).select(struct("*").alias("row"))
    grouped_duplicates = duplicate_rows.groupBy(
        "row.doc_id", F.hash(coalesce("row.text", lit("")))
    )
    return unique_rows.union(
        grouped_duplicates.agg(min_by("row", to_json("row")).alias("row")).select(
            "row.*"
        )
    )
