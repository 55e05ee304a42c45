"""Exact substring deduplication using suffix arrays sharded by anchor.

1. Anchors whose hash occurs only once in the corpus are filtered out, so unique text is never indexed.
2. Each task adds the remaining suffixes of its documents, in batches, to a local ``SuffixIndex``. This finds
   the duplicates within the partition, so a passage is shuffled about once per task however often it repeats.
3. The remaining suffixes are shuffled by anchor and indexed per shard to find duplicates across partitions.
4. The duplicate ranges are removed from the documents.

Incremental runs persist each batch's suffixes in a store, so previously processed texts are never read again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, lit, pmod, struct

from dockledger.llm.arrays import (
    ByteStrings,
    list_values_and_offsets,
    lengths_to_offsets,
    segment_ids,
    run_starts,
    mix64,
    iter_text_chunks,
)
from dockledger.llm.corpus import DOCUMENT_KEY, DOCUMENT_SCHEMA, documents
from dockledger.llm.suffix_index import (
    ANCHOR_BYTES,
    RepeatedRanges,
    SuffixIndex,
    Windows,
    anchor_hashes,
)
from dockledger.session import shuffle_partitions
from dockledger.sources.scratch import materialize
from dockledger.sources.store import Store, Table

MIN_BYTES = 100
INDEX_SUFFIXES = 1 << 17
_BATCHES_PER_INDEX = 16
_HASHED_BYTES = 1 << 18
_MAX_HOT_ANCHORS = 1 << 20
# Each row holds either a suffix or a duplicate range. ``route`` is the shard key.
_MATCH_SCHEMA = f"route long, {DOCUMENT_SCHEMA}, start int, end int, suffix binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
_STORED_SUFFIXES = Table("suffixes", {"anchor": "bigint", "suffix": "binary"})


def _filter_duplicate_candidates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Filter hash-sorted anchors to duplicates and batch boundary rows, which may match in an adjacent batch."""
    for batch in batches:
        hash_changed = np.append(run_starts(batch["anchor"].to_numpy()), False)
        hash_changed[0] = False
        yield batch.filter(~(hash_changed[:-1] & hash_changed[1:]))


def _extract_anchors(docs_df: DataFrame, windows: Windows) -> DataFrame:
    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, texts in iter_text_chunks(batches, _HASHED_BYTES):
            doc_indices, positions, hashes = windows.anchors(texts)
            location_columns = {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "position": positions.astype(np.int32),
            }
            yield pa.record_batch({"anchor": hashes, **location_columns})

    return docs_df.select("doc_id", "text").mapInArrow(
        extract_partition, "anchor long, doc_id long, position int"
    )


def _filter_repeated_anchors(anchors_df: DataFrame) -> DataFrame:
    """Keep anchors that may be duplicates. Range partitioning spreads a hot anchor across tasks to avoid skew."""
    sorted_df = anchors_df.repartitionByRange("anchor", "doc_id").sortWithinPartitions(
        "anchor"
    )
    return sorted_df.mapInArrow(_filter_duplicate_candidates, anchors_df.schema)


def _merge_ranges(
    doc_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges within each document and return them in sorted order."""
    starts = np.sort(doc_indices << 32 | starts)
    ends = np.sort(doc_indices << 32 | ends)
    is_new_range = np.ones(len(starts), bool)
    is_new_range[1:] = starts[1:] > ends[:-1]
    return (
        starts[is_new_range] >> 32,
        starts[is_new_range] & 0xFFFFFFFF,
        ends[np.roll(is_new_range, -1)] & 0xFFFFFFFF,
    )


@dataclass(frozen=True)
class _RepeatFinder:
    """Executor-side duplicate detection. Each index is limited to roughly ``capacity`` suffixes."""

    windows: Windows
    capacity: int
    shards: int
    crowded_anchors: np.ndarray

    @property
    def batch_size(self) -> int:
        return max(1, self.capacity // _BATCHES_PER_INDEX)

    def _findings(
        self, hashes: np.ndarray, suffixes: np.ndarray, **values: pa.Array
    ) -> pa.RecordBatch:
        column_types = {"start": pa.int32(), "end": pa.int32(), "suffix": pa.binary()}
        columns = {
            name: values.get(name, pa.nulls(len(suffixes))).cast(dtype)
            for name, dtype in column_types.items()
        }
        key_columns = {name: suffixes[name].copy() for name in DOCUMENT_KEY}
        return pa.record_batch(
            {"route": hashes.view(np.int64), **key_columns, **columns}
        )

    def _range_rows(self, repeats: RepeatedRanges) -> pa.RecordBatch:
        keys = [repeats.suffixes[name] for name in DOCUMENT_KEY]
        order = np.lexsort(keys)
        is_new_doc = run_starts(*(key[order] for key in keys))
        doc_indices, starts, ends = _merge_ranges(
            np.cumsum(is_new_doc) - 1, repeats.start[order], repeats.end[order]
        )
        suffixes = repeats.suffixes[order[is_new_doc][doc_indices]]
        hashes = mix64(suffixes["doc_id"].astype(np.uint64))
        return self._findings(
            hashes, suffixes, start=pa.array(starts), end=pa.array(ends)
        )

    def _suffix_rows(self, hashes: np.ndarray, suffixes: np.ndarray) -> pa.RecordBatch:
        serialized = ByteStrings(
            suffixes.view(np.uint8), np.arange(len(suffixes) + 1) * suffixes.itemsize
        )
        return self._findings(hashes, suffixes, suffix=serialized.to_arrow())

    def _routed(self, suffixes: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Key suffixes by anchor hash. For hot anchors, emit one row per fresh window, keyed by window hash."""
        hashes = anchor_hashes(suffixes["after"][:, :ANCHOR_BYTES])
        is_hot = np.isin(hashes, self.crowded_anchors)
        yield self._suffix_rows(hashes[~is_hot], suffixes[~is_hot])
        if not is_hot.any():
            return
        hot_suffixes = suffixes[is_hot]
        length = self.windows.length
        context = np.hstack([hot_suffixes["before"][:, ::-1], hot_suffixes["after"]])
        multipliers = mix64(np.arange(1, length + 1, dtype=np.uint64))
        for window, is_fresh in enumerate(self.windows.fresh(hot_suffixes).T):
            window_suffixes = hot_suffixes[is_fresh]
            window_suffixes["fresh"] = np.packbits(
                np.arange(self.windows.reach + 1) == window
            )
            yield self._suffix_rows(
                mix64(context[is_fresh, window : window + length] @ multipliers),
                window_suffixes,
            )

    def _suffix_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[np.ndarray]:
        pending = np.zeros(0, self.windows.suffix_type)
        for chunk, texts in iter_text_chunks(batches, _HASHED_BYTES):
            positions, offsets = list_values_and_offsets(chunk["positions"])
            doc_indices = segment_ids(offsets)
            # Positions are joined on doc_id, so some may belong to a longer text with the same id.
            in_bounds = positions < texts.lengths[doc_indices]
            suffixes = self.windows.suffixes(
                texts, doc_indices[in_bounds], positions[in_bounds]
            )
            for name in DOCUMENT_KEY:
                suffixes[name] = chunk[name].to_numpy()[doc_indices[in_bounds]]
            pending = np.concatenate([pending, suffixes])
            *full_batches, pending = np.split(
                pending, range(self.batch_size, len(pending), self.batch_size)
            )
            yield from full_batches
        if len(pending):
            yield pending

    def within_task(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Find duplicates within a partition.

        Every suffix with a fresh window is emitted downstream, so a full index can be reset without losing a match.
        """
        index = SuffixIndex(self.windows)
        for suffixes in self._suffix_batches(batches):
            if len(index) >= self.capacity:
                index = SuffixIndex(self.windows)
            repeats, new_suffixes = index.add(suffixes)
            yield self._range_rows(repeats)
            yield from self._routed(self.windows.trimmed(new_suffixes))

    def _unpacked(self, batch: pa.RecordBatch) -> np.ndarray:
        return ByteStrings.from_arrow(batch["suffix"]).data.view(
            self.windows.suffix_type
        )

    def from_store(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Convert stored suffixes to ``_MATCH_SCHEMA`` rows."""
        for batch in batches:
            yield from self._routed(self._unpacked(batch))

    def within_shards(
        self, batches: Iterator[pa.RecordBatch], with_suffixes: bool
    ) -> Iterator[pa.RecordBatch]:
        """Find duplicates using a separate index for each shard. The input must be sorted by shard."""
        index = SuffixIndex(self.windows)
        current_shard = None
        for batch in batches:
            yield batch.filter(batch["suffix"].is_null())
            suffix_rows = batch.filter(batch["suffix"].is_valid())
            suffixes = self._unpacked(suffix_rows)
            shard_ids = suffix_rows["route"].to_numpy()
            starts = np.flatnonzero(
                run_starts(shard_ids, np.arange(len(shard_ids)) // self.batch_size)
            )
            for start, end in pairwise([*starts, len(shard_ids)]):
                if shard_ids[start] != current_shard:
                    index = SuffixIndex(self.windows)
                    current_shard = shard_ids[start]
                repeats, new_suffixes = index.add(suffixes[start:end])
                yield self._range_rows(repeats)
                if with_suffixes:
                    yield self._suffix_rows(
                        anchor_hashes(new_suffixes["after"][:, :ANCHOR_BYTES]),
                        new_suffixes,
                    )


def _build_repeat_finder(
    anchors_df: DataFrame, windows: Windows, capacity: int
) -> _RepeatFinder:
    """Build a finder with enough shards for these anchors' suffixes, divided evenly among the shuffle partitions."""
    total = anchors_df.count()
    hot_df = (
        anchors_df.groupBy("anchor")
        .count()
        .where(col("count") > max(capacity, total // _MAX_HOT_ANCHORS))
    )
    num_partitions = shuffle_partitions(anchors_df.sparkSession)
    num_shards = num_partitions * (total // (num_partitions * capacity) + 1)
    return _RepeatFinder(
        windows, capacity, num_shards, hot_df.toArrow()["anchor"].to_numpy()
    )


def _find_local_repeats(
    finder: _RepeatFinder, docs_df: DataFrame, anchors_df: DataFrame
) -> DataFrame:
    """Return the duplicate ranges within each partition and the suffixes to compare across partitions."""
    positions_df = anchors_df.groupBy("doc_id").agg(
        collect_set("position").alias("positions")
    )
    return docs_df.join(positions_df, "doc_id").mapInArrow(
        finder.within_task, _MATCH_SCHEMA
    )


def _find_global_repeats(
    finder: _RepeatFinder, matches_df: DataFrame, with_suffixes: bool = False
) -> DataFrame:
    """Return all duplicate ranges and, optionally, suffixes with a fresh window (``route`` is their anchor hash)."""
    sharded_df = matches_df.withColumn("route", pmod("route", lit(finder.shards)))
    partitioned_df = sharded_df.repartitionById(
        shuffle_partitions(matches_df.sparkSession), col("route").cast("int")
    )
    sorted_df = partitioned_df.sortWithinPartitions("route", "doc_id")
    return sorted_df.mapInArrow(
        partial(finder.within_shards, with_suffixes=with_suffixes), _MATCH_SCHEMA
    )


def _remove_ranges_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk, texts in iter_text_chunks(batches):
        doc_indices = pc.list_parent_indices(chunk["found"]).to_numpy()
        variants, starts, ends = (
            field.to_numpy() for field in pc.list_flatten(chunk["found"]).flatten()
        )
        same_variant = variants == chunk["variant"].to_numpy()[doc_indices]
        doc_indices, starts, ends = _merge_ranges(
            doc_indices[same_variant], starts[same_variant], ends[same_variant]
        )
        edges = (
            np.column_stack([starts, ends]) + texts.offsets[doc_indices, None]
        ).ravel()
        keep_mask = np.repeat(
            np.arange(len(edges) + 1) % 2 == 0,
            np.diff(edges, prepend=0, append=len(texts.data)),
        )
        bounds = np.searchsorted(doc_indices, np.arange(len(chunk) + 1))
        deduped = ByteStrings(
            texts.data[keep_mask],
            texts.offsets - lengths_to_offsets(ends - starts)[bounds],
        ).to_arrow()
        removed = pa.ListArray.from_arrays(
            bounds, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": texts.lengths,
                "removed": removed,
                "kept": deduped.cast(pa.binary()),
            }
        )


def _remove_ranges(docs_df: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Remove the given byte ranges from each document.

    The join key is ``doc_id`` alone, as in the anchor join, so both joins share one shuffle of the texts.
    """
    doc_ranges_df = ranges_df.groupBy("doc_id").agg(
        collect_list(struct("variant", "start", "end")).alias("found")
    )
    return docs_df.join(doc_ranges_df, "doc_id", "left").mapInArrow(
        _remove_ranges_in_batches, _RESULT_SCHEMA
    )


def remove_duplicate_substrings(
    df: DataFrame, min_bytes: int = MIN_BYTES, index_suffixes: int = INDEX_SUFFIXES
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also starts earlier in the corpus.

    Occurrences are ordered by document id, then by offset; substrings never span documents. Each output row has
    ``doc_id``, ``n_bytes``, the merged ``removed`` byte ranges, and the ``kept`` bytes, which may start or end
    inside a multibyte character. ``index_suffixes`` limits memory per task and does not affect the result.

    Null text is treated as empty. Identical rows count as one document and are not deduplicated against each other.
    Different texts with the same id are ordered by hash. Rows with a null id are dropped.
    """
    docs_df = documents(df)
    windows = Windows(min_bytes)
    anchors_df = materialize(
        _filter_repeated_anchors(_extract_anchors(docs_df, windows))
    )
    finder = _build_repeat_finder(anchors_df, windows, index_suffixes)
    return _remove_ranges(
        docs_df,
        _find_global_repeats(finder, _find_local_repeats(finder, docs_df, anchors_df)),
    )


def remove_duplicate_substrings_incremental(
    store: Store,
    df: DataFrame,
    min_bytes: int = MIN_BYTES,
    index_suffixes: int = INDEX_SUFFIXES,
) -> DataFrame:
    """Apply ``remove_duplicate_substrings`` incrementally. The batch's ids must exceed all previous batches' ids.

    Call this inside a store transaction and save the result before the transaction ends. The batch's new suffixes,
    including those seen only once so far, are appended to the store, which compacts its directories geometrically.
    """
    docs_df = documents(df)
    windows = Windows(min_bytes)
    min_id, max_id = docs_df.agg(F.min("doc_id"), F.max("doc_id")).first()
    if min_id is None:
        return df.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    if store.marks.setdefault(
        "min_bytes", min_bytes
    ) != min_bytes or min_id < store.marks.get("next_id", min_id):
        raise ValueError(
            f"the batch doesn't continue the store's corpus: {store.marks}"
        )
    anchors_df = materialize(_extract_anchors(docs_df, windows))
    stored_df = materialize(
        store.read(_STORED_SUFFIXES).join(
            anchors_df.select("anchor").distinct(), "anchor", "semi"
        )
    )
    finder = _build_repeat_finder(
        anchors_df.select("anchor").union(stored_df.select("anchor")),
        windows,
        index_suffixes,
    )
    combined_df = _find_local_repeats(finder, docs_df, anchors_df).union(
        stored_df.mapInArrow(finder.from_store, _MATCH_SCHEMA)
    )
    matches_df = materialize(
        _find_global_repeats(finder, combined_df, with_suffixes=True).where(
            col("doc_id") >= min_id
        )
    )
    store.append(
        _STORED_SUFFIXES,
        matches_df.dropna(subset="suffix").withColumnRenamed("route", "anchor"),
    )
    store.marks["next_id"] = max_id + 1
    return _remove_ranges(docs_df, matches_df.dropna(subset="start"))
