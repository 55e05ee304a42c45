"""Remove boilerplate by deduplicating lines that appear in many documents.

The distinct line hashes are partitioned into shards. In each shard, a minimal perfect hash indexes three compact
arrays: the line's fingerprint, its document frequency, and the largest id of a document containing it. Documents
probe those arrays, so line text is never used as a shuffle or join key.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    explode,
    length,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from dockledger.llm.arrays import lengths_to_offsets, iter_text_chunks
from dockledger.llm.corpus import (
    DOCUMENT_KEY,
    DOCUMENT_SCHEMA,
    documents,
    materialize_for_join,
)
from dockledger.llm.perfect_hash import PerfectHash
from dockledger.sources.scratch import materialize

MIN_CHARACTERS = 40
MIN_DOCUMENTS = 5
SHARD_LINES = 1 << 18
MAX_BROADCAST_INDEX_BYTES = 64 << 20

_SLOT = np.dtype([("fingerprint", "<u4"), ("documents", "<u4"), ("last_doc_id", "<i8")])
_PROBE_SCHEMA = f"{DOCUMENT_SCHEMA}, line_no long, high long, low long"
_SHARD_SCHEMA = "shard long, n_probes long, levels array<binary>, slots binary"
_RESULT_SCHEMA = "doc_id long, n_lines long, dropped_lines array<long>, text string"


def _build_probes(
    batch: pa.RecordBatch, min_characters: int
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return the source row index and 128-bit hash of each normalized line with at least ``min_characters``."""
    hashed_lines = [
        (row_index, line_no, xxhash.xxh3_128_digest(key.lower()))
        for row_index, text in enumerate(batch["text"].cast(pa.binary()).to_pylist())
        for line_no, key in enumerate(map(bytes.strip, text.split(b"\n")))
        if len(key.decode(errors="replace")) >= min_characters
    ]
    row_indices, line_nos = (
        np.array([probe[:2] for probe in hashed_lines], np.int64).reshape(-1, 2).T
    )
    high, low = (
        np.frombuffer(b"".join(probe[2] for probe in hashed_lines), "<i8")
        .reshape(-1, 2)
        .T
    )
    key_columns = {name: batch[name].take(row_indices) for name in DOCUMENT_KEY}
    return row_indices, pa.record_batch(
        {**key_columns, "line_no": line_nos, "high": high, "low": low}
    )


def _keys(hashes: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack([hashes["high"].to_numpy(), hashes["low"].to_numpy()]).view(
        np.uint64
    )


def _build_shard(lines: pa.Table) -> pa.Table:
    keys = _keys(lines)
    perfect_hash = PerfectHash.build(keys)
    slot_indices = perfect_hash.slots(keys)
    slots = np.zeros(len(keys), _SLOT)
    slots["fingerprint"][slot_indices] = keys[:, 1] >> 32
    slots["documents"][slot_indices] = np.minimum(
        lines["documents"].to_numpy(), np.iinfo(np.uint32).max
    )
    slots["last_doc_id"][slot_indices] = lines["last_doc_id"].to_numpy()
    shard_metadata = {
        "shard": lines["shard"][:1],
        "n_probes": [lines["documents"].to_numpy().sum()],
    }
    return pa.table(
        {
            **shard_metadata,
            "levels": [perfect_hash.to_bytes()],
            "slots": [slots.tobytes()],
        }
    )


def _common_slots(
    batches: Iterator[pa.RecordBatch], min_documents: int
) -> Iterator[pa.RecordBatch]:
    """Filter each shard to slots with at least ``min_documents``, storing their original indices in ``numbers``."""
    for batch in batches:
        slot_arrays = [
            np.frombuffer(slots, _SLOT) for slots in batch["slots"].to_pylist()
        ]
        common_indices = [
            np.flatnonzero(slots["documents"] >= min_documents) for slots in slot_arrays
        ]
        passthrough_columns = {
            name: batch[name] for name in ("shard", "n_probes", "levels")
        }
        slots = [
            slots[indices].tobytes()
            for slots, indices in zip(slot_arrays, common_indices)
        ]
        yield pa.record_batch(
            {
                **passthrough_columns,
                "slots": slots,
                "numbers": [
                    indices.astype("<u4").tobytes() for indices in common_indices
                ],
            }
        )


@dataclass(frozen=True)
class _Shard:
    perfect: PerfectHash
    numbers: np.ndarray
    slots: np.ndarray

    @classmethod
    def load(cls, record: dict) -> _Shard:
        slot_indices = np.frombuffer(record["numbers"], "<u4")
        slots = np.frombuffer(record["slots"], _SLOT)
        return cls(PerfectHash.from_bytes(record["levels"]), slot_indices, slots)

    def is_surplus(self, probes: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Flag each common line as a duplicate, except in the document with the largest id that contains it."""
        keys = _keys(probes)
        slot_indices = self.perfect.slots(keys)
        positions = np.searchsorted(self.numbers[:-1], slot_indices)
        slots = self.slots[positions]
        is_common = (self.numbers[positions] == slot_indices) & (
            slots["fingerprint"] == keys[:, 1] >> 32
        )
        return is_common & (slots["last_doc_id"] != probes["doc_id"].to_numpy())


def _remove_lines(batch: pa.RecordBatch, dropped_lines: pa.Array) -> pa.RecordBatch:
    line_counts, texts = [], []
    for text, dropped_line_nos in zip(
        batch["text"].cast(pa.binary()).to_pylist(), map(set, dropped_lines.to_pylist())
    ):
        lines = text.split(b"\n")
        line_counts.append(len(lines))
        texts.append(
            b"\n".join(
                line
                for line_no, line in enumerate(lines)
                if line_no not in dropped_line_nos
            )
            if dropped_line_nos
            else text
        )
    cleaned_texts = pa.array(texts, pa.binary()).view(pa.string())
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_lines": line_counts,
            "dropped_lines": dropped_lines,
            "text": cleaned_texts,
        }
    )


def _build_corpus_probes(docs_df: DataFrame, min_characters: int) -> DataFrame:
    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_probes(chunk, min_characters)[1]
            for chunk, _ in iter_text_chunks(batches)
        )

    return docs_df.mapInArrow(hash_lines, _PROBE_SCHEMA)


@dataclass(frozen=True)
class LineIndex:
    """Sharded index of all normalized lines with at least ``min_characters``. ``shards`` has one row per shard.

    Lines are normalized by trimming ASCII whitespace and lowercasing ASCII letters.
    """

    shards: DataFrame
    shard_count: int
    shard_lines: int
    min_characters: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        min_characters: int = MIN_CHARACTERS,
        shard_lines: int = SHARD_LINES,
    ) -> LineIndex:
        """Index the lines of a corpus. Rows that share an id count as one document."""
        line_stats_df = materialize(
            _build_corpus_probes(documents(df), min_characters)
            .groupBy("high", "low")
            .agg(
                count_distinct("doc_id").alias("documents"),
                F.max("doc_id").alias("last_doc_id"),
            )
        )
        shard_count = max(
            df.sparkSession.sparkContext.defaultParallelism,
            line_stats_df.count() // shard_lines + 1,
        )
        lines_by_shard = line_stats_df.withColumn(
            "shard", pmod("high", lit(shard_count))
        ).groupBy("shard")
        return cls(
            materialize(lines_by_shard.applyInArrow(_build_shard, _SHARD_SCHEMA)),
            shard_count,
            shard_lines,
            min_characters,
        )

    def strip(
        self,
        df: DataFrame,
        min_documents: int = MIN_DOCUMENTS,
        max_broadcast: int = MAX_BROADCAST_INDEX_BYTES,
    ) -> DataFrame:
        """Remove common lines from the indexed corpus or other documents; see ``drop_common_lines``.

        Only the perfect hashes and the slots of common lines are needed. They are broadcast if they fit within
        ``max_broadcast`` bytes. Otherwise, the line hashes are shuffled to the shards. The result is the same.
        """
        filter_common_slots = partial(_common_slots, min_documents=min_documents)
        pruned_shards_df = materialize(
            self.shards.mapInArrow(
                filter_common_slots, f"{_SHARD_SCHEMA}, numbers binary"
            ).where("slots <> X''")
        )
        buffers = concat("levels", array("slots", "numbers"))
        shard_bytes = aggregate(
            buffers, lit(0), lambda acc, buffer: acc + length(buffer)
        )
        can_broadcast = (
            pruned_shards_df.agg(F.sum(shard_bytes)).first()[0] or 0
        ) <= max_broadcast
        return (self._probe_in_place if can_broadcast else self._probe_at_shards)(
            documents(df), pruned_shards_df
        )

    def _probe_in_place(self, docs_df: DataFrame, shards_df: DataFrame) -> DataFrame:
        broadcast_shards = docs_df.sparkSession.sparkContext.broadcast(
            [row.asDict() for row in shards_df.collect()]
        )
        shard_count = self.shard_count
        min_characters = self.min_characters

        def strip_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shards = {
                shard["shard"]: _Shard.load(shard) for shard in broadcast_shards.value
            }
            for chunk, _ in iter_text_chunks(batches):
                row_indices, probes = _build_probes(chunk, min_characters)
                shard_ids = probes["high"].to_numpy() % shard_count
                is_duplicate = np.zeros(len(probes), bool)
                for shard_id in shards.keys() & set(shard_ids.tolist()):
                    in_shard = shard_ids == shard_id
                    is_duplicate[in_shard] = shards[shard_id].is_surplus(
                        probes.filter(in_shard)
                    )
                bounds = lengths_to_offsets(
                    np.bincount(row_indices[is_duplicate], minlength=len(chunk))
                )
                yield _remove_lines(
                    chunk,
                    pa.ListArray.from_arrays(
                        bounds, probes["line_no"].filter(is_duplicate)
                    ),
                )

        return docs_df.mapInArrow(strip_lines, _RESULT_SCHEMA)

    def _probe_at_shards(self, docs_df: DataFrame, shards_df: DataFrame) -> DataFrame:
        """Shuffle salted probes to the shards, replicating each shard by its load to avoid skew from common lines."""

        def find_duplicate_lines(probes: pa.Table, shard_table: pa.Table) -> pa.Table:
            is_duplicate = _Shard.load(shard_table.to_pylist()[0]).is_surplus(probes)
            return probes.filter(is_duplicate).select([*DOCUMENT_KEY, "line_no"])

        def strip_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                _remove_lines(chunk, chunk["dropped"])
                for chunk, _ in iter_text_chunks(batches)
            )

        replica_counts_df = shards_df.withColumn(
            "copies", ceil(col("n_probes") / (2 * self.shard_lines))
        )
        replicas_df = replica_counts_df.withColumn(
            "copy", explode(sequence(lit(0), col("copies") - 1))
        )
        salted_probes_df = (
            _build_corpus_probes(docs_df, self.min_characters)
            .distinct()
            .withColumn("shard", pmod("high", lit(self.shard_count)))
            .join(
                materialize_for_join(replica_counts_df.select("shard", "copies")),
                "shard",
            )
            .withColumn("copy", pmod(xxhash64("doc_id", "line_no"), "copies"))
        )
        duplicates_df = (
            salted_probes_df.groupBy("shard", "copy")
            .cogroup(replicas_df.groupBy("shard", "copy"))
            .applyInArrow(find_duplicate_lines, f"{DOCUMENT_SCHEMA}, line_no long")
        )
        dropped_lines_df = duplicates_df.groupBy(*DOCUMENT_KEY).agg(
            array_sort(collect_list("line_no")).alias("dropped")
        )
        annotated_df = docs_df.join(dropped_lines_df, DOCUMENT_KEY, "left").withColumn(
            "dropped", coalesce("dropped", array())
        )
        return annotated_df.mapInArrow(strip_lines, _RESULT_SCHEMA)


def drop_common_lines(
    df: DataFrame,
    min_characters: int = MIN_CHARACTERS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Deduplicate long lines found in at least ``min_documents``, keeping each only in the one with the largest id.

    Returns each row's ``doc_id``, original ``n_lines``, zero-based ``dropped_lines``, and remaining ``text``.
    Null or empty text counts as one empty line. Rows that share an id count as one document but are rewritten
    individually. Rows with a null id are excluded.
    """
    return LineIndex.build(df, min_characters).strip(df, min_documents)
