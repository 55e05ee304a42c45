"""Vectorized text operations on flat NumPy arrays, so that tasks never loop over bytes or words in Python."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dockledger.llm.memory import release_memory

CHUNK_BYTES = 4 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of contiguous segments to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of run starts: the first element and every element where any key changes."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the SplitMix64 finalizer to distribute them uniformly."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def in_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in the inclusive ASCII range from ``first`` to ``last``."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == ord(" ")) | in_range(data, "\t", "\r")


def chunk_spans(lengths: np.ndarray, chunk_size: int) -> Iterator[tuple[int, int]]:
    """Group whole segments into (start, end) index ranges that exceed ``chunk_size`` by at most their last segment."""
    starts = np.flatnonzero(run_starts(lengths_to_offsets(lengths)[:-1] // chunk_size))
    return pairwise([*starts.tolist(), len(lengths)])


def list_values_and_offsets(list_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row offsets of a list array. Null lists are treated as empty."""
    lengths = pc.list_value_length(list_array).fill_null(0).to_numpy()
    return pc.list_flatten(list_array).to_numpy(), lengths_to_offsets(lengths)


@dataclass(frozen=True)
class ByteStrings:
    """Byte strings in one contiguous buffer: string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, column: pa.Array) -> ByteStrings:
        """Create a view of an Arrow string or binary array, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.Array:
        """Return a zero-copy view as an Arrow ``large_binary`` array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The length of each string in bytes."""
        return np.diff(self.offsets)

    def lower(self) -> ByteStrings:
        """Return a copy with ASCII letters lowercased."""
        return ByteStrings(
            self.data + in_range(self.data, "A", "Z") * np.uint8(32), self.offsets
        )

    def cut(self, split_mask: np.ndarray) -> TextSegments:
        """Split each string before the bytes set in ``split_mask``. Segments are non-empty and cover every byte."""
        split_mask[self.offsets[:-1][self.lengths > 0]] = True
        starts = np.flatnonzero(split_mask)
        return TextSegments(
            ByteStrings(self.data, np.append(starts, len(self.data))),
            np.searchsorted(starts, self.offsets),
        )

    def words(self) -> TextSegments:
        """Split each string into words on ASCII whitespace."""
        word_mask = ~is_space(self.data)
        runs = self.cut(run_starts(word_mask))
        word_indices = np.flatnonzero(word_mask[runs.strings.offsets[:-1]])
        words = ByteStrings(
            self.data[word_mask], lengths_to_offsets(runs.strings.lengths[word_indices])
        )
        return TextSegments(words, np.searchsorted(word_indices, runs.bounds))


@dataclass(frozen=True)
class TextSegments:
    """The segments of a batch of texts: text ``i`` has the segment indices in ``[bounds[i], bounds[i + 1])``."""

    strings: ByteStrings
    bounds: np.ndarray

    def coded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the segments, returning the distinct values and each segment's index into them."""
        encoded = pc.dictionary_encode(self.strings.to_arrow())
        return encoded.dictionary, encoded.indices.to_numpy()


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch],
    chunk_size: int = CHUNK_BYTES,
    column: str = "text",
) -> Iterator[tuple[pa.RecordBatch, ByteStrings]]:
    """Yield chunks of whole rows with about ``chunk_size`` bytes of text each, to bound a task's working memory."""
    for batch in batches:
        for start, end in chunk_spans(
            pc.binary_length(batch[column]).to_numpy(), chunk_size
        ):
            chunk = batch.slice(start, end - start)
            yield chunk, ByteStrings.from_arrow(chunk[column])
        release_memory()
