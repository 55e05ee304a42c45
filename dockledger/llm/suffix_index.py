"""A log-structured index of sparse suffix arrays that finds all duplicate substrings of a fixed length.

Only suffixes at anchors are indexed. An anchor is a window's minimizer: the position of its lowest-hashing 32 bytes.
Equal windows therefore have an anchor at the same offset. Each suffix stores enough context on both sides to
reconstruct all windows around its anchor, and matching always compares those bytes rather than hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from dockledger.llm.arrays import ByteStrings, concat_ranges, run_starts, mix64

ANCHOR_BYTES = 32
_GOLDEN_RATIO = np.uint32(0x9E3779B1)


def _rolling_reduce(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the rolling minimum or maximum over ``width`` values by repeatedly doubling the span."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = reducer(values[:-step], values[step:])
        span = span + step
    return values


def anchor_hashes(anchors: np.ndarray) -> np.ndarray:
    """Return a signed 64-bit hash of each 32-byte row."""
    hashes = np.zeros(len(anchors), np.uint64)
    for word in np.ascontiguousarray(anchors).view("<u8").T:
        hashes = mix64(hashes ^ word)
    return hashes.view(np.int64)


@dataclass(frozen=True)
class Windows:
    """Sliding windows of ``length`` bytes. Window w of a suffix starts ``reach - w`` bytes before its anchor."""

    length: int

    def __post_init__(self) -> None:
        if self.length <= ANCHOR_BYTES:
            raise ValueError(f"repeats must be longer than {ANCHOR_BYTES} bytes")

    @property
    def reach(self) -> int:
        """Maximum number of bytes a window can extend beyond its anchor."""
        return self.length - ANCHOR_BYTES

    @property
    def suffix_type(self) -> np.dtype:
        """Suffix record dtype: location, forward and backward context, and a bitmask of fresh (unmatched) windows."""
        location_fields = [("doc_id", "<i8"), ("variant", "<i4"), ("position", "<i4")]
        context_fields = [
            ("after", "u1", (self.length,)),
            ("before", "u1", (self.reach,)),
        ]
        return np.dtype(
            [*location_fields, *context_fields, ("fresh", "u1", (self.reach // 8 + 1,))]
        )

    def _ranking(self, texts: ByteStrings) -> tuple[np.ndarray, np.ndarray]:
        """Return a fast hash of the 32 bytes at each offset and the minimum in the window starting ``reach`` earlier."""
        data = np.pad(texts.data, (0, self.length))
        hashes = np.ndarray(len(data) - 3, "<u4", data, strides=1) * _GOLDEN_RATIO
        for half_width in (4, 8, 16):
            hashes = (
                (hashes ^ (hashes >> 15))[:-half_width] + hashes[half_width:]
            ) * _GOLDEN_RATIO
        return hashes, np.pad(
            _rolling_reduce(np.minimum, hashes, self.reach + 1), self.reach
        )

    def anchors(self, texts: ByteStrings) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, position and hash of each anchor: at least one per window, about one per 35 bytes."""
        if len(texts.data) < self.length:
            return tuple(np.zeros((3, 0), np.int64))
        (hashes, min_hashes), ngrams = self._ranking(texts), sliding_window_view(
            texts.data, ANCHOR_BYTES
        )
        offsets = np.flatnonzero(
            (hashes == _rolling_reduce(np.maximum, min_hashes, self.reach + 1))[
                : len(ngrams)
            ]
        )
        doc_indices = np.searchsorted(texts.offsets, offsets, "right") - 1
        return (
            doc_indices,
            offsets - texts.offsets[doc_indices],
            anchor_hashes(ngrams[offsets]),
        )

    def suffixes(
        self, texts: ByteStrings, doc_indices: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Build suffix records at the given positions, leaving the document key unset.

        A window is marked fresh if it lies within the text and has an anchor at that position.
        """
        suffixes = np.zeros(len(doc_indices), self.suffix_type)
        offsets = texts.offsets[doc_indices] + positions
        context = sliding_window_view(
            np.pad(texts.data, (self.reach, self.length)), self.reach + self.length
        )[offsets]
        (hashes, min_hashes), shifts = self._ranking(texts), np.arange(-self.reach, 1)
        is_anchored = (
            sliding_window_view(min_hashes, self.reach + 1)[offsets]
            == hashes[offsets, None]
        )
        max_shifts = texts.lengths[doc_indices] - self.length - positions
        in_bounds = (shifts >= -positions[:, None]) & (shifts <= max_shifts[:, None])
        suffixes["position"], suffixes["fresh"] = positions, np.packbits(
            is_anchored & in_bounds, axis=1
        )
        suffixes["after"], suffixes["before"] = (
            context[:, self.reach :],
            context[:, self.reach - 1 :: -1],
        )
        return suffixes

    def trimmed(self, suffixes: np.ndarray) -> np.ndarray:
        """Return a copy with bytes outside all fresh windows zeroed, so they compress well in a shuffle."""
        is_fresh = self.fresh(suffixes)
        trimmed = suffixes.copy()
        trimmed["before"] *= (
            np.arange(self.reach) < self.reach - is_fresh.argmax(axis=1)[:, None]
        )
        trimmed["after"] *= (
            np.arange(self.length)
            < self.length - is_fresh[:, ::-1].argmax(axis=1)[:, None]
        )
        return trimmed

    def fresh(self, suffixes: np.ndarray) -> np.ndarray:
        """Return a boolean mask per suffix of its fresh windows: those with no known earlier occurrence."""
        return np.unpackbits(suffixes["fresh"], axis=1, count=self.reach + 1).view(bool)


def _as_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}")[:, 0]


def _common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length, in bytes, of each row and the previous row."""
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    mismatches[1:, :-1] = rows[1:] != rows[:-1]
    return mismatches.argmax(axis=1)


def _merge_suffix_arrays(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.insert(
        left,
        np.searchsorted(_as_strings(left["after"]), _as_strings(right["after"])),
        right,
    )


def _corpus_order_ranks(suffixes: np.ndarray) -> np.ndarray:
    """Return dense ranks in corpus order. Suffixes at the same location share a rank."""
    keys = [suffixes[name] for name in ("position", "variant", "doc_id")]
    order = np.lexsort(keys)
    ranks = np.empty(len(suffixes), np.int64)
    ranks[order] = np.cumsum(run_starts(*(key[order] for key in keys)))
    return ranks


@dataclass(frozen=True)
class RepeatedRanges:
    """Byte ranges ``[start, end)`` covered by duplicate windows, each in the corresponding suffix's document."""

    suffixes: np.ndarray
    start: np.ndarray
    end: np.ndarray


class SuffixIndex:
    """Suffix arrays in ``levels`` of geometrically decreasing size, so each suffix is merged about log n times."""

    def __init__(self, windows: Windows):
        self.windows = windows
        self.levels: list[np.ndarray] = []

    def __len__(self) -> int:
        return sum(map(len, self.levels))

    def add(self, batch: np.ndarray) -> tuple[RepeatedRanges, np.ndarray]:
        """Index a batch and return the duplicate ranges found and the batch's suffixes that still have a fresh window.

        Input may arrive in any order. Suffixes with no fresh window are discarded, so a passage takes the space
        of one copy however often it repeats.
        """
        batch = batch[np.argsort(_as_strings(batch["after"]), kind="stable")]
        anchors = _as_strings(batch["after"][:, :ANCHOR_BYTES])
        anchors = anchors[run_starts(anchors)]
        runs = np.concatenate(
            [batch, *(self._starting_with(level, anchors) for level in self.levels)]
        )
        # A stable sort merges presorted runs in linear time.
        order = np.argsort(_as_strings(runs["after"]), kind="stable")
        is_duplicate = np.empty((len(runs), self.windows.reach + 1), bool)
        is_duplicate[order] = self._scan(runs[order])

        batch["fresh"] &= ~np.packbits(is_duplicate[: len(batch)], axis=1)
        new_suffixes = batch[batch["fresh"].any(axis=1)]
        self._push(new_suffixes)
        has_match = is_duplicate.any(axis=1)
        positions = runs["position"][has_match]
        is_duplicate = is_duplicate[has_match]
        starts = positions - self.windows.reach + is_duplicate.argmax(axis=1)
        return (
            RepeatedRanges(
                runs[has_match],
                starts,
                positions + self.windows.length - is_duplicate[:, ::-1].argmax(axis=1),
            ),
            new_suffixes,
        )

    @staticmethod
    def _starting_with(level: np.ndarray, anchors: np.ndarray) -> np.ndarray:
        level_anchors = _as_strings(level["after"][:, :ANCHOR_BYTES])
        starts = np.searchsorted(level_anchors, anchors)
        return level[
            concat_ranges(
                starts, np.searchsorted(level_anchors, anchors, "right") - starts
            )
        ]

    def _scan(self, suffixes: np.ndarray) -> np.ndarray:
        """Flag fresh windows that have an earlier occurrence. The suffixes must be sorted.

        Two windows are equal if their suffixes share an LCP interval in both the forward and backward sort orders,
        at the depth the window extends in each direction.
        """
        reach = self.windows.reach
        ranks = _corpus_order_ranks(suffixes)
        is_fresh = self.windows.fresh(suffixes).T.copy()
        backward_order = np.argsort(_as_strings(suffixes["before"]), kind="stable")
        forward_lcp = _common_prefix_lengths(suffixes["after"])
        backward_lcp = _common_prefix_lengths(suffixes["before"][backward_order])
        backward_ranks = np.argsort(backward_order)
        is_duplicate = np.zeros(is_fresh.shape, bool)
        for window, suffix_indices in enumerate(map(np.flatnonzero, is_fresh)):
            forward_interval = np.cumsum(forward_lcp < ANCHOR_BYTES + window)[
                suffix_indices
            ]
            backward_interval = np.cumsum(backward_lcp < reach - window)[
                backward_ranks[suffix_indices]
            ]
            group_keys, group_ids = np.unique(
                forward_interval << 32 | backward_interval, return_inverse=True
            )
            min_ranks = np.full(len(group_keys), len(ranks))
            np.minimum.at(min_ranks, group_ids, ranks[suffix_indices])
            is_duplicate[window, suffix_indices] = (
                ranks[suffix_indices] > min_ranks[group_ids]
            )
        return is_duplicate.T

    def _push(self, level: np.ndarray) -> None:
        while (
            self.levels and len(self.levels[-1]).bit_length() <= len(level).bit_length()
        ):
            level = _merge_suffix_arrays(self.levels.pop(), level)
        if len(level):
            self.levels.append(level)
