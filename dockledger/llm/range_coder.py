"""An adaptive context-mixing range coder for blocks of token ids.

Three predictions are mixed for every id: the id frequencies so far (order 0), and the majority successor of the
previous id (order 1) and of the previous two ids (order 2). Each is weighted by its past performance in the
current confidence state. All arithmetic uses integers, so blocks decode identically on every platform.

A block is split into lanes, each with its own range coder. Lanes share the model and advance in lockstep, so
every step is a few vectorized operations over thousands of ids. No state is carried over between blocks.

Layout (little-endian): CRC-32 of the remaining bytes; CRC-32 of the ids; id count, distinct id count and table size
in bytes; a deflated table of delta-encoded distinct ids and per-lane word counts; the 32-bit words of each lane.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

_CHECKSUM, _HEADER = "<I", "<IQII"
_MAX_LANES, _MIN_LANE_IDS = 8192, 256
_WEIGHT_BITS = 7
_MAX_DISTINCT_IDS = 1 << 20
_ORDER_2_BITS, _ORDER_2_MULTIPLIER = 18, 40503
_MAX_CONFIDENCE = 3
_STATES = 32
_STEPS_PER_CREDIT, _STEPS_PER_REFRESH = 16, 64
# A coder's range lies between 2**31 and 2**63, which leaves one bit for a carry.
_LOW_BITS, _WORD_BITS = 31, 32


class CorruptBlock(ValueError):
    """Raised when a block's bytes or decoded ids fail checksum validation."""


def checksum(ids: np.ndarray) -> int:
    """Compute the CRC-32 of ids encoded as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


class _SuccessorTable:
    """Tracks the majority next symbol for each context, with a confidence counter in the two low bits."""

    def __init__(self, num_contexts: int):
        self._table = np.zeros(num_contexts, np.int32)

    def predict(self, contexts: np.ndarray) -> None:
        entries = self._table.take(contexts)
        self._contexts, self.guess, self.confidence = (
            contexts,
            entries >> 2,
            entries & _MAX_CONFIDENCE,
        )

    def update(self, symbols: np.ndarray, is_correct: np.ndarray) -> None:
        """Update the table with the observed symbols. If lanes share a context, the last write wins."""
        zero_confidence = self.confidence == 0
        prediction = self.guess + zero_confidence * (symbols - self.guess)
        confidence = (
            self.confidence
            + (is_correct & (self.confidence < _MAX_CONFIDENCE))
            - ~(is_correct | zero_confidence)
        )
        self._table.put(self._contexts, prediction << 2 | confidence)


class _Mixture:
    """Models each lane's next-symbol distribution as integer frequencies out of ``2 ** bits``."""

    def __init__(self, symbols: int, num_lanes: int):
        self._order_0_bits = max(12, (symbols - 1).bit_length() + 3)
        self.bits = self._order_0_bits + _WEIGHT_BITS
        self._counts = np.ones(symbols, np.int64)
        # Each order's contribution to the probability of recent symbols, indexed by order and state.
        self._credit = np.repeat([[1024], [256], [256]], _STATES, axis=1)
        self._order_1 = _SuccessorTable(symbols)
        self._order_2 = _SuccessorTable(1 << _ORDER_2_BITS)
        self._last = self._before_last = np.zeros(num_lanes, np.int64)
        self._steps, self._new_symbols = 0, []
        self._refresh_order_0()
        self._refresh_weights()

    def _refresh_order_0(self) -> None:
        if self._new_symbols:
            self._counts += 8 * np.bincount(
                np.concatenate(self._new_symbols), minlength=len(self._counts)
            )
            self._new_symbols = []
        remaining_mass = (1 << self._order_0_bits) - len(self._counts)
        self._widths = (1 + self._counts * remaining_mass // self._counts.sum()).astype(
            np.int32
        )
        self._starts = np.cumsum(self._widths, dtype=np.int32) - self._widths
        self._symbol_at = np.repeat(
            np.arange(len(self._widths), dtype=np.int32), self._widths
        )

    def _refresh_weights(self) -> None:
        context_weights = 1 + self._credit[1:] * (
            (1 << _WEIGHT_BITS) - 3
        ) // self._credit.sum(axis=0)
        order_0_weights = (1 << _WEIGHT_BITS) - context_weights.sum(axis=0)
        self._weights = np.vstack(
            [order_0_weights, context_weights << self._order_0_bits]
        ).astype(np.int32)

    def _give_credit(self, contributions: list[np.ndarray], width: np.ndarray) -> None:
        """Update the mixture weights with one step of online expectation maximization."""
        self._credit -= self._credit >> 1
        for credit, contribution in zip(self._credit, contributions):
            np.add.at(
                credit, self._state, (contribution.astype(np.int64) << 8) // width
            )
        self._refresh_weights()

    def predict(self) -> None:
        """Look up the predictions and weights for the next step."""
        order_1, order_2 = self._order_1, self._order_2
        order_1.predict(self._last)
        order_2.predict(
            (self._before_last * _ORDER_2_MULTIPLIER + self._last)
            & ((1 << _ORDER_2_BITS) - 1)
        )
        self._state = (
            order_1.confidence << 3
            | order_2.confidence << 1
            | (order_1.guess == order_2.guess)
        ).astype(np.int64)
        self._scale, self._mass_1, self._mass_2 = (
            weights.take(self._state) for weights in self._weights
        )

    def symbols_at(self, points: np.ndarray) -> np.ndarray:
        """Return the symbols whose intervals contain ``points``. A prediction's extra mass starts its interval."""
        prediction_1 = self._order_1.guess
        prediction_2 = self._order_2.guess
        start_1 = self._scale * self._starts.take(prediction_1) + self._mass_2 * (
            prediction_2 < prediction_1
        )
        start_2 = self._scale * self._starts.take(prediction_2) + self._mass_1 * (
            prediction_1 <= prediction_2
        )
        mass_below_1 = np.minimum(np.maximum(points, start_1) - start_1, self._mass_1)
        mass_below_2 = np.minimum(np.maximum(points, start_2) - start_2, self._mass_2)
        return self._symbol_at.take(
            (points - mass_below_1 - mass_below_2) // self._scale
        )

    def advance(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model and return the start and width of each symbol's interval before the update."""
        indices = symbols.astype(np.int64)
        start = self._scale * self._starts.take(indices)
        contributions = [self._scale * self._widths.take(indices)]
        for predictor, mass in (
            (self._order_1, self._mass_1),
            (self._order_2, self._mass_2),
        ):
            is_correct = predictor.guess == symbols
            start += mass * (predictor.guess < symbols)
            contributions.append(mass * is_correct)
            predictor.update(symbols, is_correct)
        width = contributions[0] + contributions[1] + contributions[2]
        self._new_symbols.append(indices)
        self._before_last, self._last, self._steps = (
            self._last,
            indices,
            self._steps + 1,
        )
        if self._steps % _STEPS_PER_CREDIT == 0 or self._steps < _STEPS_PER_CREDIT:
            self._give_credit(contributions, width)
        if self._steps % _STEPS_PER_REFRESH == 0 or self._steps.bit_count() == 1:
            self._refresh_order_0()
        return start.astype(np.uint64), width.astype(np.uint64)


def _block_shape(num_ids: int) -> tuple[int, int]:
    """Return the number of lanes and steps per lane for a block."""
    num_lanes = min(max(num_ids // _MIN_LANE_IDS, 1), _MAX_LANES)
    return num_lanes, -(-num_ids // num_lanes)


def _encode_lanes(steps: np.ndarray, symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """Encode all lanes and return their concatenated words and per-lane word counts."""
    num_lanes = steps.shape[1]
    lane_capacity = len(steps) + 1
    model = _Mixture(symbols, num_lanes)
    low = np.zeros(num_lanes, np.uint64)
    span = np.full(num_lanes, 1 << 63, np.uint64)
    words = np.zeros(num_lanes * lane_capacity, np.uint64)
    cursors = np.arange(num_lanes) * lane_capacity
    for step in steps:
        model.predict()
        start, width = model.advance(step)
        span >>= model.bits
        low += span * start
        span *= width
        renorm_lanes = np.flatnonzero(span <= 1 << _LOW_BITS)
        renorm_low = low[renorm_lanes]
        words[cursors[renorm_lanes]] = renorm_low >> _LOW_BITS
        low[renorm_lanes] = (renorm_low & ((1 << _LOW_BITS) - 1)) << _WORD_BITS
        span[renorm_lanes] <<= _WORD_BITS
        cursors[renorm_lanes] += 1
    words[cursors] = (low + ((1 << _LOW_BITS) - 1)) >> _LOW_BITS
    lengths = cursors % lane_capacity + 1
    words = words.reshape(num_lanes, lane_capacity)[
        np.arange(lane_capacity) < lengths[:, None]
    ]
    # Each lane encodes a fraction below 1, so carries never propagate past its first word.
    while (carries := words >> _WORD_BITS).any():
        words &= (1 << _WORD_BITS) - 1
        words[:-1] += carries[1:]
    return words.astype("<u4"), lengths


def _decode_lanes(
    words: np.ndarray, lengths: np.ndarray, num_steps: int, symbols: int
) -> np.ndarray:
    num_lanes = len(lengths)
    lane_capacity = int(lengths.max()) + 1
    model = _Mixture(symbols, num_lanes)
    padded = np.zeros((num_lanes, lane_capacity), np.uint64)
    padded[np.arange(lane_capacity) < lengths[:, None]] = words
    # The coder's window is 63 bits wide, so the next read starts at the last bit of a word.
    windows = (padded[:, :-1] << _LOW_BITS | padded[:, 1:] >> 1).ravel()
    cursors = np.arange(num_lanes) * (lane_capacity - 1)
    offset = windows[cursors]
    span = np.full(num_lanes, 1 << 63, np.uint64)
    refill_words = windows.astype(np.uint32)
    decoded = np.empty((num_steps, num_lanes), np.int32)
    for step in decoded:
        model.predict()
        span >>= model.bits
        step[:] = model.symbols_at((offset // span).astype(np.int32))
        start, width = model.advance(step)
        offset -= span * start
        span *= width
        renorm_lanes = np.flatnonzero(span <= 1 << _LOW_BITS)
        cursors[renorm_lanes] += 1
        offset[renorm_lanes] = (
            offset[renorm_lanes] << _WORD_BITS | refill_words[cursors[renorm_lanes]]
        )
        span[renorm_lanes] <<= _WORD_BITS
    return decoded


def encode_block(ids: np.ndarray) -> bytes:
    """Compress token ids into a block. A block supports up to about one million distinct ids."""
    present = np.bincount(ids, minlength=1) > 0
    present[0] = True
    alphabet = np.flatnonzero(present)
    if len(alphabet) > _MAX_DISTINCT_IDS:
        raise ValueError(f"a block holds at most {_MAX_DISTINCT_IDS} different ids")
    num_lanes, num_steps = _block_shape(len(ids))
    symbols = np.zeros(num_lanes * num_steps, np.int32)
    symbols[: len(ids)] = (np.cumsum(present, dtype=np.int32) - 1)[ids]
    words, lengths = _encode_lanes(
        symbols.reshape(num_lanes, num_steps).T.copy(), len(alphabet)
    )
    table = zlib.compress(
        np.concatenate([np.diff(alphabet, prepend=0), lengths]).astype("<u4"), level=1
    )
    body = (
        struct.pack(_HEADER, checksum(ids), len(ids), len(alphabet), len(table))
        + table
        + words.tobytes()
    )
    return struct.pack(_CHECKSUM, zlib.crc32(body)) + body


def decode_block(block: bytes) -> np.ndarray:
    """Decompress a block into token ids. Raises ``CorruptBlock`` if checksum validation fails."""
    body_start = struct.calcsize(_CHECKSUM)
    body = block[body_start:]
    table_start = struct.calcsize(_HEADER)
    if len(body) < table_start or block[:body_start] != struct.pack(
        _CHECKSUM, zlib.crc32(body)
    ):
        raise CorruptBlock("the block's bytes don't match their checksum")
    expected_checksum, num_ids, num_distinct, table_bytes = struct.unpack_from(
        _HEADER, body
    )
    table = np.frombuffer(
        zlib.decompress(body[table_start : table_start + table_bytes]), "<u4"
    )
    words = np.frombuffer(body, "<u4", offset=table_start + table_bytes)
    symbols = _decode_lanes(
        words, table[num_distinct:], _block_shape(num_ids)[1], num_distinct
    )
    ids = np.cumsum(table[:num_distinct], dtype=np.uint32)[symbols.T.ravel()[:num_ids]]
    if checksum(ids) != expected_checksum:
        raise CorruptBlock("the decoded ids don't match their checksum")
    return ids
