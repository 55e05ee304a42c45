"""Wrappers for public subword tokenizers that encode each distinct pre-token once instead of every text.

A pre-token is a span of text whose tokenization does not depend on its context. Each tokenizer defines the byte
pairs it is safe to split between, so the concatenated pre-token ids match the library's ids for the full text.
"""

from __future__ import annotations

import json
import os
import string
from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dockledger.llm.arrays import (
    TextSegments,
    ByteStrings,
    lengths_to_offsets,
    concat_ranges,
)

_WORDS_PER_CALL = 256
_CACHED_WORDS = 1 << 21
_SPACE_MARK = "▁"
# Split pattern for vocabularies with end-of-word markers: contractions, letters, a digit, or other non-whitespace.
_WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def _byte_values(characters: str) -> list[int]:
    return list(characters.encode())


def _disallow_splits(can_split: np.ndarray, tokens: Iterable[str]) -> None:
    pairs = {pair for data in map(str.encode, tokens) for pair in zip(data, data[1:])}
    can_split[[left for left, _ in pairs], [right for _, right in pairs]] = False


@dataclass(frozen=True)
class Pretokenizer:
    """Splits texts between bytes a and b where ``cuts[a, b]`` is set, prepending a space if the tokenizer does."""

    cuts: np.ndarray
    leading_space: bool = False

    def __call__(self, texts: ByteStrings) -> TextSegments:
        if self.leading_space:
            non_empty = texts.lengths > 0
            prefixed_data = np.insert(
                texts.data, texts.offsets[:-1][non_empty], ord(" ")
            )
            texts = ByteStrings(
                prefixed_data, lengths_to_offsets(texts.lengths + non_empty)
            )
        split_before = np.zeros(len(texts.data), bool)
        pairs = texts.data[:-1].astype(np.uint16) << 8 | texts.data[1:]
        split_before[1:] = (
            pc.take(self.cuts.ravel().view(np.uint8), pairs, boundscheck=False)
            .to_numpy()
            .view(bool)
        )
        return texts.cut(split_before)


class SubwordTokenizer(ABC):
    """A tokenizer with vocabulary size ``size``. ``pretokens`` splits texts without changing their token ids."""

    size: int
    pretokens: Pretokenizer
    # Regex matching single-word pre-tokens. Set only if the vocabulary marks word boundaries.
    _single_word: str | None = None

    @abstractmethod
    def _encode(self, pretokens: list[str]) -> list[list[int]]:
        """Return the token ids of each pre-token."""

    @abstractmethod
    def _word_lengths(self, ids: np.ndarray) -> np.ndarray:
        """Return the token count of each word in an encoded text, using the vocabulary's word boundary markers."""

    def _one_by_one(self, pretokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        encoded = self._encode(
            [pretoken.decode(errors="replace") for pretoken in pretokens]
        )
        return np.fromiter(chain.from_iterable(encoded), np.int32), np.fromiter(
            map(len, encoded), np.int64
        )

    def _as_one_text(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words as one text, since the library's per-call overhead exceeds the cost of a word.

        Falls back to encoding them individually if the word boundaries cannot be recovered.
        """
        text = b" ".join([b"", *map(bytes.lstrip, words)]).decode()
        ids = np.array(self._encode([text])[0], np.int32)
        lengths = self._word_lengths(ids)
        return (ids, lengths) if len(lengths) == len(words) else self._one_by_one(words)

    def encode(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each pre-token."""
        is_single_word = np.zeros(len(pretokens), bool)
        if self._single_word:
            texts = pretokens.cast(pa.large_binary()).view(pa.large_string())
            is_single_word = pc.match_substring_regex(
                texts, self._single_word
            ).to_numpy(zero_copy_only=False)
        encoded = [(np.zeros(0, np.int32), np.zeros(0, np.int64))]
        for mask, encode in (
            (~is_single_word, self._one_by_one),
            (is_single_word, self._as_one_text),
        ):
            selected = pretokens.filter(mask).to_numpy(zero_copy_only=False).tolist()
            encoded += [
                encode(selected[i : i + _WORDS_PER_CALL])
                for i in range(0, len(selected), _WORDS_PER_CALL)
            ]
        ids, lengths = map(np.concatenate, zip(*encoded))
        input_order = np.argsort(
            np.argsort(is_single_word, kind="stable"), kind="stable"
        )
        return (
            ids[
                concat_ranges(
                    lengths_to_offsets(lengths)[input_order], lengths[input_order]
                )
            ],
            lengths[input_order],
        )


class _SentencePieceTokenizer(SubwordTokenizer):
    """Wrapper for a SentencePiece model.

    Merges only produce vocabulary pieces, so it is safe to split between characters never adjacent in any piece.
    """

    def __init__(self, model_proto: bytes):
        self._model = processor = SentencePieceProcessor(model_proto=model_proto)
        self.size = processor.get_piece_size()
        vocabulary = processor.id_to_piece(list(range(self.size)))
        pieces = [
            piece
            for i, piece in enumerate(vocabulary)
            if not (processor.is_byte(i) or processor.is_control(i))
        ]
        sample = " Ａ  ﬁ\t\n"
        preserves_text = processor.normalize(sample) == f" {sample}".replace(
            " ", _SPACE_MARK
        )
        if not (preserves_text and processor.is_byte(processor.encode("\n")[-1])):
            raise ValueError(
                "the SentencePiece model must fall back to bytes and only put a space before the text"
            )
        self._lead = len(processor.encode("\n"))
        can_split = np.zeros((256, 256), bool)
        can_split[:, :128] = True
        _disallow_splits(
            can_split,
            chain(pieces, (piece.replace(_SPACE_MARK, " ") for piece in pieces)),
        )
        _disallow_splits(can_split, [f"{_SPACE_MARK} "])
        self.pretokens = Pretokenizer(can_split, leading_space=True)
        self._single_word = r"^ \pL+$"
        self._begins_word = np.array(
            [piece.startswith(_SPACE_MARK) for piece in vocabulary]
        )

    def _word_lengths(self, ids: np.ndarray) -> np.ndarray:
        return np.diff(np.flatnonzero(self._begins_word[ids]), append=len(ids))

    def _encode(self, pretokens: list[str]) -> list[list[int]]:
        # A newline never merges, so it separates the model's dummy prefix space from the pre-token.
        return [
            ids[self._lead :]
            for ids in self._model.encode(
                [f"\n{word}" for word in pretokens], num_threads=1
            )
        ]


class _JsonTokenizer(SubwordTokenizer):
    """Wrapper for a Hugging Face ``tokenizers`` JSON definition.

    Splits only at boundaries guaranteed by a recognized split pattern. Otherwise, each text is a single pre-token.
    """

    def __init__(self, definition: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._model = Tokenizer.from_buffer(definition)
        self._model.no_truncation()
        self._model.no_padding()
        self.size = self._model.get_vocab_size()
        can_split = np.zeros((256, 256), bool)
        added_tokens = self._model.get_added_tokens_decoder().values()
        if self._ends_words_after_letters() and not any(
            t.lstrip or t.rstrip or t.single_word for t in added_tokens
        ):
            can_split[
                np.ix_(
                    _byte_values(string.ascii_letters),
                    _byte_values(string.punctuation + string.whitespace),
                )
            ] = True
            can_split[
                np.ix_(
                    _byte_values(string.digits + string.punctuation),
                    _byte_values(string.whitespace),
                )
            ] = True
            if not self._encode([string.whitespace])[0]:
                can_split[:, _byte_values(string.whitespace)] = True
            _disallow_splits(can_split, (token.content for token in added_tokens))
        self.pretokens = Pretokenizer(can_split)
        self._ends_word = np.zeros(self.size, bool)
        if can_split[:, ord(" ")].all() and (
            suffix := getattr(self._model.model, "end_of_word_suffix", None)
        ):
            self._ends_word[
                [
                    i
                    for piece, i in self._model.get_vocab().items()
                    if piece.endswith(suffix)
                ]
            ] = True
            self._single_word = r"^\s*\pL+$"

    def _ends_words_after_letters(self) -> bool:
        normalizer, pretokenizer = (
            json.loads(component.__getstate__()) if component else {}
            for component in (self._model.normalizer, self._model.pre_tokenizer)
        )
        collapse_whitespace = {
            "type": "Replace",
            "pattern": {"Regex": r"\s+"},
            "content": " ",
        }
        safe_normalizers = (
            {},
            {"type": "NFC"},
            {"type": "Lowercase"},
            collapse_whitespace,
        )
        *splits, last_step = pretokenizer.get("pretokenizers", [pretokenizer])
        patterns = [
            (split.get("pattern"), split.get("behavior"), split.get("invert"))
            for split in splits
        ]
        return (
            all(
                step in safe_normalizers
                for step in normalizer.get("normalizers", [normalizer])
            )
            and last_step.get("type") == "ByteLevel"
            and not last_step["add_prefix_space"]
            and patterns
            == (
                []
                if last_step["use_regex"]
                else [({"Regex": _WORD_END_PATTERN}, "Removed", True)]
            )
        )

    def _encode(self, pretokens: list[str]) -> list[list[int]]:
        return [
            encoded.ids
            for encoded in self._model.encode_batch_fast(
                pretokens, add_special_tokens=False
            )
        ]

    def _word_lengths(self, ids: np.ndarray) -> np.ndarray:
        return np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer file broadcast to the executors, so it only needs to exist on the driver."""

    kind: type[SubwordTokenizer]
    content: Broadcast

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> TokenizerFile:
        """Read and broadcast a SentencePiece ``.model`` file or a Hugging Face tokenizers ``.json`` file."""
        tokenizer_classes = {".model": _SentencePieceTokenizer, ".json": _JsonTokenizer}
        if Path(path).suffix not in tokenizer_classes:
            raise ValueError(f"{path} is neither a .model nor a .json tokenizer")
        return cls(
            tokenizer_classes[Path(path).suffix],
            spark.sparkContext.broadcast(Path(path).read_bytes()),
        )

    def load(self) -> SubwordTokenizer:
        """Build the tokenizer from the broadcast file contents."""
        return self.kind(self.content.value)


class TextEncoder:
    """Encodes full texts using a bounded cache of encoded pre-tokens."""

    def __init__(self, tokenizer: SubwordTokenizer):
        self._subwords = tokenizer
        self._words = pa.array([], pa.large_binary())
        self._ids = np.zeros(0, np.int32)
        self._offsets = np.zeros(1, np.int64)

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct pre-token, encoding and caching any misses."""
        if len(self._words) > _CACHED_WORDS or self._words.nbytes > 32 * _CACHED_WORDS:
            # Evict the newer half of the cache, since frequent words tend to appear early.
            num_retained = len(self._words) // 2
            self._words, self._offsets = (
                self._words[:num_retained],
                self._offsets[: num_retained + 1],
            )
            self._ids = self._ids[: self._offsets[-1]]
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = words.take(cache_misses)
        ids, lengths = self._subwords.encode(new_words)
        self._words = pa.concat_arrays([self._words, new_words])
        self._offsets = np.concatenate(
            [self._offsets[:-1], len(self._ids) + lengths_to_offsets(lengths)]
        )
        self._ids = np.concatenate([self._ids, ids])
        return cache_indices

    def encode(self, texts: ByteStrings, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the texts' offsets into them."""
        segments = self._subwords.pretokens(texts)
        words, codes = segments.coded()
        cache_indices = self._learn(words)
        starts = self._offsets[cache_indices]
        lengths = np.diff(self._offsets)[cache_indices]
        # Treat the end token as an extra word. Gathering from this small table instead of the full cache
        # improves memory locality.
        table = np.append(self._ids[concat_ranges(starts, lengths)], np.int32(end_id))
        lengths = np.append(lengths, 1)
        codes = np.insert(codes, segments.bounds[1:], len(words))
        packed = ByteStrings(
            table.view(np.uint8), lengths_to_offsets(lengths) * table.itemsize
        ).to_arrow()
        encoded = ByteStrings.from_arrow(packed.take(codes))
        return (
            encoded.data.view(np.int32),
            encoded.offsets[segments.bounds + np.arange(len(texts) + 1)]
            // table.itemsize,
        )
