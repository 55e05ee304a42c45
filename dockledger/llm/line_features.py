"""Structural line features for the quality classifier. Language, source and topic are not used."""

from __future__ import annotations

import numpy as np

from dockledger.llm.arrays import (
    TextSegments,
    ByteStrings,
    in_range,
    is_space,
    segment_ids,
    segment_sums,
    mix64,
)

FEATURES = (
    "length",
    "letters",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "word_length",
    "short_words",
    "words_repeated_in_line",
    "phrases_repeated_in_text",
    "line_repeated_in_text",
    "ends_sentence",
    "blank",
)


def split_lines(texts: ByteStrings) -> TextSegments:
    """Split each text into newline-terminated lines. An empty text has one line."""
    terminated = ByteStrings(
        np.insert(texts.data, texts.offsets[1:], ord("\n")),
        texts.offsets + np.arange(len(texts) + 1),
    )
    return terminated.cut(np.roll(terminated.data == ord("\n"), 1))


def _is_one_of(data: np.ndarray, characters: str) -> np.ndarray:
    return np.logical_or.reduce([data == code for code in characters.encode()])


def _is_duplicate(keys: np.ndarray) -> np.ndarray:
    """Flag every occurrence of a key after its first."""
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    first_indices = np.full(len(unique_keys), len(keys))
    indices = np.arange(len(keys))
    np.minimum.at(first_indices, inverse, indices)
    return indices > first_indices[inverse]


def line_features(lines: TextSegments) -> np.ndarray:
    """Compute a row of ``FEATURES`` in [0, 1] for each line. Each text's features are independent of other texts."""
    data = lines.strings.data
    offsets = lines.strings.offsets
    words = lines.strings.words()
    word_lengths = words.strings.lengths
    word_counts = np.diff(words.bounds)
    codes = words.coded()[1]
    line_to_text = segment_ids(lines.bounds)
    word_to_line = segment_ids(words.bounds)
    word_to_text = line_to_text[word_to_line]
    non_space_counts = segment_sums(word_lengths, words.bounds)

    def compute_byte_ratio(mask: np.ndarray) -> np.ndarray:
        return segment_sums(mask, offsets, np.int32) / np.maximum(non_space_counts, 1)

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return segment_sums(values, words.bounds) / np.maximum(word_counts, 1)

    trigram_hashes = (word_to_text << 32 | codes).astype(np.uint64)
    for lag in (1, 2):
        within_text = (
            np.arange(len(codes)) - lag >= words.bounds[lines.bounds[word_to_text]]
        )
        trigram_hashes = mix64(trigram_hashes) + (
            (np.roll(codes, lag) + 1) * within_text
        ).astype(np.uint64)
    _, line_inverse, line_frequencies = np.unique(
        line_to_text << 32 | lines.coded()[1], return_inverse=True, return_counts=True
    )
    last_non_space = np.append(np.uint8(0), words.strings.data)[
        words.strings.offsets[words.bounds[1:]]
    ]
    is_upper = in_range(data, "A", "Z")
    is_digit = in_range(data, "0", "9")
    is_letter = is_upper | in_range(data, "a", "z") | (data >= 0x80)
    is_punctuation = _is_one_of(data, ".,;:?'\"-")
    columns = {
        "length": np.minimum(np.log1p(non_space_counts) / 8, 1),
        "letters": compute_byte_ratio(is_letter),
        "capitals": compute_byte_ratio(is_upper),
        "digits": compute_byte_ratio(is_digit),
        "punctuation": compute_byte_ratio(is_punctuation),
        "symbols": compute_byte_ratio(
            ~(is_letter | is_digit | is_punctuation | is_space(data))
        ),
        "word_length": np.minimum(average_over_words(word_lengths) / 20, 1),
        "short_words": average_over_words((word_lengths == 2) | (word_lengths == 3)),
        "words_repeated_in_line": average_over_words(
            _is_duplicate(word_to_line << 32 | codes)
        ),
        "phrases_repeated_in_text": average_over_words(_is_duplicate(trigram_hashes)),
        "line_repeated_in_text": (1 - 1 / line_frequencies[line_inverse])
        * (non_space_counts > 0),
        "ends_sentence": _is_one_of(last_non_space, '.?!"') & (non_space_counts > 0),
        "blank": non_space_counts == 0,
    }
    return np.column_stack([columns[name] for name in FEATURES]).astype(np.float32)
