"""Normalization of manually entered labels and IDs."""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_min,
    btrim,
    coalesce,
    create_map,
    levenshtein,
    lit,
    regexp_replace,
    struct,
    translate,
    try_element_at,
    when,
)

UNKNOWN = "UNKNOWN"

# All Unicode whitespace; the highest is U+3000, the ideographic space. Spark's trim only strips U+0020.
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def normalize_label(text: Column) -> Column:
    """Trim Unicode whitespace and lowercase A-Z, leaving homoglyphs from other scripts unchanged."""
    return translate(btrim(text, lit(_WHITE_SPACE)), ascii_uppercase, ascii_lowercase)


def map_lookup(key: Column, mapping: Mapping[str, object]) -> Column:
    """Look up a key in a small, static mapping, returning null if it is missing."""
    return try_element_at(
        create_map(*[lit(item) for entry in mapping.items() for item in entry]), key
    )


def standardize_label(text: Column, vocabulary: Mapping[str, str]) -> Column:
    """Map a label to its canonical value, or to ``UNKNOWN`` if it is null or not in the vocabulary.

    Most labels arrive in title case or uppercase, so a fast path matches those without normalizing them.
    """
    common_variants = {
        variant: canonical
        for known_label, canonical in vocabulary.items()
        for variant in (known_label.title(), known_label.upper())
        if known_label.isascii()
    }
    return coalesce(
        map_lookup(text, common_variants),
        map_lookup(normalize_label(text), vocabulary),
        lit(UNKNOWN),
    )


def nearest_label(
    label: Column, vocabulary: Mapping[str, str], max_edits: int
) -> Column:
    """Return the canonical value of the closest known label by Levenshtein distance.

    Ties are broken lexicographically. Return null if no known label is within ``max_edits``.
    """
    candidates = [
        struct(
            levenshtein(label, lit(known_label)).alias("edits"),
            lit(known_label).alias("known"),
            lit(canonical).alias("standard"),
        )
        for known_label, canonical in vocabulary.items()
    ]
    best_match = array_min(array(*candidates))
    return when(best_match["edits"] <= max_edits, best_match["standard"])


def loose_id(text: Column) -> Column:
    """Normalize an ID to uppercase ASCII letters and digits, removing data entry differences.

    Nearly all IDs are already normalized, so a fast path returns them without rewriting.
    """
    normalized = translate(
        regexp_replace(text, "[^A-Za-z0-9]+", ""), ascii_lowercase, ascii_uppercase
    )
    return when(text.rlike("[^A-Z0-9]"), normalized).otherwise(text)
