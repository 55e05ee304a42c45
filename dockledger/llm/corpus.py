"""Shared Spark helpers for document keys, word tokenization and size-checked broadcast joins."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    regexp_extract_all,
    struct,
    to_json,
    translate,
)

from dockledger.sources.scratch import materialize

# ``variant`` is a hash of the text that distinguishes rows with the same id.
DOCUMENT_KEY = ["doc_id", "variant"]
DOCUMENT_SCHEMA = "doc_id long, variant int"
WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_BROADCAST_BYTES = 32 << 20


def _document_key_columns(doc_id: Column, text: Column) -> list[Column]:
    return [
        doc_id.cast("long").alias("doc_id"),
        F.hash(coalesce(text, lit(""))).alias("variant"),
    ]


def documents(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``doc_id``, ``variant``, ``text`` (empty if null) and any extra columns from rows with a non-null id."""
    key_columns = _document_key_columns(col("doc_id"), col("text"))
    return df.where(col("doc_id").isNotNull()).select(
        *key_columns, coalesce("text", lit("")).alias("text"), *extra_columns
    )


def text_bytes(docs_df: DataFrame) -> int:
    """Return the total size of the ``text`` column in UTF-8 bytes."""
    return docs_df.agg(F.sum(octet_length("text"))).first()[0] or 0


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def lower_words(text: Column | str, pattern: str = WHITESPACE_WORD_PATTERN) -> Column:
    """Lowercase the ASCII letters in ``text`` and extract all matches of ``pattern``."""
    return regexp_extract_all(lower_ascii(text), lit(pattern), 0)


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame for joins, adding a broadcast hint if its measured size is small enough."""
    materialized_df = materialize(df)
    size_bytes = (
        materialized_df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    return (
        broadcast(materialized_df)
        if size_bytes <= MAX_BROADCAST_BYTES
        else materialized_df
    )


def _join_on_document(df: DataFrame, docs_df: DataFrame, how: str) -> DataFrame:
    keys_df = materialize_for_join(docs_df.select(*DOCUMENT_KEY).distinct())
    doc_id, variant = _document_key_columns(df["doc_id"], df["text"])
    join_condition = (doc_id == keys_df["doc_id"]) & (variant == keys_df["variant"])
    return df.where(df["doc_id"].isNotNull()).join(keys_df, join_condition, how)


def keep_documents(df: DataFrame, included_df: DataFrame) -> DataFrame:
    """Return the rows whose document key is in ``included_df``, preserving all columns."""
    return _join_on_document(df, included_df, "left_semi")


def exclude_documents(df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the rows with a non-null id whose document key is not in ``excluded_df``, preserving all columns."""
    return _join_on_document(df, excluded_df, "left_anti")
