"""Detect and remove benchmark-contaminated documents using only DataFrame operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
    transform,
    xxhash64,
)

from dockledger.llm.corpus import DOCUMENT_KEY, materialize_for_join, exclude_documents
from dockledger.llm.phrase_index import PhraseIndex, index_words
from dockledger.sources.scratch import materialize

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5


def _benchmark_ngrams(benchmark_df: DataFrame, ngram_size: int) -> DataFrame:
    """Return each item's word n-grams, or the whole item if it is shorter. Equal n-grams share a ``phrase_id``."""
    items_df = benchmark_df.select(
        col("item_id").cast("string"), index_words("text").alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - ngram_size + 1, lit(1)))
    ngrams = explode(
        transform(starts, lambda start: F.slice("words", start, ngram_size))
    )
    ngrams_df = items_df.where(size("words") > 0).select(
        "item_id", ngrams.alias("words")
    )
    return materialize(
        ngrams_df.withColumn("phrase_id", xxhash64(array_join("words", " ")))
    )


def benchmark_overlap(
    index: PhraseIndex,
    benchmark_df: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATED_PERCENT,
    slop: int = 0,
) -> DataFrame:
    """Measure the n-gram overlap between each indexed row and the benchmark items (``item_id``, ``text``).

    Returns ``n_words``; ``n_hit``, the number of words covered by any match of ``ngram_size`` consecutive words of
    an item; ``items``, the sorted ids of the matched items as strings; and ``contaminated``, true when matches
    cover at least ``threshold_percent`` of the words.
    A shorter item is treated as a single n-gram. Null and empty document or item texts never match. Items with a
    null id count toward ``n_hit`` but are not listed, duplicate items count once, and duplicate rows get identical
    results.
    """
    ngrams_df = _benchmark_ngrams(benchmark_df, ngram_size)
    matches_df = materialize(
        index.find(ngrams_df.select("phrase_id", "words").distinct(), slop)
    )
    covered_positions = sequence(
        greatest("start", lit(0)), col("start") + col("length") - 1
    )
    hits_by_doc = matches_df.select(
        *DOCUMENT_KEY, explode(covered_positions).alias("position")
    ).groupBy(*DOCUMENT_KEY)
    items_by_doc = matches_df.join(
        materialize_for_join(ngrams_df.select("phrase_id", "item_id").distinct()),
        "phrase_id",
    ).groupBy(*DOCUMENT_KEY)
    in_bounds_hits = F.filter(
        coalesce("hits", array()), lambda position: position < col("n_words")
    )
    return (
        index.word_counts()
        .join(
            hits_by_doc.agg(collect_set("position").alias("hits")), DOCUMENT_KEY, "left"
        )
        .join(
            items_by_doc.agg(array_sort(collect_set("item_id")).alias("items")),
            DOCUMENT_KEY,
            "left",
        )
        .withColumns(
            {
                "n_hit": size(in_bounds_hits).cast("long"),
                "items": coalesce("items", array()),
            }
        )
        .withColumn(
            "contaminated",
            (col("n_hit") > 0)
            & (100 * col("n_hit") >= threshold_percent * col("n_words")),
        )
        .select(*DOCUMENT_KEY, "n_words", "n_hit", "items", "contaminated")
    )


def drop_contaminated(
    df: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Drop the rows that ``benchmark_overlap`` flags as contaminated, preserving all columns."""
    return exclude_documents(
        df,
        benchmark_overlap(
            PhraseIndex.build(df), benchmark_df, ngram_size, threshold_percent
        ).where("contaminated"),
    )
