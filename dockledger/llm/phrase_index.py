"""A positional inverted index with phrase and proximity search, implemented with DataFrame operations only.

Each input partition becomes one segment, sorted by term. Building the index requires no shuffle, and the postings
of a frequent word stay distributed across all segments. A term is the 64-bit hash of a word.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_append,
    asc_nulls_first,
    col,
    count_distinct,
    explode,
    first,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)

from dockledger.llm.corpus import (
    DOCUMENT_KEY,
    DOCUMENT_SCHEMA,
    documents,
    materialize_for_join,
    lower_ascii,
    lower_words,
)
from dockledger.sources.scratch import materialize, scratch_folder

# Matches digits, letters and all non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_MATCH_COLUMNS = [*DOCUMENT_KEY, "phrase_id", "start", "length"]


def index_words(text: Column | str) -> Column:
    """Tokenize and lowercase text the same way the index does."""
    return lower_words(text, WORD_PATTERN)


def _term_hash(word: Column) -> Column:
    """Hash a word after lowercasing A-Z. ASCII-only words use ``lower``, which is equivalent and much faster."""
    lowercased = when(length(word) == octet_length(word), lower(word)).otherwise(
        lower_ascii(word)
    )
    return when(word.isNotNull(), xxhash64(lowercased)).alias("term")


@dataclass(frozen=True)
class PhraseIndex:
    """``postings`` has one row per word: ``term``, document key and ``position``. A null term marks each text's end."""

    postings: DataFrame

    @classmethod
    def build(cls, df: DataFrame, path: str | None = None) -> PhraseIndex:
        """Index every word of the documents, writing to a new directory at ``path`` (scratch space by default)."""
        path = path or f"{scratch_folder(df.sparkSession, 'index')}/postings"
        words_with_sentinel = array_append(
            regexp_extract_all("text", lit(WORD_PATTERN), 0), lit(None).cast("string")
        )
        words = documents(df).select(
            *DOCUMENT_KEY, posexplode(words_with_sentinel).alias("position", "word")
        )
        words.select(
            _term_hash(col("word")), *DOCUMENT_KEY, "position"
        ).sortWithinPartitions("term").write.parquet(path)
        return cls.open(df.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PhraseIndex:
        """Load an existing index from ``path``."""
        return cls(
            spark.read.schema(f"term long, {DOCUMENT_SCHEMA}, position int").parquet(
                path
            )
        )

    def word_counts(self) -> DataFrame:
        """Return ``n_words`` per indexed row. End markers sort first, so only each segment's first pages are read."""
        end_markers = self.postings.where(col("term").isNull())
        return end_markers.select(
            *DOCUMENT_KEY, col("position").cast("long").alias("n_words")
        )

    def _lists_of(self, terms: DataFrame) -> DataFrame:
        return self.postings.join(
            materialize_for_join(terms.select("term").distinct()), "term", "left_semi"
        )

    def _terms_by_rarity(self, phrases: DataFrame) -> DataFrame:
        """Rank each phrase's terms by frequency (``rarity`` 1 is rarest), dropping phrases with unindexed words."""
        terms = phrases.select(
            "phrase_id",
            size("words").alias("length"),
            posexplode("words").alias("offset", "word"),
        ).select("phrase_id", "length", "offset", _term_hash(col("word")))
        frequencies = materialize_for_join(
            self._lists_of(terms).groupBy("term").count()
        )
        rarity_window = Window.partitionBy("phrase_id").orderBy(
            asc_nulls_first("count"), "offset"
        )
        return materialize(
            terms.join(frequencies, "term", "left")
            .withColumns(
                {
                    "rarity": row_number().over(rarity_window),
                    "least": first("count").over(rarity_window),
                }
            )
            .where(col("least").isNotNull())
        )

    @staticmethod
    def _confirmed(
        candidates: DataFrame, terms: DataFrame, postings: DataFrame, slop: int
    ) -> DataFrame:
        """Return one row per candidate and given phrase term found within ``slop`` of its expected position."""
        position = col("start") + col("offset")
        expected = candidates.join(
            materialize_for_join(terms.select("phrase_id", "offset", "term")),
            "phrase_id",
        ).select(
            *_MATCH_COLUMNS,
            "offset",
            "term",
            explode(sequence(position - slop, position + slop)).alias("position"),
        )
        return expected.join(
            postings, [*DOCUMENT_KEY, "term", "position"], "left_semi"
        ).select(*_MATCH_COLUMNS, "offset")

    def find(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of ``phrases``, returning the document key, ``phrase_id``, ``start`` and ``length``.

        ``phrases`` must have a unique ``phrase_id`` and a ``words`` column. Candidates are the postings of a
        phrase's rarest word, shifted back by its offset. They are intersected with the postings of the second
        rarest word, and the longer posting lists of the other words are read only for the remaining documents.
        A word may be up to ``slop`` positions away from its expected position relative to the rarest word.
        """
        terms = self._terms_by_rarity(phrases)
        rarest = materialize_for_join(
            terms.where("rarity = 1").select("term", "phrase_id", "length", "offset")
        )
        initial_candidates = self.postings.join(rarest, "term").withColumn(
            "start", col("position") - col("offset")
        )
        second_rarest = terms.where("rarity = least(2, length)")
        pair_matches = self._confirmed(
            initial_candidates.select(*_MATCH_COLUMNS),
            second_rarest,
            self._lists_of(second_rarest),
            slop,
        )
        candidates = materialize(pair_matches.select(*_MATCH_COLUMNS).distinct())

        remaining_terms = terms.where("rarity >= least(3, length)")
        postings = self._lists_of(remaining_terms).join(
            materialize_for_join(candidates.select("doc_id").distinct()),
            "doc_id",
            "left_semi",
        )
        grouped_matches = self._confirmed(
            candidates, remaining_terms, postings, slop
        ).groupBy(*_MATCH_COLUMNS)
        return (
            grouped_matches.agg(count_distinct("offset").alias("n"))
            .where("n = greatest(1, length - 2)")
            .drop("n")
        )
