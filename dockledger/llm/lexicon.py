"""Build lexicons with one row per distinct word in a corpus, and sum their values over each document's words."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    inline,
    lit,
    log2,
    octet_length,
    sequence,
)

from dockledger.llm.arrays import (
    TextSegments,
    ByteStrings,
    segment_ids,
    segment_sums,
    iter_text_chunks,
)
from dockledger.llm.corpus import DOCUMENT_KEY, DOCUMENT_SCHEMA
from dockledger.llm.memory import releases_memory
from dockledger.sources.scratch import materialize

COMMON_WORDS = 1 << 18
_MAX_COMMON_WORD_BYTES = 64
_WORDS_PER_FLUSH = 1 << 20

Splitter = Callable[[ByteStrings], TextSegments]


def _merge_word_counts(
    partial_counts: list[tuple[pa.Array, np.ndarray]],
) -> pa.RecordBatch:
    encoded = pc.dictionary_encode(
        pa.concat_arrays([words for words, _ in partial_counts])
    )
    counts = np.bincount(
        encoded.indices.to_numpy(),
        np.concatenate([counts for _, counts in partial_counts]),
    )
    return pa.record_batch(
        {"word": encoded.dictionary.cast(pa.binary()), "count": counts.astype(np.int64)}
    )


def word_counts(docs_df: DataFrame, tokenize: Splitter) -> DataFrame:
    """Return each distinct ``word``, as bytes, with its ``count``. Tasks pre-aggregate before the shuffle."""

    @releases_memory
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = []
        for _, texts in iter_text_chunks(batches):
            words, codes = tokenize(texts).coded()
            partial_counts.append((words, np.bincount(codes)))
            if sum(len(words) for words, _ in partial_counts) >= _WORDS_PER_FLUSH:
                yield _merge_word_counts(partial_counts)
                partial_counts = []
        if partial_counts:
            yield _merge_word_counts(partial_counts)

    partial_counts_df = docs_df.select("text").mapInArrow(
        count_words, "word binary, count long"
    )
    return partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))


def _most_common(lexicon_df: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` of the most frequent short words, selected using a log-scale histogram of counts."""
    short_words_df = lexicon_df.where(octet_length("word") <= _MAX_COMMON_WORD_BYTES)
    count_bucket = floor(4 * log2("count"))
    for bucket, n_words in sorted(
        short_words_df.groupBy(count_bucket).count().collect(), reverse=True
    ):
        limit -= n_words
        if limit < 0:
            return short_words_df.where(count_bucket > bucket)
    return short_words_df


def sum_over_words(
    docs_df: DataFrame,
    tokenize: Splitter,
    lexicon_df: DataFrame,
    value_columns: Sequence[str],
    max_common_words: int = COMMON_WORDS,
) -> DataFrame:
    """Return each row's ``n_bytes``, ``n_words``, and the lexicon's integer ``value_columns`` summed over its words.

    ``lexicon_df`` is a materialized ``word_counts`` result with extra columns; out-of-vocabulary words contribute
    zero. Each document's word frequencies are joined to it in two parts to avoid skew. The most frequent words (up
    to ``max_common_words``), which would be hot keys, use a map-side broadcast join. The rest use a shuffle join.
    """
    common_lexicon = (
        _most_common(lexicon_df, max_common_words)
        .select("word", *value_columns)
        .toArrow()
    )
    broadcast_lexicon = docs_df.sparkSession.sparkContext.broadcast(
        common_lexicon.combine_chunks()
    )
    sum_columns = ("n_bytes", "n_words", *value_columns)

    @releases_memory
    def join_common_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        common_vocabulary = (
            broadcast_lexicon.value["word"].combine_chunks().cast(pa.large_binary())
        )
        columns = {
            name: np.append(broadcast_lexicon.value[name].to_numpy(), 0)
            for name in value_columns
        }
        for chunk, texts in iter_text_chunks(batches):
            tokens = tokenize(texts)
            words, codes = tokens.coded()
            row_word_keys, frequencies = np.unique(
                segment_ids(tokens.bounds) << 32 | codes, return_counts=True
            )
            row_indices = row_word_keys >> 32
            codes = row_word_keys & 0xFFFFFFFF
            lexicon_indices = (
                pc.index_in(words, common_vocabulary).fill_null(-1).to_numpy()[codes]
            )
            bounds, rare_indices = np.searchsorted(
                row_indices, np.arange(len(chunk) + 1)
            ), np.flatnonzero(lexicon_indices < 0)
            rare_fields = [
                words.take(codes[rare_indices]).cast(pa.binary()),
                pa.array(frequencies[rare_indices]),
            ]
            yield pa.record_batch(
                {
                    **{name: chunk[name] for name in DOCUMENT_KEY},
                    "n_bytes": texts.lengths,
                    "n_words": np.diff(tokens.bounds),
                    **{
                        name: segment_sums(
                            column[lexicon_indices] * frequencies, bounds
                        )
                        for name, column in columns.items()
                    },
                    "rare": pa.ListArray.from_arrays(
                        np.searchsorted(rare_indices, bounds),
                        pa.StructArray.from_arrays(rare_fields, ["word", "frequency"]),
                    ),
                }
            )

    sums_schema = ", ".join(f"{name} long" for name in sum_columns)
    rare_schema = "rare array<struct<word: binary, frequency: long>>"
    partial_sums_df = materialize(
        docs_df.mapInArrow(
            join_common_words, f"{DOCUMENT_SCHEMA}, {sums_schema}, {rare_schema}"
        )
    )
    rare_sums_df = (
        partial_sums_df.select(*DOCUMENT_KEY, inline("rare"))
        .join(lexicon_df, "word")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            *(
                F.sum(col(name) * col("frequency")).alias(f"rare_{name}")
                for name in value_columns
            )
        )
    )
    # Duplicate rows all contribute to the same rare-word sum, so divide it by the row count.
    deduplicated_df = partial_sums_df.groupBy(*DOCUMENT_KEY, *sum_columns).agg(
        count("*").alias("n_rows")
    )
    return (
        deduplicated_df.join(rare_sums_df, DOCUMENT_KEY, "left")
        .withColumns(
            {
                name: expr(f"{name} + coalesce(rare_{name}, 0) DIV n_rows")
                for name in value_columns
            }
        )
        .withColumn("row", explode(sequence(lit(1), "n_rows")))
        .select(*DOCUMENT_KEY, *sum_columns)
    )
