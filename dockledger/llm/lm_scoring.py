"""Score documents with language models trained on the corpus: subword self-attention and a unigram baseline.

The attention model trains for one epoch, with the texts split into phases of increasing size. In each phase, every
task trains a local copy from the same weights, and Spark averages the copies weighted by their token counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log10, pmod, rint, xxhash64

from dockledger.llm.arrays import TextSegments, ByteStrings, iter_text_chunks
from dockledger.llm.attention import (
    Adam,
    AttentionModel,
    ModelConfig,
    embedding_rows,
    windows,
)
from dockledger.llm.corpus import DOCUMENT_KEY, DOCUMENT_SCHEMA, documents
from dockledger.llm.lexicon import sum_over_words, word_counts
from dockledger.llm.memory import releases_memory
from dockledger.llm.subwords import TextEncoder, TokenizerFile
from dockledger.sources.scratch import materialize


class _TrainingPhase(NamedTuple):
    """A training phase's share of the texts (in 64ths), learning rate and batch size in token positions."""

    share: int
    rate: float
    batch_positions: int


_PHASES = (
    _TrainingPhase(1, 0.03, 2048),
    _TrainingPhase(3, 0.03, 2048),
    _TrainingPhase(12, 0.02, 4096),
    _TrainingPhase(48, 0.01, 4096),
)
# Tokens are clustered by bigram counts over this many predecessor bins: one per top token, and one for the rest.
_PREDECESSORS = 256
# Fixed-point unit: floats are summed as integer multiples of this, so sums are independent of order.
_UNIT = 2.0**-32


@dataclass(frozen=True)
class TokenizedCorpus:
    """A materialized table of each row's token ``ids``, packed as bytes. ``size`` is the vocabulary size."""

    table: DataFrame
    size: int

    @classmethod
    def build(cls, df: DataFrame, tokenizer_path: str) -> TokenizedCorpus:
        """Tokenize the ASCII-lowercased texts, appending an end-of-sequence (EOS) token with the highest id."""
        tokenizer = TokenizerFile.read(df.sparkSession, tokenizer_path)
        vocab_size = tokenizer.load().size + 1

        @releases_memory
        def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoder = TextEncoder(tokenizer.load())
            for chunk, texts in iter_text_chunks(batches):
                ids, offsets = encoder.encode(texts.lower(), vocab_size - 1)
                ids = ids.astype(np.min_scalar_type(vocab_size))
                packed = (
                    ByteStrings(ids.view(np.uint8), offsets * ids.itemsize)
                    .to_arrow()
                    .cast(pa.binary())
                )
                yield chunk.select(DOCUMENT_KEY).append_column("ids", packed)

        return cls(
            materialize(
                documents(df).mapInArrow(tokenize, f"{DOCUMENT_SCHEMA}, ids binary")
            ),
            vocab_size,
        )

    def where(self, condition: Column) -> TokenizedCorpus:
        """Filter the corpus by a condition on ``doc_id``."""
        return TokenizedCorpus(self.table.where(condition), self.size)


def _unpacked(
    batches: Iterator[pa.RecordBatch], vocab_size: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for chunk, packed in iter_text_chunks(batches, column="ids"):
        ids = packed.data.view(np.min_scalar_type(vocab_size))
        yield chunk, ids, packed.offsets // ids.itemsize


def _token_histogram(
    corpus: TokenizedCorpus,
    n_bins: int,
    assign_bins: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Count the corpus's tokens in each of ``n_bins`` bins. Tasks pre-aggregate before the shuffle."""
    vocab_size = corpus.size

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_bins, np.int64)
        for _, ids, _ in _unpacked(batches, vocab_size):
            counts += np.bincount(assign_bins(ids), minlength=n_bins)
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        corpus.table.select("ids")
        .mapInArrow(count_tokens, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    return np.bincount(*(column.to_numpy() for column in totals.columns), n_bins)


def _init_model(
    corpus: TokenizedCorpus, config: ModelConfig, seed: int
) -> AttentionModel:
    token_counts = _token_histogram(corpus, corpus.size, lambda ids: ids)
    token_to_row = embedding_rows(token_counts, config).astype(np.int32)

    def assign_bigram_bins(ids: np.ndarray) -> np.ndarray:
        embedding_indices = token_to_row.take(ids)
        return embedding_indices * _PREDECESSORS + np.roll(embedding_indices, 1).clip(
            0, _PREDECESSORS - 1
        )

    bigram_counts = _token_histogram(
        corpus, config.embedded * _PREDECESSORS, assign_bigram_bins
    )
    return AttentionModel.untrained(
        token_counts,
        config,
        seed,
        bigram_counts.reshape(config.embedded, _PREDECESSORS),
    )


def _train_phase(
    model: AttentionModel,
    tokenized_df: DataFrame,
    vocab_size: int,
    phase: _TrainingPhase,
    seed: int,
) -> AttentionModel:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = model.with_weights(model.flat.copy())
        optimizer = Adam(local_model.flat, phase.rate)
        rng = np.random.default_rng(seed)
        n_tokens = 0
        for _, ids, offsets in _unpacked(batches, vocab_size):
            for batch in windows(
                ids, offsets, local_model.shape.context, 0, rng, phase.batch_positions
            ):
                optimizer.step(local_model.gradient(batch))
            n_tokens += len(ids)
        if n_tokens:
            weights = {
                "weight": np.arange(len(local_model.flat), dtype=np.int32),
                "value": local_model.flat,
            }
            yield pa.record_batch(
                {**weights, "tokens": np.full(len(local_model.flat), n_tokens)}
            )

    local_weights_df = tokenized_df.select("ids").mapInArrow(
        train_partition, "weight int, value float, tokens long"
    )
    weighted_mean = F.sum(col("value").cast("double") * col("tokens")) / F.sum("tokens")
    averaged = (
        local_weights_df.groupBy("weight").agg(weighted_mean.alias("value")).toArrow()
    )
    flat_weights = model.flat.copy()
    flat_weights[averaged["weight"].to_numpy()] = averaged["value"].to_numpy()
    return model.with_weights(flat_weights)


def train_attention_model(
    corpus: TokenizedCorpus, config: ModelConfig = ModelConfig(), seed: int = 0
) -> AttentionModel:
    """Train an attention model on the corpus. An empty corpus gives a near-uniform token distribution.

    The weights depend on the seed and on how the texts are partitioned.
    """
    model = _init_model(corpus, config, seed)
    bucket = pmod(
        xxhash64("doc_id", lit(seed)), lit(sum(phase.share for phase in _PHASES))
    )
    start_bucket = 0
    for phase in _PHASES:
        phase_df = corpus.table.where(
            bucket.between(start_bucket, start_bucket + phase.share - 1)
        )
        model = _train_phase(model, phase_df, corpus.size, phase, seed)
        start_bucket += phase.share
    return model


def attention_scores(corpus: TokenizedCorpus, model: AttentionModel) -> DataFrame:
    """Return each row's ``n_subwords``, including EOS, and ``score``, the log10 probability of the whole text.

    Each token is scored once, even though windows overlap. Null or empty text consists of just the EOS token.
    Duplicate rows are scored individually, and rows with a null id are excluded.
    """
    vocab_size = corpus.size

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, ids, offsets in _unpacked(batches, vocab_size):
            log_probs = np.zeros(len(chunk))
            for batch in windows(
                ids, offsets, model.shape.context, model.shape.overlap
            ):
                np.add.at(
                    log_probs,
                    batch.owners,
                    (model.log_chances(batch) * batch.counted).sum(axis=1),
                )
            key_columns = {name: chunk[name] for name in DOCUMENT_KEY}
            yield pa.record_batch(
                {
                    **key_columns,
                    "n_subwords": np.diff(offsets),
                    "score": log_probs / math.log(10),
                }
            )

    return corpus.table.mapInArrow(
        score_partition, f"{DOCUMENT_SCHEMA}, n_subwords long, score double"
    )


def _lower_words(texts: ByteStrings) -> TextSegments:
    return texts.lower().words()


def unigram_scores(df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Return each row's log10 probability, ``base_score``, under an add-one smoothed unigram model of ``train_df``.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an EOS token. Also returns
    ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens``. Null or empty text consists of just the
    EOS token, and duplicate rows count individually. With no training rows, every score is 0. Rows with a null id
    are excluded.
    """
    train_docs_df = documents(train_df)
    log_count = rint(log10(col("count") + 1) / _UNIT).cast("long")
    lexicon_df = materialize(word_counts(train_docs_df, _lower_words)).withColumns(
        {"known": lit(1), "log_count": log_count}
    )
    n_distinct_words, n_train_words = lexicon_df.agg(
        count("*"), coalesce(F.sum("count"), lit(0))
    ).first()
    n_eos_tokens = train_docs_df.count()
    log_total = math.log10(
        n_train_words + n_eos_tokens + n_distinct_words + min(n_eos_tokens, 1) + 1
    )
    n_tokens = col("n_words") + 1
    return sum_over_words(
        documents(df), _lower_words, lexicon_df, ["known", "log_count"]
    ).select(
        *DOCUMENT_KEY,
        n_tokens.alias("n_tokens"),
        (col("known") + min(n_eos_tokens, 1)).alias("n_known"),
        lit(n_train_words + n_eos_tokens).cast("long").alias("train_tokens"),
        (
            col("log_count") * _UNIT
            + math.log10(n_eos_tokens + 1)
            - n_tokens * log_total
        ).alias("base_score"),
    )
