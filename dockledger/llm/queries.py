"""Run the corpus operators with production settings on the tables in a data directory.

Each query returns a compact report. Call the operators directly to get full texts, spans and files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, format_string, length, sha2, size

from dockledger.llm import recipe
from dockledger.llm.corpus import DOCUMENT_KEY
from dockledger.llm.decontamination import benchmark_overlap
from dockledger.llm.line_dedup import drop_common_lines
from dockledger.llm.lm_scoring import (
    TokenizedCorpus,
    attention_scores,
    train_attention_model,
    unigram_scores,
)
from dockledger.llm.phrase_index import PhraseIndex
from dockledger.llm.quality import THRESHOLD, quality_scores
from dockledger.llm.recipe import read_table, tokenizer_path
from dockledger.llm.simhash import find_near_duplicates
from dockledger.llm.substring_dedup import remove_duplicate_substrings
from dockledger.llm.token_counts import count_tokens
from dockledger.llm.top_k import quantize, top_inner_products
from dockledger.session import with_settings
from dockledger.sources.scratch import materialize


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bytes removed per document as repeats of earlier substrings (100+ bytes), and a digest of the rest."""
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines dropped per document for appearing in five or more documents, and a digest of the rest."""
    return drop_common_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_lines",
        size("dropped_lines").cast("long").alias("n_dropped"),
        sha2("text", 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 4096,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds a context window of ``limit`` tokens."""
    tokenizer = tokenizer_path(recipe.PIECE_TOKENIZER, tokenizer_dir)
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer)
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words per document are covered by benchmark 13-grams, and a summary of the matched items."""
    index = PhraseIndex.build(read_table(spark, data_dir, "documents"))
    return benchmark_overlap(index, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the lowest document id in its near-duplicate group."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix, with its source's size and target."""
    decisions = recipe.training_mix(
        read_table(spark, data_dir, "documents")
    ).decisions()
    return decisions.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's log10 probability under unigram and self-attention models. One in seven is held out."""
    docs = read_table(with_settings(spark, recipe.SMALL_BATCHES), data_dir, "documents")
    held_out = recipe.in_fold(2, 7)
    corpus = TokenizedCorpus.build(
        docs, tokenizer_path(recipe.PIECE_TOKENIZER, tokenizer_dir)
    )
    scores = attention_scores(
        corpus, train_attention_model(corpus.where(~held_out))
    ).dropDuplicates(DOCUMENT_KEY)
    combined_scores = (
        unigram_scores(docs, docs.where(~held_out))
        .join(scores, DOCUMENT_KEY)
        .withColumn("held_out", held_out)
    )
    report = combined_scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )
    return materialize(report, spark)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality score and predicted label. One in three labels is held out."""
    docs = read_table(spark, data_dir, "documents")
    return quality_scores(docs, recipe.quality_model(docs, data_dir)).select(
        "doc_id",
        recipe.label_is_held_out().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read back each document's location, length and checksum."""
    return recipe.publish_tokens(
        read_table(spark, data_dir, "documents"), output_dir, tokenizer_dir
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 20, every: int = 20
) -> DataFrame:
    """Return the top ``k`` other vectors by inner product for each vector whose id is divisible by ``every``."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return top_inner_products(vectors.where(col("vec_id") % every == 0), vectors, k)
