"""Mix sources to target weights using hash-based sampling, implemented with DataFrame operations only.

Each document gets a sampling hash of its id (the ``ticket`` column). A source is repeated for as many full epochs
as fit its target, and documents with a hash below a threshold are included once more. The threshold is found from
histograms of word counts by hash range, each refining only the bucket where the budget is exhausted, so documents
are never sorted or shuffled. All budgets use the same hashes, so a smaller budget's mix is a subset of a larger one's.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    inline,
    least,
    lit,
    regexp_count,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    try_mod,
    when,
    xxhash64,
)

from dockledger.llm.corpus import (
    WHITESPACE_WORD_PATTERN,
    documents,
    materialize_for_join,
)
from dockledger.sources.scratch import materialize

SAMPLING_HASH_BITS = 60
BUCKET_BITS = 10

Weights = Mapping[str | None, float] | Sequence[float]


def _ticket(doc_id: Column, seed: int) -> Column:
    return shiftrightunsigned(
        xxhash64(doc_id.cast("long"), lit(seed)), 64 - SAMPLING_HASH_BITS
    )


def _source_weight(weights: Weights) -> Column:
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return coalesce(*cases, lit(0.0))
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit([float(weight) for weight in weights])[source_index % len(weights)]


def _allocate_word_budgets(
    doc_sizes: DataFrame, weights: Weights, budgets: Sequence[float], max_epochs: int
) -> DataFrame:
    """Compute the target word count per source and budget. Each window holds only one row per source.

    Sources reach their cap in order of their cap-to-weight ratio. For each source, assuming all earlier sources are
    capped gives a candidate allocation per unit of weight for the rest. The largest candidate is the correct one.
    """
    sources = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumns(
            {
                "weight": _source_weight(weights),
                "limit": col("source_size") * max_epochs,
            }
        )
        .withColumn(
            "budget", explode(lit(sorted({float(budget) for budget in budgets})))
        )
    )
    budget_window = Window.partitionBy("budget")
    cap_order_window = budget_window.orderBy(
        try_divide("limit", "weight").asc_nulls_last(), "source"
    )
    allocated_words = coalesce(
        F.sum("limit").over(
            cap_order_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lit(0),
    )
    preceding_weight = F.sum("weight").over(cap_order_window) - col("weight")
    remaining_words = (
        col("budget") * F.sum("source_size").over(budget_window) - allocated_words
    )
    shares = sources.withColumn(
        "share",
        try_divide(
            remaining_words, F.sum("weight").over(budget_window) - preceding_weight
        ),
    )
    share = coalesce(F.max("share").over(budget_window), lit(0.0))
    return shares.select(
        "source",
        "budget",
        "source_size",
        least("limit", col("weight") * share).alias("target"),
    )


def _boundary_buckets(
    doc_sizes: DataFrame, searches: DataFrame, shift: int
) -> DataFrame:
    """Split each search's ``bucket`` and return the sub-bucket where the cumulative word count exceeds ``wanted``."""
    doc_hashes = doc_sizes.where(col("size") > 0).select(
        col("source").alias("origin"), "ticket", "size"
    )
    join_condition = col("origin").eqNullSafe(col("source")) & (
        shiftright("ticket", shift + BUCKET_BITS) == col("bucket")
    )
    histogram = (
        doc_hashes.join(searches, join_condition)
        .groupBy(
            "source", "budget", "wanted", shiftright("ticket", shift).alias("bucket")
        )
        .agg(
            F.sum("size").alias("words"),
            F.min("ticket").alias("lowest"),
            F.max("ticket").alias("highest"),
        )
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("source", "budget").orderBy("bucket")
    ) - col("words")
    return histogram.withColumn("wanted", col("wanted") - preceding_words).where(
        "wanted >= 0 AND wanted < words"
    )


def _with_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each target's number of full ``epochs`` and the hash ``threshold`` that best approximates the remainder."""
    target_words = F.round("target").cast("long")
    rounded_targets = targets.withColumns(
        {"words": target_words, "wanted": try_mod(target_words, "source_size")}
    )
    searches = materialize_for_join(
        rounded_targets.where("wanted > 0").select(
            "source", "budget", "wanted", lit(0).alias("bucket")
        )
    )
    resolved = []
    for shift in range(SAMPLING_HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        boundaries = materialize_for_join(_boundary_buckets(doc_sizes, searches, shift))
        resolved.append(boundaries.where("lowest = highest"))
        searches = boundaries.where("lowest < highest")
        if searches.isEmpty():
            break
    thresholds = reduce(DataFrame.unionByName, resolved).select(
        "source",
        "budget",
        (col("lowest") + (2 * col("wanted") >= col("words")).cast("long")).alias(
            "threshold"
        ),
    )
    return (
        rounded_targets.unionByName(thresholds, allowMissingColumns=True)
        .groupBy("source", "budget")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("source_size", "target", "words", "threshold")
            )
        )
        .withColumn("epochs", expr("words DIV greatest(source_size, 1)"))
        .fillna({"threshold": 0})
    )


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan holding document ``sizes`` and hash ``thresholds`` per source and budget."""

    sizes: DataFrame
    thresholds: DataFrame
    seed: int

    def _with_copies(self, df: DataFrame) -> DataFrame:
        wrapped = df.where(col("doc_id").isNotNull()).select(struct("*").alias("row"))
        has_extra_copy = _ticket(col("row.doc_id"), self.seed) < col("threshold")
        joined = wrapped.join(
            self.thresholds, col("row.source").eqNullSafe(col("source"))
        )
        return joined.withColumn(
            "copies", (col("epochs") + has_extra_copy.cast("long")).cast("int")
        )

    def decisions(self) -> DataFrame:
        """Return ``size`` and ``copies`` per row and ``budget``, with the source's ``source_size`` and ``target``."""
        columns = (
            "row.doc_id",
            "source",
            "budget",
            "row.size",
            "source_size",
            "target",
            "copies",
        )
        return self._with_copies(self.sizes).select(*columns)

    def take(self, df: DataFrame, budget: float) -> DataFrame:
        """Sample and repeat rows according to one of the planned budgets, preserving all columns."""
        with_copies = self._with_copies(df).where(col("budget") == budget)
        return with_copies.select(inline(array_repeat("row", col("copies"))))


def plan_mix(
    df: DataFrame,
    weights: Weights,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 1,
    seed: int = 0,
) -> MixPlan:
    """Plan one mix of documents by ``source`` for each budget, given as a multiple of the corpus word count.

    ``weights`` is either a mapping by source name (unlisted sources get 0) or a sequence assigned cyclically to
    sources sorted by name. Each source is capped at ``max_epochs`` times its word count, and the excess is
    redistributed to the others by weight. A source deviates from its target by at most half a document.

    A null source is treated as a separate source and sorts last. Null or empty text counts as zero words, and
    sources with no words are excluded. Rows with duplicate ids are all counted and sampled together. Rows with a
    null id are dropped.
    """
    doc_sizes = materialize(
        documents(df, "source").select(
            "doc_id",
            "source",
            regexp_count("text", lit(WHITESPACE_WORD_PATTERN))
            .cast("long")
            .alias("size"),
            _ticket(col("doc_id"), seed).alias("ticket"),
        )
    )
    targets = materialize(
        _allocate_word_budgets(doc_sizes, weights, budgets, max_epochs)
    )
    return MixPlan(
        doc_sizes, materialize_for_join(_with_thresholds(doc_sizes, targets)), seed
    )
