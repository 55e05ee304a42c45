"""Deterministic exact-size sampling and shuffling.

Each row gets a random key (``ticket``), a hash of its id and a seed, so results do not depend on storage layout or
partitioning. Bottom-k sampling selects the rows with the k lowest keys. The k-th key is found from histograms,
without a sort, and the sample is then a plain filter.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    lit,
    posexplode,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from dockledger.functions.numbers import to_fraction
from dockledger.operators.ordered import MAX_SLICES
from dockledger.session import shuffle_partitions

RANDOM_KEY_BITS = 63
# Each pass over the ids narrows a search by this many bits and returns at most 2 ** 12 bin counts per search.
BITS_PER_PASS = 12


def ticket(id_columns: Sequence[str], seed: int, namespace: str) -> Column:
    """Return a uniform, non-negative random key for each row. Keys in different namespaces are independent."""
    return shiftrightunsigned(
        xxhash64(lit(f"{namespace}:{seed}"), *id_columns), 64 - RANDOM_KEY_BITS
    )


def sample_size(num_rows: int, fraction: float) -> int:
    """Return the exact product of ``fraction`` and ``num_rows``, rounded half to even."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not {fraction}")
    return round(to_fraction(fraction) * num_rows)


@dataclass
class _ThresholdSearch:
    """State of a histogram search for the bottom-k threshold.

    All keys below ``limit`` are selected, and ``wanted`` more are needed from ``[limit, limit + 2 ** bits)``.
    """

    ticket: Column
    wanted: int
    limit: int = 0
    bits: int = RANDOM_KEY_BITS

    @property
    def bin_bits(self) -> int:
        return max(0, self.bits - BITS_PER_PASS)

    def bin(self) -> Column:
        in_range = shiftright(self.ticket, self.bits) == self.limit >> self.bits
        return when(in_range, shiftright(self.ticket, self.bin_bits))

    def narrow(self, histogram: Sequence[tuple[int, int]]) -> None:
        if self.bits == 0:
            raise ValueError(
                "rows share a ticket: the id columns must identify each row"
            )
        if sum(count for _, count in histogram) < self.wanted:
            raise ValueError("cannot pick more rows than there are")
        self.bits = self.bin_bits
        for bin_id, count in sorted(histogram):
            self.limit = bin_id << self.bits
            if count > self.wanted:
                return
            self.wanted -= count
        self.limit += 1 << self.bits


def _histograms(
    df: DataFrame, searches: Sequence[_ThresholdSearch]
) -> list[list[tuple[int, int]]]:
    bins = df.select(
        posexplode(array(*[search.bin() for search in searches])).alias("draw", "bin")
    )
    counts = bins.where(col("bin").isNotNull()).groupBy("draw", "bin").count().collect()
    return [
        [(bin_id, count) for search_id, bin_id, count in counts if search_id == i]
        for i in range(len(searches))
    ]


def _resolve_thresholds(
    df: DataFrame, searches: Sequence[_ThresholdSearch]
) -> list[Column]:
    while pending := [search for search in searches if search.wanted]:
        for search, histogram in zip(pending, _histograms(df, pending)):
            search.narrow(histogram)
    return [search.ticket <= search.limit - 1 for search in searches]


def bottom_k_predicates(
    df: DataFrame, sample_specs: Sequence[tuple[Column, int]]
) -> list[Column]:
    """For each ``(random_key, k)`` pair, return a predicate that matches exactly ``k`` rows of ``df``.

    All samples share the same passes over the data: two for a million rows, four or five for a trillion.
    """
    return _resolve_thresholds(
        df, [_ThresholdSearch(random_key, k) for random_key, k in sample_specs]
    )


def exact_fraction_predicate(
    df: DataFrame, id_columns: Sequence[str], fraction: float, seed: int
) -> tuple[Column, int]:
    """Return a predicate matching exactly ``fraction`` of the rows, and the total row count found by the search."""
    search = _ThresholdSearch(ticket(id_columns, seed, "sample"), wanted=0)
    [histogram] = _histograms(df, [search])
    num_rows = sum(count for _, count in histogram)
    search.wanted = sample_size(num_rows, fraction)
    search.narrow(histogram)
    return _resolve_thresholds(df, [search])[0], num_rows


def sample_rows(
    df: DataFrame, id_columns: Sequence[str], num_rows: int, seed: int
) -> DataFrame:
    """Sample exactly ``num_rows`` rows uniformly, without replacement."""
    [is_sampled] = bottom_k_predicates(
        df, [(ticket(id_columns, seed, "sample"), num_rows)]
    )
    return df.where(is_sampled)


def sample_fraction(
    df: DataFrame, id_columns: Sequence[str], fraction: float, seed: int
) -> DataFrame:
    """Sample exactly ``fraction`` of the rows, rounding the sample size half to even."""
    return df.where(exact_fraction_predicate(df, id_columns, fraction, seed)[0])


def shuffle_rows(df: DataFrame, id_columns: Sequence[str], seed: int) -> DataFrame:
    """Add a ``position`` column containing a random permutation of 1 to n.

    Each partition holds one range of random keys, so a single shuffle leaves the rows sorted by position.
    """
    num_blocks = min(shuffle_partitions(df.sparkSession), MAX_SLICES)
    block = shiftright(
        shiftright("_ticket", 32) * num_blocks, RANDOM_KEY_BITS - 32
    ).cast("int")
    keyed_df = df.withColumn("_ticket", ticket(id_columns, seed, "shuffle")).withColumn(
        "_block", block
    )
    block_sizes = dict(keyed_df.groupBy("_block").count().collect())
    offsets = list(
        accumulate(
            (block_sizes.get(block_id, 0) for block_id in range(num_blocks)), initial=0
        )
    )
    block_offset = from_json(lit(json.dumps(offsets)), "array<bigint>")[col("_block")]
    row_number = F.row_number().over(
        Window.partitionBy("_block").orderBy("_ticket", *id_columns)
    )
    partitioned_df = keyed_df.repartitionById(num_blocks, col("_block"))
    return partitioned_df.withColumn("position", block_offset + row_number).drop(
        "_ticket", "_block"
    )
