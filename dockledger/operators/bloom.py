"""A distributed Bloom filter stored as a table of 64-bit words, so that it can scale beyond a single machine.

All bits for a key fall in one word, so building the filter takes one aggregation and probing it takes one join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from dockledger.functions.numbers import WORD_BITS, single_bit
from dockledger.operators.joins import join_lookup

# These settings give a false positive rate of about 0.4%.
KEYS_PER_WORD = 4
BITS_PER_KEY = 6


def _word_index(key: str, word_count: int) -> Column:
    return pmod(xxhash64(key), lit(word_count))


def _bit_mask(key: str) -> Column:
    """Return the bit mask for a key. Each bit position is taken from six bits of a second hash."""
    mask_hash = xxhash64(lit("mask"), key)
    bits = [
        single_bit(shiftright(mask_hash, 6 * i).bitwiseAND(WORD_BITS - 1))
        for i in range(BITS_PER_KEY)
    ]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter over a column's non-null values, using two bytes of ``bits`` per input row."""
    word_count = df.count() // KEYS_PER_WORD + 1
    words = df.where(col(key).isNotNull()).groupBy(
        _word_index(key, word_count).alias("word")
    )
    return words.agg(
        bit_or(_bit_mask(key)).alias("bits"),
        lit(word_count).cast("bigint").alias("word_count"),
    )


def filter_definitely_absent(
    df: DataFrame, key: str, row_id: str, bloom_filter: DataFrame
) -> DataFrame:
    """Return the rows whose non-null key is definitely not in the filter. Duplicate keys get the same result."""
    first_word = bloom_filter.select("word_count").first()
    probes = df.where(col(key).isNotNull())
    if first_word is None:
        return probes
    probes = probes.withColumn("word", _word_index(key, first_word.word_count))
    unset_bits = _bit_mask(key).bitwiseAND(bitwise_not(coalesce("bits", lit(0))))
    return (
        join_lookup(probes, bloom_filter.select("word", "bits"), "word", row_id)
        .where(unset_bits != 0)
        .select(*df.columns)
    )
