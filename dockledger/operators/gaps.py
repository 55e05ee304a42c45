"""Gap detection in integer sequences.

Numbers are packed into 64-bit bitmap words before the shuffle, so a dense sequence shuffles only 1/64 as many rows.
Only the runs of consecutive numbers within those words are then sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_or,
    bitwise_not,
    col,
    getbit,
    inline,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    transform,
)

from dockledger.functions.numbers import WORD_BITS, single_bit
from dockledger.operators.ordered import lag, with_window_measures
from dockledger.sources.scratch import materialize


def _bitmap_difference(exclude_mask: Column) -> Column:
    """Return the numbers set in a word's ``bits`` but not in ``exclude_mask``, in ascending order."""
    remaining_bits = col("bits").bitwiseAND(bitwise_not(exclude_mask))
    offsets = F.filter(
        sequence(lit(0), lit(WORD_BITS - 1)),
        lambda offset: getbit(remaining_bits, offset) == 1,
    )
    return transform(offsets, lambda offset: col("word_start") + offset)


def _present_runs(df: DataFrame, number: Column) -> DataFrame:
    """Return the ``first`` and ``last`` value of each run of consecutive numbers, split at word boundaries."""
    offset = pmod(number, lit(WORD_BITS))
    bitmaps = df.groupBy((number - offset).alias("word_start")).agg(
        bit_or(single_bit(offset)).alias("bits")
    )
    starts = _bitmap_difference(shiftleft("bits", 1))
    ends = _bitmap_difference(shiftrightunsigned("bits", 1))
    return bitmaps.select(inline(arrays_zip(starts, ends)).alias("first", "last"))


def find_gaps(df: DataFrame, number: Column) -> DataFrame:
    """Return the missing ranges between an integer column's minimum and maximum, ignoring nulls and duplicates."""
    runs = with_window_measures(
        materialize(_present_runs(df, number)), [], ["first"], before=lag(col("last"))
    )
    gaps = runs.select(
        (col("before") + 1).alias("gap_start"),
        (col("first") - 1).alias("gap_end"),
        (col("first") - col("before") - 1).alias("missing"),
    )
    return gaps.where(col("missing") > 0)
