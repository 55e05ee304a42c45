"""Range predicates built from a set of string keys, for data skipping on files sorted by that key."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, left, lit, rand

MAX_RANGES = 128
_MAX_PREFIX = 24
# Limits the number of keys or key ranges collected to the driver at once.
_MAX_FETCHED = 16 * MAX_RANGES

_Range = tuple[str, str]


def _in_any_range(key: Column, ranges: list[_Range]) -> Column:
    """Test whether a key is in any of the sorted ranges, using binary search to limit comparisons per row."""

    def build_predicate(bounds: Column, subranges: list[_Range]) -> Column:
        if len(subranges) == 1:
            return bounds
        lower = subranges[: len(subranges) // 2]
        upper = subranges[len(subranges) // 2 :]
        return bounds & (
            build_predicate(key <= lower[-1][1], lower)
            | build_predicate(key >= upper[0][0], upper)
        )

    return (
        build_predicate(key.between(ranges[0][0], ranges[-1][1]), ranges)
        if ranges
        else lit(False)
    )


def _merge_ranges_by_prefix(
    ranges: list[_Range], prefix_len: int
) -> tuple[list[_Range], int]:
    """Merge ranges by the longest prefix, up to ``prefix_len``, that yields at most ``MAX_RANGES`` ranges.

    Return the merged ranges and the prefix length used.
    """
    while True:
        groups = [
            list(group)
            for _, group in groupby(
                sorted(ranges), lambda bounds: bounds[0][:prefix_len]
            )
        ]
        ranges = [(group[0][0], group[-1][1]) for group in groups]
        if len(ranges) <= MAX_RANGES:
            return ranges, prefix_len
        prefix_len -= 1


def in_ranges_of(rows: DataFrame, key: str) -> Column:
    """Build a range predicate that matches every non-null ``key`` in ``rows``, with few false positives.

    Keys are grouped by the longest prefix that yields at most ``MAX_RANGES`` groups, and each group becomes a range.
    Small key sets are matched exactly, and one old id among many recent ones does not pull in every id in between.

    A prefix that yields too many groups for a subset of the keys also does so for the full set. A sample therefore
    determines which length to try first, which avoids grouping all keys by every possible prefix.
    """
    keys = rows.select(key).dropna()
    ranges = [
        (value, value)
        for [value] in keys.orderBy(rand(0)).limit(_MAX_FETCHED + 1).collect()
    ]
    _, max_prefix_len = _merge_ranges_by_prefix(ranges, _MAX_PREFIX)
    for prefix_len in range(max_prefix_len, -1, -1):
        if len(ranges) > _MAX_FETCHED:
            groups = keys.groupBy(left(key, lit(prefix_len))).agg(
                F.min(key).alias("low"), F.max(key).alias("high")
            )
            ranges = [
                (group.low, group.high)
                for group in groups.orderBy("low").limit(_MAX_FETCHED + 1).collect()
            ]
        if len(ranges) <= _MAX_FETCHED:
            break
    return _in_any_range(col(key), _merge_ranges_by_prefix(ranges, prefix_len)[0])
