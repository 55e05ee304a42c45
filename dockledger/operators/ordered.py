"""Ordered window calculations over groups of any size, up to the whole table.

A plain window processes each group in a single task. This module samples the data to find large groups and
range-partitions them by sort order into slices of roughly equal size. Each slice is evaluated as its own window,
then combined with a small table of per-slice summaries. A row's slice depends only on its values, so results are
stable across task retries, and they are exact regardless of the slice boundaries.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    greatest,
    inline,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType

from dockledger.operators.joins import join_null_safe
from dockledger.session import num_work_units

ROWS_PER_SLICE = 2_000_000
# Limits the size of the sample, the boundary list and the broadcast summaries (fewer than two per boundary).
MAX_SLICES = 65_536
SAMPLED_ROWS_PER_SLICE = 16

_SLICE = "_slice"


@dataclass(frozen=True)
class WindowMeasure:
    """A two-phase window calculation: within each slice, then across the summaries of all slices."""

    inside: Callable[[WindowSpec], Column]
    summarize: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]

    def unsliced(self, window: WindowSpec) -> Column:
        """Evaluate the measure for groups that consist of a single slice."""
        return self.combine(self.inside(window), lit(None))


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _running_aggregate(
    aggregate: Callable[[Column], Column], value: Column, combine: Callable[..., Column]
) -> WindowMeasure:
    return WindowMeasure(
        inside=lambda window: aggregate(value).over(_cumulative_frame(window)),
        summarize=lambda sort_key: aggregate(value),
        across=lambda summary, window: aggregate(summary).over(
            _preceding_frame(window)
        ),
        combine=combine,
    )


def _offset_value(
    value: Column, offset: int, boundary_agg: Callable[[Column, Column], Column]
) -> WindowMeasure:
    """Build a lag or lead measure. The value is wrapped in a struct to distinguish a null from a missing row."""
    wrapped = struct(value.alias("value"))
    return WindowMeasure(
        inside=lambda window: F.lag(wrapped, offset).over(window),
        summarize=lambda sort_key: boundary_agg(wrapped, sort_key),
        across=lambda summary, window: F.lag(summary, offset).over(window),
        combine=lambda inside, across: coalesce(inside, across)["value"],
    )


def running_sum(value: Column) -> WindowMeasure:
    """Compute the cumulative sum of a non-null value, including the current row."""
    return _running_aggregate(
        F.sum, value, lambda inside, across: inside + coalesce(across, lit(0))
    )


def running_count() -> WindowMeasure:
    """Compute the one-based row number within each group as a 64-bit integer."""
    return running_sum(lit(1))


def running_max(value: Column) -> WindowMeasure:
    """Compute the cumulative maximum, including the current row and ignoring nulls."""
    return _running_aggregate(F.max, value, greatest)


def lag(value: Column) -> WindowMeasure:
    """Get the previous row's value, or null for the first row of a group."""
    return _offset_value(value, 1, max_by)


def lead(value: Column) -> WindowMeasure:
    """Get the next row's value, or null for the last row of a group."""
    return _offset_value(value, -1, min_by)


def group_aggregate(
    aggregate: Callable[[Column], Column], value: Column
) -> WindowMeasure:
    """Compute the ``F.sum``, ``F.min`` or ``F.max`` of a value over the row's entire group."""
    return WindowMeasure(
        inside=lambda window: aggregate(value).over(_unbounded_frame(window)),
        summarize=lambda sort_key: aggregate(value),
        across=lambda summary, window: aggregate(summary).over(
            _unbounded_frame(window)
        ),
        combine=lambda inside, across: coalesce(across, inside),
    )


def _apply_measures(
    sliced_df: DataFrame,
    is_split: Column,
    keys: Sequence[str],
    order: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    """Add the measures to rows already assigned to slices. ``is_split`` marks groups that may span several slices."""
    sort_key = struct(*order)
    summaries = (
        sliced_df.where(is_split)
        .groupBy(*keys, _SLICE)
        .agg(
            *[
                measure.summarize(sort_key).alias(name)
                for name, measure in measures.items()
            ]
        )
    )
    summary_window = Window.partitionBy(*keys).orderBy(_SLICE)
    cross_slice_df = summaries.select(
        *keys,
        _SLICE,
        *[
            measure.across(col(name), summary_window).alias(f"_across_{name}")
            for name, measure in measures.items()
        ],
    )
    slice_window = Window.partitionBy(*keys, _SLICE).orderBy(*order)
    partial_df = sliced_df.withColumns(
        {name: measure.inside(slice_window) for name, measure in measures.items()}
    )
    combined = {
        name: measure.combine(col(name), col(f"_across_{name}"))
        for name, measure in measures.items()
    }
    joined = join_null_safe(
        partial_df, broadcast(cross_slice_df), [*keys, _SLICE], "left"
    )
    return joined.withColumns(combined).drop(
        _SLICE, *[f"_across_{name}" for name in measures]
    )


def _sample_fraction(df: DataFrame) -> float:
    num_rows = max(1, df.count())
    num_slices = max(num_work_units(df.sparkSession), num_rows // ROWS_PER_SLICE)
    return min(1.0, min(num_slices, MAX_SLICES) * SAMPLED_ROWS_PER_SLICE / num_rows)


def _choose_boundaries(sample: DataFrame) -> list[Row]:
    """Select evenly spaced slice boundaries from a sample, each with its JSON-encoded sort key and its group.

    A group with only one boundary is no larger than two slices and is not split.
    """
    sorted_sample = sort_array(collect_list(struct("position", "group")))
    candidates = F.filter(
        sorted_sample, lambda _, index: (index + 1) % SAMPLED_ROWS_PER_SLICE == 0
    )
    boundaries = (
        sample.agg(inline(candidates))
        .withColumn("position", to_json("position"))
        .collect()
    )
    boundaries_per_group = Counter(boundary.group for boundary in boundaries)
    return [
        boundary for boundary in boundaries if boundaries_per_group[boundary.group] > 1
    ]


def _build_search_tree(boundaries: list[Row], sort_key_type: DataType) -> list[Column]:
    """Build a binary search tree of the boundaries, as one array literal per level starting at the root."""
    strides = [1 << power for power in reversed(range(len(boundaries).bit_length()))]
    levels = [
        ",".join(boundary.position for boundary in boundaries[stride - 1 :: 2 * stride])
        for stride in strides
    ]
    return [from_json(lit(f"[{level}]"), ArrayType(sort_key_type)) for level in levels]


def _with_slice(df: DataFrame, sort_key: Column, tree: list[Column]) -> DataFrame:
    """Add each row's slice index: the number of boundaries at or before its sort key, or 0 if the key is null.

    Each tree level is a separate projection, which keeps the search in generated code.
    """
    df = df.withColumns({"_position": sort_key, _SLICE: lit(0)})
    for level in tree:
        goes_right = when(get(level, _SLICE) <= col("_position"), 1).otherwise(0)
        df = df.withColumn(_SLICE, 2 * col(_SLICE) + goes_right)
    return df.drop("_position")


class SlicedWindow:
    """A scalable ``Window.partitionBy(*keys).orderBy(*order)``, with slice boundaries sampled from ``df``.

    ``order`` is ascending and must have no ties within a group. The input is read more than once, so
    materialize it first if it is expensive to compute.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self._keys, self._order = keys, order
        sort_key = struct(*keys, *order)
        group_hash = xxhash64(*keys) if keys else lit(0)
        sample = df.select(
            sort_key.alias("position"), group_hash.alias("group")
        ).sample(_sample_fraction(df), seed=0)
        boundaries = _choose_boundaries(sample)
        self._is_cut = group_hash.isin(
            sorted({boundary.group for boundary in boundaries})
        )
        self._position = when(self._is_cut, sort_key)
        self._tree = _build_search_tree(boundaries, sample.schema["position"].dataType)

    def add(self, df: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one column per measure to ``df``, using a plain window if no group is large enough to split."""
        if not self._tree:
            window = Window.partitionBy(*self._keys).orderBy(*self._order)
            return df.withColumns(
                {name: measure.unsliced(window) for name, measure in measures.items()}
            )
        return _apply_measures(
            _with_slice(df, self._position, self._tree),
            self._is_cut,
            self._keys,
            self._order,
            measures,
        )


def with_window_measures(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: WindowMeasure
) -> DataFrame:
    """Add one column per measure to ``df``, over a window partitioned by ``keys`` and sorted by ``order``."""
    return SlicedWindow(df, keys, order).add(df, **measures)


def number_rows_by_block(
    df: DataFrame, block: Column, order: Sequence[str], output_col: str = "position"
) -> DataFrame:
    """Assign one-based global row numbers, sorted by block and then by ``order``.

    No sampling is needed. Use this for rows already divided into a bounded number of evenly sized blocks, such as
    export files or hash ranges.
    """
    return _apply_measures(
        df.withColumn(_SLICE, block),
        lit(True),
        [],
        order,
        {output_col: running_count()},
    )
