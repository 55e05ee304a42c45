"""Reassemble CSV records with line breaks in quoted values, without reading a whole file in a single task.

Whether a line ends inside quotes depends only on its text and on whether it starts inside quotes. Each line is
therefore a state transition that preserves the quote state, toggles it, or sets it to a fixed value, and the same
holds for any sequence of lines. The first pass reduces each block to one such transition, which gives the quote
state at the start of every block. The second pass concatenates lines within each block independently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lag,
    last,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from dockledger.functions.csv_fields import (
    ends_inside_quotes,
    is_blank,
    strip_carriage_return,
)
from dockledger.sources.scratch import materialize, materialize_partitioned

_BLOCK_KEY = ["source", "block"]
_KINDS = _SPANNING, _INNER, _OUTLINE = "spanning", "inner", "outline"


def _with_quote_transitions(lines_df: DataFrame) -> DataFrame:
    """Add ``line_order``, ``flip`` (1 if the line toggles the quote state) and ``force`` (the state set, if any)."""
    line = col("line")
    from_outside = col("from_outside")
    from_inside = col("from_inside")
    return (
        lines_df.withColumn("line_order", monotonically_increasing_id())
        .withColumn("from_outside", line.contains('"') & ends_inside_quotes(line))
        .withColumn(
            "from_inside",
            ~line.contains('"') | ends_inside_quotes(concat(lit('"'), line)),
        )
        .withColumn("flip", (from_outside & ~from_inside).cast("int"))
        .withColumn(
            "force", when(from_outside == from_inside, from_outside.cast("int"))
        )
    )


def _accumulate_transitions(transitions_df: DataFrame, order: WindowSpec) -> DataFrame:
    """Replace ``flip`` and ``force`` with the cumulative transition up to and including each row."""
    cumulative_window = order.rowsBetween(Window.unboundedPreceding, 0)
    last_forced = last(col("force") + col("flip"), ignorenulls=True).over(
        cumulative_window
    )
    flip_parity_df = transitions_df.withColumn(
        "flip", F.sum("flip").over(cumulative_window) % 2
    )
    return flip_parity_df.withColumn("force", (last_forced + col("flip")) % 2)


def _block_entry_states(lines_df: DataFrame) -> DataFrame:
    """Return each block's ``entry`` state: 1 if it starts inside quotes, else 0. Line text is not shuffled."""
    cumulative_df = _accumulate_transitions(
        lines_df, Window.partitionBy(*_BLOCK_KEY).orderBy("line_order")
    )
    blocks_df = cumulative_df.groupBy(*_BLOCK_KEY).agg(
        *[max_by(c, "line_order").alias(c) for c in ("flip", "force")]
    )
    file_window = Window.partitionBy("source").orderBy("block")
    entry_state = lag(coalesce("force", "flip"), default=0).over(file_window)
    return _accumulate_transitions(blocks_df, file_window).select(
        *_BLOCK_KEY, entry_state.alias("entry")
    )


def _concat_lines(order: str) -> Column:
    return array_join(sort_array(collect_list(struct(order, "line")))["line"], "\n")


def _with_fragment_number(lines_df: DataFrame) -> DataFrame:
    """Add the fragment number ``piece``, a running count of the non-blank records started in each block.

    Fragment 0 is therefore the continuation of a record from an earlier block. ``kind`` classifies each line as
    spanning (part of a multiline record), inner (an interior record of its block), or outline (the block's first
    record, its last line, or a blank line).
    """
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("line_order")
    starts_unquoted = coalesce(lag("inside").over(block_window), "entry") == 0
    starts_record = col("opens") & ~is_blank(strip_carriage_return(col("line")))
    is_single_line = col("opens") & (col("inside") == 0)
    is_inner = starts_record & (col("piece") > 1) & col("followed")
    return (
        _accumulate_transitions(
            lines_df.join(_block_entry_states(lines_df), _BLOCK_KEY), block_window
        )
        .withColumn("inside", coalesce("force", (col("entry") + col("flip")) % 2))
        .withColumns(
            {
                "opens": starts_unquoted,
                "followed": lead("line_order").over(block_window).isNotNull(),
            }
        )
        .withColumn(
            "piece",
            count_if(starts_record).over(
                block_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .withColumn(
            "kind",
            when(~is_single_line, _SPANNING).when(is_inner, _INNER).otherwise(_OUTLINE),
        )
        .select(*_BLOCK_KEY, "piece", "line_order", "line", "inside", "kind")
    )


def _multiline_fragments(numbered_df: DataFrame) -> DataFrame:
    """Concatenate the lines of each multiline record into one fragment per block."""
    return (
        numbered_df.where(col("kind") == _SPANNING)
        .groupBy(*_BLOCK_KEY, "piece")
        .agg(
            _concat_lines("line_order").alias("line"),
            (max_by("inside", "line_order") == 1).alias("unfinished"),
        )
    )


def _union_records(
    numbered_df: DataFrame, kinds: list[str], merged_df: DataFrame
) -> DataFrame:
    """Union the single-line records of the given ``kinds`` with the multiline records in ``merged_df``."""
    records_df = (
        numbered_df.where(col("kind").isin(kinds))
        .select(*merged_df.columns)
        .union(merged_df)
    )
    return records_df.withColumnRenamed("piece", "line_order").withColumn(
        "line", strip_carriage_return(col("line"))
    )


def assemble_records(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assemble the blocks' physical lines, with carriage returns still present, into one ``line`` per record.

    A record belongs to the block in which it starts. ``line_order`` numbers each block's non-blank records
    consecutively from 1. An unterminated quoted value extends to the end of its file.

    Returns all records and the outline, which excludes the inner records. Inner records make up most of the text
    and are stored in a separate partition so that only parsing has to read them again.
    """
    numbered_df = materialize_partitioned(
        _with_fragment_number(_with_quote_transitions(lines_df)), "kind", len(_KINDS)
    )
    fragments_df = materialize(_multiline_fragments(numbered_df))

    starts_record = col("piece") > 0
    is_complete = starts_record & ~col("unfinished")
    file_window = Window.partitionBy("source").orderBy("block", "piece")
    record_start = last(
        when(starts_record, struct("block", "piece")), ignorenulls=True
    ).over(file_window)
    cross_block_df = (
        fragments_df.where(~is_complete)
        .withColumn("home", record_start)
        .groupBy("source", "home")
        .agg(_concat_lines("block").alias("line"))
        .select("source", "home.*", "line")
    )
    merged_df = (
        fragments_df.where(is_complete)
        .select(*cross_block_df.columns)
        .union(materialize(cross_block_df))
    )
    return _union_records(numbered_df, [_INNER, _OUTLINE], merged_df), _union_records(
        numbered_df, [_OUTLINE], merged_df
    )
