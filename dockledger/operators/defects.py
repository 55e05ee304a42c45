"""Deterministic injection of an exact number of data quality defects into any table."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    format_string,
    get,
    length,
    lit,
    when,
)
from pyspark.sql.types import NumericType

from dockledger.functions.numbers import to_fraction
from dockledger.operators.reshape import union_all
from dockledger.operators.sampling import (
    bottom_k_predicates,
    exact_fraction_predicate,
    sample_size,
    ticket,
)
from dockledger.session import run_concurrently


@dataclass(frozen=True)
class DefectSpec:
    """A defect that overwrites ``column`` in a ``share`` of the rows and marks them in the new column ``flag``.

    ``damaged`` computes the corrupted value from the original value and a non-negative random number.
    """

    flag: str
    column: str
    share: float
    damaged: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class OrphanSpec:
    """Configuration for orphan rows, which have an unused ``key`` and a ``foreign_key`` that matches no parent.

    The number of orphans is a ``share`` of the row count, and at least ``minimum``. ``parent_key`` is the parent
    table's key column, if it is named differently. Generated string ids start with the given prefixes. ``values``
    builds additional columns from the table and a function that returns a random number column for a given label;
    all other columns are null.
    """

    key: str
    foreign_key: str
    share: float
    minimum: int = 0
    parent_key: str | None = None
    key_prefix: str = "X"
    foreign_prefix: str = "X"
    values: Callable[[DataFrame, Callable[[str], Column]], Mapping[str, Column]] = (
        lambda df, rand_fn: {}
    )

    def count(self, row_count: int) -> int:
        """Return the number of orphans to generate for a table with ``row_count`` rows."""
        return max(self.minimum, math.floor(to_fraction(self.share) * row_count))


def random_choice(options: Sequence[object], rand: Column) -> Column:
    """Select one of ``options`` uniformly, using the non-negative random number ``rand``."""
    return get(lit(list(options)), (rand % len(options)).cast("int"))


def null_defect(column: str, fraction: float, flag: str = "nulled") -> DefectSpec:
    """Return a defect that sets the value to null."""
    return DefectSpec(flag, column, fraction, lambda value, rand: lit(None))


def negative_defect(column: str, fraction: float, flag: str = "negated") -> DefectSpec:
    """Return a defect that negates positive values and leaves all others, including nulls, unchanged."""
    return DefectSpec(
        flag,
        column,
        fraction,
        lambda value, rand: when(value > 0, -value).otherwise(value),
    )


def label_noise_defect(
    column: str, fraction: float, labels: Sequence[str], flag: str = "relabelled"
) -> DefectSpec:
    """Return a defect that replaces the value with a random choice from ``labels``, regardless of the original."""
    return DefectSpec(
        flag, column, fraction, lambda value, rand: random_choice(labels, rand)
    )


def append_duplicates(
    df: DataFrame, id_columns: Sequence[str], fraction: float, seed: int
) -> tuple[DataFrame, int]:
    """Append duplicates of an exact ``fraction`` of the rows, flagged with ``is_copy``.

    Returns the resulting DataFrame and the original row count.
    """
    is_sampled, row_count = exact_fraction_predicate(df, id_columns, fraction, seed)
    return (
        df.withColumn(
            "is_copy",
            explode(when(is_sampled, lit([False, True])).otherwise(lit([False]))),
        ),
        row_count,
    )


def damage_values(
    df: DataFrame,
    id_columns: Sequence[str],
    defects: Sequence[DefectSpec],
    row_count: int,
    seed: int,
) -> DataFrame:
    """Apply each defect to its exact fraction of ``row_count`` rows. Samples are independent and may overlap."""
    sample_specs = [
        (ticket(id_columns, seed, defect.flag), sample_size(row_count, defect.share))
        for defect in defects
    ]
    for defect, is_sampled in zip(defects, bottom_k_predicates(df, sample_specs)):
        value = col(defect.column)
        corrupted = defect.damaged(
            value, ticket(id_columns, seed, f"{defect.flag} value")
        )
        df = df.withColumns(
            {
                defect.flag: is_sampled,
                defect.column: when(is_sampled, corrupted).otherwise(value),
            }
        )
    return df


def _unused_id(df: DataFrame, column: str, prefix: str, index: Column) -> Column:
    """Generate an id not present in ``df`` for each 0-based ``index``.

    Numeric ids exceed the current maximum, and string ids are longer than any existing id with the same prefix.
    """
    data_type = df.schema[column].dataType
    if isinstance(data_type, NumericType):
        return (index + 1 + (df.agg(F.max(column)).first()[0] or 0)).cast(data_type)
    max_length = (
        df.where(col(column).startswith(prefix)).agg(F.max(length(column))).first()[0]
    )
    digits = 1 if max_length is None else max_length - len(prefix) + 1
    return concat(lit(prefix), format_string(f"%0{digits}d", index))


def append_orphans(
    df: DataFrame,
    parents: DataFrame,
    spec: OrphanSpec,
    count: int,
    seed: int,
    index_column: str,
) -> DataFrame:
    """Append ``count`` orphan rows, numbered from 0 in ``index_column``."""
    key, foreign_key, values = run_concurrently(
        df.sparkSession,
        lambda: _unused_id(df, spec.key, spec.key_prefix, col(index_column)),
        lambda: _unused_id(
            parents,
            spec.parent_key or spec.foreign_key,
            spec.foreign_prefix,
            col(index_column),
        ),
        lambda: spec.values(
            df, lambda label: ticket([index_column], seed, f"orphan {label}")
        ),
    )
    orphans = df.sparkSession.range(count).toDF(index_column)
    return union_all(
        [
            df,
            orphans.withColumns(
                {**values, spec.key: key, spec.foreign_key: foreign_key}
            ),
        ]
    )
