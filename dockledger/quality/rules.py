"""Infer candidate quality rules from historical records and validate new records against them.

Historical records contain errors too, so a rule only needs to meet a minimum support threshold. Format,
vocabulary and range rules are inferred the same way: values are grouped into classes (by character pattern,
normalized label or power of two), and the frequent classes are allowed. All rules use one table of value counts.
"""

from __future__ import annotations

from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    floor,
    format_string,
    greatest,
    least,
    lit,
    log2,
    signum,
    sort_array,
    sqrt,
    translate,
    try_divide,
    when,
)

from dockledger.feeds import Feed
from dockledger.functions.dates import timestamp_literal
from dockledger.functions.labels import map_lookup, normalize_label
from dockledger.functions.numbers import total
from dockledger.operators.reshape import explode_rows, union_all
from dockledger.sources.scratch import materialize

# Minimum fraction of historical rows that must satisfy a rule. Lower for keys, since feeds resend and update records.
MIN_SUPPORT, MIN_KEY_SUPPORT = 0.95, 0.8
# A common class needs this fraction of a column's historical values (so at most 200 qualify) and this many rows.
COMMON_SHARE, COMMON_ROWS = 0.005, 5
# A rule has worsened if its violation rate increases by more than this many standard errors.
WORSENED_SIGMAS = 4

# Description of each rule type. Any allowed values or bounds are appended to it.
RULE_DESCRIPTIONS = {
    "required": "not null",
    "key": "no value twice",
    "format": "looks like ",
    "vocabulary": "stripped and lowered, one of ",
    "range": "between ",
}

_RULE_KEY = ["column_name", "rule_type"]


def _value_counts(raw: DataFrame, feed: Feed, new_from: str) -> DataFrame:
    """Count ``past`` and ``new`` rows per column and ``value``, with values cast to strings."""
    is_new = col("received_at") >= timestamp_literal(new_from)
    unpivoted = explode_rows(
        {"column_name": name, "value": col(name).cast("string")}
        for name in feed.columns
    )
    grouped = raw.select("received_at", unpivoted).groupBy("column_name", "value")
    return grouped.agg(count_if(~is_new).alias("past"), count_if(is_new).alias("new"))


def _with_violations(
    counts: DataFrame,
    rule_type: Column | str,
    is_violation: Column,
    allowed: Column | None = None,
) -> DataFrame:
    """Add the rule type, violation counts and each row's entry in the rule's ``allowed`` list."""
    violations = {
        f"{period}_violations": when(is_violation, col(period))
        for period in ("past", "new")
    }
    return counts.withColumns(
        {
            "rule_type": lit(rule_type),
            "allowed": lit(allowed).cast("string"),
            **violations,
        }
    )


def _check_uniqueness(counts: DataFrame) -> DataFrame:
    """Count every occurrence of a value after the first as a uniqueness violation."""
    past_duplicates = greatest(col("past") - 1, lit(0))
    violations = {
        "past_violations": past_duplicates,
        "new_violations": col("past") + col("new") - 1 - past_duplicates,
    }
    return counts.withColumns({"rule_type": lit("key"), **violations})


def _is_common(class_rows: Column, column_rows: Column) -> Column:
    return class_rows >= greatest(COMMON_SHARE * column_rows, lit(COMMON_ROWS))


def _check_formats_and_labels(string_counts: DataFrame, is_label: Column) -> DataFrame:
    """Sum counts by pattern and normalized label, flagging rare ones. The broadcast side has one row per column."""
    value = col("value")
    pattern = translate(
        value, ascii_letters + digits, "A" * len(ascii_letters) + "9" * len(digits)
    )
    class_exprs = {
        "format": pattern,
        "vocabulary": when(is_label, normalize_label(value)),
    }
    class_counts = (
        string_counts.select(
            "*",
            explode_rows(
                {"rule_type": rule_type, "class": expr}
                for rule_type, expr in class_exprs.items()
            ),
        )
        .dropna(subset="class")
        .groupBy(*_RULE_KEY, "class")
        .agg(
            *[F.sum(period).alias(period) for period in ("past", "new")],
            F.min(when(col("new") > 0, value)).alias("value"),
        )
        .join(
            broadcast(
                string_counts.groupBy("column_name").agg(
                    F.sum("past").alias("column_past")
                )
            ),
            "column_name",
        )
    )
    is_common = _is_common(col("past"), col("column_past"))
    return _with_violations(
        class_counts, col("rule_type"), ~is_common, when(is_common, col("class"))
    )


def _check_ranges(numeric_counts: DataFrame) -> DataFrame:
    """Check numeric values against a range inferred from the common power-of-two buckets.

    The range runs from half the lowest bucket's lower bound to twice the highest bucket's upper bound.
    A column has at most 128 signed buckets, and the broadcast side has one row per column.
    """
    number = col("value").try_cast("double")
    bucket = signum(number) * F.pow(
        lit(2), floor(log2(greatest(F.abs(number), lit(1))))
    )
    is_common = _is_common(
        col("past"), F.sum("past").over(Window.partitionBy("column_name"))
    )
    candidate_bounds = (col("common") / 2, col("common") * 4)
    bounds = (
        numeric_counts.groupBy("column_name", bucket.alias("power"))
        .agg(F.sum("past").alias("past"))
        .withColumn("common", when(is_common, col("power")))
        .groupBy("column_name")
        .agg(
            ceil(F.min(least(*candidate_bounds))).alias("low"),
            floor(F.max(greatest(*candidate_bounds))).alias("high"),
        )
    )
    is_out_of_range = ~coalesce(number.between(col("low"), col("high")), lit(False))
    counts_with_bounds = numeric_counts.join(broadcast(bounds), "column_name")
    return _with_violations(
        counts_with_bounds,
        "range",
        is_out_of_range,
        format_string("%d and %d", "low", "high"),
    )


def _sum_per_rule(check_results: DataFrame) -> DataFrame:
    """Return each rule's description, row counts, violation counts and an example violation from the new records."""
    allowed = array_join(sort_array(collect_set("allowed")), " | ")
    return check_results.groupBy(*_RULE_KEY).agg(
        concat(map_lookup(col("rule_type"), RULE_DESCRIPTIONS), allowed).alias("rule"),
        F.sum("past").alias("past_rows"),
        total("past_violations").alias("past_violations"),
        F.sum("new").alias("new_rows"),
        total("new_violations").alias("new_violations"),
        F.min(when(col("new_violations") > 0, col("value"))).alias("example"),
    )


def _has_worsened() -> Column:
    """Check whether the new violation rate exceeds the historical rate, using a two-proportion z-test."""
    past_rows = col("past_rows")
    new_rows = col("new_rows")
    pooled_rate = (col("past_violations") + col("new_violations")) / (
        past_rows + new_rows
    )
    standard_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / past_rows + 1 / new_rows)
    )
    rate_increase = (
        col("new_violations") / new_rows - col("past_violations") / past_rows
    )
    return when(
        new_rows > 0, rate_increase > WORSENED_SIGMAS * standard_error
    ).otherwise(False)


def suggest_and_check(raw: DataFrame, feed: Feed, new_from: str) -> DataFrame:
    """Infer rules from records received before ``new_from`` and validate later records, returning one row per rule.

    In format patterns, ``A`` stands for a letter and ``9`` for a digit.
    """
    counts = materialize(_value_counts(raw, feed, new_from))
    non_null_counts = counts.dropna(subset="value")
    column_name = col("column_name")
    is_numeric = column_name.isin(
        [name for name, data_type in feed.columns.items() if data_type != "string"]
    )
    is_label = ~is_numeric & ~column_name.isin(*feed.date_layouts)
    check_results = [
        _with_violations(counts, "required", col("value").isNull()),
        _check_uniqueness(non_null_counts.where(is_label)),
        _check_formats_and_labels(non_null_counts.where(~is_numeric), is_label),
        _check_ranges(non_null_counts.where(is_numeric)),
    ]
    support = 1 - try_divide("past_violations", "past_rows")
    min_support = when(col("rule_type") == "key", MIN_KEY_SUPPORT).otherwise(
        MIN_SUPPORT
    )
    suggested_rules = _sum_per_rule(union_all(check_results)).where(
        support >= min_support
    )
    return suggested_rules.select(
        lit(feed.name).alias("feed"), "*", _has_worsened().alias("worsened")
    )
