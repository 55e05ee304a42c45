"""Approximate distinct counts, quantiles and heavy hitters using Spark's fixed-size, mergeable sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from dockledger.functions.dates import day_of, month_of, seconds_between
from dockledger.operators.reshape import explode_rows

# 2 ** 14 HyperLogLog registers: 8 kB at most, and a standard error of 0.8%.
DISTINCT_PRECISION = 14
# The rank error of a quantile is at most 1/2000 of the row count.
QUANTILE_ACCURACY = 2000
# Keys tracked per potential heavy hitter. Keeps the count error below 5% of a heavy hitter's count.
TRACKED_PER_HEAVY_KEY = 60
# Upper limit imposed by Spark.
MAX_TRACKED_KEYS = 1_000_000
# Fan-in of the two-stage merge: the number of per-partition sketches one task combines before the final merge.
SKETCHES_PER_MERGE = 512

_DISTINCT_COUNT_COLUMNS = {"orders": "order_id", "materials": "material_id"}


def _distinct_sketch(column: str) -> Column:
    """Build an HLL sketch of a column. Values are hashed first because the sketch ignores empty strings."""
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), DISTINCT_PRECISION
    )


def daily_summaries(orders_raw: DataFrame) -> DataFrame:
    """Compute the record count and HLL sketches of orders and materials per plant and arrival day."""
    return orders_raw.groupBy("plant_id", day_of("received_at").alias("day")).agg(
        count("*").alias("records"),
        *[
            _distinct_sketch(column).alias(name)
            for name, column in _DISTINCT_COUNT_COLUMNS.items()
        ],
    )


def roll_up_summaries(summaries: DataFrame) -> DataFrame:
    """Roll up daily summaries into each plant's distinct order and material estimates by day, by month and overall."""
    period_starts = {
        "day": col("day"),
        "month": month_of("day"),
        "all": lit(None).cast("date"),
    }
    return (
        summaries.select(
            "*",
            explode_rows(
                {"period": period, "period_start": start}
                for period, start in period_starts.items()
            ),
        )
        .groupBy("plant_id", "period", "period_start")
        .agg(
            F.sum("records").alias("records"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
                for name in _DISTINCT_COUNT_COLUMNS
            ],
        )
    )


def lead_time_quantiles(delivered: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Estimate quantiles of order-to-delivery lead time in seconds per plant, from the delivered clean rows."""
    lead_time = seconds_between(col("order_date"), col("delivery_date"))
    quantiles = percentile_approx(
        lead_time, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return delivered.groupBy("plant_id").agg(
        count("*").alias("deliveries"),
        *[
            quantiles[index].alias(f"p{percentile}_seconds")
            for index, percentile in enumerate(percentiles)
        ],
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Find the values that account for at least ``share`` of each column's non-null rows, in a single pass.

    To avoid false negatives, values down to 90% of that share are also reported.
    """
    min_supported_share = TRACKED_PER_HEAVY_KEY / MAX_TRACKED_KEYS
    if not min_supported_share <= share <= 1:
        raise ValueError(
            f"the share must lie between {min_supported_share:.5f} and 1, not {share}"
        )
    report_threshold = 0.9 * share
    max_tracked = lit(round(TRACKED_PER_HEAVY_KEY / share))
    sketch = call_function("approx_top_k_accumulate", col("value"), max_tracked)
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), max_tracked)
    top_k = call_function(
        "approx_top_k_estimate", merged_sketch, lit(math.ceil(2 / share))
    )
    return (
        df.select(
            explode_rows({"column_name": name, "value": col(name)} for name in columns)
        )
        .dropna()
        .groupBy("column_name", floor(spark_partition_id() / SKETCHES_PER_MERGE))
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
        .groupBy("column_name")
        .agg(top_k.alias("top"), F.sum("rows").alias("total_rows"))
        .select(
            "column_name", inline("top").alias("key_value", "approx_rows"), "total_rows"
        )
        .where(col("approx_rows") >= report_threshold * col("total_rows"))
    )
