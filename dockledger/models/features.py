"""Feature engineering helpers shared by the models."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import log

from dockledger.operators.joins import join_lookups


def to_decimal(value: Column) -> Column:
    """Cast a value to decimal so that sums are deterministic regardless of row order."""
    return value.cast("decimal(8,6)")


def log_quantity() -> Column:
    """Return the log of the order quantity, since lot sizes vary multiplicatively."""
    return to_decimal(log("quantity"))


def with_group_totals(
    orders: DataFrame, keys: Iterable[str], values: Collection[str]
) -> DataFrame:
    """Add ``<value>_by_<key>`` columns holding the sum of each value over all orders with the same key."""
    totals = {
        key: orders.groupBy(key).agg(
            *[
                F.sum(value).cast("double").alias(f"{value}_by_{key}")
                for value in values
            ]
        )
        for key in keys
    }
    return join_lookups(orders, totals, "order_id")
