"""The order register: the latest raw record (highest ``seq``) for each order, upserted incrementally.

Upserts are merge-on-read. A load appends one row per order without reading existing data, and rows are
deduplicated by order when the table is read or compacted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct

from dockledger.feeds import ORDERS
from dockledger.sources.store import Store, Table


def _deduplicate_orders(rows: DataFrame) -> DataFrame:
    record = struct(*[name for name in ORDERS.columns if name != "order_id"], "seq")
    return (
        rows.groupBy("order_id")
        .agg(
            max_by(record, "seq").alias("latest"),
            F.sum("copies").alias("copies"),
            F.min("first_received_at").alias("first_received_at"),
        )
        .select("order_id", "latest.*", "copies", "first_received_at")
    )


ORDER_REGISTER = Table(
    "order_register",
    {
        **ORDERS.columns,
        "seq": "bigint",
        "copies": "bigint",
        "first_received_at": "timestamp_ntz",
    },
    fold=_deduplicate_orders,
)


def register_orders(store: Store, orders_load: DataFrame) -> None:
    """Upsert each order's latest raw record, valid or not, with its record count and first arrival time."""
    load = orders_load.dropna(subset="order_id").withColumn("copies", lit(1))
    store.append(
        ORDER_REGISTER,
        _deduplicate_orders(load.withColumnRenamed("received_at", "first_received_at")),
    )


def read_register(store: Store) -> DataFrame:
    """Read the register, deduplicated to one row per order."""
    return _deduplicate_orders(store.read(ORDER_REGISTER))
