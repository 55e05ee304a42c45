"""Schemas and validation rules for the order and delivery feeds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from dockledger.functions.dates import ISO_DATE, ISO_TIMESTAMP


@dataclass(frozen=True)
class Feed:
    """A feed definition. Use ``dataclasses.replace`` for a source with different date formats or status labels.

    A stored feed has the source ``columns`` plus two metadata columns added by the loader: ``seq``, a unique
    sequence number within the feed, and ``received_at``, the arrival timestamp.
    """

    name: str
    table: str
    lines_table: str
    columns: Mapping[str, str]
    key: str
    quantity: str
    status: str
    status_labels: Mapping[str, str]
    date_layouts: Mapping[str, str]
    required: tuple[str, ...]

    @property
    def stored_columns(self) -> dict[str, str]:
        """Stored column names and types: ``seq``, the source columns, then ``received_at``."""
        return {"seq": "bigint", **self.columns, "received_at": "timestamp_ntz"}


ORDERS = Feed(
    name="orders",
    table="factory_orders_raw",
    lines_table="order_csv_lines",
    columns={
        "order_id": "string",
        "plant_id": "string",
        "supplier_id": "string",
        "material_id": "string",
        "order_date": "string",
        "expected_delivery_date": "string",
        "quantity": "bigint",
        "status": "string",
        "updated_at": "string",
    },
    key="order_id",
    quantity="quantity",
    status="status",
    # Maps known order statuses (trimmed, lowercase) to their canonical values.
    status_labels={
        "created": "CREATED",
        "open": "OPEN",
        "confirmed": "CONFIRMED",
        "in progress": "IN_PROGRESS",
    },
    date_layouts={
        "order_date": ISO_TIMESTAMP,
        "expected_delivery_date": ISO_DATE,
        "updated_at": ISO_TIMESTAMP,
    },
    required=("order_id", "order_date", "expected_delivery_date", "quantity"),
)

DELIVERIES = Feed(
    name="deliveries",
    table="factory_deliveries_raw",
    lines_table="delivery_csv_lines",
    columns={
        "delivery_id": "string",
        "order_id": "string",
        "delivery_date": "string",
        "delivered_quantity": "bigint",
        "delivery_status": "string",
        "updated_at": "string",
    },
    key="delivery_id",
    quantity="delivered_quantity",
    status="delivery_status",
    # Maps known delivery statuses (trimmed, lowercase) to their canonical values.
    status_labels={
        "delivered": "DELIVERED",
        "complete": "DELIVERED",
        "completed": "DELIVERED",
        "late": "LATE",
        "on time": "ON_TIME",
        "ontime": "ON_TIME",
    },
    date_layouts={"delivery_date": ISO_TIMESTAMP, "updated_at": ISO_TIMESTAMP},
    required=("delivery_id", "order_id", "delivery_date", "delivered_quantity"),
)

FEEDS = (ORDERS, DELIVERIES)

# Orders exported by a second source system, with fractional quantities and line breaks inside quoted values.
MULTILINE_ORDERS = replace(
    ORDERS,
    lines_table="multiline_csv_lines",
    columns={**ORDERS.columns, "quantity": "double"},
)

# The order columns that reports group by.
DIMENSIONS = ("plant_id", "supplier_id", "material_id")
