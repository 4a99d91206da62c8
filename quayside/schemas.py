"""Explicit schemas for all input datasets. The package never infers a schema from data."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

SITE_KEY = ("region", "product")
DAILY_KEY = ("date", "region", "product")


@dataclass(frozen=True)
class Dataset:
    """An input table definition: its columns, their SQL types and the expected unique key."""

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def text_columns(self) -> list[str]:
        return [
            column for column, data_type in self.types.items() if data_type == "string"
        ]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.types.items()
        )


ORDERS = Dataset(
    "orders",
    {
        "order_id": "bigint",
        "region": "string",
        "product": "string",
        "order_date": "date",
        "requested_delivery_date": "date",
        "actual_delivery_date": "date",
        "quantity": "int",
    },
    key=("order_id",),
)

PRODUCTION = Dataset(
    "production",
    {
        "date": "date",
        "plant": "string",
        "region": "string",
        "product": "string",
        "produced_quantity": "int",
        "production_capacity": "int",
    },
    key=("date", "plant", "product"),
)

INVENTORY = Dataset(
    "inventory",
    {
        "date": "date",
        "region": "string",
        "product": "string",
        "stock_level": "int",
        "warehouse_capacity": "int",
    },
    key=DAILY_KEY,
)

CORE_DATASETS = (ORDERS, PRODUCTION, INVENTORY)

# Each CDC event contains the full row after the change.
_CDC_COLUMN_TYPES = {"update_id": "bigint", "changed_at": "timestamp"}
ORDER_UPDATES = Dataset(
    "order_updates", {**_CDC_COLUMN_TYPES, **ORDERS.types}, key=("update_id",)
)
INVENTORY_UPDATES = Dataset(
    "inventory_updates", {**_CDC_COLUMN_TYPES, **INVENTORY.types}, key=("update_id",)
)

EXPORT_FILES = Dataset(
    "export_files",
    {
        "file_id": "bigint",
        "dataset": "string",
        "file_name": "string",
        "content": "string",
    },
    key=("file_id",),
)
