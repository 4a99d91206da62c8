"""Detect duplicate order IDs and distinguish harmless duplicates from conflicting rows.

An ID is *divergent* if any column has more than one distinct value across its rows, and *identical* otherwise.
Nulls are ignored, so a missing delivery date alone is not a conflict.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quayside.functions.frames import aggregate, with_columns, sum_or_zero
from quayside.functions.joins import lookup_join
from quayside.functions.rounding import percent, percent_of_rows
from quayside.schemas import ORDERS
from quayside.session import checkpointed

# Maps each order column to the alias of its distinct count.
_DISTINCT_COUNT_ALIASES = {
    "region": "regions",
    "product": "products",
    "order_date": "order_dates",
    "requested_delivery_date": "requested_dates",
    "actual_delivery_date": "actual_dates",
    "quantity": "quantities",
}


def _filter_by_order_ids(orders: DataFrame, order_ids: DataFrame) -> DataFrame:
    return lookup_join(
        orders, checkpointed(order_ids.select(*ORDERS.key)), ORDERS.key, "left_semi"
    )


def find_duplicate_rows(orders: DataFrame) -> DataFrame:
    """Return all rows with a duplicate order ID. This subset is small, so the detailed checks start from it."""
    return _filter_by_order_ids(
        orders,
        aggregate(orders, ORDERS.key, row_count="count(*)").filter("row_count > 1"),
    )


def _flag_conflicting_ids(duplicate_rows: DataFrame) -> DataFrame:
    """Return each order ID with its ``row_count`` and ``divergent`` flag, using constant memory per ID."""
    has_conflict = " OR ".join(
        f"min({column}) < max({column})" for column in _DISTINCT_COUNT_ALIASES
    )
    return aggregate(
        duplicate_rows,
        ORDERS.key,
        row_count="count(*)",
        divergent=f"coalesce({has_conflict}, false)",
    )


def find_conflicting_rows(orders: DataFrame) -> DataFrame:
    """Return all rows for order IDs that have conflicting values."""
    duplicate_rows = checkpointed(find_duplicate_rows(orders))
    return _filter_by_order_ids(
        duplicate_rows, _flag_conflicting_ids(duplicate_rows).filter("divergent")
    )


def classify_duplicates(orders: DataFrame) -> DataFrame:
    """Return the distinct count of each column and the resulting ``kind`` for each duplicate order ID."""
    distinct_counts = {
        alias: f"count(DISTINCT {column})"
        for column, alias in _DISTINCT_COUNT_ALIASES.items()
    }
    groups = aggregate(
        find_duplicate_rows(orders), ORDERS.key, row_count="count(*)", **distinct_counts
    )
    return with_columns(
        groups,
        kind=f"IF(greatest({', '.join(distinct_counts)}) > 1, 'divergent', 'identical')",
    )


def summary(orders: DataFrame) -> DataFrame:
    """Return one row with counts of duplicate order IDs by kind and the number of rows in divergent groups."""
    return aggregate(
        _flag_conflicting_ids(find_duplicate_rows(orders)),
        duplicate_groups="count(*)",
        identical_groups="count_if(NOT divergent)",
        divergent_groups="count_if(divergent)",
        divergent_rows=sum_or_zero("row_count", where="divergent"),
    )


def measure_dedup_impact(orders: DataFrame) -> DataFrame:
    """Return order count, demand and on-time rate per region, before and after dropping exact duplicates."""
    on_time = "actual_delivery_date <= requested_delivery_date"
    return aggregate(
        aggregate(orders, ORDERS.columns, copies="count(*)"),
        ["region"],
        orders=sum_or_zero("copies"),
        quantity=sum_or_zero("copies * quantity"),
        otif_pct=percent(
            sum_or_zero("copies", where=on_time), sum_or_zero("copies"), 2
        ),
        dedup_orders="count(*)",
        dedup_quantity=sum_or_zero("quantity"),
        dedup_otif_pct=percent_of_rows(on_time, 2),
    )
