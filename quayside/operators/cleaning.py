"""Raw-to-silver transformations: deduplicate inventory and production by daily key and add derived columns.

Anomalies such as negative stock are flagged, never removed. Nulls propagate to derived columns,
so an undelivered order is neither on time nor late.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from quayside.functions import daysets
from quayside.functions.frames import aggregate, with_columns, keep_first_per_key
from quayside.functions.joins import reduce_by_key
from quayside.functions.sizing import is_large
from quayside.schemas import DAILY_KEY, INVENTORY, ORDERS, PRODUCTION, SITE_KEY

DELIVERED = "actual_delivery_date IS NOT NULL"

# Zero stock and backorders (negative stock) both count as a stockout.
STOCKOUT = "stock_level <= 0"
OVERFLOW = "stock_level > warehouse_capacity"
OVER_CAPACITY = "produced_quantity > production_capacity"

# Silver columns derived from other columns in the same row.
STOCK_METRIC_EXPRS = {
    "stockout_flag": STOCKOUT,
    "overflow_flag": OVERFLOW,
    "warehouse_utilization": "try_divide(stock_level, warehouse_capacity)",
}
CAPACITY_METRIC_EXPRS = {
    "utilization_rate": "try_divide(produced_quantity, production_capacity)",
    "over_capacity": OVER_CAPACITY,
}


def silver_orders(orders: DataFrame) -> DataFrame:
    """Add lead time, delay (negative when early) and an on-time flag to every order row."""
    return orders.selectExpr(
        *ORDERS.columns,
        "datediff(actual_delivery_date, order_date) AS lead_time_days",
        "datediff(actual_delivery_date, requested_delivery_date) AS delay_days",
        "actual_delivery_date <= requested_delivery_date AS on_time",
    )


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Drop exact duplicates across all order columns. Conflicting rows with the same order ID are kept."""
    return orders.selectExpr(*ORDERS.columns).distinct()


def _deduplicate_by_daily_key(
    df: DataFrame, deduplicate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``deduplicate`` to keep one row per daily key. For large tables, shuffle only duplicate candidates."""
    row_count = df.count()
    if not is_large(df.sparkSession, row_count):
        return deduplicate(df)
    candidates_df, unique_df, candidate_count = daysets.split_duplicate_candidates(
        df, SITE_KEY, row_count
    )
    return reduce_by_key(
        candidates_df, DAILY_KEY, candidate_count, deduplicate
    ).unionByName(unique_df)


def silver_production(production: DataFrame) -> DataFrame:
    """Deduplicate production by daily key and add capacity metrics.

    Keeps the first row ordered by plant, produced quantity and capacity, with nulls last.
    """
    order_by = (
        "plant NULLS LAST, produced_quantity NULLS LAST, production_capacity NULLS LAST"
    )
    deduplicated = _deduplicate_by_daily_key(
        production.selectExpr(*PRODUCTION.columns),
        lambda df: keep_first_per_key(df, DAILY_KEY, order_by),
    )
    return with_columns(deduplicated, **CAPACITY_METRIC_EXPRS)


def lowest_counts(inventory: DataFrame) -> DataFrame:
    """Keep the first row per daily key, ordered by stock level and then warehouse capacity, with nulls last.

    Ranking rows would sort the table on both sides of the shuffle. Packing the two integers into one
    BIGINT allows a hash aggregate instead. Two extra ``min`` aggregates handle nulls, which cannot be packed.
    """
    minimums = aggregate(
        inventory,
        DAILY_KEY,
        stock_level="min(stock_level)",
        pair=f"min(shiftleft(CAST(stock_level AS BIGINT), 32) | (warehouse_capacity + {2**31}L))",
        capacity_without_stock="min(IF(stock_level IS NULL, warehouse_capacity, NULL))",
    )
    capacity_expr = f"""CASE
        WHEN stock_level IS NULL THEN capacity_without_stock
        WHEN shiftright(pair, 32) = stock_level THEN CAST((pair & {2**32 - 1}L) - {2**31}L AS INT)
    END"""
    return minimums.selectExpr(
        *DAILY_KEY, "stock_level", f"{capacity_expr} AS warehouse_capacity"
    )


def with_stock_flags(stock_counts: DataFrame) -> DataFrame:
    """Add stockout and overflow flags and warehouse utilization to inventory rows."""
    return with_columns(
        stock_counts.selectExpr(*INVENTORY.columns), **STOCK_METRIC_EXPRS
    )


def silver_inventory(inventory: DataFrame) -> DataFrame:
    """Deduplicate inventory by daily key and add stock flags. Keeps the lowest count so no stockout is hidden."""
    return with_stock_flags(
        _deduplicate_by_daily_key(
            inventory.selectExpr(*INVENTORY.columns), lowest_counts
        )
    )


def build_silver_tables(
    raw_tables: Mapping[str, DataFrame], drop_order_copies: bool = False
) -> dict[str, DataFrame]:
    """Clean raw tables, keyed by name. Exact duplicate orders are kept unless ``drop_order_copies`` is set."""
    transforms = {
        ORDERS.name: lambda orders: silver_orders(
            deduplicate_orders(orders) if drop_order_copies else orders
        ),
        PRODUCTION.name: silver_production,
        INVENTORY.name: silver_inventory,
    }
    return {name: transforms[name](df) for name, df in raw_tables.items()}
