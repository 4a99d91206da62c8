"""Registry for looking up the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from quayside.queries import (
    changes,
    delivery,
    inbox,
    layers,
    live,
    models,
    planning,
    quality,
    reports,
    stock,
    stockouts,
)

_TOPIC_PACKAGES = (
    layers,
    inbox,
    changes,
    reports,
    quality,
    delivery,
    stock,
    stockouts,
    planning,
    live,
    models,
)

# SQL sort expression for each ranking query. Ascending order puts the worst row first.
WORST_FIRST_SORT_KEYS = {
    "otif_by_region": "otif_pct",
    "otif_by_product": "otif_pct",
    "otif_period_ranking": "worst_rank",
    "undelivered_by_site": "-undelivered_orders",
    "nonpositive_stock_profile": "-days",
    "overflow_excess_profile": "-days",
    "over_capacity_profile": "-days",
    "stockout_overflow_frequency": "-stockout_pct",
    "region_stock_health": "-stockout_pct",
    "negative_balance_days": "-negative_days",
    "plant_site_utilization": "-avg_utilization",
    "imbalance_routes": "-days",
    "imbalance_by_overflow_region": "-days",
    "stockout_episodes": "-orders_hit",
    "open_order_ageing": "-age_days",
    "stock_movement_audit": "-abs(difference)",
}


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the topic packages, keyed by name."""
    return {
        name: member
        for package in _TOPIC_PACKAGES
        for name, member in vars(package).items()
        if inspect.isfunction(member)
        and member.__module__ == package.__name__
        and not name.startswith("_")
    }
