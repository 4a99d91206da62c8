"""Estimate region, product and month effects on delivery delay with an additive model fitted by backfitting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.frames import aggregate, with_columns
from quayside.functions.periods import month_start, period_label
from quayside.session import checkpointed

# Up to this many (region, month) pairs are fitted in one task and broadcast; larger grids are shuffled.
MAX_BROADCAST_PAIRS = 200_000

# Planning time is quadratic in the number of sweeps chained in one query.
_SWEEPS_PER_CHECKPOINT = 2

_GRID_KEY = ("region", "month")


def _mean_over(factor: str, days: str) -> str:
    """Build a SQL window expression for the per-order mean of the ``days`` totals within each ``factor`` level."""
    return f"sum({days}) OVER (PARTITION BY {factor}) / sum(orders) OVER (PARTITION BY {factor})"


def _fit_regions(grid: DataFrame) -> DataFrame:
    effect = _mean_over("region", "beyond_products - orders * month_effect")
    return grid.selectExpr(*_GRID_KEY, f"{effect} AS region_effect", "month_effect")


def _fit_products(totals: DataFrame, grid_effects: DataFrame) -> DataFrame:
    effect = _mean_over(
        "product", "beyond_mean - orders * (region_effect + month_effect)"
    )
    return with_columns(
        totals.join(grid_effects, list(_GRID_KEY)), product_effect=effect
    )


def _sum_over_products(fitted: DataFrame) -> DataFrame:
    return aggregate(
        fitted,
        _GRID_KEY,
        orders="sum(orders)",
        beyond_products="sum(beyond_mean - orders * product_effect)",
        region_effect="max(region_effect)",
    )


def _fit_months(grid: DataFrame) -> DataFrame:
    return with_columns(
        grid,
        month_effect=_mean_over("month", "beyond_products - orders * region_effect"),
    )


def _effects_by_level(fitted: DataFrame) -> DataFrame:
    """Compute every factor level's effect in one aggregation, which also performs the final sweep's month update."""
    unpivot_expr = f"""stack(4,
        'overall', 'all', DOUBLE(delay),
        'region', region, orders * region_effect,
        'product', product, orders * product_effect,
        'month', {period_label("month", "month")}, beyond_mean - orders * (region_effect + product_effect)
    ) AS (factor, level, days)"""
    weighted = fitted.selectExpr("orders", unpivot_expr)
    return aggregate(
        weighted,
        ["factor", "level"],
        orders="sum(orders)",
        effect="sum(days) / sum(orders)",
    )


def fit_delay_effects(orders: DataFrame, sweeps: int = 10) -> DataFrame:
    """Estimate the overall mean delay and each region, product and month effect, in days, from silver orders.

    Each sweep updates the region, product and month effects in turn, each as the mean residual given the other
    two. Orders are read once, and the sweeps run on their totals per (region, product, month).
    """
    if sweeps < 1:
        raise ValueError("backfitting needs at least one sweep")
    valid_orders = orders.filter(
        "region IS NOT NULL AND product IS NOT NULL AND delay_days IS NOT NULL"
    )
    with_month = with_columns(valid_orders, month=month_start("order_date"))
    totals = checkpointed(
        aggregate(
            with_month,
            ["product", *_GRID_KEY],
            orders="count(*)",
            delay="sum(delay_days)",
        )
    )
    num_pairs, mean_delay = totals.selectExpr(
        "count(DISTINCT region, month)", "coalesce(sum(delay) / sum(orders), 0D)"
    ).first()
    can_broadcast = num_pairs <= MAX_BROADCAST_PAIRS

    def build_grid(fitted: DataFrame) -> DataFrame:
        grid = _sum_over_products(fitted)
        return grid.coalesce(1) if can_broadcast else grid

    centered = with_columns(totals, beyond_mean=f"delay - orders * {mean_delay!r}D")
    by_product = centered.repartition("product")
    grid = with_columns(
        build_grid(with_columns(centered, region_effect="0D", product_effect="0D")),
        month_effect="0D",
    )
    for sweep in range(1, sweeps + 1):
        grid_effects = _fit_regions(grid)
        if sweep % _SWEEPS_PER_CHECKPOINT == 0:
            grid_effects = checkpointed(grid_effects)
        fitted = _fit_products(
            by_product, F.broadcast(grid_effects) if can_broadcast else grid_effects
        )
        grid = _fit_months(build_grid(fitted))
    return _effects_by_level(fitted)
