"""Fast and slow delivery regimes per site, fitted by k-means (k=2) on lead times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quayside.functions.frames import aggregate, with_columns
from quayside.schemas import SITE_KEY

# Distances that differ by less than this are tied. Ties are assigned to the fast regime.
_TIE_TOLERANCE = 1e-9


def fit_lead_time_regimes(
    orders: DataFrame, fast_start: float = 5.0, slow_start: float = 10.0
) -> DataFrame:
    """Return the order count and mean lead time of each site's two regimes, iterating until convergence.

    Each site is aggregated to a histogram with one entry per distinct lead time, so the iterations run
    within a single row. The cluster boundary moves monotonically, so the number of iterations is bounded
    by the number of histogram entries.
    """
    valid_orders = orders.filter(
        "region IS NOT NULL AND product IS NOT NULL AND lead_time_days >= 0"
    )
    site_histograms = aggregate(
        aggregate(valid_orders, [*SITE_KEY, "lead_time_days"], orders="count(*)"),
        SITE_KEY,
        tally="collect_list(struct(lead_time_days AS days, orders))",
        all_orders="sum(orders)",
        all_days="sum(orders * lead_time_days)",
    )
    is_fast_expr = f"abs(entry.days - state.fast) - abs(entry.days - state.slow) < {_TIE_TOLERANCE!r}D"
    centroid_update_expr = """struct(
        coalesce(try_divide(taken.days, taken.orders), state.fast) AS fast,
        coalesce(try_divide(all_days - taken.days, all_orders - taken.orders), state.slow) AS slow,
        taken.orders AS fast_orders,
        taken.orders = state.fast_orders AS settled)"""
    iteration_expr = f"""aggregate(
        filter(tally, entry -> {is_fast_expr}),
        struct(0L AS orders, 0L AS days),
        (taken, entry) -> struct(taken.orders + entry.orders AS orders, taken.days + entry.orders * entry.days AS days),
        taken -> {centroid_update_expr})"""
    initial_state = f"struct({fast_start}D AS fast, {slow_start}D AS slow, -1L AS fast_orders, false AS settled)"
    fitted = with_columns(
        site_histograms,
        fit=f"aggregate(sequence(0, size(tally) + 1), {initial_state}, (state, _) -> IF(state.settled, state, {iteration_expr}))",
    )
    return fitted.selectExpr(
        *SITE_KEY,
        "fit.fast_orders",
        "all_orders - fit.fast_orders AS slow_orders",
        "IF(fit.fast_orders > 0, fit.fast, NULL) AS fast_days",
        "IF(fit.fast_orders < all_orders, fit.slow, NULL) AS slow_days",
    )
