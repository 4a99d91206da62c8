"""Stratified estimate of the effect of stockouts on on-time delivery.

The unadjusted comparison in ``operators.exposure`` overstates the effect for two reasons. Late orders stay
open longer and so have a longer exposure window, and stockouts concentrate in sites and seasons that are
already slow. Here an order is *affected* if its site had a stockout between the order date and the *requested*
delivery date, a window fixed in advance. It is compared only with unaffected orders in the same stratum: site,
quarter, size class and previous-day production state (idle, normal, over capacity or unknown).

The estimate is causal only if there is no remaining confounding within the strata.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame

from quayside.functions.frames import aggregate, with_columns, sum_or_zero, union_all
from quayside.functions.rounding import rounded
from quayside.operators.obt import join_on_daily_key
from quayside.schemas import DAILY_KEY, SITE_KEY
from quayside.session import checkpointed

_GROUP_COUNTS = (
    "orders",
    "affected_orders",
    "affected_on_time",
    "other_orders",
    "other_on_time",
)


def _with_stockout_and_production(
    order_days: DataFrame, production: DataFrame, daily_df: DataFrame
) -> DataFrame:
    """Return the next stockout date and previous-day production state for each site and order date.

    Order dates without an inventory row are included.
    """
    state_expr = "CASE WHEN produced_quantity <= 0 THEN 0 WHEN over_capacity THEN 2 WHEN NOT over_capacity THEN 1 END"
    events = [
        order_days.selectExpr(*DAILY_KEY, "true AS ordered"),
        daily_df.selectExpr(*DAILY_KEY, "stockout_flag"),
        production.selectExpr(
            "date + 1 AS date", *SITE_KEY, f"{state_expr} AS production_state"
        ),
    ]
    daily_events = aggregate(
        union_all(events),
        DAILY_KEY,
        ordered="bool_or(ordered)",
        stockout_flag="bool_or(stockout_flag)",
        production_state="max(production_state)",
    )
    lookahead_window = "OVER (PARTITION BY region, product ORDER BY date DESC ROWS UNBOUNDED PRECEDING)"
    return with_columns(
        daily_events,
        next_stockout=f"min(IF(stockout_flag, date, NULL)) {lookahead_window}",
        reports_stock="count(stockout_flag) OVER (PARTITION BY region, product) > 0",
    ).filter("ordered")


def _count_orders_by_stratum(
    orders: DataFrame, production: DataFrame, daily_df: DataFrame
) -> DataFrame:
    """Count orders by site, quarter, production state and size class (log2 bucket of quantity)."""
    bucketed_orders = with_columns(
        orders,
        date="order_date",
        size_class="IF(quantity > 0, floor(log2(quantity + 0.5D)), NULL)",
    )
    group_cols = [*DAILY_KEY, "requested_delivery_date", "size_class"]
    order_counts = checkpointed(
        aggregate(
            bucketed_orders, group_cols, orders="count(*)", on_time="count_if(on_time)"
        )
    )
    flagged_counts = with_columns(
        join_on_daily_key(
            order_counts,
            _with_stockout_and_production(order_counts, production, daily_df),
            "left",
        ),
        quarter="quarter(date)",
        affected="""IF(reports_stock AND requested_delivery_date IS NOT NULL,
            coalesce(next_stockout <= requested_delivery_date, false), NULL)""",
    )
    return aggregate(
        flagged_counts,
        [*SITE_KEY, "quarter", "production_state", "size_class"],
        orders=sum_or_zero("orders"),
        affected_orders=sum_or_zero("orders", where="affected"),
        affected_on_time=sum_or_zero("on_time", where="affected"),
        other_orders=sum_or_zero("orders", where="NOT affected"),
        other_on_time=sum_or_zero("on_time", where="NOT affected"),
    )


def _student_t_quantile(confidence: float, degrees_of_freedom: str) -> str:
    """Return SQL approximating the two-sided Student's t quantile by expansion around the normal quantile."""
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    terms = (
        z,
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
    )
    return (
        "("
        + " + ".join(
            f"{term!r}D / pow({degrees_of_freedom}, {power})"
            for power, term in enumerate(terms)
        )
        + ")"
    )


def estimate_stockout_effect(
    orders: DataFrame,
    production: DataFrame,
    daily_df: DataFrame,
    confidence: float = 0.95,
) -> DataFrame:
    """Estimate the on-time deliveries lost to stockouts, overall (null region) and per region.

    ``effect_points`` is the loss in percentage points among ``compared_orders``, the affected orders that
    have controls in their stratum. ``naive_points`` is the unadjusted difference. Orders at a site share
    stockouts, so the confidence interval uses standard errors clustered by site and needs at least three sites.

    ``orders`` is the sum of affected, unaffected and excluded orders. An order is excluded when its exposure
    is unknown because it has no requested delivery date or its site never reports stock.
    """
    has_controls = "other_orders > 0"
    site_totals = aggregate(
        _count_orders_by_stratum(orders, production, daily_df),
        SITE_KEY,
        **{name: sum_or_zero(name) for name in _GROUP_COUNTS},
        compared=sum_or_zero("affected_orders", where=has_controls),
        lost=sum_or_zero(
            "affected_orders * try_divide(other_on_time, other_orders) - affected_on_time",
            where=has_controls,
        ),
    )
    scoped_sites = site_totals.selectExpr(
        "* EXCEPT (region)",
        "stack(2, 'overall', NULL, 'region', region) AS (scope, region)",
    )
    scope_totals = aggregate(
        scoped_sites,
        ["scope", "region"],
        **{name: sum_or_zero(name) for name in _GROUP_COUNTS},
        sites="count_if(compared > 0)",
        compared_orders=sum_or_zero("compared"),
        effect="try_divide(sum(lost), sum(compared))",
        lost_squared="sum(lost * lost)",
        lost_by_compared="sum(lost * compared)",
        compared_squared="sum(DOUBLE(compared) * compared)",
    )
    residual_sum_squares = "greatest(lost_squared - 2 * effect * lost_by_compared + effect * effect * compared_squared, 0)"
    margin_of_error = f"{_student_t_quantile(confidence, 'sites - 1')} * sqrt({residual_sum_squares} * sites / (sites - 1)) / compared_orders"
    naive_effect = "try_divide(other_on_time, other_orders) - try_divide(affected_on_time, affected_orders)"
    estimate_exprs = {
        "": "effect",
        "_low": "(effect - margin)",
        "_high": "(effect + margin)",
    }
    return with_columns(
        scope_totals, margin=f"IF(sites >= 3, {margin_of_error}, NULL)"
    ).selectExpr(
        "scope",
        "region",
        "sites",
        "orders",
        "orders - affected_orders - other_orders AS left_out_orders",
        "other_orders AS unaffected_orders",
        "affected_orders",
        "compared_orders",
        f"{rounded(f'100 * ({naive_effect})', 2)} AS naive_points",
        *(
            f"{rounded(f'100 * {expr}', 2)} AS effect_points{suffix}"
            for suffix, expr in estimate_exprs.items()
        ),
        *(
            f"{rounded(f'compared_orders * {expr}', 1)} AS lost_orders{suffix}"
            for suffix, expr in estimate_exprs.items()
        ),
    )
