"""Comparison of the delivery SLA with actual lead times, and what-if analyses for longer SLAs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quayside.functions.frames import aggregate, with_columns, sum_or_zero
from quayside.functions.histogram import compute_histogram
from quayside.functions.rounding import mean, percent, percent_of_non_null, rounded
from quayside.operators.cleaning import DELIVERED
from quayside.schemas import SITE_KEY

# The standard SLA in days, and the candidate SLAs evaluated by the what-if analyses.
DEFAULT_SLA_DAYS = 5
CANDIDATE_SLA_DAYS = (5, 6, 7, 8, 10)


def summarize_delivered_orders(orders: DataFrame) -> DataFrame:
    """Summarize delivered silver orders in one row: counts, on-time percentage, mean lead time and mean delay."""
    return aggregate(
        orders.filter(DELIVERED),
        delivered_orders="count(*)",
        on_time_orders="count_if(on_time)",
        on_time_pct=percent_of_non_null("on_time", 1),
        avg_lead_time=mean("lead_time_days", 1),
        avg_delay=mean("delay_days", 1),
    )


def compute_lead_time_histogram(orders: DataFrame, bins: int = 30) -> DataFrame:
    """Return a histogram of days from order to delivery."""
    return compute_histogram(orders, "lead_time_days", bins)


def compute_delay_histogram(orders: DataFrame, bins: int = 40) -> DataFrame:
    """Return a histogram of days from the requested delivery date to actual delivery."""
    return compute_histogram(orders, "delay_days", bins)


def compare_sla_to_lead_time(orders: DataFrame) -> DataFrame:
    """Return one row with SLA statistics, mean lead time and the gap between them for delivered silver orders."""
    sla_days_expr = "datediff(requested_delivery_date, order_date)"
    metrics = aggregate(
        orders.filter(DELIVERED),
        min_sla_days=f"min({sla_days_expr})",
        max_sla_days=f"max({sla_days_expr})",
        avg_sla_days=mean(sla_days_expr, 1),
        avg_lead_time=mean("lead_time_days", 1),
    )
    return with_columns(metrics, gap_days=rounded("avg_lead_time - avg_sla_days", 1))


def estimate_otif_by_sla(
    daily_df: DataFrame,
    candidate_slas: Sequence[int] = CANDIDATE_SLA_DAYS,
    current_sla_days: int = DEFAULT_SLA_DAYS,
) -> DataFrame:
    """Estimate OTIF for each candidate SLA in a single pass, using only the gold table.

    All late orders of a site-day count as recovered if its mean delay is within the SLA extension. Early
    deliveries can offset late ones in that mean, so some orders are "recovered" even at the current SLA.
    """

    def build_scenario_expr(days: int) -> str:
        recovered_expr = sum_or_zero(
            "late_orders", where=f"avg_delay <= {days - current_sla_days:d}"
        )
        return f"struct({days:d} AS sla_days, {recovered_expr} AS recovered_orders)"

    totals = aggregate(
        daily_df,
        orders=sum_or_zero("total_orders"),
        on_time=sum_or_zero("on_time_orders"),
        scenarios=f"array({', '.join(map(build_scenario_expr, candidate_slas))})",
    )
    return totals.selectExpr("orders", "on_time", "inline_outer(scenarios)").selectExpr(
        "sla_days",
        "recovered_orders",
        f"{percent('on_time + recovered_orders', 'orders', 1)} AS otif_pct",
    )


def compute_exact_otif_by_sla(
    orders: DataFrame, candidate_slas: Sequence[int] = CANDIDATE_SLA_DAYS
) -> DataFrame:
    """Compute exact OTIF per region and candidate SLA from the lead time of each silver order."""
    scenario_exprs = (
        f"struct({days:d} AS sla_days, count_if(lead_time_days <= {days:d}) AS met)"
        for days in candidate_slas
    )
    region_totals = aggregate(
        orders,
        ["region"],
        total_orders="count(*)",
        scenarios=f"array({', '.join(scenario_exprs)})",
    )
    return region_totals.selectExpr(
        "region", "total_orders", "inline_outer(scenarios)"
    ).selectExpr(
        "region",
        "sla_days",
        "total_orders",
        "met AS on_time_orders",
        f"{percent('met', 'total_orders', 1)} AS otif_pct",
    )


def find_min_sla_for_targets(
    orders: DataFrame, target_pcts: Sequence[int] = (50, 90, 95)
) -> DataFrame:
    """Find the shortest SLA per site that each target percentage of its deliveries would have met.

    Orders are pre-aggregated by lead time, so each window partition has a few dozen rows regardless of order volume.
    """
    delivered_orders = orders.filter(
        "region IS NOT NULL AND product IS NOT NULL AND lead_time_days IS NOT NULL"
    )
    frequencies = with_columns(
        aggregate(delivered_orders, [*SITE_KEY, "lead_time_days"], orders="count(*)"),
        met="sum(orders) OVER (PARTITION BY region, product ORDER BY lead_time_days)",
        site_orders="sum(orders) OVER (PARTITION BY region, product)",
    )
    min_sla_exprs = {
        f"sla_days_{target:d}": f"min(IF(100 * met >= {target:d} * site_orders, lead_time_days, NULL))"
        for target in target_pcts
    }
    return aggregate(
        frequencies, SITE_KEY, delivered_orders="sum(orders)", **min_sla_exprs
    )
