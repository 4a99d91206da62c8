"""Delivery performance metrics computed from the gold table.

OTIF is on-time orders divided by *all* orders, so undelivered orders lower it. Delay metrics are unweighted
averages of each site's daily mean delay: low-volume and high-volume days count equally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quayside.functions.frames import (
    additive_measures,
    aggregate,
    with_columns,
    sum_or_zero,
    with_global_aggregates,
)
from quayside.functions.matrix import pivot_with_other
from quayside.functions.periods import GRANULARITIES, month_start, aggregate_by_period
from quayside.functions.rounding import to_scaled_integer, percent, ratio, rounded
from quayside.operators.promises import DEFAULT_SLA_DAYS
from quayside.schemas import SITE_KEY

AVG_DELAY_HUNDREDTHS = to_scaled_integer("avg_delay", 2)

DELAY_TOTALS = {
    "delay_hundredths": f"sum({AVG_DELAY_HUNDREDTHS})",
    "delay_known": "count(avg_delay)",
}

_ORDER_TOTALS = {
    "total_orders": sum_or_zero("total_orders"),
    "on_time_orders": sum_or_zero("on_time_orders"),
}


def pooled_otif_expr(digits: int, where: str | None = None) -> str:
    """Return a SQL aggregate expression for OTIF across a group's orders, optionally filtered by ``where``."""
    return percent(
        sum_or_zero("on_time_orders", where), sum_or_zero("total_orders", where), digits
    )


def _filter_rows_with_orders(daily_df: DataFrame) -> DataFrame:
    return daily_df.filter("total_orders > 0")


def summarize_by_columns(
    daily_df: DataFrame, group_cols: Sequence[str], digits: int = 2
) -> DataFrame:
    """Return total orders, on-time orders, OTIF and mean daily delay for each group that has orders."""
    delay_exprs = additive_measures(daily_df, DELAY_TOTALS)
    return aggregate(
        _filter_rows_with_orders(daily_df),
        group_cols,
        **_ORDER_TOTALS,
        otif_pct=pooled_otif_expr(digits),
        avg_delay=ratio(
            delay_exprs["delay_hundredths"], f"100 * {delay_exprs['delay_known']}", 2
        ),
    )


def summarize_overall(daily_df: DataFrame) -> DataFrame:
    """Return one row with OTIF and the mean, exact median and exact 90th percentile of daily delays.

    Daily delays have two decimal places, so the percentiles can be computed from a small frequency table.
    """
    frequencies = aggregate(
        _filter_rows_with_orders(daily_df),
        ["avg_delay"],
        **_ORDER_TOTALS,
        cells="count(avg_delay)",
    )
    return aggregate(
        frequencies,
        **_ORDER_TOTALS,
        otif_pct=pooled_otif_expr(2),
        avg_delay=ratio(f"sum({AVG_DELAY_HUNDREDTHS} * cells)", "100 * sum(cells)", 2),
        cell_avg_delay_p50="percentile(avg_delay, 0.5, cells)",
        cell_avg_delay_p90="percentile(avg_delay, 0.9, cells)",
    )


def summarize_by_region(daily_df: DataFrame) -> DataFrame:
    """Compare each region with overall OTIF and add the regional range. A narrow range indicates a systemic problem."""
    region_summary = with_global_aggregates(
        summarize_by_columns(daily_df, ["region"]),
        pooled=pooled_otif_expr(2),
        lowest="min(otif_pct)",
        highest="max(otif_pct)",
    )
    return region_summary.selectExpr(
        "* EXCEPT (pooled, lowest, highest)",
        "otif_pct < pooled AS below_overall",
        "lowest AS min_otif_pct",
        "highest AS max_otif_pct",
    )


def summarize_by_product(daily_df: DataFrame) -> DataFrame:
    """Return OTIF and delay per product across all regions."""
    return summarize_by_columns(daily_df, ["product"])


def summarize_by_month(daily_df: DataFrame) -> DataFrame:
    """Return OTIF and delay per calendar month, keyed by the first day of the month."""
    return summarize_by_columns(with_columns(daily_df, month=month_start()), ["month"])


def summarize_by_quarter(daily_df: DataFrame) -> DataFrame:
    """Return OTIF per quarter across all years, compared with overall OTIF."""
    quarter_totals = aggregate_by_period(
        _filter_rows_with_orders(daily_df), [], ["quarter"], **_ORDER_TOTALS
    )
    overall_window = "OVER (PARTITION BY granularity)"
    overall_otif_expr = percent(
        f"sum(on_time_orders) {overall_window}",
        f"sum(total_orders) {overall_window}",
        2,
    )
    rates = quarter_totals.selectExpr(
        "period AS quarter",
        "total_orders",
        f"{percent('on_time_orders', 'total_orders', 2)} AS otif_pct",
        f"{overall_otif_expr} AS overall_otif_pct",
    )
    return with_columns(rates, below_overall="otif_pct < overall_otif_pct")


def rank_periods(
    daily_df: DataFrame, granularities: Sequence[str] = GRANULARITIES
) -> DataFrame:
    """Rank periods by ascending OTIF and compare each with the unweighted mean for its granularity."""
    period_totals = aggregate_by_period(
        _filter_rows_with_orders(daily_df), [], granularities, **_ORDER_TOTALS
    )
    rates = with_columns(
        period_totals, otif_pct=percent("on_time_orders", "total_orders", 1)
    )
    otif_tenths_expr = to_scaled_integer("otif_pct", 1)
    return with_columns(
        rates,
        all_tenths=f"sum({otif_tenths_expr}) OVER (PARTITION BY granularity)",
        periods="count(*) OVER (PARTITION BY granularity)",
        worst_rank="row_number() OVER (PARTITION BY granularity ORDER BY otif_pct, period)",
    ).selectExpr(
        "granularity",
        "period",
        "otif_pct",
        "all_tenths / (10 * periods) AS mean_otif_pct",
        f"{otif_tenths_expr} * periods < all_tenths AS below_mean",
        "worst_rank",
    )


def build_product_region_matrix(
    daily_df: DataFrame, regions: Sequence[str]
) -> DataFrame:
    """Pivot OTIF to one row per product and one column per listed region, grouping the rest as ``otif_other``."""
    return pivot_with_other(
        _filter_rows_with_orders(daily_df),
        down="product",
        across="region",
        shown=regions,
        rest="otif_other",
        measure=pooled_otif_expr(1),
        prefix="otif_",
    )


def compute_headline_kpis(
    daily_df: DataFrame, quarter: int = 3, sla_days: int = DEFAULT_SLA_DAYS
) -> DataFrame:
    """Return one row with OTIF, lead time, the given quarter's OTIF versus overall, and the lowest-OTIF product.

    Lead time is estimated as the SLA plus the mean daily delay; ``promises.compare_sla_to_lead_time`` measures it.
    """
    in_quarter = f"quarter(date) = {quarter:d}"
    product_totals = aggregate(
        _filter_rows_with_orders(daily_df),
        ["product"],
        **_ORDER_TOTALS,
        otif_pct=pooled_otif_expr(1),
        quarter_orders=sum_or_zero("total_orders", where=in_quarter),
        quarter_on_time=sum_or_zero("on_time_orders", where=in_quarter),
        **additive_measures(daily_df, DELAY_TOTALS),
    )
    lead_time_hundredths_expr = (
        f"sum(delay_hundredths + {100 * sla_days:d} * delay_known)"
    )
    kpis = aggregate(
        product_totals,
        otif_pct=pooled_otif_expr(1),
        lead_time_days=ratio(lead_time_hundredths_expr, "100 * sum(delay_known)", 1),
        quarter_pct=f"coalesce({percent('sum(quarter_on_time)', 'sum(quarter_orders)', 1)}, 0D)",
        worst="min(struct(otif_pct, product))",
    )
    return kpis.selectExpr(
        "otif_pct",
        "lead_time_days",
        f"quarter_pct AS q{quarter}_otif_pct",
        f"{rounded('quarter_pct - otif_pct', 1)} AS q{quarter}_delta",
        "worst.product AS worst_product",
        "worst.otif_pct AS worst_otif_pct",
    )


def estimate_delay_percentiles(
    daily_df: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the median and 90th percentile of daily delays per region and month with fixed-size mergeable sketches."""
    percentiles = aggregate(
        with_columns(daily_df.filter("avg_delay IS NOT NULL"), month=month_start()),
        ["region", "month"],
        cells="count(*)",
        delays=f"percentile_approx(avg_delay, array(0.5D, 0.9D), {round(1 / rank_error)})",
    )
    return percentiles.selectExpr(
        "region", "month", "cells", "delays[0] AS delay_p50", "delays[1] AS delay_p90"
    )


def count_undelivered_and_backorders(daily_df: DataFrame) -> DataFrame:
    """Return one row counting orders with no delivery date (outcome unknown) and site-days in backorder."""
    return aggregate(
        daily_df,
        total_orders=sum_or_zero("total_orders"),
        undelivered_orders=sum_or_zero("undelivered_orders"),
        undelivered_pct=percent("sum(undelivered_orders)", "sum(total_orders)", 1),
        negative_stock_cells="count_if(stock_level < 0)",
    )


def undelivered_by_site(daily_df: DataFrame) -> DataFrame:
    """Return the sites with undelivered orders, along with the overall undelivered percentage."""
    site_totals = aggregate(
        daily_df,
        SITE_KEY,
        undelivered_orders=sum_or_zero("undelivered_orders"),
        orders=sum_or_zero("total_orders"),
    )
    site_summary = with_global_aggregates(
        site_totals, overall_pct=percent("sum(undelivered_orders)", "sum(orders)", 1)
    )
    return site_summary.filter("undelivered_orders > 0").drop("orders")
