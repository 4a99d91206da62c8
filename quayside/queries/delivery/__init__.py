"""Queries for on-time delivery performance and SLA what-if analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import otif, promises
from quayside.operators.slicing import UNFILTERED_SLICE, Slice
from quayside.queries import inputs
from quayside.queries.defaults import MAIN_REGIONS


def delivery_kpis(
    spark: SparkSession, data_dir: str, selection: Slice = UNFILTERED_SLICE
) -> DataFrame:
    """Return the delivery tab's headline KPIs: OTIF, lead time, Q3 versus overall OTIF, and the worst product."""
    return otif.compute_headline_kpis(
        inputs.load_daily_orders(spark, data_dir, selection)
    )


def otif_overall(
    spark: SparkSession, data_dir: str, selection: Slice = UNFILTERED_SLICE
) -> DataFrame:
    """Return overall OTIF with the mean, median and 90th percentile of site-day average delays."""
    return otif.summarize_overall(inputs.load_daily_orders(spark, data_dir, selection))


def otif_by_region(
    spark: SparkSession, data_dir: str, selection: Slice = UNFILTERED_SLICE
) -> DataFrame:
    """Return OTIF and delay per region, flagging regions below overall OTIF."""
    return otif.summarize_by_region(
        inputs.load_daily_orders(spark, data_dir, selection)
    )


def otif_by_product(
    spark: SparkSession, data_dir: str, selection: Slice = UNFILTERED_SLICE
) -> DataFrame:
    """Return OTIF and delay per product."""
    return otif.summarize_by_product(
        inputs.load_daily_orders(spark, data_dir, selection)
    )


def otif_by_month(
    spark: SparkSession, data_dir: str, selection: Slice = UNFILTERED_SLICE
) -> DataFrame:
    """Return OTIF and delay per calendar month."""
    return otif.summarize_by_month(inputs.load_daily_orders(spark, data_dir, selection))


def otif_by_quarter(
    spark: SparkSession, data_dir: str, selection: Slice = UNFILTERED_SLICE
) -> DataFrame:
    """Return OTIF per quarter across all years, flagging quarters below overall OTIF."""
    return otif.summarize_by_quarter(
        inputs.load_daily_orders(spark, data_dir, selection)
    )


def otif_period_ranking(
    spark: SparkSession, data_dir: str, selection: Slice = UNFILTERED_SLICE
) -> DataFrame:
    """Rank quarters and months by OTIF, flagging those below the mean for their granularity."""
    return otif.rank_periods(inputs.load_daily_orders(spark, data_dir, selection))


def otif_product_region_matrix(
    spark: SparkSession,
    data_dir: str,
    selection: Slice = UNFILTERED_SLICE,
    regions: Sequence[str] = MAIN_REGIONS,
) -> DataFrame:
    """Pivot OTIF with products as rows and regions as columns."""
    return otif.build_product_region_matrix(
        inputs.load_daily_orders(spark, data_dir, selection), regions
    )


def approx_cell_delay_percentiles(
    spark: SparkSession, data_dir: str, selection: Slice = UNFILTERED_SLICE
) -> DataFrame:
    """Estimate the median and 90th percentile of site-day average delays per region and month."""
    return otif.estimate_delay_percentiles(
        inputs.load_daily_orders(spark, data_dir, selection)
    )


def undelivered_overview(
    spark: SparkSession, data_dir: str, selection: Slice = UNFILTERED_SLICE
) -> DataFrame:
    """Count orders with no delivery date and site-days with negative stock."""
    return otif.count_undelivered_and_backorders(
        inputs.load_daily_stock_and_orders(spark, data_dir, selection)
    )


def undelivered_by_site(
    spark: SparkSession, data_dir: str, selection: Slice = UNFILTERED_SLICE
) -> DataFrame:
    """Count orders with no delivery date per site."""
    return otif.undelivered_by_site(
        inputs.load_daily_orders(spark, data_dir, selection)
    )


def delivered_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, on-time percentage, mean lead time and mean delay of delivered orders."""
    return promises.summarize_delivered_orders(inputs.orders(spark, data_dir))


def lead_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of lead times with 30 equal-width bins."""
    return promises.compute_lead_time_histogram(inputs.orders(spark, data_dir))


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of delays, including early deliveries, with 40 equal-width bins."""
    return promises.compute_delay_histogram(inputs.orders(spark, data_dir))


def sla_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the SLA observed in the data with the actual lead time."""
    return promises.compare_sla_to_lead_time(inputs.orders(spark, data_dir))


def sla_whatif(
    spark: SparkSession, data_dir: str, selection: Slice = UNFILTERED_SLICE
) -> DataFrame:
    """Estimate OTIF under longer SLAs from each site-day's mean delay."""
    return promises.estimate_otif_by_sla(
        inputs.load_daily_orders(spark, data_dir, selection)
    )


def sla_whatif_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact OTIF per region under longer SLAs."""
    return promises.compute_exact_otif_by_sla(inputs.orders(spark, data_dir))


def sla_for_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest SLAs per site that 50, 90 and 95 percent of its deliveries would have met."""
    return promises.find_min_sla_for_targets(inputs.orders(spark, data_dir))
