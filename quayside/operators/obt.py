"""The one big table (OBT): inventory, production and order measures for each site and date with an inventory row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions import daysets
from quayside.functions.frames import aggregate, with_columns, sum_or_zero, union_all
from quayside.functions.joins import (
    null_safe_semi_join,
    find_hot_keys,
    null_safe_anti_join,
    lookup_join,
)
from quayside.functions.ordering import KeyRanges
from quayside.functions.periods import month_number, month_start
from quayside.functions.rounding import mean
from quayside.operators.cleaning import CAPACITY_METRIC_EXPRS, STOCK_METRIC_EXPRS
from quayside.schemas import DAILY_KEY, SITE_KEY
from quayside.session import checkpointed

SITE_MONTH_KEY = (*SITE_KEY, "month")

SITE_DATE_WINDOW = "OVER (PARTITION BY region, product ORDER BY date NULLS LAST)"

# True if the bit for ``date`` is set in ``days``, the site's bitmask of inventory dates.
_HAS_INVENTORY_ROW = f"coalesce((days & {daysets.date_to_bitmask('date')}) <> 0, false)"

_ORDER_COUNTS = (
    "total_orders",
    "total_quantity",
    "on_time_orders",
    "late_orders",
    "undelivered_orders",
)

_ORDER_MEASURES = {
    "total_orders": "count(*)",
    "total_quantity": "sum(quantity)",
    "on_time_orders": "count_if(on_time)",
    "late_orders": "count_if(NOT on_time)",
    "undelivered_orders": "count_if(actual_delivery_date IS NULL)",
    "avg_lead_time": mean("lead_time_days", 2),
    "avg_delay": mean("delay_days", 2),
    "max_delay": "max(delay_days)",
}


def aggregate_daily_orders(orders: DataFrame) -> DataFrame:
    """Aggregate batch or streaming silver orders by order date, region and product."""
    return aggregate(
        orders.withColumnRenamed("order_date", "date"), DAILY_KEY, **_ORDER_MEASURES
    )


def join_on_daily_key(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Sort-merge join two DataFrames that are each unique on the daily key, so there is no key skew.

    These tables compress to a few bytes per row in Parquet, which can cause Spark to broadcast millions of
    rows. The merge hint prevents that, and inputs that were just grouped by daily key are not shuffled again.
    """
    return left.join(right.hint("merge"), list(DAILY_KEY), how)


def filter_to_inventory_days(daily_df: DataFrame, inventory: DataFrame) -> DataFrame:
    """Keep rows whose daily key exists in ``inventory`` (raw or silver). Only these reach the gold table."""
    masks = daysets.build_day_masks(inventory, SITE_KEY)
    joined = with_columns(daily_df, block=daysets.date_to_block("date")).join(
        masks, [*SITE_KEY, "block"], "left"
    )
    return joined.filter(_HAS_INVENTORY_ROW).select(*daily_df.columns)


def _fill_null_order_counts(daily_df: DataFrame) -> DataFrame:
    return with_columns(
        daily_df, **{column: f"coalesce({column}, 0)" for column in _ORDER_COUNTS}
    )


def with_order_measures(daily_df: DataFrame, orders: DataFrame) -> DataFrame:
    """Add order measures by daily key. Without orders, counts are 0 and the averages and maximum are null."""
    return _fill_null_order_counts(
        join_on_daily_key(daily_df, aggregate_daily_orders(orders), "left")
    )


def with_previous_stock(daily_df: DataFrame) -> DataFrame:
    """Add ``previous_stock``, the site's prior count regardless of age. Assumes at most one row per site and day."""
    return with_columns(daily_df, previous_stock=f"lag(stock_level) {SITE_DATE_WINDOW}")


def with_daily_gap(daily_df: DataFrame) -> DataFrame:
    """Replace ``previous_stock`` with ``daily_gap``: production plus previous stock minus demand."""
    balance_expr = "CAST(produced_quantity AS BIGINT) + previous_stock - total_quantity"
    return with_columns(daily_df, daily_gap=balance_expr).drop("previous_stock")


def join_silver_tables(
    orders: DataFrame, production: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Join the silver tables on the daily key. Orders and production without an inventory row are dropped."""
    return with_order_measures(join_on_daily_key(inventory, production, "left"), orders)


def build_obt(
    orders: DataFrame, production: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Build the gold table from the three silver tables."""
    return with_daily_gap(
        with_previous_stock(join_silver_tables(orders, production, inventory))
    )


def repartition_by_site_range(daily_df: DataFrame, ranges: KeyRanges) -> DataFrame:
    """Repartition with ``ranges.place``. Flags and ratios compress poorly, so they are recomputed after the shuffle."""
    derived_exprs = {
        name: sql
        for name, sql in (STOCK_METRIC_EXPRS | CAPACITY_METRIC_EXPRS).items()
        if name in daily_df.columns
    }
    return with_columns(
        ranges.place(daily_df.drop(*derived_exprs)), **derived_exprs
    ).select(*daily_df.columns, "key_range")


def sort_by_site_and_date(partitioned: DataFrame) -> DataFrame:
    """Sort by region, product and date. The input must already be partitioned by site with ``KeyRanges.place``."""
    return partitioned.sortWithinPartitions(
        "key_range", *SITE_KEY, partitioned["date"].asc_nulls_last()
    ).drop("key_range")


def _repartition_and_aggregate_orders(
    orders: DataFrame, ranges: KeyRanges
) -> DataFrame:
    """Repartition orders by site range, then aggregate them by daily key.

    Equivalent to ``repartition_by_site_range(aggregate_daily_orders(orders), ranges)``, but shuffles a narrow
    projection once instead of the aggregates twice. To avoid skew, orders for hot keys are pre-aggregated
    into one ``sums`` row per site and day.
    """
    projection, measures = (
        "order_date AS date",
        *SITE_KEY,
        "quantity",
        "lead_time_days",
        "delay_days",
    ), _ORDER_MEASURES
    hot_keys = find_hot_keys(orders, SITE_KEY)
    if hot_keys is None:
        shuffle_input = orders.selectExpr(*projection)
    else:
        non_hot_orders = null_safe_anti_join(
            orders, F.broadcast(hot_keys), SITE_KEY
        ).selectExpr(*projection)
        hot_aggregates = aggregate_daily_orders(
            null_safe_semi_join(orders, F.broadcast(hot_keys), SITE_KEY)
        )
        shuffle_input = union_all(
            [
                non_hot_orders,
                hot_aggregates.select(*DAILY_KEY, F.struct(*measures).alias("sums")),
            ]
        )
        measures = {
            name: f"coalesce(max(sums.{name}), {sql})" for name, sql in measures.items()
        }
    partitioned = with_columns(
        ranges.place(shuffle_input),
        actual_delivery_date="date_add(date, lead_time_days)",
        on_time="delay_days <= 0",
    )
    return aggregate(partitioned, ["key_range", *DAILY_KEY], **measures)


def build_sorted_obt(
    orders: DataFrame,
    production: DataFrame,
    inventory: DataFrame,
    ranges: KeyRanges,
    sparse_orders: bool = False,
) -> DataFrame:
    """Build the sorted gold table. Each input is repartitioned once by site range; later steps need no shuffle.

    Orders are pre-aggregated by daily key unless ``sparse_orders`` indicates this would barely reduce the row count.
    """
    daily_df = repartition_by_site_range(inventory, ranges)
    daily_orders = (
        _repartition_and_aggregate_orders(orders, ranges)
        if sparse_orders
        else repartition_by_site_range(aggregate_daily_orders(orders), ranges)
    )
    for right in (repartition_by_site_range(production, ranges), daily_orders):
        daily_df = daily_df.join(
            right.hint("merge"), ["key_range", *SITE_KEY, "date"], "left"
        )
    previous_stock_expr = "lag(stock_level) OVER (PARTITION BY key_range, region, product ORDER BY date NULLS LAST)"
    sorted_df = sort_by_site_and_date(
        with_daily_gap(
            with_columns(
                _fill_null_order_counts(daily_df), previous_stock=previous_stock_expr
            )
        )
    )
    return sorted_df.selectExpr(*DAILY_KEY, f"* EXCEPT ({', '.join(DAILY_KEY)})")


def get_site_month_ranges(inventory: DataFrame) -> DataFrame:
    """Return the ``first_day`` and ``last_day`` of inventory data for each site and month that has any."""
    return aggregate(
        with_columns(inventory, month=month_number()),
        SITE_MONTH_KEY,
        first_day="min(date)",
        last_day="max(date)",
    )


def reconcile_orders(orders: DataFrame, inventory: DataFrame) -> DataFrame:
    """Count orders and units by their outcome in the gold table join.

    The outcomes are ``null_key`` (null region or product), ``unknown_site`` (site not in inventory),
    ``no_stock_row`` (no inventory row on the order date) and ``matched``. All four are always returned.
    Order dates are looked up in the inventory day masks, so orders are shuffled at most once.
    """
    masks = checkpointed(daysets.build_day_masks(inventory, SITE_KEY))
    keyed_orders = orders.selectExpr(
        "order_date AS date",
        *SITE_KEY,
        f"{daysets.date_to_block('order_date')} AS block",
        "quantity",
    )
    flagged_orders = with_columns(
        lookup_join(
            keyed_orders, masks, [*SITE_KEY, "block"], row_count=orders.count()
        ),
        orders="1",
        counted=_HAS_INVENTORY_ROW,
    )
    orders_and_sites = union_all(
        [flagged_orders, masks.selectExpr(*SITE_KEY, "true AS counted")]
    )
    sum_exprs = {"orders": sum_or_zero("orders"), "quantity": sum_or_zero("quantity")}
    outcome_expr = """CASE
        WHEN region IS NULL OR product IS NULL THEN 'null_key'
        WHEN counted THEN 'matched'
        WHEN bool_or(counted) OVER (PARTITION BY region, product) THEN 'no_stock_row'
        ELSE 'unknown_site'
    END"""
    site_outcomes = with_columns(
        aggregate(orders_and_sites, [*SITE_KEY, "counted"], **sum_exprs),
        outcome=outcome_expr,
    )
    all_outcomes = orders.sparkSession.sql(
        "SELECT explode(array('null_key', 'unknown_site', 'no_stock_row', 'matched')) AS outcome"
    )
    return aggregate(union_all([site_outcomes, all_outcomes]), ["outcome"], **sum_exprs)


def compute_control_totals(daily_df: DataFrame) -> DataFrame:
    """Compute control totals by month and region for comparing two builds of the gold table."""
    return aggregate(
        with_columns(daily_df, month=month_start()),
        ["month", "region"],
        cells="count(*)",
        stockout_cells="count_if(stockout_flag)",
        produced_quantity=sum_or_zero("produced_quantity"),
        total_orders=sum_or_zero("total_orders"),
        on_time_orders=sum_or_zero("on_time_orders"),
    )
