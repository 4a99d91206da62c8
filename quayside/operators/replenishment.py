"""Reorder policies per site and quarter, and a simulation of their effect on stock. ``orders`` must be silver."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quayside.functions.frames import aggregate, with_columns, sum_or_zero, union_all
from quayside.functions.periods import period_label
from quayside.functions.sizing import repartition_by_key
from quayside.schemas import DAILY_KEY, SITE_KEY

# Safety stock z-score for a 95% cycle service level.
SERVICE_FACTOR = 1.645

# Days of mean demand added to the reorder point to get the order-up-to level.
COVER_DAYS = 7

# Floating-point tolerance: thresholds this close to an integer are treated as that integer.
_CEIL_EPSILON = 1e-6

_LEAD_TIME_AGGREGATES = {
    "leads": "count(lead)",
    "lead_sum": "sum(lead)",
    "lead_squares": "sum(lead * lead)",
}


def _aggregate_daily_demand(orders: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return each inventory site-day with its quarter, order ``demand`` and lead time sums, partitioned by site.

    Orders are pre-aggregated per site-day before repartitioning, so high-volume sites do not cause skew.
    """
    order_rows = orders.selectExpr(
        "order_date AS date",
        *SITE_KEY,
        "quantity",
        "IF(lead_time_days >= 0, DOUBLE(lead_time_days), NULL) AS lead",
    )
    stock_rows = inventory.selectExpr(
        *DAILY_KEY, "stock_level", "warehouse_capacity", "true AS counted"
    )
    stock_aggs = {
        column: f"min({column})"
        for column in ("counted", "stock_level", "warehouse_capacity")
    }
    daily_demand = aggregate(
        order_rows, DAILY_KEY, demand="sum(quantity)", **_LEAD_TIME_AGGREGATES
    )
    partitioned_df = repartition_by_key(
        union_all([daily_demand, stock_rows]),
        SITE_KEY,
        orders.count() + inventory.count(),
    )
    daily_df = aggregate(
        partitioned_df,
        DAILY_KEY,
        **{name: sum_or_zero(name) for name in ("demand", *_LEAD_TIME_AGGREGATES)},
        **stock_aggs,
    )
    return with_columns(daily_df.filter("counted"), quarter=period_label("quarter"))


def _compute_reorder_policies(
    cells: DataFrame, service_factor: float, /, **extra_aggs: str
) -> DataFrame:
    """Compute the reorder policy per site and quarter, appending ``extra_aggs`` over the daily rows in ``cells``."""
    quarter_stats = aggregate(
        cells,
        [*SITE_KEY, "quarter"],
        days="count(*)",
        mean_demand="avg(demand)",
        sd_demand="stddev_pop(demand)",
        **{name: f"sum({name})" for name in _LEAD_TIME_AGGREGATES},
        **extra_aggs,
    )
    site_window = "OVER (PARTITION BY region, product)"
    fallback_exprs = {
        name: f"IF(leads > 0, {name}, sum({name}) {site_window})"
        for name in _LEAD_TIME_AGGREGATES
    }
    lead_time_stats = with_columns(
        with_columns(quarter_stats, **fallback_exprs),
        mean_lead_days="try_divide(lead_sum, leads)",
        sd_lead_days="try_divide(sqrt(greatest(leads * lead_squares - lead_sum * lead_sum, 0)), leads)",
    )
    lead_time_demand_stddev = (
        "sqrt(mean_lead_days * pow(sd_demand, 2) + pow(mean_demand * sd_lead_days, 2))"
    )
    return with_columns(
        lead_time_stats,
        safety_stock=f"{float(service_factor)!r}D * {lead_time_demand_stddev}",
    ).selectExpr(
        f"* EXCEPT ({', '.join([*_LEAD_TIME_AGGREGATES, *extra_aggs])})",
        "mean_demand * mean_lead_days + safety_stock AS reorder_point",
        *extra_aggs,
    )


def reorder_points(
    orders: DataFrame, inventory: DataFrame, service_factor: float = SERVICE_FACTOR
) -> DataFrame:
    """Compute reorder points per site and quarter across all years.

    The reorder point is lead time demand plus safety stock for variability in both demand and lead time.
    Only days with an inventory row count. A quarter without deliveries falls back to the lead times of the site's
    other quarters, and a site with no deliveries gets a null reorder point. ``inventory`` may be raw or silver.
    """
    return _compute_reorder_policies(
        _aggregate_daily_demand(orders, inventory), service_factor
    )


def _ceil_with_tolerance(expr: str) -> str:
    return f"ceil({expr} - {_CEIL_EPSILON}D)"


def _build_simulation_expr(timeline_col: str) -> str:
    """Build SQL that reduces a site's date-ordered timeline to counters. ``position`` is stock plus units ``on_order``."""
    position = "(site.position - day.demand)"
    on_order = "filter(site.on_order, delivery -> delivery.due > day.number)"
    on_hand = f"aggregate({on_order}, {position}, (units, delivery) -> units - delivery.units)"
    order_quantity = f"IF({position} < least(day.reorder_below, day.fill_to), day.fill_to - {position}, 0L)"
    delivery = f"struct(day.number + day.lead AS due, {order_quantity} AS units)"
    initial_state = f"""struct(
        coalesce({timeline_col}[0].stock_level, 0) + {timeline_col}[0].demand AS position,
        CAST(array() AS array<struct<due: bigint, units: bigint>>) AS on_order,
        0L AS replenishments, 0L AS replenished_units, 0L AS stockout_days, 0L AS overflow_days
    )"""
    next_state = f"""struct(
        {position} + {order_quantity} AS position,
        IF({order_quantity} > 0, concat({on_order}, array({delivery})), {on_order}) AS on_order,
        site.replenishments + IF({order_quantity} > 0, 1, 0) AS replenishments,
        site.replenished_units + {order_quantity} AS replenished_units,
        site.stockout_days + IF({on_hand} <= 0, 1, 0) AS stockout_days,
        site.overflow_days + IF({on_hand} > day.warehouse_capacity, 1, 0) AS overflow_days
    )"""
    return f"aggregate({timeline_col}, {initial_state}, (site, day) -> {next_state})"


def replay(
    orders: DataFrame,
    cells: DataFrame,
    service_factor: float = SERVICE_FACTOR,
    cover_days: int = COVER_DAYS,
) -> DataFrame:
    """Backtest each site's reorder policy, returning simulated and actual stockout and overflow days.

    The simulation starts at the site's first stock count and applies actual demand. Whenever on-hand plus on-order
    stock falls below the reorder point, it orders up to that point plus ``cover_days`` of demand, due after the mean
    lead time. Each day depends on the previous one, so a site's rows, one per date, are collected into a single
    array and processed in order.
    """
    policies = _compute_reorder_policies(
        _aggregate_daily_demand(orders, cells),
        service_factor,
        cells="collect_list(struct(unix_date(date) AS number, demand, stock_level, warehouse_capacity))",
        stockouts="count_if(stock_level <= 0)",
        overflows="count_if(stock_level > warehouse_capacity)",
    )
    days_with_policy_expr = f"""transform(cells, cell -> struct(
        cell.number AS number,
        cell.demand AS demand,
        cell.stock_level AS stock_level,
        cell.warehouse_capacity AS warehouse_capacity,
        {_ceil_with_tolerance("reorder_point")} AS reorder_below,
        {_ceil_with_tolerance(f"reorder_point + {cover_days:d} * mean_demand")} AS fill_to,
        greatest({_ceil_with_tolerance("mean_lead_days")}, 1) AS lead
    ))"""
    site_timelines = aggregate(
        policies,
        SITE_KEY,
        days="sum(days)",
        timeline=f"sort_array(flatten(collect_list({days_with_policy_expr})))",
        actual_stockout_days="sum(stockouts)",
        actual_overflow_days="sum(overflows)",
    )
    simulation_expr = f"inline(array({_build_simulation_expr('timeline')}))"
    simulated_df = site_timelines.selectExpr(
        *SITE_KEY,
        "days",
        simulation_expr,
        "actual_stockout_days",
        "actual_overflow_days",
    )
    return simulated_df.drop("position", "on_order")
