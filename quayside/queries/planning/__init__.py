"""Planning queries: open order tracking, inventory audits and replenishment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quayside.models import demand
from quayside.operators import audit, backlog, replenishment
from quayside.queries import inputs
from quayside.queries.defaults import LAST_FORECAST_WEEK, MODEL_CUTOFF, REPORT_DAY
from quayside.schemas import INVENTORY
from quayside.sources.extract import read_extract


def open_order_ageing(
    spark: SparkSession, data_dir: str, report_day: dt.date = REPORT_DAY
) -> DataFrame:
    """Classify orders without a delivery date as in transit or probably lost."""
    return backlog.compute_order_ageing(inputs.orders(spark, data_dir), report_day)


def order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open orders, overdue orders and stock level per site and day."""
    return backlog.compute_daily_backlog(
        inputs.orders(spark, data_dir), read_extract(spark, data_dir, INVENTORY)
    )


def stock_movement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock levels that do not reconcile with production and demand, ranked within each site."""
    orders = inputs.orders(spark, data_dir)
    production = inputs.load_silver_production(spark, data_dir)
    return audit.find_inventory_discrepancies(
        orders, production, read_extract(spark, data_dir, INVENTORY)
    )


def reorder_points(
    spark: SparkSession,
    data_dir: str,
    service_factor: float = replenishment.SERVICE_FACTOR,
) -> DataFrame:
    """Compute the safety stock and reorder point per site and quarter."""
    inventory = read_extract(spark, data_dir, INVENTORY)
    return replenishment.reorder_points(
        inputs.orders(spark, data_dir), inventory, service_factor
    )


def replenishment_replay(
    spark: SparkSession,
    data_dir: str,
    service_factor: float = replenishment.SERVICE_FACTOR,
) -> DataFrame:
    """Backtest each site's reorder points, comparing simulated and actual stockout and overflow days."""
    return replenishment.replay(
        inputs.orders(spark, data_dir),
        inputs.load_daily_stock(spark, data_dir),
        service_factor,
    )


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_week: dt.date = MODEL_CUTOFF,
    last_week: dt.date = LAST_FORECAST_WEEK,
) -> DataFrame:
    """Return each site's actual weekly demand and its forecast as of the start of that week."""
    inventory = read_extract(spark, data_dir, INVENTORY)
    return demand.forecast_weekly_demand(
        inputs.orders(spark, data_dir), inventory, first_week, last_week
    )
