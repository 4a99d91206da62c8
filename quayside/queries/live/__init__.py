"""Queries that replay an extract table through a streaming job in micro-batches and return the final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.sources.extract import extract_path
from quayside.sources.lake import Lake
from quayside.streaming import alerts, orders
from quayside.streaming.job import StreamJob


def _replay_job(
    job: StreamJob, spark: SparkSession, data_dir: str, lake_dir: str | None
) -> DataFrame:
    return job.replay(Lake.at(spark, lake_dir), extract_path(data_dir, job.source))


def stream_daily_orders(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate order metrics by day and site."""
    return _replay_job(orders.DAILY_ORDERS, spark, data_dir, lake_dir)


def stream_orders_dedup(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stream orders into silver, dropping exact duplicates no matter how late they arrive."""
    return _replay_job(orders.DISTINCT_ORDERS, spark, data_dir, lake_dir)


def stream_order_state(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Track the latest state of each order in the CDC feed, handling out-of-order events."""
    return _replay_job(orders.ORDER_STATE, spark, data_dir, lake_dir)


def stream_rolling_otif(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compute OTIF per region over four-week sliding windows that start every Monday."""
    return _replay_job(orders.ROLLING_OTIF, spark, data_dir, lake_dir)


def stream_stockout_alerts(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Emit stockout and recovery alerts per site, correcting them as late inventory records arrive."""
    return _replay_job(alerts.STOCKOUT_ALERTS, spark, data_dir, lake_dir)


def stream_imbalance_alerts(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Emit one alert as soon as a product exceeds warehouse capacity in one region and is out of stock in another."""
    return _replay_job(alerts.IMBALANCE_ALERTS, spark, data_dir, lake_dir)
