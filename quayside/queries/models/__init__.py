"""Models that explain and predict delays and stockouts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quayside.models import (
    backfitting,
    late_delivery,
    regimes,
    regression,
    stock_profiles,
    stockout_effect,
    stockout_risk,
)
from quayside.queries import inputs
from quayside.queries.defaults import MODEL_CUTOFF


def lead_time_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each site's deliveries into fast and slow lead time regimes."""
    return regimes.fit_lead_time_regimes(inputs.orders(spark, data_dir))


def delay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of each region, product and month on delay in days, controlling for the other two."""
    return backfitting.fit_delay_effects(inputs.orders(spark, data_dir))


def delay_driver_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress delay in days on an order-date stockout flag, a third-quarter flag and order size."""
    return regression.fit_delay_regression(
        inputs.orders(spark, data_dir), inputs.load_daily_stock(spark, data_dir)
    )


def stock_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sites into four clusters by their seasonal stockout and overflow patterns."""
    return stock_profiles.cluster_stock_profiles(
        inputs.load_daily_stock(spark, data_dir)
    )


def late_delivery_model(
    spark: SparkSession, data_dir: str, cutoff: dt.date = MODEL_CUTOFF
) -> DataFrame:
    """Predict late delivery probability for orders on or after the cutoff, training on earlier orders."""
    orders = inputs.orders(spark, data_dir)
    daily_stock = inputs.load_daily_stock(spark, data_dir)
    return late_delivery.score_late_deliveries(orders, daily_stock, cutoff)


def stockout_risk_model(
    spark: SparkSession, data_dir: str, cutoff: dt.date = MODEL_CUTOFF
) -> DataFrame:
    """Predict the risk of a stockout within a week for each in-stock site-day on or after the cutoff."""
    return stockout_risk.score_stockout_risk(
        inputs.load_daily_stock(spark, data_dir), cutoff
    )


def stockout_causal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the on-time deliveries lost to stockouts among comparable orders.

    Results are reported overall and by region, with a 95% confidence interval.
    """
    orders = inputs.orders(spark, data_dir)
    production = inputs.load_silver_production(spark, data_dir)
    return stockout_effect.estimate_stockout_effect(
        orders, production, inputs.load_daily_stock(spark, data_dir)
    )
