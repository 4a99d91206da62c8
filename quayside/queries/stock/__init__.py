"""Queries on inventory distribution and plant capacity utilization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import plants
from quayside.operators.slicing import UNFILTERED_SLICE, Slice
from quayside.queries import inputs
from quayside.queries.defaults import MAIN_PLANTS


def plant_product_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean utilization and the share of days over capacity per plant and product."""
    return plants.by_product(inputs.load_silver_production(spark, data_dir))


def plant_product_matrix(
    spark: SparkSession, data_dir: str, shown: Sequence[str] = MAIN_PLANTS
) -> DataFrame:
    """Pivot mean utilization with products as rows and plants as columns."""
    return plants.build_product_plant_matrix(
        inputs.load_silver_production(spark, data_dir), shown
    )


def plant_site_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute utilization per plant and supplied site, over the days in the gold table."""
    return plants.summarize_by_site(inputs.load_daily_production(spark, data_dir))


def gold_plant_matrix(
    spark: SparkSession, data_dir: str, shown: Sequence[str] = MAIN_PLANTS
) -> DataFrame:
    """Pivot mean utilization with products as rows and non-null plants as columns, over the days in the gold table."""
    production = inputs.load_daily_production(spark, data_dir).filter(
        "plant IS NOT NULL"
    )
    return plants.build_product_plant_matrix(production, shown, digits=4)
