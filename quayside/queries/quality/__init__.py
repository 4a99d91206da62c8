"""Data quality checks on the raw tables: missing data, unknown codes, suspect values and duplicate orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.ordering import preview
from quayside.operators import duplicates
from quayside.queries import inputs
from quayside.schemas import INVENTORY, ORDERS, PRODUCTION, Dataset
from quayside.sources.extract import read_extract


def orders_preview(
    spark: SparkSession, data_dir: str, dataset: Dataset = ORDERS, rows: int = 10
) -> DataFrame:
    """Return the first rows of a table (orders by default) in a deterministic order."""
    return preview(read_extract(spark, data_dir, dataset), rows)


def duplicate_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows whose order ID occurs more than once."""
    return duplicates.find_duplicate_rows(read_extract(spark, data_dir, ORDERS))


def duplicate_order_preview(
    spark: SparkSession, data_dir: str, rows: int = 10
) -> DataFrame:
    """Return the first rows with duplicate order IDs."""
    return preview(duplicate_order_rows(spark, data_dir), rows)


def duplicate_order_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each duplicate order ID as an exact duplicate or a conflict, listing the columns that differ."""
    return duplicates.classify_duplicates(read_extract(spark, data_dir, ORDERS))


def divergent_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows for order IDs with conflicting records."""
    return duplicates.find_conflicting_rows(read_extract(spark, data_dir, ORDERS))


def duplicate_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate order IDs, split into exact duplicates and conflicts."""
    return duplicates.summary(read_extract(spark, data_dir, ORDERS))


def duplicate_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of exact duplicates on order counts, demand and on-time rate per region."""
    return duplicates.measure_dedup_impact(read_extract(spark, data_dir, ORDERS))
