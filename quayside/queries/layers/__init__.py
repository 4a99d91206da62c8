"""Queries that build and inspect the bronze, silver and gold layers."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import obt, slicing
from quayside.operators.slicing import Slice
from quayside.plans import layout, silver
from quayside.queries import inputs
from quayside.queries.defaults import WESTERN_SLICE
from quayside.schemas import INVENTORY, ORDERS, PRODUCTION
from quayside.sources.extract import ParquetExtract, read_extract
from quayside.sources.files import temporary_folder
from quayside.sources.lake import Lake


def silver_transform(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the three silver tables and report the number of duplicates removed from each."""
    lake = Lake.at(spark, lake_dir)
    raw_tables = inputs.read_raw_tables(spark, data_dir)
    silver.transform(lake, raw_tables)
    return silver.build_dedup_report(lake, raw_tables)


def silver_orders(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write and return all order rows with lead time, delay and the on-time flag."""
    return inputs.build_silver_lake(spark, data_dir, lake_dir, only=ORDERS).read(
        layout.SILVER_ORDERS
    )


def silver_production(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write and return one production row per site and day, with utilization and the over-capacity flag."""
    return inputs.build_silver_lake(spark, data_dir, lake_dir, only=PRODUCTION).read(
        layout.SILVER_PRODUCTION
    )


def silver_inventory(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write and return one inventory row per site and day, with stock flags and warehouse utilization."""
    return inputs.build_silver_lake(spark, data_dir, lake_dir, only=INVENTORY).read(
        layout.SILVER_INVENTORY
    )


def orders_exact_dedup(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write and return the orders without exact duplicates. Also log and store the number of rows removed."""
    return silver.store_distinct_orders(
        Lake.at(spark, lake_dir), read_extract(spark, data_dir, ORDERS)
    )


def gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile order and unit counts between the source and the gold table, with reasons for exclusions."""
    return obt.reconcile_orders(
        read_extract(spark, data_dir, ORDERS), read_extract(spark, data_dir, INVENTORY)
    )


def obt_slice(
    spark: SparkSession, data_dir: str, selection: Slice = WESTERN_SLICE
) -> DataFrame:
    """Return a slice's gold rows with period labels. Balances still use stock from before its start date."""
    return slicing.with_periods(inputs.load_gold_rows(spark, data_dir, selection))


def slice_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regions, products and date range available as slice filters."""
    return slicing.get_filter_options(read_extract(spark, data_dir, INVENTORY))
