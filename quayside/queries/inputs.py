"""Loaders that build query inputs from an extract.

Each computes only the part of the gold table that its callers need, and applies the slice before any shuffle.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import cleaning, obt
from quayside.operators.slicing import UNFILTERED_SLICE, Slice
from quayside.plans import gold, silver
from quayside.schemas import (
    CORE_DATASETS,
    INVENTORY,
    INVENTORY_UPDATES,
    ORDER_UPDATES,
    ORDERS,
    PRODUCTION,
    Dataset,
)
from quayside.sources.extract import read_extract
from quayside.sources.lake import Lake


def read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the raw orders, production and inventory tables."""
    return {
        dataset.name: read_extract(spark, data_dir, dataset)
        for dataset in CORE_DATASETS
    }


def read_change_feeds(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the order and inventory change feeds, which hold updates sent after the extract."""
    return read_extract(spark, data_dir, ORDER_UPDATES), read_extract(
        spark, data_dir, INVENTORY_UPDATES
    )


def orders(
    spark: SparkSession, data_dir: str, selection: Slice = UNFILTERED_SLICE
) -> DataFrame:
    """Build silver orders from the extract."""
    return cleaning.silver_orders(
        selection.apply(read_extract(spark, data_dir, ORDERS), "order_date")
    )


def load_silver_production(
    spark: SparkSession, data_dir: str, selection: Slice = UNFILTERED_SLICE
) -> DataFrame:
    """Build silver production from the extract."""
    return cleaning.silver_production(
        selection.apply(read_extract(spark, data_dir, PRODUCTION))
    )


def load_daily_stock(
    spark: SparkSession, data_dir: str, selection: Slice = UNFILTERED_SLICE
) -> DataFrame:
    """Return all gold rows with their stock columns, which is equivalent to silver inventory."""
    return cleaning.silver_inventory(
        selection.apply(read_extract(spark, data_dir, INVENTORY))
    )


def load_daily_orders(
    spark: SparkSession, data_dir: str, selection: Slice = UNFILTERED_SLICE
) -> DataFrame:
    """Return the gold rows that have orders, with their order columns."""
    inventory = selection.apply(read_extract(spark, data_dir, INVENTORY))
    return obt.filter_to_inventory_days(
        obt.aggregate_daily_orders(orders(spark, data_dir, selection)), inventory
    )


def load_daily_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold rows that have production, with their production columns."""
    return obt.filter_to_inventory_days(
        load_silver_production(spark, data_dir),
        read_extract(spark, data_dir, INVENTORY),
    )


def load_daily_stock_and_orders(
    spark: SparkSession, data_dir: str, selection: Slice = UNFILTERED_SLICE
) -> DataFrame:
    """Return all gold rows with their stock and order columns."""
    return obt.with_order_measures(
        load_daily_stock(spark, data_dir, selection), orders(spark, data_dir, selection)
    )


def load_gold_rows(
    spark: SparkSession, data_dir: str, selection: Slice = UNFILTERED_SLICE
) -> DataFrame:
    """Return gold rows with all columns. Dates before the slice are also read because balances need a lookback."""
    lookback_selection = dataclasses.replace(selection, first_day=None)
    stock = load_daily_stock(spark, data_dir, lookback_selection)
    gold_df = obt.build_obt(
        orders(spark, data_dir, selection),
        load_silver_production(spark, data_dir, selection),
        stock,
    )
    return selection.apply(gold_df)


def build_silver_lake(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None,
    only: Dataset | None = None,
) -> Lake:
    """Build the silver layer from the extract and return the lake. If ``only`` is set, build just that table."""
    lake = Lake.at(spark, lake_dir)
    silver.transform(
        lake,
        (
            {only.name: read_extract(spark, data_dir, only)}
            if only
            else read_raw_tables(spark, data_dir)
        ),
    )
    return lake


def build_gold_lake(spark: SparkSession, data_dir: str, lake_dir: str | None) -> Lake:
    """Build the silver and gold layers from the extract and return the lake."""
    lake = build_silver_lake(spark, data_dir, lake_dir)
    gold.build(lake)
    return lake
