"""Queries on how stockouts affect delivery delays and the potential gain from eliminating them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.frames import union_all
from quayside.operators.slicing import UNFILTERED_SLICE, Slice
from quayside.queries import inputs
from quayside.queries.defaults import WESTERN_SLICE
from quayside.schemas import INVENTORY
from quayside.session import checkpointed
from quayside.sources.extract import read_extract


def _load_orders_and_inventory(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return inputs.orders(spark, data_dir), read_extract(spark, data_dir, INVENTORY)
