"""Queries that apply the extract's two change feeds to stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.frames import aggregate, with_columns, sum_or_zero, union_all
from quayside.functions.periods import month_start
from quayside.plans import layout
from quayside.queries import inputs
from quayside.schemas import INVENTORY, INVENTORY_UPDATES, ORDER_UPDATES, ORDERS
from quayside.session import checkpointed
from quayside.sources.extract import read_extract


def _read_control_totals(spark: SparkSession, path: str, stage: str) -> DataFrame:
    """Read the current contents of ``path`` as plain Parquet and checkpoint control totals by month and region."""
    daily_df = with_columns(
        spark.read.parquet(path), stage=f"'{stage}'", month=month_start()
    )
    sum_exprs = {
        column: sum_or_zero(column)
        for column in ("stock_level", "total_orders", "on_time_orders", "daily_gap")
    }
    return checkpointed(
        aggregate(daily_df, ["stage", "month", "region"], cells="count(*)", **sum_exprs)
    )
