"""The silver layer: inventory and production with one row per site-day, and orders with delivery metrics."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from quayside.functions.frames import aggregate, union_all
from quayside.functions.periods import month_number
from quayside.functions.sizing import is_large, get_rows_per_task
from quayside.operators.cleaning import build_silver_tables, deduplicate_orders
from quayside.plans.layout import (
    DEDUP_REPORT,
    DISTINCT_ORDERS,
    SILVER_DATE_COLUMNS,
    get_ledger_table,
    read_layer,
)
from quayside.session import run_concurrently
from quayside.sources.lake import Lake, Snapshot

log = logging.getLogger(__name__)

# Repartition a table by month if a full-size task would otherwise write more files than this.
_MAX_FILES_PER_TASK = 50


def _should_repartition_by_month(df: DataFrame, date_col: str) -> bool:
    """Return whether repartitioning by month before writing is cheap or would avoid many small files."""
    spark, row_count = df.sparkSession, df.count()
    if not is_large(spark, row_count):
        return True
    file_count = (
        df.selectExpr("spark_partition_id()", month_number(date_col)).distinct().count()
    )
    return file_count > _MAX_FILES_PER_TASK * row_count / get_rows_per_task(spark)


def transform(
    lake: Lake,
    bronze: Mapping[str, DataFrame] | None = None,
    drop_order_copies: bool = False,
) -> None:
    """Rebuild the silver table for each table in ``bronze``, which defaults to the lake's entire bronze layer.

    Rebuilding discards previously merged changes, so the ledgers are reset to let the change feeds be reapplied.
    """
    with lake.commit() as commit:
        bronze_tables = read_layer(commit, "bronze") if bronze is None else bronze

        def rebuild_table(name: str) -> None:
            table = f"silver/{name}"
            silver_df = build_silver_tables(
                {name: bronze_tables[name]}, drop_order_copies
            )[name]
            date_col = SILVER_DATE_COLUMNS[table]
            commit.replace(
                table,
                silver_df,
                months_of=date_col,
                gather=_should_repartition_by_month(bronze_tables[name], date_col),
            )
            commit.forget(get_ledger_table(table))

        run_concurrently(lake.spark, rebuild_table, bronze_tables)


def build_dedup_report(
    source: Lake | Snapshot, bronze: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Return the bronze row count, silver row count and number of rows removed for each table in ``bronze``."""
    bronze_tables = read_layer(source, "bronze") if bronze is None else bronze
    counts = union_all(
        df.selectExpr(f"'{name}' AS table_name", f"count(*) AS {column}")
        for name in bronze_tables
        for column, df in (
            ("rows_before", bronze_tables[name]),
            ("rows_after", source.read(f"silver/{name}")),
        )
    )
    return aggregate(
        counts,
        ["table_name"],
        rows_before="max(rows_before)",
        rows_after="max(rows_after)",
        rows_removed="max(rows_before) - max(rows_after)",
    )


def store_distinct_orders(lake: Lake, orders: DataFrame) -> DataFrame:
    """Write ``orders`` without exact duplicates, along with a deduplication report, and return the table."""
    with lake.commit() as commit:
        distinct_orders = commit.replace(DISTINCT_ORDERS, deduplicate_orders(orders))
        rows_before = orders.count()
        rows_after = distinct_orders.count()
        report = {
            "rows_before": rows_before,
            "rows_after": rows_after,
            "rows_removed": rows_before - rows_after,
        }
        commit.put_document(DEDUP_REPORT, json.dumps(report, indent=2))
    log.info(
        "Removed %d exact copies from %d order rows",
        rows_before - rows_after,
        rows_before,
    )
    return distinct_orders
