"""Tests for cleaning large tables, where only rows with duplicate keys are shuffled."""

from __future__ import annotations

from pathlib import Path

import pytest

from quayside.functions.sizing import TASK_ROWS_SETTING
from quayside.operators import cleaning
from quayside.plans import layout, silver
from quayside.schemas import INVENTORY, ORDERS, PRODUCTION
from quayside.session import session_settings
from tests.support import assert_tables_equal, count, make_df, make_order, output


@pytest.mark.parametrize(
    ("dataset", "row"),
    [(INVENTORY, count), (PRODUCTION, output)],
    ids=["stock", "output"],
)
def test_removes_any_number_of_duplicates_including_null_keys(spark, dataset, row):
    copies_by_day = {
        1: 1,
        2: 2,
        100: 3,
        101: 1,
        200: 4,
        300: 2,
        301: 3,
        400: 1,
        -30_000: 2,
        None: 3,
    }
    rows = [
        row(day, [7, None, 5, 5][copy_index], region=region)
        for day, num_copies in copies_by_day.items()
        for copy_index in range(num_copies)
        for region in ("EU", None)
    ]
    raw_tables = {dataset.name: make_df(spark, dataset, rows)}
    with session_settings(spark, {TASK_ROWS_SETTING: "1"}):
        large_table_result = cleaning.build_silver_tables(raw_tables)[
            dataset.name
        ].toArrow()
    assert large_table_result.num_rows == 2 * len(copies_by_day)
    assert_tables_equal(
        large_table_result, cleaning.build_silver_tables(raw_tables)[dataset.name]
    )


def test_writes_one_file_per_month_from_unclustered_input(spark, lake):
    orders = make_df(
        spark,
        ORDERS,
        [make_order(order_id, 31 * (order_id % 60), None) for order_id in range(240)],
    )
    with session_settings(spark, {TASK_ROWS_SETTING: "100"}):
        silver.transform(lake, {ORDERS.name: orders.repartition(8, "order_id")})
    [table_path] = lake.snapshot().paths(layout.SILVER_ORDERS)
    assert len(list(Path(table_path).rglob("*.parquet"))) == 60
