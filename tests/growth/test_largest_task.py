"""Tests that rows per task stay bounded in every query stage, regardless of data distribution."""

from __future__ import annotations

import pytest

from quayside.functions.joins import HOT_KEY_ROWS_SETTING, split_by_bloom_filter
from quayside.queries.catalog import all_queries
from quayside.queries.statements import has_statement
from quayside.session import session_settings
from tests.support import assert_matches_sql, count, make_order, output, write_extract
from tests.work import QueryMetrics, measured

pytestmark = pytest.mark.usefixtures("small_tasks")

# Synthetic data: 18,000 daily keys, each with one order and either an overflow or a stockout.
STOCK_LEVELS = {"EU": 150, "NA": -20, "ANZ": 0}
DAILY_KEYS = [
    (day, region, f"P{product_id:02d}")
    for product_id in range(40)
    for region in STOCK_LEVELS
    for day in range(150)
]
TABLES = {
    "orders": [
        make_order(i, day, day + i % 9, region, product)
        for i, (day, region, product) in enumerate(DAILY_KEYS)
    ],
    "production": [
        output(day, 40, 50, f"{region}-1", region, product)
        for day, region, product in DAILY_KEYS
    ],
    "inventory": [
        count(day, STOCK_LEVELS[region] - day % 7, 100, region, product)
        for day, region, product in DAILY_KEYS
    ],
}

# Tasks are sized for 2,000 rows per table, and a task that builds the gold layer reads three tables.
MAX_ROWS_PER_TASK = 8000


@pytest.fixture(scope="module")
def full_grid(tmp_path_factory):
    return write_extract(tmp_path_factory.mktemp("grid"), TABLES)


@pytest.fixture(scope="module")
def mostly_unstocked(tmp_path_factory):
    return write_extract(
        tmp_path_factory.mktemp("unstocked"),
        TABLES | {"inventory": TABLES["inventory"][:900]},
    )


@pytest.fixture(scope="module")
def sent_twice(tmp_path_factory):
    duplicated_tables = {
        name: TABLES[name] + [(*row[:-1], 90) for row in TABLES[name]]
        for name in ("production", "inventory")
    }
    return write_extract(tmp_path_factory.mktemp("twice"), TABLES | duplicated_tables)


@pytest.fixture(scope="module")
def one_day_per_site(tmp_path_factory):
    """Write a synthetic extract with one daily key per site, so aggregating by site does not reduce the row count."""
    daily_keys = [
        (day % 3, region, f"{product}-{day}") for day, region, product in DAILY_KEYS
    ]
    tables = {
        "orders": [
            make_order(i, day, day + i % 9, region, product)
            for i, (day, region, product) in enumerate(daily_keys)
        ],
        "production": [
            output(day, 40, 50, f"{region}-1", region, product)
            for day, region, product in daily_keys
        ],
        "inventory": [
            count(day, 0 if region == "NA" else 150 + day, 100, region, product)
            for day, region, product in daily_keys
        ],
    }
    return write_extract(tmp_path_factory.mktemp("sites"), tables)


def measure_query(spark, name: str, extract_dir: str) -> QueryMetrics:
    with measured(spark) as metrics:
        result = all_queries()[name](spark, extract_dir).toArrow()
    assert result.num_rows
    if has_statement(name):
        assert_matches_sql(result, name, extract_dir)
    return metrics


@pytest.mark.parametrize("name", ["gold_profile_report"])
def test_sites_without_inventory_do_not_skew_range_partitions(
    spark, mostly_unstocked, name
):
    assert (
        measure_query(spark, name, mostly_unstocked).most_read_by_a_task
        < MAX_ROWS_PER_TASK
    )


def test_backlog_shuffles_orders_once_and_preaggregates_hot_site(spark, tmp_path):
    skewed_orders = [
        make_order(-i, i % 90, i % 97 if i % 5 else None, product="P00")
        for i in range(10_000)
    ]
    extract_dir = write_extract(
        tmp_path, TABLES | {"orders": TABLES["orders"] + skewed_orders}
    )
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: "1000"}):
        metrics = measure_query(spark, "order_backlog", extract_dir)
    assert metrics.most_read_by_a_task < MAX_ROWS_PER_TASK
    assert metrics.shuffle_written < 2.5 * len(DAILY_KEYS)


def test_orders_shuffle_once_when_stock_masks_exceed_broadcast_threshold(
    spark, full_grid
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        metrics = measure_query(spark, "gold_reconciliation", full_grid)
    assert metrics.most_read_by_a_task < MAX_ROWS_PER_TASK
    assert metrics.shuffle_written < 1.5 * len(DAILY_KEYS)


@pytest.mark.parametrize(
    "name", ["silver_inventory", "silver_production", "stockout_risk_model"]
)
def test_cleaning_is_distributed_when_every_key_is_duplicated(spark, sent_twice, name):
    assert (
        measure_query(spark, name, sent_twice).most_read_by_a_task < MAX_ROWS_PER_TASK
    )


def test_adjacent_hot_sites_are_split_across_range_partitions(spark, tmp_path):
    skewed_orders = [
        make_order(-i, i % 150, i % 157, "EU", f"P{i % 13:02d}")
        for i in range(1, 18_000)
    ]
    extract_dir = write_extract(
        tmp_path, TABLES | {"orders": TABLES["orders"] + skewed_orders}
    )
    assert (
        measure_query(spark, "gold_profile_report", extract_dir).most_read_by_a_task
        < MAX_ROWS_PER_TASK + 2000
    )


def test_duplicate_detection_is_distributed_for_sparse_inventory(spark, tmp_path):
    """Stock counts 64 days apart each need their own day bitmask."""
    stock_counts = [
        count(64 * day, STOCK_LEVELS[region], 100, region, product)
        for day, region, product in DAILY_KEYS
    ]
    extract_dir = write_extract(
        tmp_path, {"inventory": stock_counts + stock_counts[::50]}
    )
    assert (
        measure_query(spark, "stockout_risk_model", extract_dir).most_read_by_a_task
        < MAX_ROWS_PER_TASK
    )
    assert (
        measure_query(spark, "silver_inventory", extract_dir).most_read_by_a_task
        < MAX_ROWS_PER_TASK
    )


def test_large_bloom_filter_is_built_in_parallel_without_false_negatives(spark):
    keys = spark.range(0, 40_000, 2, numPartitions=10)
    with measured(spark) as metrics:
        candidates, rejected = split_by_bloom_filter(spark.range(40_000), keys, ["id"])
    assert metrics.most_read_by_a_task < MAX_ROWS_PER_TASK
    assert candidates.filter("id % 2 = 0").count() == 20_000
    assert 19_000 < rejected.count() == 40_000 - candidates.count()
