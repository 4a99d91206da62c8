"""Tests that scans are split by target task size rather than by core count."""

from __future__ import annotations

from quayside.schemas import INVENTORY
from quayside.sources.extract import extract_path, read_extract
from tests.support import assert_tables_equal
from tests.work import measured


def test_reads_small_splits_without_changing_session_config(
    spark, extract, small_tasks
):
    original_settings = spark.conf.getAll
    inventory = read_extract(spark, extract, INVENTORY)
    with measured(spark) as metrics:
        result = inventory.toArrow()
    assert_tables_equal(result, spark.read.parquet(extract_path(extract, INVENTORY)))
    assert metrics.most_scanned_by_a_task <= 8000
    assert inventory.sparkSession is spark and spark.conf.getAll == original_settings
