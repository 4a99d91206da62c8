"""Test the medallion pipeline's persisted outputs, reruns and crash recovery."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quayside.plans import layout, silver
from quayside.queries import inputs, layers
from quayside.sources.lake import Lake
from tests.support import count, make_order, output, collect_sorted_rows, write_extract


class SimulatedCrash(BaseException):
    """Raised to abort a job without letting it clean up."""


@pytest.fixture(scope="module")
def tiny_extract(tmp_path_factory):
    tables = {
        "orders": [make_order(1, 2, 7), make_order(1, 2, 7), make_order(2, 2, None)],
        "production": [output(2, 60), output(2, 5, plant="EU-2")],
        "inventory": [count(1, 0), count(2, 101), count(2, 300)],
    }
    return write_extract(tmp_path_factory.mktemp("tiny"), tables)


def get_file_mtimes(lake: Lake, *layers: str) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for layer in layers
        for path in Path(lake.root, layer).rglob("*")
    }


def test_removes_exact_duplicate_orders_only_when_requested(spark, lake, tiny_extract):
    raw_tables = inputs.read_raw_tables(spark, tiny_extract)
    silver.transform(lake, raw_tables, drop_order_copies=True)
    dedup_report = collect_sorted_rows(silver.build_dedup_report(lake, raw_tables))
    assert dedup_report == [
        ("inventory", 3, 2, 1),
        ("orders", 3, 2, 1),
        ("production", 2, 1, 1),
    ]
    layers.orders_exact_dedup(spark, tiny_extract, lake.root)
    assert (
        json.loads(lake.snapshot().read_document(layout.DEDUP_REPORT))["rows_removed"]
        == 1
    )
