"""Check query plans and execution metrics for scaling problems that results on small data cannot reveal."""

from __future__ import annotations

import re

import pytest

from quayside.plans import layout
from quayside.queries import delivery, inputs, layers
from quayside.queries.defaults import WESTERN_SLICE
from quayside.schemas import INVENTORY_UPDATES, ORDER_UPDATES
from quayside.session import session_settings
from quayside.sources.extract import read_extract
from quayside.streaming import alerts, orders
from tests.support import make_df, collect_sorted_rows, sample_extract
from tests.work import measured


@pytest.fixture
def plan_of(spark, capsys):
    def explain(query, *args) -> str:
        settings = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
        with session_settings(spark, settings):
            query(spark, sample_extract("sf0.001"), *args).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", [delivery.delivery_kpis, layers.obt_slice])
def test_slice_filters_are_pushed_down_to_every_scan(plan_of, query):
    scans = re.findall(
        r"PushedFilters: (.*), ReadSchema", plan_of(query, WESTERN_SLICE)
    )
    assert scans and all(
        "In(region, [EU,LATAM,NA])" in scan and "2024-09-30" in scan for scan in scans
    )


def test_scans_prune_unused_columns(plan_of):
    plan = plan_of(delivery.otif_by_month)
    assert not re.search(
        "order_id|quantity|stock_level", " ".join(re.findall("ReadSchema: (.*)", plan))
    )


@pytest.fixture
def built(spark, tmp_path):
    return inputs.build_gold_lake(spark, sample_extract("sf0.01"), str(tmp_path))


def test_silver_reads_prune_partitions_by_month(built, capsys):
    for table in layout.LAYERS["silver"]:
        built.snapshot().read(table, "month = 202403").explain()
        assert re.search(
            r"PartitionFilters: \[[^]]*month#\d+ = 202403", capsys.readouterr().out
        )


@pytest.mark.parametrize(
    "job",
    [
        alerts.STOCKOUT_ALERTS,
        alerts.IMBALANCE_ALERTS,
        orders.DISTINCT_ORDERS,
        orders.ORDER_STATE,
    ],
    ids=lambda job: job.table,
)
def test_late_row_shuffle_is_bounded_by_site_history(spark, lake, job):
    history = read_extract(spark, sample_extract("sf0.01"), job.source)
    job.apply_batch(lake, history, 0)
    late_batch = make_df(
        spark, job.source, [(*collect_sorted_rows(history)[0][:-1], -(10**6))]
    )
    with measured(spark) as metrics:
        job.apply_batch(lake, late_batch, 1)
    assert metrics.shuffle_written < (
        2 * 731 + 30 if job is alerts.STOCKOUT_ALERTS else 30
    )
