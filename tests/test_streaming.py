"""Test that streaming jobs converge to the batch result regardless of arrival order or crashes."""

from __future__ import annotations

import dataclasses
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quayside.schemas import INVENTORY
from quayside.sources.extract import extract_path
from quayside.sources.lake import Lake
from quayside.streaming import alerts, orders
from quayside.streaming.job import StreamJob
from tests.support import (
    assert_matches_sql,
    count,
    day,
    make_df,
    collect_sorted_rows,
    sample_extract,
)

JOBS = {
    "stream_daily_orders": orders.DAILY_ORDERS,
    "stream_orders_dedup": orders.DISTINCT_ORDERS,
    "stream_order_state": orders.ORDER_STATE,
    "stream_rolling_otif": orders.ROLLING_OTIF,
    "stream_stockout_alerts": alerts.STOCKOUT_ALERTS,
    "stream_imbalance_alerts": alerts.IMBALANCE_ALERTS,
}


class CrashAfterCommit(StreamJob):
    """Fail after committing batch 1 to the lake but before Spark records the commit, so the batch is redelivered."""

    def apply_batch(self, lake, batch, batch_id):
        super().apply_batch(lake, batch, batch_id)
        if batch_id == 1:
            raise ConnectionError("crash planned by the test")


@pytest.mark.parametrize("name", JOBS)
def test_stream_resumes_after_crash_without_data_loss_or_duplicates(
    spark, lake, awkward_extract, tmp_path, name
):
    job = JOBS[name]
    landing_dir = tmp_path / "landing"
    rows = pq.read_table(extract_path(awkward_extract, job.source))
    chunk_size = len(rows) // 3
    landing_dir.mkdir()
    pq.write_table(rows[2 * chunk_size :], landing_dir / "a.parquet")
    pq.write_table(rows[:chunk_size], landing_dir / "b.parquet")
    with pytest.raises(StreamingQueryException, match="crash planned"):
        CrashAfterCommit(**vars(job)).start(
            lake, str(landing_dir), 1, state_partitions=2
        ).awaitTermination()

    pq.write_table(rows[chunk_size : 2 * chunk_size], landing_dir / "c.parquet")
    reopened_lake = Lake(spark, lake.root)
    job.start(reopened_lake, str(landing_dir), 1).awaitTermination()
    assert_matches_sql(job.read(reopened_lake), name, awkward_extract)


def test_replay_uses_multiple_batches_and_resumes_after_failed_write(spark, lake):
    job = orders.ROLLING_OTIF
    folder = sample_extract("sf0.001")

    def fail_second_batch(commit, batch):
        table_existed = job.table in commit
        job.store(commit, batch)
        assert not table_existed, "crash planned by the test"

    with pytest.raises(StreamingQueryException, match="crash planned"):
        dataclasses.replace(job, store=fail_second_batch).replay(
            lake, extract_path(folder, job.source)
        )
    assert_matches_sql(
        job.replay(lake, extract_path(folder, job.source)),
        "stream_rolling_otif",
        folder,
    )
    assert len(list(Path(lake.root).glob("_checkpoints/live/*/commits/[0-9]*"))) == 3
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_multi_file_table_is_streamed_in_place_across_compactions(
    spark, lake, tmp_path, monkeypatch
):
    monkeypatch.setattr("quayside.sources.lake.MAX_PARTS", 2)
    folder = sample_extract("sf0.001")
    source_dir = str(tmp_path / "counts")
    spark.read.parquet(extract_path(folder, INVENTORY)).repartition(5).write.parquet(
        source_dir
    )
    assert_matches_sql(
        alerts.STOCKOUT_ALERTS.replay(lake, source_dir, batches=5),
        "stream_stockout_alerts",
        folder,
    )
    assert not Path(lake.root, "replay").exists()


def test_apply_batch_detects_lost_checkpoint(spark, lake):
    batch = make_df(spark, INVENTORY, [count(1, 0)])
    alerts.IMBALANCE_ALERTS.apply_batch(lake, batch, 5)
    with pytest.raises(RuntimeError, match="checkpoint"):
        alerts.IMBALANCE_ALERTS.apply_batch(lake, batch, 0)


def test_late_and_conflicting_counts_update_stockout_alerts(spark, lake):
    steps = [
        (
            [count(1, 9), count(5, 0), count(300, 4), count(301, None)],
            [(5, "stockout", 0), (300, "recovered", 4)],
        ),
        ([count(3, -1)], [(3, "stockout", -1), (300, "recovered", 4)]),
        (
            [count(300, 0), count(302, 8), count(3, 50)],
            [(3, "stockout", -1), (302, "recovered", 8)],
        ),
        ([count(2, None)], [(3, "stockout", -1), (302, "recovered", 8)]),
        (
            [count(4, 6), count(302, 7)],
            [
                (3, "stockout", -1),
                (4, "recovered", 6),
                (5, "stockout", 0),
                (302, "recovered", 7),
            ],
        ),
    ]
    for batch_id, (counts, expected) in enumerate(steps):
        alerts.STOCKOUT_ALERTS.apply_batch(
            lake, make_df(spark, INVENTORY, counts), batch_id
        )
        assert collect_sorted_rows(alerts.STOCKOUT_ALERTS.read(lake)) == [
            ("EU", "A", day(day_num), *rest) for day_num, *rest in expected
        ]


def test_imbalance_alert_is_emitted_once_when_both_regions_have_reported(spark, lake):
    alert = (day(1), "A", "EU", "NA")
    steps = [
        ([count(1, 500), count(1, 0)], []),
        ([count(1, 0, region="NA")], [alert]),
        ([count(1, 50)], [alert]),
        ([count(1, -3, region="NA"), count(1, 600)], [alert]),
    ]
    for batch_id, (counts, expected) in enumerate(steps):
        alerts.IMBALANCE_ALERTS.apply_batch(
            lake, make_df(spark, INVENTORY, counts), batch_id
        )
        assert collect_sorted_rows(alerts.IMBALANCE_ALERTS.read(lake)) == expected
