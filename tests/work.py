"""Collect execution metrics for a block of code from the Spark event log."""

from __future__ import annotations

import json
import tempfile
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession

from quayside.session import session_settings


@dataclass
class QueryMetrics:
    """Shuffle record and byte counts, plan node names, and output row counts for each file scan."""

    shuffle_written: int = 0
    shuffle_read: int = 0
    shuffle_bytes: int = 0
    most_read_by_a_task: int = 0
    most_scanned_by_a_task: int = 0
    operators: set[str] = field(default_factory=set)
    _scanned_paths: dict[int, str] = field(default_factory=dict)
    _counters: Counter = field(default_factory=Counter)
    _read_by_stage: dict[int, list[int]] = field(default_factory=dict)

    def largest_stage(self) -> list[int]:
        """Return the shuffle records read per task for the stage with the largest shuffle read."""
        return max(self._read_by_stage.values(), key=sum)

    def rows_read(self, path_fragment: str) -> int:
        return sum(
            self._counters[acc_id]
            for acc_id, path in self._scanned_paths.items()
            if path_fragment in path
        )

    def add_plan(self, node: dict) -> None:
        self.operators.add(node["nodeName"])
        for metric in node["metrics"]:
            if (
                metric["name"] == "number of output rows"
                and "Location" in node["metadata"]
            ):
                self._scanned_paths[metric["accumulatorId"]] = node["metadata"][
                    "Location"
                ]
        for child in node["children"]:
            self.add_plan(child)

    def add_task(self, event: dict) -> None:
        write_metrics, read_metrics = (
            event["Task Metrics"][f"Shuffle {side} Metrics"]
            for side in ("Write", "Read")
        )
        self.shuffle_written += write_metrics["Shuffle Records Written"]
        self.shuffle_bytes += write_metrics["Shuffle Bytes Written"]
        self.shuffle_read += read_metrics["Total Records Read"]
        self.most_read_by_a_task = max(
            self.most_read_by_a_task, read_metrics["Total Records Read"]
        )
        self._read_by_stage.setdefault(event["Stage ID"], []).append(
            read_metrics["Total Records Read"]
        )
        input_records = event["Task Metrics"]["Input Metrics"]["Records Read"]
        self.most_scanned_by_a_task = max(self.most_scanned_by_a_task, input_records)
        for accumulator in event["Task Info"]["Accumulables"]:
            if accumulator.get("Name") == "number of output rows":
                self._counters[accumulator["ID"]] += int(accumulator["Update"])


@contextmanager
def measured(spark: SparkSession) -> Iterator[QueryMetrics]:
    """Capture Spark metrics for the enclosed block. The yielded object is populated when the block exits."""
    metrics = QueryMetrics()
    sc = spark._jsc.sc()
    jvm = spark._jvm
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "work", jvm.scala.Option.empty(), log_uri, conf, sc.hadoopConfiguration()
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
                yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        with Path(log_dir, "work").open(encoding="utf-8") as lines:
            for event in map(json.loads, lines):
                if "sparkPlanInfo" in event:
                    metrics.add_plan(event["sparkPlanInfo"])
                elif "Task Metrics" in event:
                    metrics.add_task(event)
