"""Stream Parquet files into a lake, applying each micro-batch exactly once."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quayside.schemas import Dataset
from quayside.session import session_settings
from quayside.sources.lake import Commit, Lake

Transform = Callable[[DataFrame], DataFrame]

# State is never evicted, so keep it on disk in RocksDB. Explicit session settings take precedence.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A query copies the session config on start, so queries with different settings must start one at a time.
_QUERY_START_LOCK = threading.Lock()

FILES_PER_BATCH = 1_000

_REPLAY_ROWS_PER_FILE = 5_000_000
_REPLAY_ROWS_PER_STATE_PARTITION = 5_000_000


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that maintains the lake table ``table`` from ``source`` rows.

    ``transform`` is the streaming transformation, with state managed by Spark. ``store`` writes one micro-batch
    of its output to the lake. ``present`` transforms the stored table at read time.
    """

    table: str
    source: Dataset
    store: Callable[[Commit, DataFrame], object]
    transform: Transform = _identity
    present: Transform = _identity

    def apply_batch(self, lake: Lake, batch: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch together with its batch ID, so that a retry after a crash is idempotent."""
        last_batch_key = f"last_batch:{self.table}"
        with lake.commit() as commit:
            last_batch_id = commit.notes.get(last_batch_key, -1)
            if batch_id < last_batch_id:
                raise RuntimeError(
                    f"{self.table} holds batch {last_batch_id}, but its checkpoint is back at {batch_id}"
                )
            if batch_id == last_batch_id:
                # Already committed, but Spark only saves its own state for rows that the sink consumes.
                batch.write.format("noop").mode("append").save()
            else:
                self.store(commit, batch)
                commit.notes[last_batch_key] = batch_id

    def start(
        self,
        lake: Lake,
        folder: str,
        files_per_batch: int = FILES_PER_BATCH,
        every: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start streaming Parquet files from ``folder``, resuming from the checkpoint if there is one.

        With a trigger interval such as ``every="1 minute"`` the query keeps running; otherwise it processes the
        available data and stops. ``state_partitions`` only takes effect on the first start, and defaults to the
        session's shuffle partitions.
        """
        spark = lake.spark
        source_df = (
            spark.readStream.schema(self.source.ddl)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder)
        )
        writer = (
            self.transform(source_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{lake.root}/_checkpoints/{self.table}")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(
                lambda batch, batch_id: self.apply_batch(lake, batch, batch_id)
            )
        )
        settings = {
            key: spark.conf.get(key, None) or value
            for key, value in _STATE_STORE_SETTINGS.items()
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        with _QUERY_START_LOCK, session_settings(spark, settings):
            return writer.start()

    def read(self, lake: Lake) -> DataFrame:
        """Return the job's result as of the last committed micro-batch."""
        return self.present(lake.read(self.table))

    def replay(self, lake: Lake, path: str, batches: int = 3) -> DataFrame:
        """Replay the Parquet table at ``path`` in at least ``batches`` micro-batches and return the result.

        A table with enough files is streamed in place; otherwise it is first split into staging files in the lake.
        After a failure, repeat the call to resume.
        """
        history = lake.spark.read.schema(self.source.ddl).parquet(path)
        row_count = history.count()
        if len(history.inputFiles()) < max(batches, 2):
            staging_table = f"replay/{self.table}"
            with lake.commit() as commit:
                if staging_table not in commit:
                    commit.replace(
                        staging_table,
                        history,
                        min(math.ceil(row_count / batches), _REPLAY_ROWS_PER_FILE),
                    )
                [path], history = commit.paths(staging_table), commit.read(
                    staging_table
                )
        files_per_batch = min(
            max(len(history.inputFiles()) // batches, 1), FILES_PER_BATCH
        )
        num_partitions = max(
            lake.spark.sparkContext.defaultParallelism,
            row_count // _REPLAY_ROWS_PER_STATE_PARTITION,
        )
        self.start(
            lake, path, files_per_batch, state_partitions=num_partitions
        ).awaitTermination()
        return self.read(lake)
