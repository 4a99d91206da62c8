"""Partition sizing helpers that keep task size constant as tables grow.

Spark sizes tasks by compressed bytes. These tables take three to six bytes per row in Parquet and over a hundred
in a sort or a hash table, so a task of Spark's default size would need gigabytes of memory.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.session import checkpointed

# Session config: target number of rows per task.
TASK_ROWS_SETTING = "spark.quayside.taskRows"
DEFAULT_TASK_ROWS = 500_000

_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_SPLIT_BYTES_PER_ROW = 8


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per task."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def is_large(spark: SparkSession, row_count: int) -> bool:
    """Return whether ``row_count`` is large enough to justify an extra pass to avoid a shuffle."""
    return row_count > 2 * get_rows_per_task(spark)


def needs_more_partitions(spark: SparkSession, row_count: int) -> bool:
    """Return whether ``row_count`` rows need more shuffle partitions than the session guarantees."""
    min_partitions = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return row_count > min_partitions * get_rows_per_task(spark)


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Parse a session config value such as ``16m`` into a number of bytes."""
    number, unit = re.match(
        r"(-?\d+)([kmgt]?)", spark.conf.get(key).strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t"].index(unit)


@lru_cache(maxsize=8)
def _create_session_with_conf(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    session = spark.newSession()
    for key, value in settings - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def _rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    return spark.range(0).limit(0).select().unionByName(df, allowMissingColumns=True)


def read_parquet(
    spark: SparkSession, schema: StructType | str, *paths: str
) -> DataFrame:
    """Read Parquet with splits sized for ``get_rows_per_task``, capped at the session's split size.

    Split size is not a reader option: a scan takes it from the session that opened the files. A separate session
    opens them to leave the caller's config unchanged, and a union rebinds the result to ``spark``.
    """
    split_bytes = min(
        get_conf_bytes(spark, _SPLIT_SETTING),
        _SPLIT_BYTES_PER_ROW * get_rows_per_task(spark),
    )
    settings = spark.conf.getAll | {
        _SPLIT_SETTING: str(split_bytes),
        "spark.sql.files.openCostInBytes": str(split_bytes // 32),
    }
    df = (
        _create_session_with_conf(spark, frozenset(settings.items()))
        .read.schema(schema)
        .parquet(*paths)
    )
    return _rebind_to_session(spark, df)


def repartition_by_key(df: DataFrame, key: Sequence[str], row_count: int) -> DataFrame:
    """Repartition ``df`` by ``key`` into enough partitions for about ``row_count`` rows. There must be no hot keys.

    Aggregations and windows whose keys include ``key`` then reuse this partitioning. If the session's
    parallelism is sufficient, the partition count is left to adaptive query execution.
    """
    spark = df.sparkSession
    num_partitions = math.ceil(row_count / get_rows_per_task(spark))
    return (
        df.repartition(num_partitions, *key)
        if needs_more_partitions(spark, row_count)
        else df.repartition(*key)
    )


def size_aggregate_shuffle(
    agg_df: DataFrame, row_count: int, checkpoint: bool = False
) -> DataFrame:
    """Size the shuffle of ``agg_df``, an aggregation of about ``row_count`` rows, for up to one group per row.

    Unlike ``repartition_by_key``, this shuffles only partial aggregates, so hot keys are safe. The partition count
    comes from the session config, so a large aggregation is checkpointed eagerly in a separate session.
    Set ``checkpoint`` to checkpoint a small one too.
    """
    spark = agg_df.sparkSession
    if not needs_more_partitions(spark, row_count):
        return checkpointed(agg_df) if checkpoint else agg_df
    settings = spark.conf.getAll | {
        "spark.sql.shuffle.partitions": str(
            math.ceil(row_count / get_rows_per_task(spark))
        ),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return _rebind_to_session(
        spark,
        checkpointed(
            _rebind_to_session(
                _create_session_with_conf(spark, frozenset(settings.items())), agg_df
            )
        ),
    )
