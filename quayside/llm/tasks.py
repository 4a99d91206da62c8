"""Helpers for applying Python functions to partitions in bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Maximum rows materialized as Python objects at a time, for both input and output.
_ROWS_PER_BATCH = 512

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MiB, unless the session already configures a size.

    Each task holds several off-heap copies of a batch, and full document texts fill Spark's default 64 MiB.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(4 * 2**20))


def iter_chunks(items: Iterable, size: int) -> Iterator[list]:
    """Yield consecutive lists of ``size`` items; the last may be shorter."""
    iterator = iter(items)
    while chunk := list(islice(iterator, size)):
        yield chunk


def _iter_row_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for offset in range(0, batch.num_rows, _ROWS_PER_BATCH):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(offset, _ROWS_PER_BATCH).columns
                )
            )


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``func`` as tuples, using Arrow batches for input and output."""
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(func(_iter_row_tuples(batches)), _ROWS_PER_BATCH):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(zip(*chunk), arrow_schema)
            ]
            yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame,
    key_cols: Sequence[str],
    func: Callable[[tuple, list[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Call ``func`` with each group's key values and its rows of non-key columns. The caller must bound group size.

    Many groups share one Arrow batch, so small groups add very little overhead.
    """
    num_keys = len(key_cols)
    reordered_df = df.select(
        *key_cols, *(column for column in df.columns if column not in key_cols)
    )

    def process_partition(partition: Iterator[tuple]) -> Iterator[tuple]:
        for key_values, group_rows in groupby(partition, lambda row: row[:num_keys]):
            yield from func(key_values, [row[num_keys:] for row in group_rows])

    return map_rows(
        reordered_df.repartition(*key_cols).sortWithinPartitions(*key_cols),
        process_partition,
        schema,
    )
