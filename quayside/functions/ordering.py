"""Deterministic previews, consecutive row numbers and range partitioning, without single-partition sorts."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.frames import with_columns
from quayside.session import checkpointed

# monotonically_increasing_id() keeps the position within the partition in its low 33 bits.
_POSITION_IN_PARTITION = f"monotonically_increasing_id() & {2**33 - 1}"

SAMPLES_PER_RANGE = 100


def preview(df: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return the first ``num_rows`` rows, sorted ascending by all columns with nulls last."""
    return df.orderBy(*(F.asc_nulls_last(column) for column in df.columns)).limit(
        num_rows
    )


def with_global_row_number(
    df: DataFrame, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``, numbering all rows from 1 in ascending order of ``order_cols``.

    Each range partition is sorted and numbered independently, then offset by the row counts of the
    preceding partitions. Only those counts, one per partition, are collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    indexed_df = checkpointed(
        with_columns(
            sorted_df, _range="spark_partition_id()", _place=_POSITION_IN_PARTITION
        )
    )
    partition_sizes = dict(indexed_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    return with_columns(indexed_df, **{output_col: f"{offset_expr} + _place"}).drop(
        "_range", "_place"
    )


@dataclass(frozen=True)
class KeyRanges:
    """Precomputed range partition boundaries for string keys.

    ``repartitionByRange`` computes its input twice, once for sampling, and picks different boundaries for each
    table. Tables that share these ranges are co-partitioned, so they can be joined and written in order in place.
    """

    key: tuple[str, ...]
    starts: tuple[tuple, ...]

    @classmethod
    def dividing(cls, df: DataFrame, key: Sequence[str], num_ranges: int) -> KeyRanges:
        """Sample ``df`` to build at most ``num_ranges`` ranges with roughly equal row counts."""
        sample = (
            df.orderBy(F.xxhash64(*df.columns))
            .limit(SAMPLES_PER_RANGE * num_ranges)
            .select(*key)
            .collect()
        )
        sample.sort(key=lambda row: [(value is not None, value) for value in row])
        bounds = (
            tuple(sample[len(sample) * index // num_ranges])
            for index in range(1, num_ranges)
            if sample
        )
        return cls(tuple(key), tuple(dict.fromkeys(bounds)))

    def place(self, df: DataFrame) -> DataFrame:
        """Add ``key_range`` by binary search over the boundaries, and repartition using it as the partition ID."""
        bounds_json = json.dumps([dict(zip(self.key, start)) for start in self.starts])
        bounds = F.from_json(
            F.lit(bounds_json),
            f"array<struct<{', '.join(f'{name}: string' for name in self.key)}>>",
        )
        df = with_columns(df, key_range="0")
        range_index = F.col("key_range")
        for bit in reversed(range(len(self.starts).bit_length())):
            at_or_above_bound = F.get(bounds, range_index + (2**bit - 1)) <= F.struct(
                *self.key
            )
            df = df.withColumn(
                "key_range",
                range_index + F.when(at_or_above_bound, 2**bit).otherwise(0),
            )
        return df.repartitionById(len(self.starts) + 1, "key_range")
