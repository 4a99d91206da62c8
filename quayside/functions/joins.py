"""Skew-aware joins between a lookup table and row-level data that cannot be pre-aggregated.

A single join key may account for a large share of the rows. Small lookup tables are broadcast to avoid a shuffle.
Otherwise, rows that cannot match and rows with hot keys bypass the shuffle, and only the rest are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.frames import aggregate, with_columns, union_all
from quayside.functions.sizing import (
    get_conf_bytes,
    size_aggregate_shuffle,
    needs_more_partitions,
    repartition_by_key,
)
from quayside.session import checkpointed

# Session config: approximate row count at which a key is considered hot and bypasses the shuffle.
HOT_KEY_ROWS_SETTING = "spark.quayside.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# Caps the size of hot key broadcasts. Any key beyond the cap has under 1/5000 of the rows and is shuffled.
MAX_HOT_KEYS = 5_000

# Spark compares compressed file sizes to its broadcast threshold, so measured uncompressed sizes may be larger.
BROADCAST_EXPANSION_FACTOR = 4

# Expected number of sampled rows for a key exactly at the hot key threshold.
_SAMPLES_PER_HOT_KEY = 100

# The Bloom filter uses one 64-bit word per four keys, for a false positive rate of about 1 in 200.
_KEYS_PER_WORD = 4
_ROWS_PER_FALSE_POSITIVE = 200

# Caps the size of the broadcast Bloom filter. Above eight million keys, more false positives reach the exact join.
MAX_FILTER_WORDS = 2**21


def _null_safe_join_condition(key: Sequence[str]) -> Column:
    return F.expr(" AND ".join(f"ours.{column} <=> theirs.{column}" for column in key))


def null_safe_semi_join(
    left_df: DataFrame, right_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left_df`` whose ``key`` is in ``right_df``, using null-safe equality."""
    return left_df.alias("ours").join(
        right_df.alias("theirs"), _null_safe_join_condition(key), "left_semi"
    )


def null_safe_anti_join(
    left_df: DataFrame, right_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left_df`` whose ``key`` is not in ``right_df``, using null-safe equality."""
    return left_df.alias("ours").join(
        right_df.alias("theirs"), _null_safe_join_condition(key), "left_anti"
    )


def _get_broadcast_limit(spark: SparkSession) -> int:
    return BROADCAST_EXPANSION_FACTOR * get_conf_bytes(
        spark, "spark.sql.autoBroadcastJoinThreshold"
    )


def _value_bytes(column: str, kind: str) -> str:
    """Return SQL for the byte size of a string, binary, array of fixed-width elements, or fixed-width value."""
    if kind in ("string", "binary"):
        return f"8L + coalesce(octet_length({column}), 0)"
    return (
        f"8L + 8L * coalesce(array_size({column}), 0)"
        if kind.startswith("array")
        else "8L"
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the measured (not estimated) size of ``df`` is within the session's broadcast limit."""
    limit = _get_broadcast_limit(df.sparkSession)
    row_bytes = " + ".join(_value_bytes(column, kind) for column, kind in df.dtypes)
    return (
        limit >= 0
        and df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0] <= limit
    )


def with_join_hint(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored or checkpointed ``df`` if it fits, and a sort-merge hint otherwise.

    Spark estimates from file size, so it mistakes millions of well-compressed rows for a small table.
    """
    return F.broadcast(df) if fits_broadcast(df) else df.hint("merge")


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches against a stored or checkpointed ``lookup_df``.

    Uses a broadcast Bloom filter on ``key``, so ``df`` is not shuffled and equal keys stay together. Nulls match nulls.
    All rows are possible matches if broadcasts are disabled, or if the key types differ and so hash differently.
    """
    if (
        _get_broadcast_limit(df.sparkSession) < 0
        or df.select(*key).dtypes != lookup_df.select(*key).dtypes
    ):
        return df, df.limit(0)
    hash_expr = f"xxhash64({', '.join(key)})"
    key_count = lookup_df.count()
    word_index = f"pmod(shiftright(_hash, 24), {min(key_count // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS)})"
    bitmask = " | ".join(
        f"shiftleft(1L, INT(shiftright(_hash, {shift}) & 63))"
        for shift in range(0, 24, 6)
    )
    hashed_keys_df = with_columns(
        lookup_df.selectExpr(f"{hash_expr} AS _hash"), _word=word_index
    )
    bloom_df = size_aggregate_shuffle(
        aggregate(hashed_keys_df, ["_word"], _bits=f"bit_or({bitmask})"),
        key_count,
        checkpoint=True,
    )
    probed_df = with_columns(df, _hash=hash_expr).join(
        F.broadcast(bloom_df), F.expr(f"_word = {word_index}"), "left"
    )
    might_contain = f"(({bitmask}) & ~coalesce(_bits, 0L)) = 0"
    return probed_df.filter(might_contain).select(*df.columns), probed_df.filter(
        f"NOT {might_contain}"
    ).select(*df.columns)


def estimate_false_positives(spark: SparkSession, row_count: int) -> int:
    """Estimate the number of false positives from ``split_by_bloom_filter`` on ``row_count`` rows."""
    return (
        row_count
        if _get_broadcast_limit(spark) < 0
        else row_count // _ROWS_PER_FALSE_POSITIVE
    )


def prefiltered_anti_join(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Run ``null_safe_anti_join`` against a stored ``lookup_df`` of any size, shuffling at most the possible matches."""
    if fits_broadcast(lookup_df):
        return null_safe_anti_join(df, F.broadcast(lookup_df), key)
    candidates_df, unmatched_df = split_by_bloom_filter(df, lookup_df, key)
    return null_safe_anti_join(candidates_df, lookup_df.hint("merge"), key).unionByName(
        unmatched_df
    )


def find_hot_keys(df: DataFrame, key: Sequence[str]) -> DataFrame | None:
    """Return the most frequent values of ``key`` as a small materialized DataFrame, or None if no key is hot.

    Frequencies are estimated from a sample. They affect only the execution strategy, never the result.
    """
    spark = df.sparkSession
    threshold = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    min_samples = min(_SAMPLES_PER_HOT_KEY, threshold)
    keys_df = df.select(*key)
    counts_df = keys_df.sample(min_samples / threshold, seed=0).groupBy(*key).count()
    hot_keys = (
        counts_df.filter(f"count >= {min_samples}")
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
        .collect()
    )
    if not hot_keys:
        return None
    arrow_table = pa.table(
        {column: [row[column] for row in hot_keys] for column in key}
    )
    return spark.createDataFrame(arrow_table, keys_df.schema)


def split_by_hot_keys(df: DataFrame, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with regular keys and rows with hot keys, without shuffling it."""
    hot_keys_df = find_hot_keys(df, key)
    if hot_keys_df is None:
        return df, df.limit(0)
    return null_safe_anti_join(df, F.broadcast(hot_keys_df), key), null_safe_semi_join(
        df, F.broadcast(hot_keys_df), key
    )


def reduce_by_key(
    df: DataFrame,
    key: Sequence[str],
    row_count: int,
    reduce_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``reduce_fn``, which returns one row per ``key``, with partitions sized for about ``row_count`` rows.

    A hot key would skew one partition, so its rows skip the repartition and are reduced map-side.
    """
    if not needs_more_partitions(df.sparkSession, row_count):
        return reduce_fn(df)
    regular_df, hot_df = split_by_hot_keys(df, key)
    return reduce_fn(repartition_by_key(regular_df, key, row_count)).unionByName(
        reduce_fn(hot_df)
    )


def _merge_join(
    df: DataFrame, lookup_df: DataFrame, key: list[str], how: str, row_count: int
) -> DataFrame:
    if needs_more_partitions(df.sparkSession, row_count):
        df = repartition_by_key(df, key, row_count)
        lookup_df = repartition_by_key(lookup_df, key, row_count)
    return df.join(lookup_df.hint("merge"), key, how)


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "left",
    row_count: int = 0,
) -> DataFrame:
    """Run a skew-aware ``df.join(lookup_df, key, how)`` for a large ``lookup_df`` with at most one row per key.

    Rows with hot keys are broadcast-joined to their few lookup rows to avoid a shuffle.
    All other rows use a sort-merge join. ``how`` is inner, left, left_semi or left_anti.
    An approximate ``row_count``, if given, determines the partition count of the sort-merge join.
    """
    key = list(key)
    hot_keys_df = find_hot_keys(df, key)
    if hot_keys_df is None:
        return _merge_join(df, lookup_df, key, how, row_count)
    hot_keys_df = F.broadcast(hot_keys_df)
    lookup_df = checkpointed(lookup_df)
    hot_joined_df = null_safe_semi_join(df, hot_keys_df, key).join(
        F.broadcast(null_safe_semi_join(lookup_df, hot_keys_df, key)), key, how
    )
    regular_joined_df = _merge_join(
        null_safe_anti_join(df, hot_keys_df, key), lookup_df, key, how, row_count
    )
    return hot_joined_df.unionByName(regular_joined_df)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "left",
    row_count: int = 0,
) -> DataFrame:
    """Like ``skew_join``, for a ``lookup_df`` of any size. It is measured first, so pass a stored or checkpointed one.

    By default, Spark only learns the size of a computed table after it has also shuffled ``df``.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(key), how)
    candidates_df, unmatched_df = split_by_bloom_filter(df, lookup_df, key)
    joined_df = skew_join(candidates_df, lookup_df, key, how, row_count)
    return (
        union_all([joined_df, unmatched_df])
        if how in ("left", "left_anti")
        else joined_df
    )
