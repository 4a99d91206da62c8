"""Date sets encoded as bitmasks: the calendar is split into 64-day blocks, each stored in one BIGINT.

This turns a date range lookup into an equi-join on the block and one bitwise AND.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quayside.functions.frames import aggregate, with_columns, sum_or_zero
from quayside.functions.joins import split_by_bloom_filter, estimate_false_positives
from quayside.functions.sizing import size_aggregate_shuffle, needs_more_partitions

BLOCK_DAYS = 64


def date_to_block(date_expr: str) -> str:
    """Return SQL for the index of the block containing ``date_expr``."""
    return f"shiftright(unix_date({date_expr}), 6)"


def date_to_bitmask(date_expr: str) -> str:
    """Return SQL for a mask with only the bit for ``date_expr`` set, relative to its block."""
    return f"shiftleft(1L, unix_date({date_expr}) & {BLOCK_DAYS - 1})"


def bit_to_date(block: str, bit: str) -> str:
    """Return SQL for the date at position ``bit`` of ``block``."""
    return f"date_from_unix_date({block} * {BLOCK_DAYS} + {bit})"


def date_range_mask(block: str, start_date: str, end_date: str) -> str:
    """Return SQL for the mask of an inclusive date range within ``block``. The range must overlap the block."""
    block_start = f"{block} * {BLOCK_DAYS}"
    start_mask = f"shiftleft(-1L, greatest(unix_date({start_date}) - {block_start}, 0))"
    end_mask = f"shiftrightunsigned(-1L, greatest({block_start} + {BLOCK_DAYS - 1} - unix_date({end_date}), 0))"
    return f"({start_mask} & {end_mask})"


def last_day(block: str, mask: str) -> str:
    """Return SQL for the latest date in ``mask``, or null if the mask is empty."""
    return f"IF(({mask}) = 0, NULL, {bit_to_date(block, f'length(bin({mask})) - 1')})"


def build_day_masks(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate the dates in ``df`` into a ``days`` bitmask per ``group_cols`` and ``block``."""
    return aggregate(
        with_columns(df, block=date_to_block("date")),
        [*group_cols, "block"],
        days=f"bit_or({date_to_bitmask('date')})",
    )


def build_duplicate_day_masks(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Build a ``days`` bitmask covering all duplicate dates, for each group and ``block`` that has any.

    Dates that occur twice cancel out under XOR. If they account for all surplus rows, the mask contains only them;
    otherwise it contains every date seen in the block. Duplicate rows with a null date get a null block.
    ``surplus`` counts the rows in excess of one per date.
    """
    block_stats_df = aggregate(
        with_columns(
            df,
            block=date_to_block("date"),
            bit=f"coalesce({date_to_bitmask('date')}, 1L)",
        ),
        [*group_cols, "block"],
        row_count="count(*)",
        seen="bit_or(bit)",
        even="bit_or(bit) ^ bit_xor(bit)",
    )
    days_expr = "IF(row_count = bit_count(seen) + bit_count(even), even, seen)"
    masks_df = block_stats_df.selectExpr(
        *group_cols,
        "block",
        f"{days_expr} AS days",
        "row_count - bit_count(seen) AS surplus",
    )
    return masks_df.filter("surplus > 0")


def explode_day_masks(masks_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Explode the masks into one row of ``group_cols`` and ``date`` per set bit."""
    set_bits_df = with_columns(
        masks_df, bit=f"explode(sequence(0, {BLOCK_DAYS - 1}))"
    ).filter("getbit(days, bit) = 1")
    return set_bits_df.selectExpr(*group_cols, f"{bit_to_date('block', 'bit')} AS date")


def split_duplicate_candidates(
    df: DataFrame, group_cols: Sequence[str], row_count: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return candidate duplicates on ``group_cols`` and ``date``, known unique rows, and an estimated candidate count.

    Only the masks are shuffled, with partitions sized for ``row_count`` rows. A very large number of duplicates
    saturates the Bloom filter, in which case the candidates must be counted rather than estimated.
    """
    masks_df = size_aggregate_shuffle(
        build_duplicate_day_masks(df, group_cols), row_count, checkpoint=True
    )
    candidates_df, unique_df = split_by_bloom_filter(
        df, explode_day_masks(masks_df, group_cols), ["date", *group_cols]
    )
    [duplicate_count] = masks_df.selectExpr(
        sum_or_zero("bit_count(days) + surplus")
    ).first()
    estimated_count = duplicate_count + estimate_false_positives(
        df.sparkSession, row_count
    )
    return (
        candidates_df,
        unique_df,
        (
            candidates_df.count()
            if needs_more_partitions(df.sparkSession, estimated_count)
            else estimated_count
        ),
    )
