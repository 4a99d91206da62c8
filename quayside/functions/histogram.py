"""Exact equal-width histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quayside.functions.frames import aggregate, union_all
from quayside.functions.rounding import TOLERANCE
from quayside.session import checkpointed


def compute_histogram(df: DataFrame, value_expr: str, num_bins: int) -> DataFrame:
    """Count the non-null values of the SQL expression ``value_expr`` in equal-width bins from its min to max.

    Empty bins are included. Each bin includes its lower edge, and the last also includes its upper edge.
    A single distinct value gets a range of width 1 centred on it. With no values, the result is empty.
    """
    if num_bins < 1:
        raise ValueError("a histogram needs at least one bin")
    values_df = df.selectExpr(f"CAST({value_expr} AS DOUBLE) AS value").filter(
        "value IS NOT NULL"
    )
    value_counts_df = checkpointed(
        aggregate(values_df, ["value"], row_count="count(*)")
    )
    low, high, distinct_count = aggregate(
        value_counts_df, low="min(value)", high="max(value)", values="count(*)"
    ).first()
    if distinct_count < 2:
        low, high = (low or 0.0) - 0.5, (high or 0.0) + 0.5

    def edge_expr(index: str) -> str:
        return f"IF({index} = {num_bins}, {high!r}D, {low!r}D + ({index}) * {high - low!r}D / {num_bins})"

    bin_expr = f"(value - {low!r}D + {TOLERANCE!r}D) * {num_bins} / {high - low!r}D"
    binned_df = value_counts_df.selectExpr(
        f"least(CAST({bin_expr} AS INT), {num_bins - 1}) AS bin", "row_count"
    )
    all_bins_df = df.sparkSession.range(
        0, num_bins if distinct_count else 0, numPartitions=1
    )
    zero_counts_df = all_bins_df.selectExpr("CAST(id AS INT) AS bin", "0L AS row_count")
    counts_df = aggregate(
        union_all([binned_df, zero_counts_df]), ["bin"], row_count="sum(row_count)"
    )
    return counts_df.selectExpr(
        "bin",
        f"{edge_expr('bin')} AS lower_edge",
        f"{edge_expr('bin + 1')} AS upper_edge",
        "row_count",
    )
