"""DataFrame API helpers that take SQL expressions as keyword arguments.

Parsing an expression takes a single JVM call, whereas building the same tree from ``Column``
operators takes several per node; on interactive slices that overhead rivals the query itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import checkpointed


def aggregate(
    df: DataFrame, group_cols: Sequence[str] = (), /, **measures: str
) -> DataFrame:
    """Compute the named aggregates per ``group_cols``, or globally if none are given."""
    return df.groupBy(*group_cols).agg(
        *(F.expr(f"{sql} AS `{name}`") for name, sql in measures.items())
    )


def with_columns(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace the named columns."""
    return df.withColumns({name: F.expr(sql) for name, sql in columns.items()})


def sum_or_zero(expr: str, where: str | None = None) -> str:
    """Return SQL for the sum of ``expr``, optionally filtered by ``where``; 0 if there are no non-null values."""
    return (
        f"coalesce(sum({expr if where is None else f'IF({where}, {expr}, NULL)'}), 0)"
    )


def additive_measures(df: DataFrame, measures: Mapping[str, str]) -> dict[str, str]:
    """Return aggregates for raw or pre-aggregated input: a measure that is already a column of ``df`` is summed."""
    return {
        name: sum_or_zero(name) if name in df.columns else sql
        for name, sql in measures.items()
    }


def sql_string_literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal. Braces are escaped too, or Spark would expand ``${...}``."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", text) + "'"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summary_dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row. Spark computes them concurrently."""
    union_df = union_all(summary_dfs)
    return union_df.selectExpr(
        *(f"max({column}) AS {column}" for column in union_df.columns)
    )


def with_summary(df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Add the columns of the single-row ``summary_df`` to every row, using a scalar subquery."""
    summary_struct = summary_df.selectExpr("struct(*)").scalar()
    return df.withColumn("_summary", summary_struct).selectExpr(
        "* EXCEPT (_summary)", "_summary.*"
    )


def with_global_aggregates(df: DataFrame, /, **measures: str) -> DataFrame:
    """Add aggregates computed over all of ``df`` to each row.

    Equivalent to ``OVER ()``, without shuffling to a single partition or computing ``df`` twice.
    """
    checkpointed_df = checkpointed(df)
    return with_summary(checkpointed_df, aggregate(checkpointed_df, **measures))


def keep_first_per_key(df: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Deduplicate on ``key``, keeping the first row under the SQL ordering ``order_by``.

    Spark also applies the rank limit before the shuffle, so a key with millions of duplicates
    shuffles only one row per input task.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order_by})"
    return with_columns(df, _rank=rank_expr).filter("_rank = 1").drop("_rank")
