"""Sink helpers that look up the stored rows matching a micro-batch and deduplicate against them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quayside.functions.frames import aggregate, with_columns, union_all
from quayside.functions.joins import null_safe_semi_join, with_join_hint
from quayside.functions.periods import build_month_filter
from quayside.session import checkpointed
from quayside.sources.lake import Commit


def read_matching_rows(
    commit: Commit,
    table: str,
    batch: DataFrame,
    date_column: str,
    key_columns: Sequence[str],
) -> DataFrame:
    """Read the rows of ``table`` that match ``batch`` on the date and key columns, pruning other months."""
    if table not in commit:
        return batch.filter("false")
    keys = checkpointed(batch.select(date_column, *key_columns).distinct())
    return null_safe_semi_join(
        commit.read(table, build_month_filter(keys, date_column)),
        with_join_hint(keys),
        keys.columns,
    )


def append_new_rows(
    commit: Commit, table: str, batch: DataFrame, existing: DataFrame, date_column: str
) -> DataFrame:
    """Append the distinct rows of ``batch`` that are not in ``existing``, and return them.

    The table itself serves as the deduplication state. ``dropDuplicates`` would keep a second copy of it in
    the state store, and would shuffle all duplicates of a row to one task without partial aggregation.
    """
    distinct_rows = aggregate(
        union_all([batch, with_columns(existing, stored="true")]),
        batch.columns,
        stored="bool_or(stored)",
    )
    return commit.append(
        table,
        distinct_rows.filter("stored IS NULL").drop("stored"),
        months_of=date_column,
    )
