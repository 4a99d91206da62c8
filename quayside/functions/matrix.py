"""Pivot tables with caller-specified columns, so the column count never depends on the data."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

from quayside.functions.frames import aggregate, with_columns, sql_string_literal


def pivot_with_other(
    df: DataFrame,
    *,
    down: str,
    across: str,
    shown: Sequence[str],
    rest: str,
    measure: str,
    prefix: str = "",
) -> DataFrame:
    """Pivot the aggregate ``measure`` into one row per ``down`` and one column per ``shown`` value of ``across``.

    All other values, including null, are grouped into the column ``rest``. A shown value such as ``EU-1``
    becomes the column ``<prefix>eu_1``. Combinations with no rows are null.
    """
    column_names = [prefix + re.sub(r"\W+", "_", value.lower()) for value in shown] + [
        rest
    ]
    if len(set(column_names)) < len(column_names):
        raise ValueError(f"the values shown give clashing column names: {column_names}")
    slot_expr = str(len(shown))
    if shown:
        when_clauses = " ".join(
            f"WHEN {sql_string_literal(value)} THEN {index}"
            for index, value in enumerate(shown)
        )
        slot_expr = f"CASE {across} {when_clauses} ELSE {slot_expr} END"
    aggregated_df = aggregate(
        with_columns(df, slot=slot_expr), [down, "slot"], entry=measure
    )
    pivot_exprs = {
        name: f"max(IF(slot = {index}, entry, NULL))"
        for index, name in enumerate(column_names)
    }
    return aggregate(aggregated_df, [down], **pivot_exprs)
