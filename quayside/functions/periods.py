"""Reporting periods. Quarters (Q1 to Q4) combine all years to show seasonality; months are year-specific."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quayside.functions.frames import additive_measures, aggregate, with_columns

GRANULARITIES = ("quarter", "month")

# Output columns that identify a period.
PERIOD = ("granularity", "period")

_PERIOD_LABEL_TEMPLATES = {
    "quarter": "concat('Q', quarter({0}))",
    "month": "format_string('%04d-%02d', year({0}), month({0}))",
}


def period_label(granularity: str, date_expr: str = "date") -> str:
    """Return SQL for the label of the period containing ``date_expr``, such as ``Q3`` or ``2024-03``."""
    if granularity not in _PERIOD_LABEL_TEMPLATES:
        raise ValueError(
            f"granularity must be one of {GRANULARITIES}, not {granularity!r}"
        )
    return f"IF({date_expr} IS NULL, NULL, {_PERIOD_LABEL_TEMPLATES[granularity].format(date_expr)})"


def month_start(date_expr: str = "date") -> str:
    """Return SQL for the first day of the month containing ``date_expr``."""
    return f"trunc({date_expr}, 'MM')"


def month_number(date_expr: str = "date") -> str:
    """Return SQL for the month of ``date_expr`` as an integer such as 202403, or 0 if the date is null."""
    return f"coalesce(year({date_expr}) * 100 + month({date_expr}), 0)"


def aggregate_by_period(
    cells: DataFrame,
    group_cols: Sequence[str],
    granularities: Sequence[str],
    /,
    **measures: str,
) -> DataFrame:
    """Aggregate additive ``measures`` by ``group_cols``, granularity and period.

    ``cells`` is scanned once and pre-aggregated by month; each granularity is rolled up from that result.
    """
    monthly_df = aggregate(
        with_columns(cells, month=month_start()),
        [*group_cols, "month"],
        **additive_measures(cells, measures),
    )
    stack_args = ", ".join(
        f"'{granularity}', {period_label(granularity, 'month')}"
        for granularity in granularities
    )
    labelled_df = monthly_df.selectExpr(
        "*", f"stack({len(granularities)}, {stack_args}) AS (granularity, period)"
    )
    return aggregate(
        labelled_df,
        [*group_cols, *PERIOD],
        **{name: f"sum({name})" for name in measures},
    )


def build_month_filter(df: DataFrame, date_expr: str) -> str:
    """Build a predicate that prunes a month-partitioned table to the months of ``date_expr`` in ``df``."""
    months = sorted(
        month
        for (month,) in df.selectExpr(month_number(date_expr)).distinct().collect()
    )
    return f"month IN ({', '.join(map(str, months))})" if months else "false"
