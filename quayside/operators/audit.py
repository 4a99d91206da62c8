"""Reconcile inventory counts against production and demand."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quayside.functions.frames import aggregate, with_columns, sum_or_zero, union_all
from quayside.schemas import DAILY_KEY, SITE_KEY

_SITE_WINDOW = "PARTITION BY region, product ORDER BY date"
_MOVEMENT_MEASURES = {
    "produced": sum_or_zero("produced_quantity"),
    "demand": sum_or_zero("quantity"),
    "reported_days": "count(produced_quantity)",
}


def find_inventory_discrepancies(
    orders: DataFrame, production: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Return stock counts that differ from the site's previous count plus production minus demand since then.

    A count is checked only if production is known for every day since the previous count. ``site_rank`` ranks
    each site's rows by descending absolute difference, then date. ``production`` must be silver; the other
    inputs may be raw.
    """
    events = [
        orders.selectExpr("order_date AS date", *SITE_KEY, "quantity"),
        production.select(*DAILY_KEY, "produced_quantity"),
        inventory.select(*DAILY_KEY, "stock_level"),
    ]
    daily_totals = aggregate(
        union_all(events),
        DAILY_KEY,
        stock_level="min(stock_level)",
        **_MOVEMENT_MEASURES,
    )
    running_total_exprs = {
        name: f"sum({name}) OVER ({_SITE_WINDOW} ROWS UNBOUNDED PRECEDING)"
        for name in _MOVEMENT_MEASURES
    }
    intervals = with_columns(
        with_columns(daily_totals, **running_total_exprs).filter(
            "stock_level IS NOT NULL"
        ),
        previous_date=f"lag(date) OVER ({_SITE_WINDOW})",
        previous_stock=f"lag(stock_level) OVER ({_SITE_WINDOW})",
        **{
            name: f"{name} - lag({name}) OVER ({_SITE_WINDOW})"
            for name in _MOVEMENT_MEASURES
        },
    ).filter("reported_days = datediff(date, previous_date)")
    compared = with_columns(
        intervals, expected_stock="previous_stock + produced - demand"
    ).selectExpr(
        *DAILY_KEY,
        "previous_date",
        "previous_stock",
        "produced",
        "demand",
        "expected_stock",
        "stock_level",
        "stock_level - expected_stock AS difference",
    )
    rank_expr = "row_number() OVER (PARTITION BY region, product ORDER BY abs(difference) DESC, date)"
    return with_columns(compared.filter("difference <> 0"), site_rank=rank_expr)
