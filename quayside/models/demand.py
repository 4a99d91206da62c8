"""Forecast each site's demand one week ahead using exponential smoothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from quayside.functions.frames import aggregate, with_columns, sum_or_zero, union_all
from quayside.schemas import SITE_KEY

# Quantities outside this range are data entry errors. They count as demand but are excluded from the forecast.
_IS_VALID_QUANTITY = "quantity BETWEEN 1 AND 1000000"

# A site with no orders or stock counts for this many days is considered inactive.
_SILENT_DAYS = 3


def _sum_over_history(term: str) -> str:
    return f"aggregate(past, 0D, (sum, seen) -> sum + {term})"


def forecast_weekly_demand(
    orders: DataFrame,
    inventory: DataFrame,
    first_week: dt.date,
    last_week: dt.date,
    memory: float = 0.6,
) -> DataFrame:
    """Return weekly ``demand`` and ``forecast`` from ``first_week`` to ``last_week`` for sites with prior orders.

    The forecast is the site's weekly order rate times its mean order size. The rate drifts, so it is smoothed
    with a weekly decay factor of ``memory``; order size is stable and is averaged over the full history.
    The forecast is 0 once a site that used to report stock counts becomes inactive. Each forecast uses only
    rows dated before its week, and a site's history array holds one entry per week.
    """
    if not 0 < memory < 1 or last_week < first_week:
        raise ValueError(
            "memory must lie between 0 and 1, and last_week may not precede first_week"
        )
    start_date = f"DATE '{first_week.isoformat()}'"
    last_week_idx = (last_week - first_week).days // 7
    order_events = orders.dropna(subset=SITE_KEY).selectExpr(
        "order_date AS date", *SITE_KEY, "quantity", "true AS ordered"
    )
    events = with_columns(
        union_all([order_events, inventory.select("date", *SITE_KEY)]),
        day=f"datediff(date, {start_date})",
    )
    weekly = aggregate(
        with_columns(events, week="floor(day / 7)"),
        [*SITE_KEY, "week"],
        demand=sum_or_zero("quantity"),
        units=sum_or_zero("quantity", where=_IS_VALID_QUANTITY),
        orders=f"count_if({_IS_VALID_QUANTITY})",
        first_day="min(day)",
        last_day="max(day)",
        ordered="bool_or(ordered)",
        counted="bool_or(ordered IS NULL)",
    )
    sites = aggregate(
        weekly,
        SITE_KEY,
        opened="min(first_day)",
        first_order_week="min(IF(ordered, week, NULL))",
        history="sort_array(collect_list(struct(week, demand, units, orders, last_day, counted)))",
    ).filter(f"first_order_week < {last_week_idx}")
    target_weeks = sites.selectExpr(
        "*",
        f"explode(sequence(greatest(first_order_week + 1, 0), {last_week_idx})) AS target",
    )
    with_history = with_columns(
        target_weeks,
        past="filter(history, seen -> seen.week < target)",
        age="target - 1 - floor(opened / 7)",
    )

    weighted_orders = _sum_over_history(
        f"seen.orders * pow({memory}D, target - 1 - seen.week)"
    )
    mean_order_size = f"{_sum_over_history('seen.units')} / greatest({_sum_over_history('seen.orders')}, 1)"
    full_weeks_weight = f"(1 - pow({memory}D, age)) / (1 - {memory}D)"
    opening_week_weight = f"pow({memory}D, age) * (7 - pmod(opened, 7)) / 7"
    is_inactive = f"array_max(past.counted) AND 7 * target - array_max(past.last_day) > {_SILENT_DAYS}"
    return with_history.selectExpr(
        *SITE_KEY,
        f"date_add({start_date}, INT(7 * target)) AS week_start",
        "coalesce(get(filter(history, seen -> seen.week = target), 0).demand, 0) AS demand",
        f"IF({is_inactive}, 0D, {mean_order_size} * {weighted_orders} / ({full_weeks_weight} + {opening_week_weight})) AS forecast",
    )
