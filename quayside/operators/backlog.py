"""Open order ageing and daily backlog per site. ``orders`` is the silver orders table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from quayside.functions.frames import aggregate, with_columns, sum_or_zero, union_all
from quayside.functions.joins import lookup_join, split_by_hot_keys
from quayside.functions.sizing import is_large, repartition_by_key
from quayside.operators.cleaning import DELIVERED
from quayside.operators.promises import find_min_sla_for_targets
from quayside.schemas import DAILY_KEY, SITE_KEY
from quayside.session import checkpointed, run_concurrently

_ORDER_KEY = ("order_id", "order_date")
_BACKLOG_METRICS = (
    "open_orders",
    "open_quantity",
    "overdue_orders",
    "undelivered_orders",
)

# Closing epoch day for undelivered orders, later than any real date.
_UNDELIVERED_DAY_SENTINEL = 2**31 - 1
_CLOSE_DAY_EXPR = (
    f"coalesce(unix_date(actual_delivery_date), {_UNDELIVERED_DAY_SENTINEL})"
)


def _find_delivered_duplicates(orders: DataFrame, undelivered: DataFrame) -> DataFrame:
    """Return the keys of undelivered orders whose delivery is recorded in another row."""
    keys = checkpointed(undelivered.select(*_ORDER_KEY).distinct())
    return lookup_join(
        orders.filter(DELIVERED).select(*_ORDER_KEY), keys, _ORDER_KEY, "left_semi"
    ).distinct()


def compute_order_ageing(orders: DataFrame, report_date: dt.date) -> DataFrame:
    """Return each row without a delivery date, with its age as of ``report_date`` and a ``status``.

    ``usual_lead_days`` and ``limit_days`` are the site's 50th and 95th percentile lead times. The status is
    ``delivered`` if another row of the same order records a delivery, ``unknown`` if the site has no delivery
    history, ``in_transit`` up to ``limit_days``, and ``probably_lost`` after that.
    """
    undelivered = orders.filter(f"NOT {DELIVERED}")
    site_slas = find_min_sla_for_targets(orders.filter("lead_time_days >= 0"), (50, 95))
    site_slas, delivered_keys = run_concurrently(
        orders.sparkSession,
        checkpointed,
        [site_slas, _find_delivered_duplicates(orders, undelivered)],
    )
    enriched = lookup_join(
        lookup_join(undelivered, site_slas, SITE_KEY),
        with_columns(delivered_keys, settled="true"),
        _ORDER_KEY,
    )
    status_expr = """CASE
        WHEN settled THEN 'delivered'
        WHEN sla_days_95 IS NULL THEN 'unknown'
        WHEN age_days <= sla_days_95 THEN 'in_transit'
        ELSE 'probably_lost'
    END"""
    return with_columns(
        enriched, age_days=f"datediff(DATE '{report_date.isoformat()}', order_date)"
    ).selectExpr(
        "order_id",
        *SITE_KEY,
        "order_date",
        "quantity",
        "age_days",
        "sla_days_50 AS usual_lead_days",
        "sla_days_95 AS limit_days",
        f"{status_expr} AS status",
    )


def _compute_backlog_deltas(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Expand each order into one backlog delta row per event: placed, overdue and delivered.

    ``closes`` is the epoch day of delivery. Rows that already have a ``date`` are not orders and pass through.
    """
    df = with_columns(
        df,
        due="IF(requested_delivery_date < order_date, order_date, requested_delivery_date)",
    )
    df = with_columns(
        df,
        overdue=f"IF(unix_date(due) < {_CLOSE_DAY_EXPR}, 1L, 0L)",
        units="BIGINT(quantity)",
    )
    columns = f"date, {', '.join(_BACKLOG_METRICS)}, closes"
    delta_exprs = [
        f"order_date, 1L, units, 0L, IF({DELIVERED}, 0L, 1L), {_CLOSE_DAY_EXPR}",
        "IF(overdue = 1, due, NULL), 0L, 0L, 1L, 0L, NULL",
        "actual_delivery_date, -1L, -units, -overdue, 0L, NULL",
    ]
    if "date" in df.columns:
        delta_exprs.append(columns)
    stack_expr = f"stack({len(delta_exprs)}, {', '.join(delta_exprs)}) AS ({columns})"
    return df.selectExpr(*SITE_KEY, *passthrough_cols, stack_expr).filter(
        "date IS NOT NULL"
    )


def _union_deltas_and_inventory(orders: DataFrame, inventory: DataFrame) -> DataFrame:
    """Union backlog deltas with inventory rows (flagged ``counted``), partitioned by site and sized by row count.

    For large tables, orders are shuffled once and then expanded into deltas. Orders for hot keys are
    pre-aggregated by day.
    """
    backlog_orders = orders.dropna(subset=SITE_KEY).filter(
        f"unix_date(order_date) < {_CLOSE_DAY_EXPR}"
    )
    backlog_orders = backlog_orders.select(
        *SITE_KEY,
        "order_date",
        "requested_delivery_date",
        "actual_delivery_date",
        "quantity",
    )
    order_count = orders.count()
    passthrough_orders, orders_to_aggregate = (
        split_by_hot_keys(backlog_orders, SITE_KEY)
        if is_large(orders.sparkSession, order_count)
        else (backlog_orders.limit(0), backlog_orders)
    )
    daily_deltas = aggregate(
        _compute_backlog_deltas(orders_to_aggregate),
        DAILY_KEY,
        **{metric: f"sum({metric})" for metric in _BACKLOG_METRICS},
        closes="max(closes)",
    )
    stock_counts = inventory.selectExpr(*DAILY_KEY, "stock_level", "true AS counted")
    partitioned = repartition_by_key(
        union_all([passthrough_orders, daily_deltas, stock_counts]),
        SITE_KEY,
        order_count + inventory.count(),
    )
    return _compute_backlog_deltas(partitioned, "stock_level", "counted")


def _add_oldest_open_order_markers(backlog: DataFrame) -> DataFrame:
    """Add a marker row (``counted`` = false) on the date an order date becomes the ``oldest`` with an open order.

    This happens once all earlier orders at the site have been delivered.
    """
    preceding_window = "OVER (PARTITION BY region, product ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    with_marker_day = with_columns(
        backlog, turn=f"greatest(unix_date(date), max(closes) {preceding_window})"
    )
    stack_expr = """stack(2,
        date, counted, NULL,
        IF(turn < closes, date_from_unix_date(turn), NULL), false, IF(turn < closes, date, NULL)
    ) AS (date, counted, oldest)"""
    return with_marker_day.selectExpr(
        *SITE_KEY, "stock_level", *_BACKLOG_METRICS, stack_expr
    ).filter("counted OR oldest IS NOT NULL")


def compute_daily_backlog(orders: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return metrics on open orders (placed but not yet delivered) for each site and date in ``inventory``.

    The metrics are running sums of daily deltas, so the cost per order is independent of how long it stays open.
    ``inventory`` may be raw or silver.
    """
    daily_deltas = aggregate(
        _union_deltas_and_inventory(orders, inventory),
        DAILY_KEY,
        **{metric: sum_or_zero(metric) for metric in _BACKLOG_METRICS},
        closes="max(closes)",
        stock_level="min(stock_level)",
        counted="bool_or(counted)",
    )
    cumulative_window = (
        "OVER (PARTITION BY region, product ORDER BY date ROWS UNBOUNDED PRECEDING)"
    )
    backlog = with_columns(
        daily_deltas,
        **{metric: f"sum({metric}) {cumulative_window}" for metric in _BACKLOG_METRICS},
    )
    markers_first_window = "OVER (PARTITION BY region, product ORDER BY date, counted ROWS UNBOUNDED PRECEDING)"
    with_oldest = with_columns(
        _add_oldest_open_order_markers(backlog),
        oldest=f"max(oldest) {markers_first_window}",
    )
    return with_oldest.filter("counted").selectExpr(
        *DAILY_KEY,
        "stock_level",
        *_BACKLOG_METRICS,
        "IF(open_orders > 0, datediff(date, oldest), NULL) AS oldest_open_days",
    )
