"""Tables that follow the order stream and the order change feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quayside.functions.frames import aggregate, with_columns, union_all
from quayside.functions.joins import null_safe_semi_join, with_join_hint
from quayside.functions.rounding import percent_of_rows
from quayside.operators.cleaning import silver_orders
from quayside.operators.obt import aggregate_daily_orders
from quayside.schemas import DAILY_KEY, ORDER_UPDATES, ORDERS, Dataset
from quayside.session import checkpointed
from quayside.sources.lake import Commit
from quayside.streaming.job import StreamJob, Transform
from quayside.streaming.sinks import append_new_rows, read_matching_rows

WINDOW_WEEKS = 4

_DISTINCT_ORDERS_TABLE = "live/orders"
_ORDER_STATE_TABLE = "live/order_state"
_ORDER_MESSAGES_TABLE = "live/order_messages"

_NON_KEY_COLUMNS = [column for column in ORDERS.columns if column not in ORDERS.key]

# The day in UTC, so that a message and its copy get the same one in any session.
_CHANGE_DATE_EXPR = "date_from_unix_date(INT(floor(unix_seconds(changed_at) / 86400)))"


def rolling_otif(orders: DataFrame) -> DataFrame:
    """Each region's OTIF over windows of four weeks, one starting every Monday.

    The windows are worked out on dates. Spark's time windows would tie them to a time zone.
    """
    mondays = ", ".join(
        f"date_sub(order_date, weekday(order_date) + {7 * back})"
        for back in range(WINDOW_WEEKS)
    )
    return aggregate(
        with_columns(silver_orders(orders), window_start=f"explode(array({mondays}))"),
        ["window_start", "region"],
        total_orders="count(*)",
        on_time_orders="count_if(on_time)",
        otif_pct=percent_of_rows("on_time", 1),
    )


def _store_order_states(commit: Commit, batch: DataFrame) -> None:
    """Log the messages that have not been seen, and fold them into the state of just their orders."""
    messages = with_columns(batch, sent_on=_CHANGE_DATE_EXPR)
    known = read_matching_rows(
        commit, _ORDER_MESSAGES_TABLE, messages, "sent_on", ORDER_UPDATES.key
    )
    versions = with_columns(
        append_new_rows(commit, _ORDER_MESSAGES_TABLE, messages, known, "sent_on"),
        updates="BIGINT(NULL)",
    )
    if _ORDER_STATE_TABLE in commit:
        changed = with_join_hint(checkpointed(versions.select(*ORDERS.key).distinct()))
        versions = union_all(
            [
                versions,
                null_safe_semi_join(
                    commit.read_versions(_ORDER_STATE_TABLE), changed, ORDERS.key
                ),
            ]
        )
    # An order's latest message and its count only ever rise, so replaced states need not be weeded out.
    states = aggregate(
        versions,
        ORDERS.key,
        latest=f"max(struct(changed_at, update_id, {', '.join(_NON_KEY_COLUMNS)}))",
        updates="count_if(updates IS NULL) + coalesce(max(updates), 0)",
    )
    commit.upsert(
        _ORDER_STATE_TABLE,
        states.select(*ORDERS.key, "latest.*", "updates"),
        ORDERS.key,
    )


def _get_latest_order_states(stored: DataFrame) -> DataFrame:
    """Each order as its latest message left it, and how many different messages it has had."""
    return stored.selectExpr(
        *ORDERS.columns,
        "update_id AS last_update_id",
        "updates",
        "actual_delivery_date IS NOT NULL AS delivered",
        "actual_delivery_date <= requested_delivery_date AS on_time",
    )


def _store_distinct_orders(commit: Commit, batch: DataFrame) -> None:
    rows = silver_orders(batch)
    known = read_matching_rows(
        commit, _DISTINCT_ORDERS_TABLE, rows, "order_date", ORDERS.key
    )
    append_new_rows(commit, _DISTINCT_ORDERS_TABLE, rows, known, "order_date")


def _build_upsert_job(
    table: str, source: Dataset, transform: Transform, key: Sequence[str]
) -> StreamJob:
    return StreamJob(
        table,
        source,
        lambda commit, changed: commit.upsert(table, changed, key),
        transform,
    )


DAILY_ORDERS = _build_upsert_job(
    "live/daily_orders",
    ORDERS,
    lambda orders: aggregate_daily_orders(silver_orders(orders)),
    DAILY_KEY,
)
ROLLING_OTIF = _build_upsert_job(
    "live/rolling_otif", ORDERS, rolling_otif, ["window_start", "region"]
)
ORDER_STATE = StreamJob(
    _ORDER_STATE_TABLE,
    ORDER_UPDATES,
    store=_store_order_states,
    present=_get_latest_order_states,
)
DISTINCT_ORDERS = StreamJob(
    _DISTINCT_ORDERS_TABLE, ORDERS, store=_store_distinct_orders
)
