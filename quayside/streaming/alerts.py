"""Stockout and imbalance alerts generated from the inventory stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.frames import aggregate, with_columns, union_all
from quayside.functions.joins import with_join_hint
from quayside.functions.periods import month_number
from quayside.operators.cleaning import OVERFLOW, STOCKOUT
from quayside.operators.imbalance import match_regions
from quayside.schemas import DAILY_KEY, INVENTORY, SITE_KEY
from quayside.session import checkpointed
from quayside.sources.lake import Commit
from quayside.streaming.job import StreamJob
from quayside.streaming.sinks import append_new_rows, read_matching_rows

_STOCK_LEVELS_TABLE = "live/stock_levels"
_STOCKOUT_ALERTS_TABLE = "live/stockout_alerts"
_INCIDENTS_TABLE = "live/stock_incidents"
_IMBALANCE_ALERTS_TABLE = "live/imbalance_alerts"

_OPEN_END_DATE = "DATE '9999-12-31'"


def _read_affected_levels(commit: Commit, stock_counts: DataFrame) -> DataFrame:
    """Read the stored levels of each site in the batch that are valid until its earliest new date or later.

    Levels are partitioned by the month of ``valid_until``, the date of the next count. This finds the level
    preceding a late-arriving count, however old, while pruning earlier months. The result may include a few
    superseded rows; they predate that level and are not modified.
    """
    site_start_dates = checkpointed(
        aggregate(stock_counts, SITE_KEY, since="min(date)")
    )
    [earliest_month] = site_start_dates.selectExpr(
        month_number(f"coalesce(min(since), {_OPEN_END_DATE})")
    ).first()
    levels = commit.read_versions(
        _STOCK_LEVELS_TABLE, f"month >= {earliest_month}"
    ).alias("old")
    join_condition = F.expr(
        "old.region <=> new.region AND old.product <=> new.product AND valid_until >= since"
    )
    return levels.join(
        with_join_hint(site_start_dates).alias("new"), join_condition, "left_semi"
    )


def _merge_with_stored_levels(commit: Commit, stock_counts: DataFrame) -> DataFrame:
    """Return one row per daily key that is ``reported`` in this batch or may be affected by it."""
    stored_levels = stock_counts.selectExpr(
        "*", "date AS valid_until", "STRING(NULL) AS alert", "0 AS _part"
    ).filter("false")
    if _STOCK_LEVELS_TABLE in commit:
        stored_levels = _read_affected_levels(commit, stock_counts)
    # stock_level and valid_until never increase between versions of a key, so min() gives the current value.
    return aggregate(
        union_all([stock_counts, stored_levels]),
        DAILY_KEY,
        reported="bool_or(_part IS NULL)",
        stock_level="min(stock_level)",
        old_level="min(IF(_part IS NULL, NULL, stock_level))",
        old_until="min(valid_until)",
        alerted="coalesce(max_by(alert IS NOT NULL, _part), false)",
    )


def _store_stockout_alerts(commit: Commit, batch: DataFrame) -> None:
    """Upsert new stock counts into the stored levels, and raise, correct or withdraw the affected alerts."""
    stock_counts = batch.filter("stock_level IS NOT NULL").select(
        *DAILY_KEY, "stock_level"
    )
    site_window = "PARTITION BY region, product ORDER BY date"
    timeline = with_columns(
        _merge_with_stored_levels(commit, stock_counts),
        first_new=f"min(IF(reported, date, NULL)) OVER ({site_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 FOLLOWING)",
        turns=f"({STOCKOUT}) <> lag({STOCKOUT}, 1, false) OVER ({site_window})",
        valid_until=f"lead(date, 1, {_OPEN_END_DATE}) OVER ({site_window})",
    )
    # The level preceding a site's first new count may get a new valid_until, but keeps its existing alert.
    affected = with_columns(
        timeline.filter("first_new IS NOT NULL"),
        alerts="IF(date < first_new, alerted, turns)",
    )
    changed = affected.filter(
        "NOT (stock_level <=> old_level AND valid_until <=> old_until AND alerts = alerted)"
    )
    levels = changed.selectExpr(
        *DAILY_KEY,
        "stock_level",
        "valid_until",
        f"IF(alerts, IF({STOCKOUT}, 'stockout', 'recovered'), NULL) AS alert",
        "alerted AND NOT alerts AS withdrawn",
    )
    alert_updates = commit.upsert(
        _STOCK_LEVELS_TABLE, levels, DAILY_KEY, months_of="valid_until"
    ).filter("alert IS NOT NULL OR withdrawn")
    commit.upsert(
        _STOCKOUT_ALERTS_TABLE,
        alert_updates.select(*SITE_KEY, "date", "alert", "stock_level", "withdrawn"),
        DAILY_KEY,
    )


def _filter_active_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.filter("NOT withdrawn").drop("withdrawn")


def _store_imbalance_alerts(commit: Commit, batch: DataFrame) -> None:
    """Record new stockouts and overflows, and append an alert for each pair with at least one new incident."""
    flagged = batch.filter(f"{STOCKOUT} OR {OVERFLOW}")
    unpivoted = flagged.selectExpr(
        *DAILY_KEY,
        f"stack(2, false, {STOCKOUT}, true, {OVERFLOW}) AS (overflow, occurred)",
    )
    incidents = unpivoted.filter("occurred").drop("occurred")
    existing = checkpointed(
        read_matching_rows(commit, _INCIDENTS_TABLE, incidents, "date", ["product"])
    )
    inserted = append_new_rows(commit, _INCIDENTS_TABLE, incidents, existing, "date")
    alerts = union_all(
        [
            match_regions(
                inserted.filter("overflow"),
                union_all([existing, inserted]).filter("NOT overflow"),
            ),
            match_regions(existing.filter("overflow"), inserted.filter("NOT overflow")),
        ]
    )
    commit.append(
        _IMBALANCE_ALERTS_TABLE,
        alerts.select("date", "product", "overflow_region", "stockout_region"),
    )


STOCKOUT_ALERTS = StreamJob(
    _STOCKOUT_ALERTS_TABLE,
    INVENTORY,
    store=_store_stockout_alerts,
    present=_filter_active_alerts,
)
IMBALANCE_ALERTS = StreamJob(
    _IMBALANCE_ALERTS_TABLE, INVENTORY, store=_store_imbalance_alerts
)
