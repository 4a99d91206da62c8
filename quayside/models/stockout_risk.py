"""Predict the probability that an in-stock site has a stockout within the forecast horizon."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from quayside.functions.frames import with_columns
from quayside.functions.sizing import repartition_by_key
from quayside.models.logistic import fit_logistic, season_features, discretize
from quayside.schemas import DAILY_KEY, SITE_KEY
from quayside.session import checkpointed

_FEATURES = {
    "stock_fill": discretize("warehouse_utilization", 0, 1.2, 0.1, missing=0.5),
    "root_cover": discretize(
        "sqrt(try_divide(stock_level, usual_move))", 0, 4, 0.25, missing=4
    ),
    "root_stockout_share": discretize("sqrt(stockout_share)", 0, 1, 0.1, missing=0),
    "log_days_in_stock": discretize("ln(days_in_stock)", 0, 5, 1, missing=5),
    **season_features("date"),
}


def _with_features_and_label(daily_df: DataFrame, horizon_days: int) -> DataFrame:
    """Return in-stock rows with point-in-time site features and the ``runs_out`` label."""
    window_spec = "PARTITION BY region, product ORDER BY date"
    cumulative_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    stock_changes = with_columns(
        repartition_by_key(daily_df, SITE_KEY, daily_df.count()),
        move=f"abs(BIGINT(stock_level) - lag(stock_level) OVER ({window_spec}))",
        stockout_day="IF(stockout_flag, date, NULL)",
    )
    # A site has at most one row per day, so a frame of horizon_days rows covers the horizon.
    next_stockout = f"min(stockout_day) OVER ({window_spec} ROWS BETWEEN 1 FOLLOWING AND {horizon_days:d} FOLLOWING)"
    return stock_changes.selectExpr(
        *DAILY_KEY,
        "stock_level",
        "warehouse_utilization",
        f"avg(move) {cumulative_window} AS usual_move",
        f"avg(INT(stockout_flag)) {cumulative_window} AS stockout_share",
        f"datediff(date, max(stockout_day) {cumulative_window}) AS days_in_stock",
        f"coalesce(datediff({next_stockout}, date) <= {horizon_days:d}, false) AS runs_out",
    ).filter("stock_level > 0")


def score_stockout_risk(
    daily_df: DataFrame, cutoff: dt.date, horizon_days: int = 7
) -> DataFrame:
    """Train on in-stock rows before ``cutoff`` and score those on or after it.

    Training data ends one horizon before the cutoff to avoid leaking later outcomes through the labels.
    ``runs_out`` is returned alongside the risk for evaluation and is not a feature.
    """
    features = with_columns(
        checkpointed(_with_features_and_label(daily_df, horizon_days)), **_FEATURES
    )
    training_end = cutoff - dt.timedelta(days=horizon_days)
    model = fit_logistic(
        features.filter(f"date < DATE '{training_end.isoformat()}'"),
        list(_FEATURES),
        "runs_out",
    )
    scoring_df = features.filter(f"date >= DATE '{cutoff.isoformat()}'")
    return scoring_df.selectExpr(*DAILY_KEY, "runs_out", f"{model.probability} AS risk")
