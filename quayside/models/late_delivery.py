"""Predict the probability of late delivery as of the order date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from quayside.functions.frames import aggregate, with_columns
from quayside.functions.joins import skew_join, lookup_join
from quayside.models.logistic import fit_logistic, season_features, discretize
from quayside.operators.promises import DEFAULT_SLA_DAYS
from quayside.schemas import SITE_KEY
from quayside.session import checkpointed

# Weight of the regional prior: above this many orders, a site's own late rate outweighs its region's.
_PRIOR_ORDERS = 30

# Quantities outside this range are data entry errors, so the order size is treated as missing.
_IS_VALID_QUANTITY = "quantity BETWEEN 1 AND 1000000"

_FEATURES = {
    "site_record": discretize(
        "ln(late_rate / (1 - late_rate))", -4, 4, 0.25, missing=0
    ),
    "no_site": "IF(late_rate IS NULL, 1D, 0D)",
    "no_count": "IF(warehouse_utilization IS NULL, 1D, 0D)",
    "stock_fill": discretize("warehouse_utilization", -0.2, 1.2, 0.1, missing=0.5),
    "log_promise": discretize(
        f"ln(greatest(coalesce(promise, {DEFAULT_SLA_DAYS}), 0.5))",
        -1,
        4,
        0.1,
        missing=0,
    ),
    "log_size": discretize(
        f"IF({_IS_VALID_QUANTITY}, ln(quantity), NULL)", 0, 14, 0.25, missing=0
    ),
    "no_size": f"IF({_IS_VALID_QUANTITY}, 0D, 1D)",
    **season_features("order_date"),
}


def _compute_site_late_rates(labeled_orders: DataFrame, train_filter: str) -> DataFrame:
    """Compute each site's training-period late rate, shrunk towards the regional rate. New sites get the regional rate."""
    site_counts = checkpointed(
        aggregate(
            labeled_orders,
            SITE_KEY,
            late_orders=f"count_if(late AND {train_filter})",
            known_orders=f"count_if(late IS NOT NULL AND {train_filter})",
        )
    )
    region_rates = aggregate(
        site_counts,
        ["region"],
        region_rate="(sum(late_orders) + 1) / (sum(known_orders) + 2)",
    )
    smoothed_rate = f"(late_orders + {_PRIOR_ORDERS} * region_rate) / (known_orders + {_PRIOR_ORDERS})"
    return checkpointed(
        lookup_join(site_counts, region_rates, ["region"], "inner").selectExpr(
            *SITE_KEY, f"{smoothed_rate} AS late_rate"
        )
    )


def score_late_deliveries(
    orders: DataFrame, cells: DataFrame, cutoff: dt.date
) -> DataFrame:
    """Train on silver orders placed before ``cutoff``, and score every order placed on or after it.

    Features are the site's late rate before the cutoff, its warehouse utilization on the order date, and the
    order's size, promised lead time and season. The ``late`` label is returned for evaluation and is not a feature.
    """
    train_filter = f"order_date < DATE '{cutoff.isoformat()}'"
    labeled_orders = orders.selectExpr(
        "order_id",
        *SITE_KEY,
        "order_date",
        "quantity",
        "datediff(requested_delivery_date, order_date) AS promise",
        "NOT on_time AS late",
    )
    utilization = cells.selectExpr(
        "date AS order_date", *SITE_KEY, "warehouse_utilization"
    )
    late_rates = _compute_site_late_rates(labeled_orders, train_filter)

    def build_features(date_filter: str) -> DataFrame:
        with_late_rate = lookup_join(
            labeled_orders.filter(date_filter), late_rates, SITE_KEY
        )
        return with_columns(
            skew_join(
                with_late_rate,
                utilization.filter(date_filter),
                ["order_date", *SITE_KEY],
            ),
            **_FEATURES,
        )

    model = fit_logistic(
        build_features(train_filter).filter("late IS NOT NULL"), list(_FEATURES), "late"
    )
    return build_features(f"NOT {train_filter}").selectExpr(
        "order_id",
        *SITE_KEY,
        "order_date",
        "late",
        f"{model.probability} AS late_probability",
    )
