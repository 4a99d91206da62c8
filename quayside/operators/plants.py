"""Plant capacity utilization. Means weight each day equally and exclude days without a valid capacity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quayside.functions.frames import aggregate
from quayside.functions.matrix import pivot_with_other
from quayside.functions.rounding import mean_ratio, percent_of_rows


def _mean_utilization_expr(digits: int) -> str:
    return mean_ratio("produced_quantity", "production_capacity", digits)


def by_product(production: DataFrame) -> DataFrame:
    """Return mean utilization and the percentage of days over capacity per plant and product, from silver production."""
    return aggregate(
        production,
        ["plant", "product"],
        avg_utilization=_mean_utilization_expr(3),
        over_capacity_pct=percent_of_rows("over_capacity", 1),
    )


def summarize_by_site(daily_df: DataFrame) -> DataFrame:
    """Return capacity utilization per plant and supplied site, excluding rows with a null plant."""
    return aggregate(
        daily_df.filter("plant IS NOT NULL"),
        ["plant", "region", "product"],
        days="count(*)",
        avg_utilization=_mean_utilization_expr(4),
        over_capacity_days="count_if(over_capacity)",
        over_capacity_pct=percent_of_rows("over_capacity", 2),
    )


def build_product_plant_matrix(
    production: DataFrame, plants: Sequence[str], digits: int = 3
) -> DataFrame:
    """Pivot mean utilization to one row per product and one column per listed plant, grouping the rest as ``other_plants``."""
    utilization_expr = _mean_utilization_expr(digits)
    return pivot_with_other(
        production,
        down="product",
        across="plant",
        shown=plants,
        rest="other_plants",
        measure=utilization_expr,
    )
