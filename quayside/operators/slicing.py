"""Dashboard filters on region, product and date range."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.frames import aggregate, with_columns, with_summary
from quayside.functions.ordering import with_global_row_number
from quayside.functions.periods import period_label
from quayside.schemas import SITE_KEY
from quayside.session import checkpointed


@dataclass(frozen=True)
class Slice:
    """A filter on regions, products and an inclusive date range.

    None disables a filter. An empty collection matches no rows and does not raise an error.
    """

    regions: Collection[str] | None = None
    products: Collection[str] | None = None
    first_day: dt.date | None = None
    last_day: dt.date | None = None

    def __post_init__(self) -> None:
        if isinstance(self.regions, str) or isinstance(self.products, str):
            raise TypeError(
                "regions and products are collections of codes, or None for all"
            )

    def apply(self, df: DataFrame, date_col: str = "date") -> DataFrame:
        """Filter ``df`` with simple predicates that Spark can push down to the Parquet scans."""
        if self.regions is not None:
            df = df.filter(F.col("region").isin(list(self.regions)))
        if self.products is not None:
            df = df.filter(F.col("product").isin(list(self.products)))
        if self.first_day is not None:
            df = df.filter(f"{date_col} >= DATE '{self.first_day.isoformat()}'")
        if self.last_day is not None:
            df = df.filter(f"{date_col} <= DATE '{self.last_day.isoformat()}'")
        return df


UNFILTERED_SLICE = Slice()


def with_periods(daily_df: DataFrame) -> DataFrame:
    """Add quarter and month label columns."""
    return with_columns(
        daily_df,
        period_quarter=period_label("quarter"),
        period_month=period_label("month"),
    )


def get_filter_options(inventory: DataFrame) -> DataFrame:
    """Return the available regions and products, each numbered in lexicographic order, and the date range."""
    site_date_ranges = aggregate(
        inventory, SITE_KEY, first_day="min(date)", last_day="max(date)"
    )
    unpivoted_df = site_date_ranges.selectExpr(
        "stack(2, 'product', product, 'region', region) AS (dimension, value)", "*"
    )
    options = checkpointed(
        aggregate(
            unpivoted_df,
            ["dimension", "value"],
            first_day="min(first_day)",
            last_day="max(last_day)",
        )
    )
    summary = aggregate(
        options,
        products="count_if(dimension = 'product')",
        min_date="min(first_day)",
        max_date="max(last_day)",
    )
    # Number both dimensions in one pass. Regions sort after products, so they are offset by the product count.
    numbered_options = with_global_row_number(
        options, ["dimension", "value"], "position"
    )
    return with_summary(numbered_options, summary).selectExpr(
        "dimension",
        "value",
        "position - IF(dimension = 'region', products, 0) AS sort_position",
        "min_date",
        "max_date",
    )
