"""Default parameters for the built-in queries."""

import datetime as dt

from quayside.operators.slicing import Slice

WESTERN_SLICE = Slice(
    regions=("EU", "LATAM", "NA"),
    first_day=dt.date(2023, 4, 1),
    last_day=dt.date(2024, 9, 30),
)

MAIN_REGIONS = ("APAC", "EU", "LATAM", "NA")
MAIN_PLANTS = ("APAC-1", "EU-1", "LATAM-1", "NA-1")

# The predictive models train on dates before this cutoff and score dates on or after it.
MODEL_CUTOFF = dt.date(2024, 7, 1)
LAST_FORECAST_WEEK = dt.date(2024, 12, 30)

# As-of date for the delivery data in the extract.
REPORT_DAY = dt.date(2025, 1, 5)
