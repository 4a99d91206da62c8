"""Queries over the CSV files submitted by sites, stored as text in the extract's ``export_files`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.plans import layout
from quayside.schemas import EXPORT_FILES, INVENTORY, ORDERS, PRODUCTION
from quayside.sources.extract import read_extract
from quayside.sources.lake import Lake
