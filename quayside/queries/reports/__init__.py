"""End-to-end reports. Each writes its figures as tables and returns them in long format, one value per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.slicing import UNFILTERED_SLICE, Slice
from quayside.plans import profiles
from quayside.queries import inputs
from quayside.queries.defaults import MAIN_PLANTS
from quayside.sources.extract import ParquetExtract
from quayside.sources.lake import Lake


def gold_profile_report(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write silver and gold, then the gold profile: OTIF, stock incidents, plant utilization and supply balance."""
    return profiles.profile(
        inputs.build_gold_lake(spark, data_dir, lake_dir), "gold", MAIN_PLANTS
    )
