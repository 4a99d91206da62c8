"""Readers for an extract: a directory of Parquet tables delivered by the source systems."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.sizing import read_parquet
from quayside.schemas import ORDERS, Dataset

_FILE_STEMS = {ORDERS.name: "customer_orders"}


def extract_path(data_dir: str, dataset: Dataset) -> str:
    """Return the path of the Parquet file or directory for ``dataset`` in the extract."""
    return f"{str(data_dir).rstrip('/')}/{_FILE_STEMS.get(dataset.name, dataset.name)}.parquet"


def read_extract(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Read one table of the extract with its declared schema."""
    return read_parquet(spark, dataset.ddl, extract_path(data_dir, dataset))


@dataclass(frozen=True)
class ParquetExtract:
    """A bronze layer source that reads a Parquet extract directly, bypassing CSV ingestion."""

    folder: str

    def read(self, spark: SparkSession, dataset: Dataset) -> DataFrame:
        return read_extract(spark, self.folder, dataset)
