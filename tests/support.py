"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quayside import schemas
from quayside.queries.statements import statement
from quayside.schemas import Dataset
from quayside.sources.extract import extract_path

DATASETS = (
    *schemas.CORE_DATASETS,
    schemas.ORDER_UPDATES,
    schemas.INVENTORY_UPDATES,
    schemas.EXPORT_FILES,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def sample_extract(scale_factor: str) -> str:
    """Return the directory of a generated sample extract, such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def day(offset: int | None) -> dt.date | None:
    """Convert a day offset to a date, where day 1 is Monday, 1 July 2024."""
    return None if offset is None else dt.date(2024, 6, 30) + dt.timedelta(days=offset)


def timestamp_at(minute: int) -> dt.datetime:
    return dt.datetime(2025, 1, 6, tzinfo=dt.timezone.utc) + dt.timedelta(
        minutes=minute
    )


def make_order(
    order_id, order_day, delivery_day, region="EU", product="A", quantity=10, promise=5
) -> tuple:
    requested_date = None if promise is None else day(order_day + promise)
    return (
        order_id,
        region,
        product,
        day(order_day),
        requested_date,
        day(delivery_day),
        quantity,
    )


def count(on, stock, capacity=100, region="EU", product="A") -> tuple:
    return day(on), region, product, stock, capacity


def output(on, produced, capacity=50, plant="EU-1", region="EU", product="A") -> tuple:
    return day(on), plant, region, product, produced, capacity


def make_arrow_table(dataset: Dataset, rows: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[data_type])
            for column, data_type in dataset.types.items()
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(dataset.columns, row, strict=True)) for row in rows], schema
    )


def make_df(
    spark: SparkSession, dataset: Dataset, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(dataset, rows))


def write_extract(extract_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write a complete extract, using an empty table for each dataset missing from ``tables``."""
    extract_dir.mkdir(parents=True, exist_ok=True)
    for dataset in DATASETS:
        pq.write_table(
            make_arrow_table(dataset, tables.get(dataset.name, [])),
            extract_path(str(extract_dir), dataset),
        )
    return str(extract_dir)


def run_sql(extract_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the tables of an extract."""
    with duckdb.connect() as connection:
        for dataset in DATASETS:
            path = extract_path(extract_dir, dataset)
            connection.read_parquet(path).create_view(Path(path).stem)
        return pa.table(connection.sql(sql))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples in a deterministic order, with nulls last."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
    return left == right


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(
    actual: DataFrame | pa.Table, query_name: str, extract_dir: str
) -> None:
    assert_tables_equal(actual, run_sql(extract_dir, statement(query_name)))
