"""Helpers for building small test corpora. All texts defined here are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import sample_extract

SYLLABLES = {
    "aa": "ka lo mi nu pe sa ti".split(),
    "bb": "brü scht ößl kräf zwi tzu".split(),
    "cc": "да не ко ру жи вы".split(),
}

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row hash page bits cell text_sha256 keep_id kept size copies draw source_key target weight col found score "
    "id component_id signature bucket _rank words position window license spans start length offset sequence_id "
    "label terms payload digest original"
).split()


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column; empty, blank, very long and duplicate texts; and a duplicate row."""
    return [
        (1, None, "aa", "web"),
        (2, "", "aa", "web"),
        (3, " \t\r\n", None, "web"),
        (4, "12 34 !!", "aa", None),
        (5, generate_text(5, 60_000), "aa", "books"),
        (6, "x" * 150_000, None, "books"),
        (7, generate_text(7, 50, "bb"), "bb", "web"),
        (7, generate_text(7, 50, "bb"), "bb", "web"),
        (-8, generate_text(7, 50, "bb"), "bb", ""),
        (None, generate_text(9, 40, "cc"), "cc", "web"),
        (2**62, "\x00\U0001f96b\u00a0é", None, None),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a repartitioned DataFrame from rows of doc_id, text and optionally lang and source."""
    schema = pa.schema(
        [
            ("doc_id", pa.int64()),
            ("text", pa.string()),
            ("lang", pa.string()),
            ("source", pa.string()),
        ]
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def make_edge_case_documents_df(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))


def run_sample_sql(sql: str, scale_factor: str = "sf0.01") -> pa.Table:
    """Run DuckDB SQL over the corpus tables of a sample extract."""
    with duckdb.connect() as connection:
        for table in ("documents", "labels", "embeddings", "pages"):
            connection.read_parquet(
                str(Path(sample_extract(scale_factor), f"{table}.parquet"))
            ).create_view(table)
        return pa.table(connection.sql(sql))
