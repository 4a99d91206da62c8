"""Pipeline that turns raw documents into training sequences using the ``quayside.llm`` operators.

Every stage is a function of ``(spark, docs, sf_dir)``. All but the last return rows of ``docs`` with
their columns unchanged. See each operator for how it handles nulls, unusual text and extra columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.llm import language, mixing, packing
from quayside.llm.exact_dedup import drop_duplicates
from quayside.llm.near_dedup import drop_near_duplicates
from quayside.llm.queries import MIX_CONFIG, read_table
from quayside.session import new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language ID on the corpus's own labels, and drop documents where no language covers at least half."""
    return language.filter_by_language(docs, language.train(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical apart from whitespace, keeping the first."""
    return drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (five-word shingles, similarity threshold 0.8)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the source weights. Repeated documents keep their ``doc_id``."""
    return mixing.mix(docs, MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row into sequences of 1024 tokens. Returns one row per piece, with its ids and position."""
    return packing.explode_pieces(packing.pack(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply the stages to ``documents.parquet`` in ``sf_dir``, and return what the last one wrote.

    Each result is written to a new subfolder of ``output_dir``, by default in the shared folder, and
    read from there by the next stage. A lost executor therefore costs part of one stage at most.
    """
    base_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}.parquet")
        docs = read_table(spark, base_dir, name)
    return docs
