"""Queries that run each operator with production settings on a full table from a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality), ``embeddings``
(vec_id, embedding) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import (
    language,
    licenses,
    mixing,
    packing,
    quality,
    token_counts,
    vector_search,
    warc,
)
from quayside.llm.exact_dedup import find_duplicate_groups
from quayside.llm.near_dedup import SimilarityConfig, find_near_duplicates
from quayside.session import new_scratch_path

MIX_CONFIG = mixing.MixConfig(weights=(1, 2, 3), scale=1.0, max_epochs=3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for membership in ``fold``, using a CRC32 of ``doc_id`` that other tools can reproduce."""
    return F.expr(f"crc32(binary(string(doc_id))) % {num_folds} = {fold}")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized mix with source weights 1, 2, 3, 1, ..."""
    return mixing.compute_repetitions(
        read_table(spark, data_dir, "documents"), MIX_CONFIG
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether the document is kept."""
    return find_duplicate_groups(read_table(spark, data_dir, "documents"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages with a model trained on the three quarters that are not ``held_out``."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(2, 4)
    predictions_df = language.identify_languages(
        docs_df, language.train(docs_df.filter(~is_held_out))
    ).withColumn("held_out", is_held_out)
    return predictions_df.selectExpr(
        "doc_id", "held_out", "lang_pred", "score", "to_json(mixture) AS mixture"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and declared licence, or one with a null ``license`` if it declares none."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.inline_outer("matches")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality by k-NN over labelled documents from the two thirds that are not ``held_out``."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(1, 3)
    labels_df = (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    scores_df = quality.score(docs_df, quality.train(docs_df, labels_df))
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def paragraph_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each paragraph of every document."""
    return token_counts.count_section_tokens(
        read_table(spark, data_dir, "documents")
    ).drop("name")


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster at a Jaccard threshold of 0.85 and whether the document is kept."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(threshold=0.85)
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 50, return the top five other embeddings by inner product."""
    vector_col = vector_search.to_fixed_point("embedding", 256).alias("vector")
    vectors_df = read_table(spark, data_dir, "embeddings").select("vec_id", vector_col)
    return vector_search.top_k(
        vector_search.build_index(vectors_df), vectors_df.filter("vec_id % 50 = 0"), 5
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back, and return metadata for each record.

    Size and digest come from the payload for response records, and from the headers for revisit records.
    """
    output_dir = archive_dir or new_scratch_path(spark, "warc")
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    warc.write_warc(read_table(spark, data_dir, "pages"), output_dir, date=now)
    return warc.read_warc(spark, output_dir).select(
        warc.extract_page_id("record_id").alias("page_id"),
        F.expr(
            "IF(record_type = 'revisit', bigint(http_headers['content-length']), length(payload)) AS payload_bytes"
        ),
        F.expr(
            "IF(record_type = 'revisit', payload_sha1, sha1(payload)) AS payload_digest"
        ),
        "record_type",
        warc.extract_page_id("refers_to").alias("refers_to"),
    )


def piece_checksums(sequences_df: DataFrame) -> DataFrame:
    """Return the position of each piece in the packed sequences, with a CRC32 checksum in place of its token ids."""
    return packing.explode_pieces(sequences_df).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1024-token sequences and return one row per piece."""
    return piece_checksums(packing.pack(read_table(spark, data_dir, "documents")))
