"""Tests for exact deduplication and its Bloom prefilter."""

from __future__ import annotations

import hashlib

import pytest

from quayside.llm import queries, statements
from quayside.llm.bloom import build_bloom_filter, bloom_anti_join
from quayside.llm.exact_dedup import drop_duplicates, find_duplicate_groups
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents_df,
    run_sample_sql,
)
from tests.support import assert_tables_equal, collect_sorted_rows
from tests.work import measured


def test_query_matches_reference_sql(spark, sample):
    assert_tables_equal(
        queries.exact_dedup(spark, sample), run_sample_sql(statements.EXACT_DEDUP)
    )


def test_normalises_only_ascii_whitespace_runs(spark):
    texts = [
        "a b",
        "a\tb",
        "a \r\n\x0b\x0c b",
        "a b ",
        "a b\n",
        "A b",
        "a\u00a0b",
        "ab",
    ]
    groups = collect_sorted_rows(
        find_duplicate_groups(make_documents_df(spark, enumerate(texts)))
    )
    assert [row[1:3] for row in groups] == [
        (0, 3),
        (0, 3),
        (0, 3),
        (3, 2),
        (3, 2),
        (5, 1),
        (6, 1),
        (7, 1),
    ]
    assert groups[2][4] == hashlib.sha256(b"a b").hexdigest()


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents_df(spark)
    results = {
        row[0]: row[1:4] for row in collect_sorted_rows(find_duplicate_groups(docs))
    }
    assert (results[1], results[2], results[3]) == (
        (1, 2, True),
        (1, 2, False),
        (3, 1, True),
    )
    assert (results[7], results[-8], results[None]) == (
        (-8, 3, False),
        (-8, 3, True),
        (None, 1, True),
    )
    assert_tables_equal(
        drop_duplicates(docs), docs.filter("doc_id IS NULL OR doc_id NOT IN (2, 7)")
    )


def test_handles_empty_input(spark):
    assert (
        find_duplicate_groups(make_documents_df(spark, [])).isEmpty()
        and drop_duplicates(make_documents_df(spark, [])).isEmpty()
    )


@pytest.mark.usefixtures("as_if_large")
def test_saturated_filter_and_hot_key_do_not_affect_results(spark):
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 1, 'hot', string(id)) AS text"
    )
    groups = (
        find_duplicate_groups(docs, max_filter_bytes=1)
        .groupBy("group_size", "kept")
        .count()
    )
    assert collect_sorted_rows(groups) == [
        (1, True, 40_000),
        (20_000, False, 19_999),
        (20_000, True, 1),
    ]
    assert drop_duplicates(docs, max_filter_bytes=1).count() == 40_001


def test_bloom_filter_matches_all_duplicate_keys_with_few_false_positives(spark):
    keys = spark.range(130_000).selectExpr("IF(id < 2000, id div 2, id) AS key")
    candidates, unique_keys = build_bloom_filter(keys, "key", at_least=2).split(keys)
    assert (
        unique_keys.filter("key < 1000").isEmpty()
        and candidates.count() + unique_keys.count() == 130_000
    )
    assert candidates.count() < 2000 + 1300


def test_unique_texts_are_not_shuffled(spark):
    text_expr = "array_join(transform(sequence(1, 60), n -> sha1(concat(id, '/', n))), ' ') AS text"
    docs = spark.range(2000).selectExpr("id AS doc_id", text_expr)
    with measured(spark) as metrics:
        assert len(drop_duplicates(docs).toArrow()) == 2000
    assert metrics.shuffle_bytes < 0.05 * 2000 * 60 * 40


def test_bloom_anti_join_drops_matching_keys(spark):
    assert (
        bloom_anti_join(spark.range(1000), spark.range(0, 2000, 4), "id").count() == 750
    )


def test_rows_with_duplicate_or_null_ids_are_deduplicated_by_text(spark):
    rows = [
        (1, "a"),
        (2, "a"),
        (2, "b"),
        (None, "a"),
        (None, "c"),
        (None, "d"),
        (None, "d"),
    ]
    deduplicated = drop_duplicates(make_documents_df(spark, rows)).select(
        "text", "doc_id"
    )
    assert collect_sorted_rows(deduplicated) == [
        ("a", 1),
        ("b", 2),
        ("c", None),
        ("d", None),
    ]
