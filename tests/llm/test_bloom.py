"""Tests that Bloom filters have no false negatives and, unless saturated, few false positives."""

from __future__ import annotations

import pytest

from quayside.llm.bloom import build_bloom_filter


@pytest.mark.parametrize(
    ("max_bytes", "fewest", "most"), [(2**20, 0, 500), (4096, 99_000, 100_000)]
)
def test_sparse_and_saturated_filters_have_no_false_negatives(
    spark, max_bytes, fewest, most
):
    candidates, rejected = build_bloom_filter(
        spark.range(100_000), "id", max_bytes=max_bytes
    ).split(spark.range(200_000))
    true_positives, false_positives = candidates.selectExpr(
        "count_if(id < 100000)", "count_if(id >= 100000)"
    ).first()
    assert true_positives == 100_000 == false_positives + rejected.count()
    assert fewest <= false_positives <= most


def test_counting_filter_matches_duplicate_keys_including_null(spark):
    keys = spark.sql(
        "SELECT explode(array('once', 'twice', 'twice', NULL, NULL)) AS key"
    )
    _, rejected = build_bloom_filter(keys, "key", at_least=2).split(keys)
    assert [row.key for row in rejected.collect()] == ["once"]


def test_empty_filter_rejects_all_keys(spark):
    candidates, rejected = build_bloom_filter(spark.range(0), "id").split(
        spark.range(10)
    )
    assert (candidates.count(), rejected.count()) == (0, 10)
