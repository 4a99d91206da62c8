"""Data skew tests: when one group holds a third of all rows, no single task reads the whole group."""

from __future__ import annotations

import pytest

from quayside.llm import tiles, warc
from quayside.llm.exact_dedup import drop_duplicates, find_duplicate_groups
from quayside.llm.mixing import MixConfig, compute_repetitions
from quayside.session import checkpointed, session_settings
from tests.support import assert_tables_equal
from tests.work import measured

# Large enough to distinguish the hot group from bounded overhead, such as the 4096 strata per source.
ROWS = 48_000
HOT_ROWS = ROWS // 3

# Every third row belongs to the hot group; the remaining rows form groups of two.
SKEWED_GROUP_EXPR = "IF(id % 3 = 0, -1, id div 3)"


@pytest.fixture
def spread_evenly(spark, as_if_large):
    """Provide a function that runs a job, checks the maximum shuffle records read per task, and returns the result."""

    def run_and_check_skew(job):
        with session_settings(spark, {"spark.sql.shuffle.partitions": "64"}), measured(
            spark
        ) as metrics:
            result = checkpointed(job())
        assert 0 < metrics.most_read_by_a_task < HOT_ROWS / 2
        return result

    return run_and_check_skew


@pytest.fixture
def ids(spark):
    return spark.range(ROWS, numPartitions=8)


def test_hot_bucket_does_not_cause_skew(ids, spread_evenly):
    members = ids.selectExpr("id", f"{SKEWED_GROUP_EXPR} AS bucket", "0.01D AS load")
    shared_buckets = spread_evenly(lambda: tiles.find_shared_buckets(members))
    expected = members.selectExpr("id", "IF(bucket < 0, 0, 3 * bucket + 1) AS hub")
    assert_tables_equal(shared_buckets.select("id", "hub"), expected)


def test_hub_assigned_to_every_tile_does_not_cause_skew(ids, spread_evenly):
    assignments = checkpointed(
        tiles.assign_hub_tiles(
            ids.filter("id % 3 = 0").selectExpr("id", "0L AS hub", "1D AS load")
        )
    )
    assert (
        assignments.filter("id = 0").select("high").distinct().count()
        == HOT_ROWS - 1
        == assignments.count() / 2
    )
    texts = ids.selectExpr("id", "string(id) AS text")
    joined = spread_evenly(
        lambda: tiles.salted_join_members(
            assignments, texts, tiles.find_hot_members(assignments)
        )
    )
    assert_tables_equal(joined, assignments.join(texts, "id"))


def test_duplicate_texts_do_not_cause_skew(ids, spread_evenly):
    docs = ids.selectExpr("id AS doc_id", f"string({SKEWED_GROUP_EXPR}) AS text")
    assert (
        spread_evenly(lambda: find_duplicate_groups(docs))
        .filter(f"group_size = {HOT_ROWS}")
        .count()
        == HOT_ROWS
    )
    assert (
        spread_evenly(lambda: drop_duplicates(docs)).count()
        == 1 + (ROWS - HOT_ROWS) / 2
    )


def test_hot_source_does_not_cause_skew(ids, spread_evenly):
    docs = ids.selectExpr(
        "id AS doc_id", "'a b' AS text", "string(IF(id % 3 = 0, -1, id % 50)) AS source"
    )
    assert (
        spread_evenly(lambda: compute_repetitions(docs, MixConfig([1, 2, 3]))).count()
        == ROWS
    )


def test_duplicate_pages_do_not_cause_skew(ids, spread_evenly, tmp_path):
    pages = ids.selectExpr(
        "id AS page_id",
        "string(NULL) AS url",
        f"rpad(string({SKEWED_GROUP_EXPR}), 1000) AS html",
    )
    files = spread_evenly(
        lambda: warc.write_warc(
            pages, str(tmp_path / "archives"), date="2024-01-01T00:00:00Z"
        )
    )
    assert files.selectExpr("sum(records)").first()[0] == ROWS
