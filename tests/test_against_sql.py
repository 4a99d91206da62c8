"""Test each query against its reference SQL, where available, on sample, edge-case and empty tables."""

from __future__ import annotations

import pytest

from quayside.functions.joins import HOT_KEY_ROWS_SETTING
from quayside.queries.catalog import all_queries
from quayside.queries.statements import has_statement
from quayside.session import run_concurrently, session_settings
from tests.support import assert_matches_sql, sample_extract

QUERIES = {name: query for name, query in all_queries().items() if has_statement(name)}

# Force large-data execution paths on small inputs: shuffle joins, multiple partitions and separate hot-key handling.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "America/Sao_Paulo",
    HOT_KEY_ROWS_SETTING: "4",
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def outcomes(request, spark, awkward_extract, empty_extract):
    """Return the extract directory and each selected query's result or error. Queries run concurrently to save time."""
    extract_dir = {
        "sample": sample_extract("sf0.01"),
        "awkward": awkward_extract,
        "empty": empty_extract,
    }[request.param]
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    query_names = list(
        dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    )

    def run_query(name):
        try:
            return QUERIES[name](spark, extract_dir).toArrow()
        except Exception as error:
            return error

    with session_settings(
        spark, LARGE_DATA_SETTINGS if request.param == "awkward" else {}
    ):
        return extract_dir, dict(
            zip(query_names, run_concurrently(spark, run_query, query_names))
        )


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(outcomes, name):
    extract_dir, results = outcomes
    if isinstance(results[name], Exception):
        raise results[name]
    assert_matches_sql(results[name], name, extract_dir)
