"""Test top-k vector search against brute-force scoring."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from quayside.llm import queries, statements
from quayside.llm.vector_search import (
    build_index,
    to_fixed_point,
    find_candidate_blocks,
    refine_top_k,
    top_k,
)
from tests.llm.support import run_sample_sql, with_conflicting_columns
from tests.support import assert_tables_equal, collect_sorted_rows


def make_vectors_df(spark, rows, element_type=pa.int64()):
    schema = pa.schema([("vec_id", pa.int64()), ("vector", pa.list_(element_type))])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(table)).selectExpr(
        "*", "0 AS block", "0 AS batch"
    )


def brute_force_top_k(rows, query_rows, k) -> list[tuple]:
    results = []
    for query_id, query in sorted(query_rows):
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), n)
            for n, vector in rows
            if n != query_id
        )
        results += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(scored[:k], 1)
        ]
    return results


def test_nearest_vectors_matches_reference_sql(spark, sample):
    assert_tables_equal(
        queries.nearest_vectors(spark, sample),
        run_sample_sql(statements.NEAREST_VECTORS),
    )


def test_multi_block_search_with_wide_cells_ties_and_duplicate_vectors(spark):
    matrix = np.random.default_rng(0).integers(-(10**9), 10**9, (3000, 6))
    matrix[::3], matrix[40] = matrix[0], 0
    rows = list(enumerate(matrix.tolist()))
    index_df = build_index(make_vectors_df(spark, rows), rows_per_block=1100)
    result_df = top_k(
        index_df, make_vectors_df(spark, rows[::40]), 7, queries_per_block=30
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(rows, rows[::40], 7)


def test_prunes_candidate_blocks_without_exact_vectors(spark, as_if_large):
    rows = list(
        enumerate(
            np.random.default_rng(1).integers(-(10**6), 10**6, (16_000, 4)).tolist()
        )
    )
    index_df = build_index(make_vectors_df(spark, rows), rows_per_block=400)
    query_rows = rows[::800]
    candidates_df = find_candidate_blocks(
        index_df.drop("exact"), make_vectors_df(spark, query_rows), 3
    )
    assert index_df.count() == 40 and candidates_df.count() < 6 * len(query_rows)
    assert collect_sorted_rows(
        top_k(index_df, make_vectors_df(spark, query_rows), 3, queries_per_block=2)
    ) == brute_force_top_k(rows, query_rows, 3)


def test_handles_blocks_with_fewer_than_k_rows(spark):
    rows = list(enumerate(np.random.default_rng(2).integers(-2, 3, (30, 2)).tolist()))
    vectors_df = make_vectors_df(spark, rows)
    assert collect_sorted_rows(
        top_k(build_index(vectors_df, rows_per_block=2), vectors_df, 6)
    ) == brute_force_top_k(rows, rows, 6)


def test_refinement_stops_reading_exact_vectors_once_top_k_is_final():
    exact_vectors = np.arange(1000, 0, -1)[:, None]
    top_ids, scores = refine_top_k(
        np.array([1]),
        exact_vectors[:, 0] + 2.5,
        np.arange(1000),
        np.arange(1000),
        exact_vectors[:6],
        3,
    )
    assert (top_ids.tolist(), scores.tolist()) == ([0, 1, 2], [1000, 999, 998])


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [0.5, -0.001]),
        (1, [0.5, -0.001]),
        (2, [1.0]),
        (3, []),
        (4, [0.25, 1.0, 2.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [float("nan")]),
        (8, [-float("inf")]),
        (9, [1e30]),
        (None, [1.0]),
    ]
    vectors_df = make_vectors_df(
        spark, valid_rows + invalid_rows, pa.float32()
    ).withColumn("vector", to_fixed_point("vector", 256))
    rows = [(1, [128, -1]), (2, [256]), (3, []), (4, [64, 256, 512])]
    assert collect_sorted_rows(
        top_k(build_index(vectors_df), vectors_df, 5)
    ) == brute_force_top_k(rows, rows, 5)


def test_handles_empty_and_single_row_inputs(spark):
    empty_df = make_vectors_df(spark, [])
    single_df = make_vectors_df(spark, [(1, [2])])
    assert (
        top_k(build_index(empty_df), single_df, 5).isEmpty()
        and top_k(build_index(single_df), empty_df, 5).isEmpty()
    )
    assert top_k(build_index(single_df), single_df, 5).isEmpty()
    assert collect_sorted_rows(
        top_k(build_index(single_df), single_df, 5, skip_own_id=False)
    ) == [(1, 1, 1, 4)]
