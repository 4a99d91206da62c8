"""Test near-duplicate clustering against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm import minhash, queries, statements, tiles
from quayside.llm.components import connected_components
from quayside.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
    run_sample_sql,
)
from tests.support import assert_tables_equal, collect_sorted_rows
from tests.work import measured


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_dedup(texts: list[str], threshold: str) -> list[tuple]:
    words = [text.encode().lower().split() for text in texts]
    shingles = [
        {tuple(w[start : start + 5]) for start in range(max(len(w) - 4, 1))}
        for w in words
    ]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if len(shingles[a] & shingles[b])
        >= Fraction(threshold) * len(shingles[a] | shingles[b])
    ]
    return [
        (n, len(shingles[n]), min_id, n == min_id)
        for n, min_id in reference_connected_components(
            range(len(texts)), edges
        ).items()
    ]


def numbered_words(prefix: str, start: int, count: int) -> str:
    return " ".join(f"{prefix}{n}" for n in range(start, start + count))


def test_near_dedup_matches_reference_sql(spark, sample):
    assert_tables_equal(
        queries.near_dedup(spark, sample), run_sample_sql(statements.NEAR_DEDUP)
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("block_classes", [2, 48])
def test_small_blocks_match_brute_force_on_chains_borderline_clusters_and_shared_passages(
    spark, block_classes
):
    rng = random.Random(1)
    base_words = generate_text(0, 130).split()
    cluster = [
        " ".join(f"x{n}" if rng.random() < 0.02 else word for word in base_words)
        for n in range(150)
    ]
    chain = [numbered_words("c", 6 * step, 104) for step in range(25)]
    shared_passage = [
        f"{generate_text(1, 100)} {generate_text(10 + n // 2, 25)} {n}"
        for n in range(60)
    ]
    at_threshold = [numbered_words("t", 0, count) for count in (21, 24)]
    below_threshold = [numbered_words("u", 0, count) for count in (88, 104)]
    short_texts = ["One Two", "one\ttwo ", "two one", "Été x", "été x"]
    texts = rng.sample(
        all_texts := cluster
        + chain
        + shared_passage
        + at_threshold
        + below_threshold
        + short_texts,
        len(all_texts),
    )
    result_df = find_near_duplicates(
        make_documents_df(spark, enumerate(texts)),
        SimilarityConfig(0.85, block_classes=block_classes),
    )
    assert collect_sorted_rows(result_df) == brute_force_near_dedup(texts, "0.85")


def test_shuffle_is_linear_for_large_near_duplicate_cluster(spark):
    docs_df = spark.range(3000).selectExpr(
        "id AS doc_id", f"concat('{generate_text(0, 100)} ', id) AS text"
    )
    with measured(spark) as metrics:
        assert collect_sorted_rows(
            find_near_duplicates(docs_df).groupBy("component_id").count()
        ) == [(0, 3000)]
    assert metrics.shuffle_written < 300 * 3000


def test_shuffle_is_linear_for_large_clusters_above_and_just_below_threshold(spark):
    original = numbered_words("o", 0, 90)
    template = numbered_words("t", 0, 90)
    variants = [f"{original} {numbered_words(f'a{n}-', 0, 12)}" for n in range(2000)]
    templated_pairs = [
        f"{template} {numbered_words(f'p{n // 2}-', 0, 12)} {n}" for n in range(2000)
    ]
    docs_df = make_documents_df(
        spark, enumerate([*templated_pairs, *variants, original])
    )
    with measured(spark) as metrics:
        actual = collect_sorted_rows(
            find_near_duplicates(docs_df, SimilarityConfig(block_classes=8)).select(
                "doc_id", "component_id"
            )
        )
    assert actual == [(n, min(n - n % 2, 2000)) for n in range(4001)]
    assert metrics.shuffle_written < 400 * 4001


def test_handles_edge_case_rows(spark):
    long_duplicate_df = make_documents_df(
        spark, [(20, generate_text(5, 60_000) + " the end")]
    )
    docs_df = make_edge_case_documents_df(spark).unionByName(
        long_duplicate_df, allowMissingColumns=True
    )
    rows = collect_sorted_rows(find_near_duplicates(docs_df))
    rows_by_id = {row[0]: row[1:] for row in rows}
    assert len(rows) == docs_df.count() and [rows_by_id[n] for n in (1, 2, 3)] == [
        (0, n, True) for n in (1, 2, 3)
    ]
    assert (rows_by_id[4], rows_by_id[7], rows_by_id[None]) == (
        (1, 4, True),
        (46, -8, False),
        (36, None, True),
    )
    assert_tables_equal(
        drop_near_duplicates(docs_df),
        docs_df.filter("doc_id IS NULL OR doc_id NOT IN (7, 20)"),
    )


def test_handles_non_nullable_int32_ids(spark):
    docs_df = spark.sql(
        "VALUES (1, 'a b'), (2, 'A  B'), (3, 'c') AS given(doc_id, text)"
    )
    assert collect_sorted_rows(drop_near_duplicates(docs_df)) == [(1, "a b"), (3, "c")]


def test_tiles_cover_all_cross_group_pairs_with_bounded_size(spark):
    group_by_id = {n: n if n < 20 else 20 if n < 40 else None for n in range(400)}
    members_df = spark.createDataFrame(
        pa.table({"id": list(group_by_id), "party": list(group_by_id.values())})
    )
    members_df = members_df.selectExpr(
        "*", "id AS component", "0.1D AS load", "explode(array(1L, 2L)) AS bucket"
    )
    assignments_df = tiles.assign_cross_group_tiles(
        members_df, tiles.plan_bucket_layouts(members_df)
    )
    tile_members = [
        sorted(row[-1])
        for row in assignments_df.groupBy(tiles.TILE_KEY)
        .agg({"id": "collect_list"})
        .collect()
    ]
    covered_pairs = {pair for ids in tile_members for pair in combinations(ids, 2)}
    assert all(
        pair in covered_pairs
        for pair in combinations(group_by_id, 2)
        if group_by_id[pair[0]] != group_by_id[pair[1]]
    )
    assert max(map(len, tile_members)) < 40 and sum(map(len, tile_members)) < 10 * len(
        group_by_id
    )


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize(("shift", "lowest", "highest"), [(20, 0.97, 1), (60, 0, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    shift, lowest, highest
):
    texts = [
        numbered_words(f"p{pair}-", start, 184)
        for pair in range(1000)
        for start in (0, shift)
    ]
    signatures = np.array(
        [
            list(minhash.compute_signature(minhash.hash_shingles(text, 5)))
            for text in texts
        ],
        np.uint8,
    )
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(
        (180 - shift) / (180 + shift), abs=0.01
    )
    left = np.arange(0, 2000, 2)
    retained_pairs, _ = minhash.prune_candidate_pairs(
        signatures, left, left + 1, minhash.required_matches(0.8, 0.03)
    )
    assert lowest <= len(retained_pairs) / 1000 <= highest


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    path = rng.sample(range(300), 300)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(400, 600))]
    edges += [tuple(rng.sample(range(1000, 1400), 2)) for _ in range(250)]
    edges_df = spark.createDataFrame(
        pa.table(list(zip(*edges, (5000, 5000), (None, 1))), names=["x", "y"])
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert dict(collect_sorted_rows(connected_components(edges_df))) == {
        node: min_id for node, min_id in expected.items() if min_id < node
    }
