"""Test source mixing against a reference water-filling implementation."""

from __future__ import annotations

from collections import Counter

import pytest

from quayside.llm import queries
from quayside.llm.mixing import MixConfig, mix, compute_repetitions
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents_df,
    run_sample_sql,
)
from tests.support import assert_tables_equal, collect_sorted_rows


def reference_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    capped = {}
    while uncapped := {
        source: weight for source, weight in weights.items() if source not in capped
    }:
        shares = {
            source: (budget - sum(capped.values()))
            * uncapped[source]
            / sum(uncapped.values())
            for source in uncapped
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if shares[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped
    return capped


def assert_matches_weights(repetitions_df, weights: dict, scale: float = 1.0) -> None:
    rows = repetitions_df.collect()
    sizes = Counter()
    sampled_sizes = Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = reference_targets(sizes, weights, scale * sum(sizes.values()), 3)
    max_doc_sizes = {
        source: max(row.size for row in rows if row.source == source)
        for source in sizes
    }
    for row in rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken == row.copies * row.size <= 3 * row.size
        assert abs(row.copies - row.target / max(row.source_size, 1)) < 1
        assert (
            abs(sampled_sizes[row.source] - row.target)
            <= max_doc_sizes[row.source] / 2 + 1e-6
        )


@pytest.fixture(scope="module")
def uneven(spark):
    """Return skewed sources: the smallest is capped immediately, and a second only after the excess is redistributed."""
    counts = {"Z": 600, "a": 2, "é": 100, None: 90}
    sources = [source for source, count in counts.items() for _ in range(count)]
    return make_documents_df(
        spark,
        [(n, "w " * (1 + n % 19), None, source) for n, source in enumerate(sources)],
    )


def test_source_mix_counts_words_and_meets_targets(spark, sample):
    repetitions_df = queries.source_mix(spark, sample)
    word_count_sql = r"SELECT doc_id, len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')) AS size FROM documents"
    assert_tables_equal(
        repetitions_df.select("doc_id", "size"), run_sample_sql(word_count_sql)
    )
    sources = collect_sorted_rows(
        run_sample_sql("SELECT DISTINCT source FROM documents")
    )
    assert_matches_weights(
        repetitions_df,
        {source: 1 + index % 3 for index, (source,) in enumerate(sources)},
    )


@pytest.mark.usefixtures("as_if_large")
def test_redistributes_excess_until_no_source_exceeds_cap(uneven):
    repetitions_df = compute_repetitions(uneven, MixConfig((1, 2, 3)))
    assert_matches_weights(repetitions_df, {"Z": 1, "a": 2, "é": 3, None: 1})
    assert collect_sorted_rows(
        repetitions_df.filter("target = 3 * source_size").select("source").distinct()
    ) == [("a",), ("é",)]


def test_named_weights_with_budget_exceeding_source_caps(uneven):
    copies_df = (
        compute_repetitions(uneven, MixConfig({"a": 5, None: 0.1}, scale=10))
        .select("source", "copies")
        .distinct()
    )
    assert collect_sorted_rows(copies_df) == [("Z", 0), ("a", 3), ("é", 0), (None, 3)]


def test_sampling_depends_on_seed_but_not_partitioning(uneven):
    baseline = collect_sorted_rows(compute_repetitions(uneven, MixConfig((1, 2, 3))))
    assert baseline == collect_sorted_rows(
        compute_repetitions(uneven.repartition(7), MixConfig((1, 2, 3)))
    )
    assert baseline != collect_sorted_rows(
        compute_repetitions(uneven, MixConfig((1, 2, 3), seed=1))
    )


def test_edge_case_rows_are_replicated_unchanged_by_repetition_count(spark):
    docs_df = make_edge_case_documents_df(spark)
    config = MixConfig((1, 2, 3))
    repetitions_df = compute_repetitions(docs_df, config)
    mixed_df = mix(docs_df, config)
    assert_matches_weights(repetitions_df, {"": 1, "books": 2, "web": 3, None: 1})
    assert mixed_df.columns == docs_df.columns and set(mixed_df.collect()) <= set(
        docs_df.collect()
    )
    expected = Counter(
        row.doc_id for row in repetitions_df.collect() for _ in range(row.copies)
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected


def test_handles_empty_input_and_blank_documents(spark):
    assert compute_repetitions(make_documents_df(spark, []), MixConfig((1,))).isEmpty()
    assert collect_sorted_rows(
        compute_repetitions(make_documents_df(spark, [(1, " ")]), MixConfig((1,)))
    ) == [(1, 0, 0, 0.0, 0, 0, None)]


@pytest.mark.parametrize("weights", [(), {"a": -1}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        MixConfig(weights)
