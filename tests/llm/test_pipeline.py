"""Test the corpus pipeline on synthetic cases and check the operators' execution plans."""

from __future__ import annotations

import re
from collections import Counter

import pytest

import corpus_pipeline
from quayside.llm import queries
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, sample_extract
from tests.work import measured


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, encode):
    clean_rows = [
        (100 + n, generate_text(100 + n, 150), "aa", "web" if n % 8 else "wiki")
        for n in range(40)
    ]
    duplicate_rows = [
        (200, clean_rows[0][1].replace(" ", "\n "), "aa", "web"),
        (201, clean_rows[1][1] + " kalo", "aa", "web"),
    ]
    rows = [*make_edge_case_rows(), *clean_rows, *duplicate_rows]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    pieces_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    stage_dfs = [
        queries.read_table(spark, str(tmp_path / "out"), name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    identified, exact_deduped, near_deduped, mixed = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs
    )
    assert Counter(row[0] for row in rows) - identified == Counter(
        [1, 2, 3, 4, 6, 2**62]
    )
    assert identified - exact_deduped == Counter(
        [7, 7, 200]
    ) and exact_deduped - near_deduped == Counter([201])
    assert set(mixed) <= set(near_deduped) and mixed[100] == 3
    texts = {row[0]: row[1] for row in rows}
    packed_lengths = dict(
        collect_sorted_rows(pieces_df.groupBy("doc_id").sum("length"))
    )
    assert packed_lengths == {
        doc_id: copies * (len(encode(texts[doc_id])) + 1)
        for doc_id, copies in mixed.items()
    }


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    "query", [queries.source_mix, queries.exact_dedup, queries.license_scan]
)
def test_native_sql_operators_avoid_python_udfs_and_cross_joins(spark, query):
    with measured(spark) as metrics:
        query(spark, sample_extract("sf0.001")).collect()
    assert metrics.operators and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", " ".join(metrics.operators)
    )


@pytest.mark.parametrize("query", [queries.paragraph_tokens, queries.packed_pieces])
def test_tokens_are_never_shuffled(spark, query):
    with measured(spark) as metrics:
        query(spark, sample_extract("sf0.001")).collect()
    assert metrics.operators and metrics.shuffle_written == 0
