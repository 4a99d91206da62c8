"""Tests for language identification, using held-out accuracy and synthetic language mixtures."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from quayside.llm import language, queries
from tests.llm.support import (
    SYLLABLES,
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
    run_sample_sql,
)
from tests.support import assert_tables_equal, collect_sorted_rows


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (i, generate_text(1000 + i, 300, lang), lang)
        for i, lang in enumerate(list(SYLLABLES) * 10)
    ]
    return language.train(
        make_documents_df(spark, [*examples, (98, None, "aa"), (99, "untagged", None)])
    )


def test_predicts_language_of_held_out_documents(spark, sample):
    labels = dict(
        collect_sorted_rows(run_sample_sql("SELECT doc_id, lang FROM documents"))
    )
    predictions = queries.language_id(spark, sample).collect()
    assert len(predictions) == len(labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.99
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample, tmp_path):
    docs = queries.read_table(spark, sample, "documents").withColumn(
        "held_out", queries.in_fold(2, 4)
    )
    docs.selectExpr("doc_id", "text", "IF(held_out, 'xx', lang) AS lang").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_tables_equal(
        queries.language_id(spark, str(tmp_path)), queries.language_id(spark, sample)
    )


def test_recovers_language_mixtures_and_ignores_single_foreign_word(spark, model):
    word_counts = [
        {"aa": 400},
        {"aa": 400, "bb": 100},
        {"aa": 100, "bb": 100, "cc": 200},
        {"cc": 300, "aa": 1},
    ]
    segments = [
        {lang: generate_text(i, num_words, lang) for lang, num_words in counts.items()}
        for i, counts in enumerate(word_counts)
    ]
    docs = make_documents_df(
        spark, [(i, " ".join(texts.values())) for i, texts in enumerate(segments)]
    )
    mixtures = [
        dict(row.mixture)
        for row in sorted(language.identify_languages(docs, model).collect())
    ]
    for mixture, texts in zip(mixtures[:3], segments):
        total_bytes = sum(len(text.encode()) for text in texts.values())
        assert mixture == pytest.approx(
            {lang: len(text.encode()) / total_bytes for lang, text in texts.items()},
            abs=0.03,
        )
    assert mixtures[3] == {"cc": 1.0}


def test_estimated_shares_maximise_likelihood():
    rng = np.random.default_rng(0)
    likelihoods = np.where(
        np.arange(2)[:, None] == (rng.random(200) < 0.3), 1, rng.random((2, 200)) / 10
    )
    shares, _ = language.fit_shares(likelihoods, np.array([200]), np.ones((2, 1), bool))
    best_share = max(
        np.linspace(0, 1, 1001),
        key=lambda share: np.log([share, 1 - share] @ likelihoods).sum(),
    )
    assert shares[0, 0] == pytest.approx(best_share, abs=0.002)


def test_handles_edge_case_rows(spark, model):
    docs = make_edge_case_documents_df(spark)
    predictions = language.identify_languages(docs, model).collect()
    results = {row.doc_id: (row.lang_pred, round(row.score, 2)) for row in predictions}
    assert (
        len(predictions) == docs.count()
        and [results[doc_id] for doc_id in (1, 2, 3, 4)] == [("und", 0)] * 4
    )
    assert (results[5], results[7], results[None]) == (("aa", 1), ("bb", 1), ("cc", 1))
    assert results[6] == ("aa", 0.33)
    assert_tables_equal(
        language.filter_by_language(docs, model),
        docs.filter("doc_id IS NULL OR doc_id IN (5, 7, -8)"),
    )
    assert_tables_equal(
        language.filter_by_language(docs, model, wanted=["aa"]),
        docs.filter("doc_id = 5"),
    )
    assert language.train(docs).languages == ("aa", "bb", "cc")


def test_handles_empty_input(spark, model):
    empty_df = make_documents_df(spark, [])
    single_doc_df = make_documents_df(spark, [(1, "kalo")])
    assert language.identify_languages(empty_df, model).isEmpty()
    assert language.identify_languages(
        single_doc_df, language.train(empty_df)
    ).collect() == [(1, "und", 0.0, [])]
