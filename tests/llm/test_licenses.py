"""Test license scanning against a brute-force match of every template and window. Surrounding text is synthetic."""

from __future__ import annotations

import random
import re

import pytest

from quayside.llm import queries
from quayside.llm.license_texts import NOTICES
from quayside.llm.licenses import choose_lsh_params, scan_licenses
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
    run_sample_sql,
)
from tests.support import collect_sorted_rows


def shingles(text: str) -> list[tuple]:
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(words, words[1:], words[2:]))


def reference_max_containment(text: str, template: str) -> float:
    text_shingles, template_shingles, stride = shingles(text), shingles(template), 2
    while stride < 1.25 * len(template_shingles):
        stride *= 2
    windows = (
        text_shingles[start : start + 2 * stride]
        for start in range(0, len(text_shingles), stride)
    )
    return max(
        (
            len(set(window) & set(template_shingles)) / len(set(template_shingles))
            for window in windows
        ),
        default=0,
    )


def test_license_scan_finds_only_expected_notices(spark, sample):
    phrases = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "LicenseRef-all-rights-reserved": "All rights reserved",
        "MIT": "under the MIT License",
    }
    expected = [
        (doc_id, name)
        for doc_id, text in collect_sorted_rows(
            run_sample_sql("SELECT doc_id, text FROM documents")
        )
        for name in [name for name, phrase in phrases.items() if phrase in text]
        or [None]
    ]
    assert (
        collect_sorted_rows(
            queries.license_scan(spark, sample).select("doc_id", "license")
        )
        == expected
    )


def test_edited_templates_at_any_offset_match_brute_force(spark):
    rng = random.Random(3)
    templates = {
        f"terms-{num_words}": generate_text(num_words, num_words, "bb")
        for num_words in (3, 9, 40, 300)
    }
    texts = []
    for doc_id in range(160):
        words = rng.choice(list(templates.values())).split()
        edited_words = [
            "zzz" if rng.random() < 0.02 * (doc_id % 6) else word for word in words
        ]
        texts.append(
            " ".join(
                [
                    generate_text(doc_id, rng.randrange(700)),
                    *edited_words,
                    generate_text(-doc_id, rng.randrange(50)),
                ]
            )
        )
    scanned_df = scan_licenses(
        make_documents_df(spark, enumerate(texts)),
        {name: [text] for name, text in templates.items()},
    )
    actual = {
        (row.doc_id, match.license): match.containment
        for row in scanned_df.collect()
        for match in row.matches
    }
    reference_scores = {
        (n, name): reference_max_containment(text, templates[name])
        for n, text in enumerate(texts)
        for name in templates
    }
    assert actual == {
        pair: containment
        for pair, containment in reference_scores.items()
        if containment >= 0.8
    }
    assert 60 < len(actual) < 160 and min(actual.values()) < 0.85


def test_reports_best_matching_version_unless_both_are_present(spark):
    gpl2_notice = NOTICES["GPL-2.0"][1]
    gpl3_notice = NOTICES["GPL-3.0"][1]
    texts = [
        f"one two\n/* {gpl3_notice.upper()} */",
        f"{gpl2_notice} {generate_text(1, 200)} {gpl3_notice}",
        "all rights were reserved",
    ]
    rows = sorted(scan_licenses(make_documents_df(spark, enumerate(texts))).collect())
    assert rows[0].matches == [("GPL-3.0", 1.0, 2, 1 + len(gpl3_notice.split()))]
    assert [row.licenses for row in rows[1:]] == [["GPL-2.0", "GPL-3.0"], []]


def test_handles_edge_case_rows_and_notice_at_end_of_long_text(spark):
    long_doc_df = make_documents_df(
        spark, [(20, generate_text(1, 60_000) + " All rights reserved." * 2)]
    )
    docs_df = make_edge_case_documents_df(spark).unionByName(
        long_doc_df, allowMissingColumns=True
    )
    rows = scan_licenses(docs_df).collect()
    assert len(rows) == docs_df.count()
    [licensed_row] = (row for row in rows if row.licenses != [])
    assert licensed_row.matches == [
        ("LicenseRef-all-rights-reserved", 1, 60_000, 60_002)
    ]
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("similarity", [0.05, 0.15, 0.5, 0.9])
def test_lsh_params_meet_false_negative_bound_with_fewest_bands(similarity):
    bands, rows_per_band = choose_lsh_params(similarity, 1e-6)
    assert (
        (1 - similarity**rows_per_band) ** bands
        <= 1e-6
        < (1 - similarity**rows_per_band) ** (bands - 1)
    )


def test_rejects_template_shorter_than_shingle(spark):
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(make_documents_df(spark, []), {"MIT": ["MIT License"]})
