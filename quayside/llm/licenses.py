"""Detect licence notices anywhere in a text, using only SQL functions.

Texts and templates are split into three-word shingles, ignoring case and punctuation. Sliding windows
over a text retrieve candidate templates with MinHash LSH, and each pair is verified by exact containment.

Windows come in several sizes, each twice its stride. A template uses the smallest stride of at least
1.25 times its length, so every occurrence fits in some window that is not much larger. This gives a
lower bound on their Jaccard similarity, which determines the number of bands. Shingles that appear in
no template cannot contribute to containment and are dropped from the windows: this can only raise the
similarity, and it keeps ordinary prose out of the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.frames import aggregate, with_columns, sql_string_literal
from quayside.llm.license_texts import NOTICES
from quayside.session import checkpointed

SHINGLE_WORDS = 3

# Limits the size of the three broadcast tables, which are all derived from the templates.
MAX_TEMPLATE_CHARACTERS = 20_000_000

# Use multiple rows per band, which reduces false positives, if that needs at most this many hash functions.
_HASH_BUDGET = 256

_STRIDE = "int(pow(2, ceil(log2(greatest(1.25 * count(*), 2)))))"
_WINDOW = ["doc_id", "stride", "window"]


def choose_lsh_params(similarity: float, miss_probability: float) -> tuple[int, int]:
    """Return the bands and rows per band that miss a pair of this Jaccard similarity with at most ``miss_probability``."""

    def required_bands(rows_per_band: int) -> int:
        return math.ceil(
            math.log(miss_probability) / math.log1p(-(similarity**rows_per_band))
        )

    rows_per_band = max(
        (rows for rows in range(1, 9) if rows * required_bands(rows) <= _HASH_BUDGET),
        default=1,
    )
    return required_bands(rows_per_band), rows_per_band


def _explode_shingles(texts_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per complete ``shingle``, with the ``position`` of its first word."""
    words = F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), "")
    # With an inner explode, Spark would split every text a second time to check for an empty array.
    tokens_df = texts_df.select(*passthrough_cols, words.alias("words")).selectExpr(
        "*", "posexplode_outer(words) AS (position, word)"
    )
    next_words_sql = ", ".join(
        f"get(words, position + {offset})" for offset in range(1, SHINGLE_WORDS)
    )
    shingle_starts_df = tokens_df.filter(f"position + {SHINGLE_WORDS} <= size(words)")
    return shingle_starts_df.selectExpr(
        *passthrough_cols, "position", f"xxhash64(word, {next_words_sql}) AS shingle"
    )


def _build_templates(
    spark: SparkSession, notices: Mapping[str, Sequence[str]]
) -> DataFrame:
    notice_texts = [(name, text) for name, texts in notices.items() for text in texts]
    if not 0 < sum(len(text) for _, text in notice_texts) <= MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"Templates must have 1 to {MAX_TEMPLATE_CHARACTERS} characters in all"
        )
    rows = (
        f"({template_id}, {sql_string_literal(name)}, {sql_string_literal(text)})"
        for template_id, (name, text) in enumerate(notice_texts)
    )
    texts_df = spark.sql(
        f"VALUES {', '.join(rows)} AS templates(template, license, text)"
    )
    shingles_df = _explode_shingles(texts_df, "template", "license")
    shingle_sets_df = aggregate(
        shingles_df,
        ["template", "license"],
        wanted="collect_set(shingle)",
        stride=_STRIDE,
    )
    templates_df = checkpointed(shingle_sets_df.coalesce(1))
    if templates_df.count() < len(notice_texts):
        raise ValueError(f"A template needs at least {SHINGLE_WORDS} words")
    return templates_df


def _band_keys(shingles_col: str, num_bands: int, rows_per_band: int) -> str:
    minhash_sql = (
        f"array_min(transform({shingles_col}, shingle -> xxhash64(shingle, band, row)))"
    )
    band_key_sql = f"xxhash64(stride, band, transform(sequence(1, {rows_per_band}), row -> {minhash_sql}))"
    return f"explode(transform(sequence(1, {num_bands}), band -> {band_key_sql})) AS band_key"


def _find_candidate_windows(
    docs_df: DataFrame, templates_df: DataFrame, min_containment: float
) -> DataFrame:
    """Return windows with enough template shingles to match, along with their ``hits`` and distinct ``shingles``."""
    template_sizes_df = with_columns(
        templates_df, shortest="min(size(wanted)) OVER (PARTITION BY stride)"
    )
    vocabulary_df = template_sizes_df.selectExpr(
        "stride", "shortest", "explode(wanted) AS shingle"
    ).distinct()
    hits_df = _explode_shingles(docs_df, "doc_id").join(
        F.broadcast(vocabulary_df), "shingle"
    )
    hits_df = hits_df.selectExpr(
        "*", "explode(array(position div stride - 1, position div stride)) AS window"
    )
    windows_df = aggregate(
        hits_df,
        _WINDOW,
        hits="collect_set(struct(position, shingle))",
        shortest="min(shortest)",
    )
    windows_df = with_columns(windows_df, shingles="array_distinct(hits.shingle)")
    return windows_df.filter(f"size(shingles) / shortest >= {min_containment}D")


def _find_verified_matches(
    docs_df: DataFrame,
    templates_df: DataFrame,
    min_containment: float,
    miss_probability: float,
) -> DataFrame:
    """Return one row per (window, template) pair that meets ``min_containment``."""
    shared_sql = f"{min_containment}D * size(wanted)"
    missing_sql = f"{1 - min_containment}D * size(wanted)"
    min_similarity = templates_df.selectExpr(
        f"min({shared_sql} / (2 * stride + {missing_sql}))"
    ).first()[0]
    lsh_params = choose_lsh_params(min_similarity, miss_probability)

    index_df = templates_df.selectExpr("template", _band_keys("wanted", *lsh_params))
    probes_df = _find_candidate_windows(
        docs_df, templates_df, min_containment
    ).selectExpr(*_WINDOW, "hits", _band_keys("shingles", *lsh_params))
    candidates_df = (
        probes_df.join(F.broadcast(index_df), "band_key").drop("band_key").distinct()
    )
    pairs_df = candidates_df.join(F.broadcast(templates_df.drop("stride")), "template")
    intersections_df = with_columns(
        pairs_df, common="filter(hits, hit -> array_contains(wanted, hit.shingle))"
    )
    return intersections_df.selectExpr(
        "doc_id",
        "license",
        "size(array_distinct(common.shingle)) / size(wanted) AS containment",
        "array_min(common.position) AS first_word",
        f"array_max(common.position) + {SHINGLE_WORDS - 1} AS last_word",
    ).filter(f"containment >= {min_containment}D")


def scan_licenses(
    docs_df: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    *,
    min_containment: float = 0.8,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Return ``doc_id``, the sorted detected ``licenses`` and their ``matches`` for every row.

    A window matches if it contains at least ``min_containment`` of a template's distinct shingles. The
    false negative rate is at most ``miss_probability``. Each licence reports its best match (earliest on
    ties) as ``license``, ``containment`` and zero-based ``first_word`` and ``last_word``. A match is dropped
    if another licence has a better overlapping one, as with two versions of a notice; a tie keeps both.

    Null, empty and unlicensed texts, and rows with a null ID, get empty arrays. Rows that share an ID
    are scanned as one document and get the same result. Window size is bounded regardless of text length.
    """
    if not (0 < min_containment <= 1 and 0 < miss_probability < 1):
        raise ValueError(
            "min_containment and miss_probability must lie between 0 and 1"
        )
    verified_df = _find_verified_matches(
        docs_df,
        _build_templates(docs_df.sparkSession, notices),
        min_containment,
        miss_probability,
    )
    match_sql = "struct(license, containment, first_word, last_word)"
    best_matches_df = aggregate(
        verified_df,
        ["doc_id", "license"],
        match=f"min_by({match_sql}, (-containment, first_word, last_word))",
    )
    doc_matches_df = aggregate(
        best_matches_df, ["doc_id"], found="sort_array(collect_list(match))"
    )
    is_superseded_sql = "b.containment > a.containment AND b.first_word <= a.last_word AND a.first_word <= b.last_word"
    detected_df = doc_matches_df.selectExpr(
        "doc_id",
        f"filter(found, a -> NOT exists(found, b -> {is_superseded_sql})) AS matches",
    )
    result_df = docs_df.select("doc_id").join(
        detected_df.hint("merge"), "doc_id", "left"
    )
    return with_columns(result_df, matches="coalesce(matches, array())").selectExpr(
        "doc_id", "matches.license AS licenses", "matches"
    )
