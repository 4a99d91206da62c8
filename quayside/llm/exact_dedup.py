"""Two-pass exact deduplication whose second pass shuffles only candidate duplicates.

The first pass adds all text digests to a counting Bloom filter and keeps the cells hit at least twice.
The second probes the filter: a row with any cell hit only once is unique and skips the shuffle.

Texts are compared after collapsing each run of ASCII whitespace to one space. They are not trimmed and
the comparison is case-sensitive. Null is treated as empty, and texts are hashed without truncation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.frames import aggregate, with_columns, keep_first_per_key
from quayside.functions.joins import lookup_join
from quayside.llm.bloom import MAX_FILTER_BYTES, build_bloom_filter
from quayside.session import checkpointed

# Matches any whitespace run except a single space, which is the common case and needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def text_digest(text: Column | str) -> Column:
    """Return the SHA-256 digest of the normalised UTF-8 text as lowercase hex."""
    return F.sha2(
        F.regexp_replace(
            F.coalesce(text, F.lit("")), _IRREGULAR_WHITESPACE_PATTERN, " "
        ),
        256,
    )


def _split_duplicate_candidates(
    docs_df: DataFrame, max_filter_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split documents into candidate duplicates and unique rows, each with ``doc_id`` and ``text_sha256``."""
    digests_df = checkpointed(
        docs_df.select("doc_id", text_digest("text").alias("text_sha256"))
    )
    return build_bloom_filter(
        digests_df, "text_sha256", at_least=2, max_bytes=max_filter_bytes
    ).split(digests_df)


def find_duplicate_groups(
    docs_df: DataFrame, *, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Each group of equal texts keeps its smallest ``doc_id``, or a null ID if it has no other. Duplicate
    rows each count towards ``group_size`` and get the same result. Texts are scanned once.
    """
    candidates_df, unique_df = _split_duplicate_candidates(docs_df, max_filter_bytes)
    groups_df = checkpointed(
        aggregate(
            candidates_df, ["text_sha256"], keep_id="min(doc_id)", group_size="count(*)"
        )
    )
    annotated_df = lookup_join(candidates_df, groups_df, ["text_sha256"]).unionByName(
        with_columns(unique_df, keep_id="doc_id", group_size="1L")
    )
    return annotated_df.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )


def drop_duplicates(
    docs_df: DataFrame, *, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Deduplicate by text, keeping the full row with the smallest ``doc_id`` (nulls last, ties broken arbitrarily).

    Full rows are split by a Bloom filter of the candidate IDs, so only candidate texts are hashed again.
    Each task shuffles at most one row per text, regardless of how many duplicates it reads.
    """
    candidate_ids_df, _ = _split_duplicate_candidates(docs_df, max_filter_bytes)
    candidates_df, unique_df = build_bloom_filter(
        candidate_ids_df, "doc_id", max_bytes=max_filter_bytes
    ).split(docs_df)
    keyed_df = candidates_df.select(
        F.struct("*").alias("row"), text_digest("text").alias("text_sha256")
    )
    return unique_df.union(
        keep_first_per_key(keyed_df, ["text_sha256"], "row.doc_id NULLS LAST").select(
            "row.*"
        )
    )
