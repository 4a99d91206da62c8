"""Near-duplicate detection: MinHash LSH, sequential Bayesian pruning, then exact Jaccard similarity.

Documents with identical shingle sets are first collapsed into one equivalence *class*. Classes that
share a band fall into the same LSH *bucket*. Every pair in a bucket is either compared or already
connected, without materializing the pairs:

1. Each class is compared with the *hubs* (representative members) of its buckets. This takes linear
   time and connects a near-duplicate cluster of any size.
2. In buckets that still contain several components, cross-component pairs are compared. An oversized
   bucket, such as pages that share a template and little else, is first split by prefix filtering on
   its members' rarest shingles.

Both steps work on bounded tiles. Pairs are pruned by signature first, text is shuffled only for classes
with a remaining candidate pair, and each tile emits only a spanning forest of its edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from quayside.functions.frames import aggregate, with_columns
from quayside.functions.joins import lookup_join
from quayside.llm import minhash
from quayside.llm.bloom import build_bloom_filter, bloom_anti_join
from quayside.llm.components import connected_components
from quayside.llm.tasks import map_groups, map_rows
from quayside.llm.tiles import (
    TILE_KEY,
    find_hot_members,
    assign_cross_group_tiles,
    assign_hub_tiles,
    salted_join_members,
    plan_bucket_layouts,
    find_shared_buckets,
)
from quayside.session import checkpointed

# Above this many blocks outside the largest group, splitting a bucket is cheaper than tiling it.
_IS_OVERSIZED_BUCKET = "straggler_blocks > 2"

# Shingles found in at most this many members of oversized buckets rank as equally rare.
_RARE_SHINGLE_DOC_FREQUENCY = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings. Documents match when the Jaccard similarity of their shingle sets reaches ``threshold``.

    ``miss_probability`` is the approximate false negative rate at the threshold, split evenly between
    LSH banding and pruning; it is far lower for more similar pairs. On average, a block holds at most
    ``block_classes`` classes and ``block_shingles`` shingles, which bounds memory without affecting results.
    """

    threshold: float = 0.8
    words_per_shingle: int = 5
    miss_probability: float = 1e-5
    block_classes: int = 256
    block_shingles: int = 400_000

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_probability < 1
            and self.words_per_shingle > 0
        ):
            raise ValueError(
                "threshold and miss_probability must lie between 0 and 1, and a shingle needs words"
            )

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)


def _compute_signatures(
    rule: SimilarityConfig, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for doc_id, text in rows:
        shingles = minhash.hash_shingles(text, rule.words_per_shingle)
        if doc_id is None or not len(shingles):
            yield doc_id, len(shingles), None, None
        else:
            yield doc_id, len(shingles), xxh3_128_digest(
                shingles.tobytes()
            ), minhash.compute_signature(shingles)


def _prune_tile_pairs(
    min_matches: list[int], tile_key: tuple, seats: list[tuple]
) -> Iterator[tuple]:
    """Yield the tile assignments (``seats``) that still have a candidate pair after signature pruning.

    Each output row includes a bitmask of the later assignments it is paired with.
    """
    ids, blocks, components, signatures = zip(*seats)
    candidate_mask = np.triu(np.not_equal.outer(components, components))
    if tile_key[1] != tile_key[2]:
        candidate_mask &= np.not_equal.outer(blocks, blocks)
    signature_matrix = np.frombuffer(b"".join(signatures), np.uint8).reshape(
        len(seats), -1
    )
    retained_mask = np.zeros_like(candidate_mask)
    retained_mask[
        minhash.prune_candidate_pairs(
            signature_matrix, *np.nonzero(candidate_mask), min_matches
        )
    ] = True
    for position in np.flatnonzero(
        retained_mask.any(axis=0) | retained_mask.any(axis=1)
    ).tolist():
        yield *tile_key, ids[position], components[position], position, np.packbits(
            retained_mask[position]
        ).tobytes()


def _verify_tile_pairs(
    rule: SimilarityConfig, _: tuple, seats: list[tuple]
) -> Iterator[tuple[int, int]]:
    """Verify candidate pairs by exact Jaccard similarity and yield a spanning forest of the matched components."""
    _, components, positions, partner_masks, texts = zip(*seats)
    packed_masks = np.frombuffer(b"".join(partner_masks), np.uint8).reshape(
        len(seats), -1
    )
    left, right = np.nonzero(np.unpackbits(packed_masks, axis=1)[:, positions])
    shingle_sets = [
        minhash.hash_shingles(text, rule.words_per_shingle) for text in texts
    ]
    sizes = np.array(list(map(len, shingle_sets)))
    overlaps = minhash.intersection_sizes(shingle_sets, left, right)
    threshold = rule.exact_threshold
    is_match = threshold.denominator * overlaps >= threshold.numerator * (
        sizes[left] + sizes[right] - overlaps
    )
    left, right = left[is_match], right[is_match]

    min_labels = np.array(components)
    while (min_labels[left] != min_labels[right]).any():
        np.minimum.at(min_labels, left, min_labels[right])
        np.minimum.at(min_labels, right, min_labels[left])
    yield from {
        edge for edge in zip(components, min_labels.tolist()) if edge[0] != edge[1]
    }


def _find_similarity_edges(
    seats: DataFrame, candidates_df: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Prune and verify the pairs in each tile, returning edges between matched components.

    ``seats`` holds the tile assignments: the tile key, ``id``, ``block`` and ``component``.
    """
    min_matches = minhash.required_matches(rule.threshold, rule.miss_probability / 2)
    hot_members_df = find_hot_members(seats)
    with_signatures_df = salted_join_members(
        seats, candidates_df.select("id", "signature"), hot_members_df
    )
    pruned_df = map_groups(
        with_signatures_df.select(*TILE_KEY, "id", "block", "component", "signature"),
        TILE_KEY,
        lambda tile_key, rows: _prune_tile_pairs(min_matches, tile_key, sorted(rows)),
        "bucket long, low long, high long, id long, component long, seat int, partners binary",
    )
    with_text_df = salted_join_members(
        pruned_df, candidates_df.select("id", "text"), hot_members_df
    )
    return map_groups(
        with_text_df, TILE_KEY, partial(_verify_tile_pairs, rule), "a long, b long"
    )


def _assign_lsh_buckets(classes_df: DataFrame, rule: SimilarityConfig) -> DataFrame:
    rows_per_band = minhash.choose_rows_per_band(
        rule.threshold, rule.miss_probability / 2
    )
    band_starts = range(1, minhash.SIGNATURE_BYTES - rows_per_band + 2, rows_per_band)
    band_hash_exprs = ", ".join(
        f"xxhash64({start}, substring(signature, {start}, {rows_per_band}))"
        for start in band_starts
    )
    load_expr = f"least(1, greatest(1 / {rule.block_classes}, n_shingles / {rule.block_shingles}))"
    return classes_df.selectExpr(
        "id", f"{load_expr} AS load", f"explode(array({band_hash_exprs})) AS bucket"
    )


def _select_candidates(
    docs_df: DataFrame, classes_df: DataFrame, members_df: DataFrame
) -> DataFrame:
    """Return ``id``, ``signature`` and ``text`` for classes that share a bucket, without shuffling other texts."""
    candidate_ids_df = checkpointed(members_df.select("id").distinct())
    bloom_filter = build_bloom_filter(candidate_ids_df, "id")
    texts_df, _ = bloom_filter.split(docs_df.selectExpr("bigint(doc_id) AS id", "text"))
    signatures_df, _ = bloom_filter.split(classes_df.select("id", "signature"))
    signatures_df = aggregate(
        signatures_df.join(candidate_ids_df.hint("merge"), "id"),
        ["id"],
        signature="min(signature)",
    )
    return checkpointed(
        aggregate(texts_df, ["id"], text="min(text)").join(
            signatures_df.hint("merge"), "id"
        )
    )


def _assign_prefix_filter_buckets(
    members_df: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Rebucket rows of ``id``, ``component``, ``load`` and ``text`` so that every matching pair shares a bucket.

    Implements the prefix filter of Xiao et al. (WWW 2008). With shingles sorted by ascending frequency,
    matching sets must share a shingle within a prefix of each set, and a shorter prefix suffices for the
    smaller set. Members whose shorter prefix lacks the bucket's shingle form one group (null ``party``),
    so they need not be compared with each other.
    """

    def shingle_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (
                *member,
                minhash.hash_shingles(text, rule.words_per_shingle).view(np.int64),
            )
            for *member, text in rows
        )

    def build_prefix_condition(min_overlap: Fraction) -> str:
        return f"(size - place + 1) * {min_overlap.denominator}L >= size * {min_overlap.numerator}L"

    shingle_sets_df = map_rows(
        members_df,
        shingle_rows,
        "id long, component long, load double, shingles array<long>",
    )
    shingles_df = shingle_sets_df.selectExpr(
        "id",
        "component",
        "load",
        "size(shingles) AS size",
        "explode(shingles) AS bucket",
    )
    frequent_df = checkpointed(
        aggregate(shingles_df, ["bucket"], holders="count(*)").filter(
            f"holders > {_RARE_SHINGLE_DOC_FREQUENCY}"
        )
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY id, load ORDER BY holders NULLS FIRST, bucket)"
    )
    threshold = rule.exact_threshold
    prefixes_df = with_columns(
        lookup_join(shingles_df, frequent_df, ["bucket"]), place=rank_expr
    ).filter(build_prefix_condition(threshold))
    group_expr = f"IF({build_prefix_condition(2 * threshold / (1 + threshold))}, component, NULL) AS party"
    return checkpointed(
        prefixes_df.selectExpr("bucket", "id", "component", "load", group_expr)
    )


def _assign_remaining_tiles(
    members_df: DataFrame,
    components_df: DataFrame,
    candidates_df: DataFrame,
    rule: SimilarityConfig,
) -> DataFrame:
    """Assign tiles covering the pairs in each bucket that are not yet connected, excluding the hub."""
    labelled_df = with_columns(
        lookup_join(members_df.filter("id != hub"), components_df, ["id"]),
        component="coalesce(component, id)",
    )
    labelled_df = with_columns(labelled_df, party="component")
    layouts_df = plan_bucket_layouts(labelled_df)
    assignments_df = assign_cross_group_tiles(
        labelled_df, layouts_df.filter(f"NOT {_IS_OVERSIZED_BUCKET}")
    )
    if layouts_df.filter(_IS_OVERSIZED_BUCKET).isEmpty():
        return assignments_df
    oversized_df = (
        lookup_join(
            labelled_df,
            layouts_df.filter(_IS_OVERSIZED_BUCKET),
            ["bucket"],
            "left_semi",
        )
        .select("id", "component", "load")
        .distinct()
    )
    rebucketed_df = _assign_prefix_filter_buckets(
        checkpointed(
            oversized_df.join(candidates_df.select("id", "text").hint("merge"), "id")
        ),
        rule,
    )
    return assignments_df.union(
        assign_cross_group_tiles(rebucketed_df, plan_bucket_layouts(rebucketed_df))
    )


def find_near_duplicates(
    docs_df: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (smallest connected id) and ``kept`` for every row.

    The full text is split into words on ASCII whitespace, with A-Z lowercased. Shingles are compared by
    64-bit hash, and the threshold is inclusive. Texts that are null or have no words never match. Rows
    with a null id never match either, and are kept with a null component. Each id is assumed to identify
    one text: rows with the same id are treated as the same document and get the same result.
    """
    schema = "doc_id long, n_shingles long, fingerprint binary, signature binary"
    sketches_df = checkpointed(
        map_rows(
            docs_df.select("doc_id", "text"), partial(_compute_signatures, rule), schema
        )
    )
    class_key_cols = ["fingerprint", "n_shingles", "signature"]
    classes_df = checkpointed(
        aggregate(
            sketches_df.dropna(), class_key_cols, id="min(doc_id)", copies="count(*)"
        )
    )

    members_df = find_shared_buckets(_assign_lsh_buckets(classes_df, rule))
    candidates_df = _select_candidates(docs_df, classes_df, members_df)
    components_df = connected_components(
        _find_similarity_edges(assign_hub_tiles(members_df), candidates_df, rule)
    )
    remaining_edges_df = _find_similarity_edges(
        _assign_remaining_tiles(members_df, components_df, candidates_df, rule),
        candidates_df,
        rule,
    )
    components_df = connected_components(components_df.union(remaining_edges_df))

    clusters_df = lookup_join(
        classes_df.select("id", "fingerprint", "copies"), components_df, ["id"]
    )
    clusters_df = clusters_df.filter("copies > 1 OR component IS NOT NULL")
    canonical_ids_df = checkpointed(
        clusters_df.selectExpr("fingerprint", "coalesce(component, id) AS leader")
    )
    labelled_df = with_columns(
        lookup_join(sketches_df.drop("signature"), canonical_ids_df, ["fingerprint"]),
        component_id="nvl(leader, doc_id)",
    )
    return labelled_df.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def drop_near_duplicates(
    docs_df: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate with :func:`find_near_duplicates`, keeping the full rows of each component's smallest ``doc_id``."""
    duplicates_df = find_near_duplicates(docs_df, rule).filter("NOT kept")
    duplicate_ids_df = duplicates_df.select(
        duplicates_df["doc_id"].cast(docs_df.schema["doc_id"].dataType)
    )
    return bloom_anti_join(docs_df, checkpointed(duplicate_ids_df), "doc_id")
