"""Test that sequence packing preserves every token ID and that differencing matches reference Karmarkar-Karp."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from quayside.llm import packing, queries
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents_df,
    make_edge_case_rows,
    generate_text,
    run_sample_sql,
)
from tests.support import collect_sorted_rows


def reference_karmarkar_karp(lengths: list[int], num_windows: int) -> list[int]:
    partitions = [[0] * (num_windows - 1) + [length] for length in lengths]
    while len(partitions) > 1:
        partitions.sort(key=lambda totals: totals[-1] - totals[0])
        partitions.append(
            sorted(a + b for a, b in zip(partitions.pop(), reversed(partitions.pop())))
        )
    return [total for total in partitions[0] if total]


def is_gapless(spans: list[tuple[int, int]]) -> bool:
    starts, lengths = zip(*sorted(spans))
    return list(starts) == [0, *np.cumsum(lengths)[:-1]] and min(lengths) > 0


@pytest.mark.parametrize("windows", [1, 2, 5, 20, 60])
def test_sparse_differencing_matches_reference_karmarkar_karp(windows):
    lengths = random.Random(windows).sample(range(1, 10**9), 50)
    groups = packing.partition_by_differencing(lengths, windows)
    assert sorted(total for total, _ in groups) == reference_karmarkar_karp(
        lengths, windows
    )
    assert sorted(item for _, items in groups for item in items) == list(range(50))
    assert all(total == sum(lengths[item] for item in items) for total, items in groups)


def test_window_count_increases_until_no_window_overflows():
    assert (
        len(packing.pack_into_windows([6] * 5, 10)) == 5
        and len(packing.pack_into_windows([6, 4, 7, 3], 10)) == 2
    )


def test_packs_every_token_once_with_low_padding(spark, sample, encode):
    texts = collect_sorted_rows(run_sample_sql("SELECT doc_id, text FROM documents"))
    token_ids = {
        doc_id: np.array([*encode(text).ids, 0], "<u4") for doc_id, text in texts
    }
    spans_by_doc = defaultdict(list)
    spans_by_sequence = defaultdict(list)
    for piece in queries.packed_pieces(spark, sample).collect():
        doc_token_ids = token_ids[piece.doc_id]
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(doc_token_ids),
            zlib.crc32(doc_token_ids[piece.start :][: piece.length]),
        )
        spans_by_doc[piece.doc_id].append((piece.start, piece.length))
        spans_by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    assert all(map(is_gapless, [*spans_by_doc.values(), *spans_by_sequence.values()]))
    seq_lengths = [
        sum(length for _, length in spans) for spans in spans_by_sequence.values()
    ]
    assert max(seq_lengths) <= 1024 and sum(seq_lengths) == sum(
        map(len, token_ids.values())
    ) >= 0.99 * 1024 * len(seq_lengths)


def test_packs_every_edge_case_row(spark, encode):
    expected = Counter(
        (row[0], *indexed_token)
        for row in make_edge_case_rows()
        for indexed_token in enumerate([*encode(row[1]).ids, 0])
    )
    pieces = packing.explode_pieces(
        packing.pack(make_edge_case_documents_df(spark), capacity=100, pool_size=2)
    ).collect()
    actual = Counter(
        (piece.doc_id, *indexed_token)
        for piece in pieces
        for indexed_token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    assert actual == expected
    assert packing.pack(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("text", "length", "padding"), [("a b c", 4, 0), ("a b", 3, 13), (None, 1, 0)]
)
def test_pads_sequences_unless_length_is_power_of_two(spark, text, length, padding):
    [sequence] = packing.pack(
        make_documents_df(spark, [(1, text)]), capacity=16
    ).collect()
    assert (sequence.length, sequence.padding, len(sequence.ids)) == (
        length,
        padding,
        4 * (length + padding),
    )


def test_packing_ignores_row_order_and_does_not_split_short_documents_when_padding_is_allowed(
    spark,
):
    rows = [(n, generate_text(n, 5 + n % 40)) for n in range(200)]
    input_dfs = make_documents_df(spark, rows, 1), make_documents_df(
        spark, rows[::-1], 1
    )
    forward_df, reversed_df = (
        packing.pack(docs_df, capacity=256, max_padding=0.5) for docs_df in input_dfs
    )
    assert collect_sorted_rows(
        packing.explode_pieces(forward_df)
    ) == collect_sorted_rows(packing.explode_pieces(reversed_df))
    assert packing.explode_pieces(forward_df).count() == 200
