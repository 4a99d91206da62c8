"""Pack documents into fixed-length training sequences using Karmarkar-Karp differencing.

Each document is split into as many full sequences as possible. The remainder, its tail, is bin-packed
into a context window with the tails of other documents. Each task packs its own partition, buffering
a bounded pool of tails at a time, so no tokens are shuffled.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.tasks import map_rows
from quayside.llm.tokenizer import Encoder, broadcast_tokenizer

ID_BYTES = 4

_PIECES_TYPE = "array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[_Piece, _Piece]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


def partition_by_differencing(
    lengths: Sequence[int], num_windows: int
) -> list[tuple[int, list[int]]]:
    """Split items into at most ``num_windows`` balanced groups, returned as (total length, item indices).

    Each item starts as a partial partition. The two partitions with the largest difference between their
    largest and smallest window are merged, pairing largest with smallest, until one remains. A partition
    is a heap of its non-empty windows only, so the cost of a merge scales with the smaller side.
    """
    partitions = [
        (-length, index, length, [(length, [index])])
        for index, length in enumerate(lengths)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        (_, tiebreaker, max_total, larger), (_, _, _, smaller) = sorted(
            (heapq.heappop(partitions), heapq.heappop(partitions)),
            key=lambda partition: -len(partition[3]),
        )
        smaller.sort()
        num_pairs = max(0, len(larger) + len(smaller) - num_windows)
        window_pairs = zip(
            [heapq.heappop(larger) for _ in range(num_pairs)],
            reversed(smaller[:num_pairs]),
        )
        for window in [
            (total_a + total_b, items_a + items_b)
            for (total_a, items_a), (total_b, items_b) in window_pairs
        ] + smaller[num_pairs:]:
            heapq.heappush(larger, window)
            max_total = max(max_total, window[0])
        min_total = larger[0][0] if len(larger) == num_windows else 0
        heapq.heappush(
            partitions, (min_total - max_total, tiebreaker, max_total, larger)
        )
    return partitions[0][3] if partitions else []


def pack_into_windows(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Return the item indices per window, growing the window count from its lower bound by 1% until none overflows."""
    num_windows = -(-sum(lengths) // capacity)
    while True:
        groups = partition_by_differencing(lengths, num_windows)
        if all(total <= capacity for total, _ in groups):
            return [indices for _, indices in groups]
        num_windows += max(1, num_windows // 100)


def _count_window_tokens(window: list[_Piece]) -> int:
    return sum(len(piece.ids) for piece in window)


def _reduce_padding(
    windows: list[list[_Piece]], capacity: int, max_padding: float
) -> list[list[_Piece]]:
    """Remove as few windows as ``max_padding`` requires, splitting their pieces across those with the most free space."""
    total_tokens = sum(map(_count_window_tokens, windows))
    max_windows = max(
        -(-total_tokens // capacity), int(total_tokens / (1 - max_padding) / capacity)
    )
    windows = sorted(windows, key=_count_window_tokens)
    pending_pieces = [piece for window in windows[max_windows:] for piece in window]
    for window in windows[:max_windows]:
        while pending_pieces and (
            free_space := capacity - _count_window_tokens(window)
        ):
            head, remainder = pending_pieces.pop().cut(free_space)
            window.append(head)
            pending_pieces.extend([remainder] if len(remainder.ids) else [])
    return windows[:max_windows]


def _iter_packed_windows(
    documents: Iterator[_Piece], capacity: int, pool_size: int, max_padding: float
) -> Iterator[list[_Piece]]:
    def pack_tails(tails: list[_Piece]) -> list[list[_Piece]]:
        groups = pack_into_windows([len(tail.ids) for tail in tails], capacity)
        return _reduce_padding(
            [[tails[index] for index in indices] for indices in groups],
            capacity,
            max_padding,
        )

    pool = []
    for remainder in documents:
        while len(remainder.ids) >= capacity:
            full_piece, remainder = remainder.cut(capacity)
            yield [full_piece]
        if len(remainder.ids):
            pool.append(remainder._replace(ids=remainder.ids.copy()))
        if len(pool) == pool_size:
            yield from pack_tails(pool)
            pool = []
    yield from pack_tails(pool)


def _build_sequence_row(window: list[_Piece], capacity: int) -> tuple:
    piece_metadata, length = [], 0
    for piece in window:
        piece_metadata.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, length)
        )
        length += len(piece.ids)
    padding = 0 if length.bit_count() == 1 else capacity - length
    return (
        b"".join(piece.ids.tobytes() for piece in window) + bytes(ID_BYTES * padding),
        length,
        padding,
        piece_metadata,
    )


def pack(
    docs_df: DataFrame,
    *,
    capacity: int = 1024,
    end_id: int = 0,
    max_padding: float = 0.01,
    pool_size: int = 2048,
    tokenizer: str | None = None,
) -> DataFrame:
    """Pack documents into one row per sequence: ``sequence_id``, ``ids``, ``length``, ``padding`` and ``pieces``.

    Each document is tokenized and terminated with ``end_id``, so a null or empty text yields only that id.
    ``ids`` are little-endian unsigned 32-bit integers, zero-padded to ``capacity`` unless the length is a
    power of two. Tails are kept intact if the padding fraction of their windows is at most ``max_padding``;
    otherwise a few are split to fill the windows with the most free space.

    All rows are packed, including duplicates and rows with a null id. Sequence ids are unique but not
    consecutive. Equal-length tails are ordered by ``doc_id``, so task retries are deterministic.
    """
    if capacity < 1 or pool_size < 1 or not 0 <= max_padding < 1:
        raise ValueError(
            "capacity and pool_size must be positive, and max_padding at least 0 and below 1"
        )
    tokenizer_broadcast = broadcast_tokenizer(docs_df.sparkSession, tokenizer)

    def pack_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoder = Encoder(tokenizer_broadcast.value)
        encoded = (
            (doc_id, np.append(encoder.ids(text), end_id).astype("<u4"))
            for doc_id, text in rows
        )
        documents = (_Piece(doc_id, 0, len(ids), ids) for doc_id, ids in encoded)
        return (
            _build_sequence_row(window, capacity)
            for window in _iter_packed_windows(
                documents, capacity, pool_size, max_padding
            )
        )

    sorted_df = docs_df.select("doc_id", "text").sortWithinPartitions("doc_id", "text")
    packed_df = map_rows(
        sorted_df,
        pack_partition,
        f"ids binary, length long, padding long, pieces {_PIECES_TYPE}",
    )
    return packed_df.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def explode_pieces(sequences_df: DataFrame) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``offset``, ``sequence_id``, ``ids``."""
    piece_token_ids = F.expr(
        f"substring(ids, int(offset) * {ID_BYTES} + 1, int(length) * {ID_BYTES})"
    )
    return sequences_df.selectExpr("inline(pieces)", "sequence_id", "ids").withColumn(
        "ids", piece_token_ids
    )
