"""Exact top-k inner product search using vector-approximation files (VA-files).

Follows Weber, Schek and Blott (VLDB 1998), with the negated inner product as the distance.
Rows are hash-partitioned into blocks, and each block quantizes every dimension into equal-frequency cells.

1. Filter: compare each query with the cells of all blocks to get upper and lower bounds on each row's
   score. The kth highest lower bound is a threshold that the query's top k are guaranteed to reach.
2. Refine: search only the blocks whose upper bound reaches the threshold. Score their exact vectors in
   descending order of upper bound, until no remaining row can enter the top k.

Queries and blocks are cogrouped in bounded groups, so neither side is broadcast. Exact vectors are
excluded from the filter step, whose cost is O(queries * rows).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quayside.functions.frames import aggregate, with_columns
from quayside.functions.joins import lookup_join
from quayside.session import checkpointed

_QUANTIZATION_CELLS = 256
_QUERY_BATCH_SIZE = 128
_QUERIES_PER_BLOCK = 8192

# Blocks scanned together share one copy of the queries and are pruned against each other before the shuffle.
_BLOCKS_PER_SCAN = 16

_BOUNDS_SCHEMA = pa.schema(
    {
        "vec_id": pa.int64(),
        "block": pa.int64(),
        "best_case": pa.float64(),
        "worst_case": pa.float64(),
    }
)
_MATCHES_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)
_BLOCK_SCHEMA = (
    "block long, ids binary, cells binary, lows binary, highs binary, exact binary"
)

# Below this squared norm, the inner product of any two vectors fits in 64 bits.
_MAX_SQUARED_LENGTH = 9e18

# Bounds are widened by this relative tolerance, which far exceeds their floating-point error.
_BOUND_TOLERANCE = 1e-9


def to_fixed_point(vector: Column | str, scale: int) -> Column:
    """Compute ``floor(scale * x)`` per component in double precision. Null and non-finite components become null."""
    return F.transform(
        vector,
        lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * scale)),
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    squared_length = "aggregate(vector, 0D, (sum, x) -> sum + double(x) * x)"
    typed = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<long>) AS vector"
    )
    return typed.where(
        f"vec_id IS NOT NULL AND {squared_length} < {_MAX_SQUARED_LENGTH}"
    )


def _assign_blocks(
    vectors: DataFrame, block_col: str, rows_per_block: int
) -> tuple[DataFrame, int]:
    num_blocks = max(1, -(-vectors.count() // rows_per_block))
    return (
        with_columns(
            _filter_valid_vectors(vectors),
            **{block_col: f"pmod(xxhash64(vec_id), {num_blocks})"},
        ),
        num_blocks,
    )


def _to_padded_matrix(vectors: pa.ChunkedArray, min_width: int = 1) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to the longest vector and to at least ``min_width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(min_width, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _quantize_block(rows: pa.Table) -> pa.Table:
    """Quantize a block to one cell per component. Cell bounds and exact vectors use the narrowest integer type."""
    exact = _to_padded_matrix(rows["vector"])
    exact = exact.astype(np.min_scalar_type(-1 - np.abs(exact).max()))
    boundaries = np.sort(exact, axis=0)[
        np.arange(1, _QUANTIZATION_CELLS) * len(exact) // _QUANTIZATION_CELLS
    ]
    cells = np.column_stack(
        [
            np.searchsorted(*dimension, side="right")
            for dimension in zip(boundaries.T, exact.T)
        ]
    )
    lows = np.tile(exact.max(axis=0), (_QUANTIZATION_CELLS, 1))
    highs = np.tile(exact.min(axis=0), (_QUANTIZATION_CELLS, 1))
    np.minimum.at(lows, (cells, np.arange(exact.shape[1])), exact)
    np.maximum.at(highs, (cells, np.arange(exact.shape[1])), exact)
    arrays = dict(
        ids=rows["vec_id"].to_numpy(),
        cells=cells.astype(np.uint8),
        lows=lows,
        highs=highs,
        exact=exact,
    )
    return pa.table(
        {
            "block": rows["block"][:1],
            **{name: [array.tobytes()] for name, array in arrays.items()},
        }
    )


def build_index(vectors: DataFrame, *, rows_per_block: int = 8192) -> DataFrame:
    """Build a VA-file index, one row per block, from ``vec_id`` and integer ``vector`` columns.

    Rows are dropped if the id, the vector or any component is null, or if the norm is so large that
    scores could overflow. Shorter vectors are zero-padded, and identical rows are deduplicated.
    """
    blocked, _ = _assign_blocks(vectors, "block", rows_per_block)
    return checkpointed(
        blocked.distinct().groupBy("block").applyInArrow(_quantize_block, _BLOCK_SCHEMA)
    )


def refine_top_k(
    query: np.ndarray,
    upper_bounds: np.ndarray,
    rows: np.ndarray,
    ids: np.ndarray,
    exact: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and scores of the top ``k`` of ``rows``, scored in growing batches by descending upper bound."""
    rows = rows[np.argsort(-upper_bounds[rows])]
    top_rows = rows[:0]
    scores = np.zeros(0, np.int64)
    num_scored = 0
    while num_scored < len(rows) and (
        len(top_rows) < k or upper_bounds[rows[num_scored]] >= scores[-1]
    ):
        batch = rows[num_scored : max(k, 2 * num_scored)]
        top_rows = np.append(top_rows, batch)
        scores = np.append(scores, exact[batch] @ query)
        num_scored = num_scored + len(batch)
        order = np.lexsort((ids[top_rows], -scores))[:k]
        top_rows, scores = top_rows[order], scores[order]
    return top_rows, scores


def _unpack_matrix(block: dict, name: str, rows: int) -> np.ndarray:
    """Deserialize one of a block's integer matrices, inferring the dtype from the buffer size."""
    dimensions = len(block["cells"]) * 8 // len(block["ids"])
    return np.frombuffer(
        block[name], f"i{len(block[name]) // (rows * dimensions)}"
    ).reshape(rows, dimensions)


def _compute_score_bounds(
    block: dict, queries: pa.Table, skip_own_id: bool
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of query vectors with each row's upper and lower score bounds, computed from the cells only."""
    ids = np.frombuffer(block["ids"], np.int64)
    cells = np.frombuffer(block["cells"], np.uint8).reshape(len(ids), -1)
    lows, highs = (
        np.take_along_axis(
            _unpack_matrix(block, name, _QUANTIZATION_CELLS).astype(float),
            cells,
            axis=0,
        )
        for name in ("lows", "highs")
    )
    midpoints = (highs + lows) / 2
    radii = (highs - lows) / 2 + _BOUND_TOLERANCE * (np.abs(highs) + np.abs(lows))
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = _to_padded_matrix(queries["vector"], cells.shape[1])[
        :, : cells.shape[1]
    ]
    for start in range(0, len(query_vectors), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        estimates = query_vectors[batch] @ midpoints.T
        errors = np.abs(query_vectors[batch]) @ radii.T
        if skip_own_id:
            estimates[np.equal.outer(query_ids[batch], ids)] = -np.inf
        yield query_vectors[batch], estimates + errors, estimates - errors


def _top_k_values(values: np.ndarray, k: int) -> np.ndarray:
    """Return the ``k`` largest values per row, with the smallest of them first. Short rows are padded with -inf."""
    padded = np.pad(
        values, [(0, 0), (0, max(0, k - values.shape[1]))], constant_values=-np.inf
    )
    return np.partition(padded, -k, axis=1)[:, -k:].copy()


def _scan(k: int, skip_own_id: bool, blocks: pa.Table, queries: pa.Table) -> pa.Table:
    """Return the upper bound and ``k`` highest lower bounds of each (query, block) pair left after local pruning."""
    if not len(blocks) or not len(queries):
        return _BOUNDS_SCHEMA.empty_table()
    upper_bounds = np.empty((len(queries), len(blocks)))
    lower_bounds = np.empty((len(queries), len(blocks), k))
    for block_idx, block in enumerate(blocks.to_pylist()):
        batch_bounds = [
            (upper.max(axis=1), _top_k_values(lower, k))
            for _, upper, lower in _compute_score_bounds(block, queries, skip_own_id)
        ]
        upper_bounds[:, block_idx], lower_bounds[:, block_idx] = map(
            np.concatenate, zip(*batch_bounds)
        )
    query_idx, block_idx = np.nonzero(
        upper_bounds >= _top_k_values(lower_bounds.reshape(len(queries), -1), k)[:, :1]
    )
    candidates = (
        queries["vec_id"].to_numpy()[query_idx],
        blocks["block"].to_numpy()[block_idx],
        upper_bounds[query_idx, block_idx],
    )
    return pa.table(
        [
            *(column.repeat(k) for column in candidates),
            lower_bounds[query_idx, block_idx].ravel(),
        ],
        _BOUNDS_SCHEMA,
    )


def _search_block(
    k: int, skip_own_id: bool, block: dict, queries: pa.Table
) -> Iterator[tuple[int, int, int]]:
    ids = np.frombuffer(block["ids"], np.int64)
    exact = _unpack_matrix(block, "exact", len(ids))
    query_bounds = (
        pair
        for vectors, upper, _ in _compute_score_bounds(block, queries, skip_own_id)
        for pair in zip(vectors, upper)
    )
    for query, (query_vector, upper_bounds) in zip(
        queries.select(["vec_id", "certain"]).to_pylist(), query_bounds
    ):
        rows = np.flatnonzero(
            np.isfinite(upper_bounds) & (upper_bounds >= query["certain"])
        )
        top_rows, scores = refine_top_k(query_vector, upper_bounds, rows, ids, exact, k)
        yield from (
            (query["vec_id"], *match)
            for match in zip(ids[top_rows].tolist(), scores.tolist())
        )


def find_candidate_blocks(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    skip_own_id: bool = True,
    queries_per_block: int = _QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return each query ``vec_id`` and ``block`` that may hold a top-k match, with the score threshold as ``certain``."""
    query_batches, num_batches = _assign_blocks(queries, "batch", queries_per_block)
    num_blocks = index.selectExpr("coalesce(max(block), 0) + 1").first()[0]
    num_scans = min(
        num_blocks,
        max(
            -(-num_blocks // _BLOCKS_PER_SCAN),
            index.sparkSession.sparkContext.defaultParallelism,
        ),
    )
    cells = with_columns(index.drop("exact"), scan=f"block % {num_scans}")
    cells = cells.selectExpr(
        "*", f"explode(sequence(0L, {num_batches - 1})) AS batch"
    ).groupBy("scan", "batch")
    query_batches = (
        query_batches.distinct()
        .selectExpr("*", f"explode(sequence(0L, {num_scans - 1})) AS scan")
        .groupBy("scan", "batch")
    )
    bounds = cells.cogroup(query_batches).applyInArrow(
        lambda blocks, batch: _scan(k, skip_own_id, blocks, batch),
        from_arrow_schema(_BOUNDS_SCHEMA),
    )
    window_spec = "PARTITION BY vec_id ORDER BY worst_case DESC ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    with_threshold = with_columns(
        bounds, certain=f"nth_value(worst_case, {k}) OVER ({window_spec})"
    )
    return (
        with_threshold.where("best_case >= certain")
        .select("vec_id", "block", "certain")
        .distinct()
    )


def top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    queries_per_block: int = _QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return each query's ``k`` highest inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    ``queries`` has the same schema and validation as the input of :func:`build_index`. Ties go to the smaller
    ``vec_id``, and a query with fewer than ``k`` candidates returns them all. A block's exact vectors are
    replicated once per ``queries_per_block`` queries that search it, so a popular block does not become a hot key.
    """
    if k < 1:
        raise ValueError("k must be positive")

    def search(blocks: pa.Table, batch: pa.Table) -> pa.Table:
        blocks = blocks.to_pylist() if len(batch) else []
        matches = np.array(
            [
                row
                for block in blocks
                for row in _search_block(k, skip_own_id, block, batch)
            ],
            np.int64,
        )
        return pa.table(
            list(matches.reshape(-1, len(_MATCHES_SCHEMA)).T), _MATCHES_SCHEMA
        )

    candidates = checkpointed(
        find_candidate_blocks(index, queries, k, skip_own_id, queries_per_block)
    )
    batch_counts = checkpointed(
        aggregate(
            candidates, ["block"], batches=f"ceil(count(*) / {queries_per_block})"
        )
    )
    block_queries = lookup_join(candidates, batch_counts, ["block"]).join(
        _filter_valid_vectors(queries).distinct().hint("merge"), "vec_id"
    )
    block_queries = block_queries.selectExpr(
        "block AS visited",
        "pmod(xxhash64(vec_id), batches) AS batch",
        "vec_id",
        "vector",
        "certain",
    )
    replicated_blocks = lookup_join(index, batch_counts, ["block"], "inner").selectExpr(
        "*", "explode(sequence(0, batches - 1)) AS batch"
    )
    cogrouped = replicated_blocks.groupBy("block", "batch").cogroup(
        block_queries.groupBy("visited", "batch")
    )
    matches = cogrouped.applyInArrow(search, from_arrow_schema(_MATCHES_SCHEMA))
    ranked = with_columns(
        matches,
        rank="row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)",
    )
    return ranked.where(f"rank <= {k}").select("query_id", "rank", "vec_id", "score")
