"""Shingling, MinHash signatures and sequential Bayesian pruning of candidate pairs (BayesLSH).

The pruning test follows Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
Similarity Search" (VLDB 2012), keeping one byte of each MinHash value.
"""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
from xxhash import xxh3_64_intdigest

SIGNATURE_BYTES = 256
BATCH_BYTES = 32

_HASH_MULTIPLIERS = np.array(
    [xxh3_64_intdigest(bytes([n])) >> 32 | 1 for n in range(SIGNATURE_BYTES)], np.uint32
)[:, None]

# 2**64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
_MIX_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_SHINGLE_BATCH_SIZE = 512
_COLUMN_BATCH_SIZE = 4096


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    return (values ^ values >> np.uint64(32)) * _MIX_MULTIPLIER


def hash_shingles(text: str | None, words_per_shingle: int) -> np.ndarray:
    """Return a text's sorted, distinct 64-bit shingle hashes. Non-blank text shorter than a shingle yields one."""
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, (text or "").encode().lower().split()), np.uint64
    )
    if not len(word_hashes):
        return word_hashes
    width = min(words_per_shingle, len(word_hashes))
    shingles = np.zeros(len(word_hashes) - width + 1, np.uint64)
    for offset in range(width):
        shingles = _mix_hashes(shingles + word_hashes[offset : offset + len(shingles)])
    shingles.sort()
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def compute_signature(shingles: np.ndarray) -> bytes:
    """Compute the MinHash signature of a non-empty shingle set, keeping one byte per hash function."""
    values = (shingles >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    batches = (
        values[start : start + _SHINGLE_BATCH_SIZE]
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE)
    )
    min_hashes = np.min(
        [(_HASH_MULTIPLIERS * batch).min(axis=1) for batch in batches], axis=0
    )
    return (
        (_mix_hashes(min_hashes.astype(np.uint64)) >> np.uint64(56))
        .astype(np.uint8)
        .tobytes()
    )


def choose_rows_per_band(threshold: float, miss_probability: float) -> int:
    """Return the largest band size that misses a pair at ``threshold`` with at most ``miss_probability``."""
    for rows_per_band in range(BATCH_BYTES, 0, -1):
        if (1 - threshold**rows_per_band) ** (
            SIGNATURE_BYTES // rows_per_band
        ) <= miss_probability:
            return rows_per_band
    raise ValueError(
        "The signature is too short for this threshold and miss probability"
    )


def required_matches(threshold: float, miss_probability: float) -> list[int]:
    """Return the minimum number of matching bytes a pair needs after each batch to remain a candidate.

    With a uniform prior and m matches out of n, the posterior probability of a match rate of at least p
    equals that of at most m successes in n + 1 trials. ``miss_probability`` is split evenly across batches.
    """
    match_rate = threshold + (1 - threshold) / 256
    prefix_lengths = range(BATCH_BYTES, SIGNATURE_BYTES + 1, BATCH_BYTES)

    def compute_min_matches(trials: int) -> int:
        binomial_pmf = (
            math.comb(trials, k) * match_rate**k * (1 - match_rate) ** (trials - k)
            for k in range(trials - 1)
        )
        return sum(
            posterior < miss_probability / len(prefix_lengths)
            for posterior in accumulate(binomial_pmf)
        )

    return [compute_min_matches(prefix_length + 1) for prefix_length in prefix_lengths]


def prune_candidate_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    match_thresholds: list[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs that meet every batch's threshold. Later batches are skipped for pruned pairs."""
    match_counts = np.zeros(len(left), np.int64)
    for batch, min_matches in zip(
        np.hsplit(signatures, len(match_thresholds)), match_thresholds
    ):
        match_counts += np.count_nonzero(batch[left] == batch[right], axis=1)
        is_candidate = match_counts >= min_matches
        left = left[is_candidate]
        right = right[is_candidate]
        match_counts = match_counts[is_candidate]
    return left, right


def intersection_sizes(
    shingle_sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the exact number of shared shingles for each pair. A set must not be paired with itself."""
    set_ids = np.repeat(np.arange(len(shingle_sets)), list(map(len, shingle_sets)))
    _, shingle_ids, doc_freqs = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[shingle_ids] > 1
    set_ids = set_ids[is_shared]
    columns = (np.cumsum(doc_freqs > 1) - 1)[shingle_ids[is_shared]]
    sizes = np.zeros(len(left), np.int64)
    num_shared = np.count_nonzero(doc_freqs > 1)
    for start in range(0, num_shared, _COLUMN_BATCH_SIZE):
        in_batch = columns // _COLUMN_BATCH_SIZE == start // _COLUMN_BATCH_SIZE
        incidence = np.zeros(
            (len(shingle_sets), min(_COLUMN_BATCH_SIZE, num_shared - start)), np.float32
        )
        incidence[set_ids[in_batch], columns[in_batch] - start] = 1
        sizes += (incidence @ incidence.T)[left, right].astype(np.int64)
    return sizes
