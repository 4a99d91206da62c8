"""Feature hashing of a text's overlapping four-byte n-grams into a fixed number of buckets."""

from __future__ import annotations

import numpy as np

NGRAM_BYTES = 4

# 2**32 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def ngram_buckets(data: bytes, bits: int) -> np.ndarray:
    """Return each n-gram's hash bucket in ``[0, 2**bits)``, or an empty array if ``data`` is shorter than one n-gram."""
    ngrams = np.ndarray(max(0, len(data) - NGRAM_BYTES + 1), "<u4", data, strides=(1,))
    return (ngrams * _HASH_MULTIPLIER >> np.uint32(32 - bits)).astype(np.intp)
