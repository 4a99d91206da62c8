"""Document quality scoring with k-nearest neighbours (k-NN) over labelled examples.

A text's features (terms) are hashed n-grams of its lowercased bytes, hashed n-grams of its character
classes (case, digits and punctuation), and soft-binned length and repetition metrics. Latent semantic
analysis, fitted on the labelled examples, reduces these to a low-dimensional embedding. The example
embeddings are broadcast, and documents are compared with all of them in batches. No text is shuffled.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.frames import aggregate, with_columns
from quayside.llm.ngrams import ngram_buckets
from quayside.llm.tasks import iter_chunks, map_rows

_BUCKET_BITS = 9
_BIN_CENTRES = np.linspace(0, 1, 16)
_MAX_BINNED_LENGTH_BYTES = 2**20
_NUM_TERMS = 2 * 2**_BUCKET_BITS + 3 * len(_BIN_CENTRES)
_BLOCK_ROWS = 256
_NEUTRAL_SCORE = 0.5

_CHAR_CLASS_TABLE = bytes.maketrans(
    (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
    + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
)

# Dot products of unit vectors quantized to this scale are exact in float32, regardless of summation order.
_QUANTIZATION_SCALE = 2048


class _LatentSpace(NamedTuple):
    """Inverse document frequencies, mean vector and top singular vectors of the training examples."""

    rarity: np.ndarray
    centre: np.ndarray
    axes: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """A broadcast of the latent space arrays, the example embeddings and their labels."""

    arrays: Broadcast


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-6)


def _ngram_terms(data: bytes) -> np.ndarray:
    buckets = ngram_buckets(data, _BUCKET_BITS)
    return np.sqrt(
        np.bincount(buckets, minlength=2**_BUCKET_BITS) / max(len(buckets), 1)
    )


def _duplicate_fraction(parts: list[bytes]) -> float:
    return 1 - len(set(parts)) / len(parts) if parts else 0.0


def term_vector(text: str | None) -> np.ndarray:
    """Compute term weights over the full text. Each scalar metric is spread over the bins near its value."""
    data = (text or "").encode()
    log_length = min(math.log(len(data) + 1, _MAX_BINNED_LENGTH_BYTES), 1)
    metrics = [
        log_length,
        _duplicate_fraction(data.split()),
        _duplicate_fraction(data.splitlines()),
    ]
    bin_weights = np.maximum(
        0, 0.5 - 2 * np.abs(np.subtract.outer(metrics, _BIN_CENTRES))
    )
    return np.concatenate(
        [
            _ngram_terms(data.lower()),
            _ngram_terms(data.translate(_CHAR_CLASS_TABLE)),
            bin_weights.ravel(),
        ]
    )


def _fit_latent_space(terms: np.ndarray, dimensions: int) -> _LatentSpace:
    idf = (1 + np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)))).astype(
        np.float32
    )
    tfidf = _l2_normalize(terms * idf)
    # Shrink the mean with one pseudo-example so that centring a single example does not zero it out.
    mean = tfidf.sum(axis=0) / (len(terms) + 1)
    tfidf -= mean
    return _LatentSpace(
        idf, mean, np.linalg.eigh(tfidf.T @ tfidf)[1][:, -dimensions:].copy()
    )


def _embed(terms: np.ndarray, space: _LatentSpace) -> np.ndarray:
    embeddings = _l2_normalize(
        (_l2_normalize(terms * space.rarity) - space.centre) @ space.axes
    )
    return (np.round(embeddings * _QUANTIZATION_SCALE) / _QUANTIZATION_SCALE).astype(
        np.float32
    )


def _vectorize_examples(rows: Iterator[tuple]) -> Iterator[tuple]:
    return (
        (doc_id, label, term_vector(text).astype(np.float32))
        for doc_id, text, label in rows
    )


def train(
    docs_df: DataFrame,
    labels_df: DataFrame,
    *,
    max_examples: int = 8192,
    dimensions: int = 64,
) -> QualityModel:
    """Fit a model on the documents that have a ``label`` in ``labels_df``: 1 for good, 0 for bad.

    At most ``max_examples`` labelled ids are sampled by hash. This bounds the broadcasts and the data
    collected to the driver (4 KiB per example). Null labels are ignored, and labels for duplicate ids
    are averaged.
    """
    mean_labels_df = aggregate(
        labels_df.select("doc_id", "label").dropna(),
        ["doc_id"],
        label="avg(double(label))",
    )
    sampled_labels_df = mean_labels_df.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    texts_df = docs_df.select("doc_id", "text").join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    vectors_df = map_rows(
        texts_df, _vectorize_examples, "doc_id long, label double, terms array<float>"
    )
    examples = (
        vectors_df.distinct().orderBy("doc_id", "terms").limit(max_examples).toArrow()
    )
    terms = (
        examples["terms"].combine_chunks().flatten().to_numpy().reshape(-1, _NUM_TERMS)
    )
    space = _fit_latent_space(terms, dimensions)
    arrays = tuple(space), _embed(terms, space), examples["label"].to_numpy()
    return QualityModel(docs_df.sparkSession.sparkContext.broadcast(arrays))


def predict_knn(
    vectors: np.ndarray, examples: np.ndarray, labels: np.ndarray, neighbours: int
) -> np.ndarray:
    """Return the mean label of each unit vector's nearest examples, weighted by positive cosine similarity."""
    if not len(examples):
        return np.full(len(vectors), _NEUTRAL_SCORE)
    similarities = vectors @ examples.T
    cutoff_idx = max(len(examples) - neighbours, 0)
    query_idx, neighbour_idx = np.nonzero(
        similarities >= np.partition(similarities, cutoff_idx, axis=1)[:, [cutoff_idx]]
    )
    weights = np.maximum(similarities[query_idx, neighbour_idx], 0)
    weighted_sums, total_weights = (
        np.bincount(query_idx, values, len(vectors))
        for values in (weights * labels[neighbour_idx], weights)
    )
    return np.divide(
        weighted_sums,
        total_weights,
        out=np.full(len(vectors), _NEUTRAL_SCORE),
        where=total_weights > 0,
    )


def score(
    docs_df: DataFrame, model: QualityModel, *, neighbours: int = 15
) -> DataFrame:
    """Return ``doc_id``, a ``score`` in [0, 1] and ``predicted`` (1 if the score is at least 0.5) for every row.

    The score depends only on the full text, so duplicate rows score the same and null ids pass through.
    Null text is scored as an empty string. All examples tied with the k-th nearest neighbour are included.
    The score is 0.5 if no example has positive similarity, including when the model has no examples.
    """
    model_broadcast = model.arrays

    def score_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        space, examples, labels = model_broadcast.value
        for batch in iter_chunks(rows, _BLOCK_ROWS):
            vectors = _embed(
                np.array([term_vector(text) for _, text in batch]), _LatentSpace(*space)
            )
            yield from zip(
                (doc_id for doc_id, _ in batch),
                predict_knn(vectors, examples, labels, neighbours).tolist(),
            )

    scores_df = map_rows(
        docs_df.select("doc_id", "text"), score_partition, "doc_id long, score double"
    )
    return with_columns(scores_df, predicted=f"int(score >= {_NEUTRAL_SCORE})")
