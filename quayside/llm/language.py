"""Language identification with support for mixed-language documents.

Each text is split into short segments, which are scored per language from their byte n-grams.
Expectation-maximisation (EM) estimates each language's share of the segments. Languages are then selected
greedily in descending order of share, as long as each one's likelihood gain exceeds a penalty.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from quayside.functions.frames import aggregate
from quayside.llm.ngrams import NGRAM_BYTES, ngram_buckets
from quayside.llm.tasks import map_rows

UNDETERMINED = "und"

# Limits the model size, which is 1 MiB per language.
MAX_LANGUAGES = 256

_BUCKET_BITS = 18
_SEGMENT_BYTES = 32
_EM_STEPS = 8

# Probability mass spread uniformly over all buckets, so an unseen n-gram favours no language.
_SMOOTHING_MASS = 0.01

# Maximum log-likelihood ratio that one segment can contribute against a language, in nats.
_MAX_EVIDENCE = 30.0

# Size of a scoring chunk, measured as text bytes times number of languages.
_CHUNK_CELLS = 2**21

# Non-letter ASCII characters carry no language signal, so they are mapped to spaces.
_LETTERS_ONLY = bytes(
    code if code > 127 or chr(code).isalpha() else ord(" ") for code in range(256)
)
_PADDING = b" " * (NGRAM_BYTES - 1)
_BLANK_BUCKET = int(ngram_buckets(b" " * NGRAM_BYTES, _BUCKET_BITS)[0])

_LANGUAGE_SHARE_TYPE = pa.struct([("lang", pa.string()), ("share", pa.float64())])
_PREDICTION_TYPE = pa.struct(
    [
        ("lang_pred", pa.string()),
        ("score", pa.float64()),
        ("mixture", pa.list_(_LANGUAGE_SHARE_TYPE)),
    ]
)


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels and a broadcast array of log-probabilities by language and n-gram bucket."""

    languages: tuple[str, ...]
    log_probabilities: Broadcast


def _normalize_text(text: str) -> bytes:
    """Lowercase the text, blank out ASCII non-letters and pad to whole segments so no n-gram spans two documents."""
    data = _PADDING + text.lower().encode().translate(_LETTERS_ONLY) + _PADDING
    return data + b" " * (-len(data) % _SEGMENT_BYTES)


def _count_ngrams(
    rows: Iterator[tuple[str, str]],
) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    counts = defaultdict(lambda: np.zeros(2**_BUCKET_BITS, np.int64))
    for language, text in rows:
        np.add.at(
            counts[language], ngram_buckets(_normalize_text(text), _BUCKET_BITS), 1
        )
    for language, bucket_counts in counts.items():
        bucket_counts[_BLANK_BUCKET] = 0
        yield language, np.flatnonzero(bucket_counts), bucket_counts[bucket_counts > 0]


def train(examples_df: DataFrame) -> LanguageModel:
    """Train a model from the n-gram counts of ``text`` per ``lang``. Rows where either is null are ignored."""
    examples_df = examples_df.select("lang", "text").where("lang IS NOT NULL")
    languages = sorted(
        row.lang
        for row in examples_df.select("lang")
        .distinct()
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages")
    partial_counts_df = map_rows(
        examples_df.dropna(),
        _count_ngrams,
        "lang string, bucket array<long>, seen array<long>",
    )
    bucket_counts_df = partial_counts_df.selectExpr(
        "lang", "inline(arrays_zip(bucket, seen))"
    )
    totals = aggregate(bucket_counts_df, ["lang", "bucket"], seen="float(sum(seen))")
    language_index = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    )
    totals = totals.select(
        (language_index * 2**_BUCKET_BITS + F.col("bucket")).cast("int").alias("cell"),
        "seen",
    ).toArrow()

    counts = np.zeros((len(languages), 2**_BUCKET_BITS), np.float32)
    counts.put(totals["cell"].to_numpy(), totals["seen"].to_numpy())
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    # Divide by the n-gram length, as overlapping n-grams would otherwise count as independent evidence.
    weights = (
        np.log((1 - _SMOOTHING_MASS) * frequencies + _SMOOTHING_MASS / 2**_BUCKET_BITS)
        / NGRAM_BYTES
    )
    return LanguageModel(
        tuple(languages), examples_df.sparkSession.sparkContext.broadcast(weights)
    )


def _segment_likelihoods(
    documents: list[bytes], weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return relative likelihoods by language and non-blank segment, and the count of those segments per document."""
    segments = ngram_buckets(b"".join(documents) + _PADDING, _BUCKET_BITS).reshape(
        -1, _SEGMENT_BYTES
    )
    lengths = np.array([len(document) // _SEGMENT_BYTES for document in documents])
    offsets = np.cumsum(lengths) - lengths
    segment_mask = (segments != _BLANK_BUCKET).any(axis=1)
    segment_mask[offsets] |= ~np.logical_or.reduceat(segment_mask, offsets)
    log_likelihoods = np.array(
        [
            language_weights.take(segments).sum(axis=1)[segment_mask]
            for language_weights in weights
        ],
        np.float64,
    )
    return np.exp(
        np.maximum(log_likelihoods - log_likelihoods.max(axis=0), -_MAX_EVIDENCE)
    ), np.add.reduceat(segment_mask, offsets, dtype=np.intp)


def fit_shares(
    likelihoods: np.ndarray, segment_counts: np.ndarray, language_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM on a batch of documents, restricting each to its languages in ``language_mask``.

    Returns the shares by language and document, and each document's log-likelihood.
    """
    offsets = np.cumsum(segment_counts) - segment_counts
    shares = language_mask / language_mask.sum(axis=0)
    for _ in range(_EM_STEPS if language_mask.sum() > len(segment_counts) else 1):
        responsibility = np.repeat(shares, segment_counts, axis=1)
        responsibility *= likelihoods
        evidence = responsibility.sum(axis=0)
        responsibility /= evidence
        shares = np.add.reduceat(responsibility, offsets, axis=1) / segment_counts
    return shares, np.add.reduceat(np.log(evidence), offsets)


def select_mixtures(
    likelihoods: np.ndarray, segment_counts: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Select each document's languages by penalised likelihood and return their shares and a confidence.

    The confidence is the posterior of the selected set against the single-language models outside it.
    """
    unrestricted_shares, _ = fit_shares(
        likelihoods,
        segment_counts,
        np.ones((len(likelihoods), len(segment_counts)), bool),
    )
    ranks = np.argsort(np.argsort(-unrestricted_shares, axis=0, kind="stable"), axis=0)
    shares, loglik = fit_shares(likelihoods, segment_counts, ranks == 0)
    is_active = np.ones(len(segment_counts), bool)
    for rank in range(1, len(likelihoods)):
        active_idx = np.flatnonzero(is_active)
        if not len(active_idx):
            break
        new_shares, new_loglik = fit_shares(
            likelihoods[:, np.repeat(is_active, segment_counts)],
            segment_counts[active_idx],
            ranks[:, active_idx] <= rank,
        )
        is_active[active_idx] = improved = new_loglik - loglik[
            active_idx
        ] > penalty * np.log(segment_counts[active_idx] * _SEGMENT_BYTES)
        shares[:, is_active], loglik[is_active] = (
            new_shares[:, improved],
            new_loglik[improved],
        )
    monolingual_loglik = np.add.reduceat(
        np.log(likelihoods), np.cumsum(segment_counts) - segment_counts, axis=1
    )
    alternative_odds = np.exp(
        np.minimum(monolingual_loglik - loglik, _MAX_EVIDENCE)
    ) * (shares == 0)
    return shares, 1 / (1 + alternative_odds.sum(axis=0))


def _chunk_documents(
    documents: Iterable[bytes], max_bytes: int
) -> Iterator[list[bytes]]:
    chunk, chunk_bytes = [], 0
    for document in documents:
        if chunk and chunk_bytes + len(document) > max_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append(document)
        chunk_bytes += len(document)
    if chunk:
        yield chunk


def _predict_texts(
    texts: Iterable[str],
    languages: tuple[str, ...],
    weights: np.ndarray,
    penalty: float,
) -> Iterator[tuple]:
    for chunk in _chunk_documents(
        map(_normalize_text, texts), _CHUNK_CELLS // len(languages)
    ):
        all_shares, confidences = select_mixtures(
            *_segment_likelihoods(chunk, weights), penalty
        )
        for shares, confidence in zip(all_shares.T.tolist(), confidences.tolist()):
            mixture = sorted(
                (component for component in zip(languages, shares) if component[1]),
                key=lambda component: -component[1],
            )
            yield mixture[0][0], min(1.0, mixture[0][1] * confidence), mixture


def predict_language(
    text: Column | str, model: LanguageModel, *, penalty: float = 3.0
) -> Column:
    """Return a struct of ``lang_pred``, ``score`` and ``mixture`` (the selected languages by descending share).

    ``score`` is the top language's share times the confidence in the selection. Each additional language
    costs ``penalty`` times the log of the text length. Ties go to the first language in code point order.
    The result is ``und``, score 0 and an empty mixture if the text is null or has no letters, or if the
    model has no languages. Texts are scored without truncation.
    """
    languages = model.languages
    weights = model.log_probabilities

    @F.arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def infer(texts: pa.Array) -> pa.Array:
        is_scorable = pc.and_(
            pc.match_substring_regex(texts, r"\p{L}").fill_null(False), bool(languages)
        )
        flags = is_scorable.to_pylist()
        scorable_texts = (text.as_py() for text, flag in zip(texts, flags) if flag)
        predictions = _predict_texts(scorable_texts, languages, weights.value, penalty)
        return pa.array(
            [next(predictions) if flag else (UNDETERMINED, 0.0, []) for flag in flags],
            _PREDICTION_TYPE,
        )

    return infer(text)


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, *, penalty: float = 3.0
) -> DataFrame:
    """Return ``doc_id`` and the fields of :func:`predict_language` for every row, including duplicates."""
    return docs_df.select(
        "doc_id", predict_language("text", model, penalty=penalty).alias("found")
    ).select("doc_id", "found.*")


def filter_by_language(
    docs_df: DataFrame,
    model: LanguageModel,
    *,
    wanted: Iterable[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows whose top language is in ``wanted`` (default: any model language) and scores at least ``min_score``."""
    prediction = predict_language("text", model)
    allowed_languages = list(model.languages if wanted is None else wanted)
    return docs_df.where(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )
