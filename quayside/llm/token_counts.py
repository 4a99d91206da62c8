"""Per-section and per-field token counts that sum to the document's total.

Tokenizing sections separately produces different tokens than the model will see. Instead, each document
is tokenized once, and the tokens' character spans are joined to the section intervals. Both are sorted, so
the join takes two binary searches per section and runs in the task that read the text, with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.tasks import map_rows
from quayside.llm.tokenizer import Encoder, broadcast_tokenizer

# Matches a line and its trailing line breaks.
PARAGRAPH_PATTERN = r"[^\r\n]+[\r\n]*"

# Each rule picks the character offset that determines the section of a boundary-crossing token.
ATTRIBUTION_RULES = {
    "first": lambda starts, ends: starts,
    "middle": lambda starts, ends: (starts + ends) // 2,
    "last": lambda starts, ends: ends - 1,
}

_SPANS_TYPE = "array<struct<name: string, start: long, end: long>>"
_COUNTS_SCHEMA = "doc_id long, section int, name string, start long, end long, tokens long, crossing long, doc_tokens long"


def _clip_overlapping_spans(spans: list[dict] | None, text_length: int) -> list[tuple]:
    """Sort spans by start offset and clip them to fit the text without overlapping earlier spans."""
    valid_spans = (
        span
        for span in spans or ()
        if span and None not in (span["start"], span["end"])
    )
    sections, last_end = [], 0
    for span in sorted(valid_spans, key=lambda span: span["start"]):
        start = min(max(span["start"], last_end), text_length)
        last_end = min(max(span["end"], start), text_length)
        sections.append((span["name"], start, last_end))
    return sections


def attribute_tokens(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Count the tokens that ``rule`` attributes to each (start, end) in ``bounds``, and how many cross its boundaries."""
    attributed_start, attributed_stop = np.searchsorted(
        ATTRIBUTION_RULES[rule](starts, ends), bounds
    ).T
    contained_start = np.searchsorted(starts, bounds[:, 0])
    contained_stop = np.searchsorted(ends, bounds[:, 1], side="right")
    return (
        attributed_stop - attributed_start,
        attributed_stop
        - attributed_start
        - np.maximum(contained_stop - contained_start, 0),
    )


def count_section_tokens(
    docs_df: DataFrame,
    sections: str | Column = PARAGRAPH_PATTERN,
    *,
    rule: str = "middle",
    tokenizer: str | None = None,
) -> DataFrame:
    """Return one row per section: ``doc_id``, ``section`` (zero-based), ``name``, ``start``, ``end``,
    ``tokens``, ``crossing`` (how many of its tokens cross its boundaries) and ``doc_tokens``.

    ``sections`` is either a regex whose matches are the sections, named after their last named group, or
    an array column of (name, start, end) in code points, with an exclusive end. Overlaps go to the earlier
    span, and spans with a null bound are ignored. Depending on ``rule``, a token is attributed to the section
    containing its ``first``, ``middle`` or ``last`` character; even-length tokens use the later middle one.

    Tokens outside all sections are counted in a row with a null ``section``. Documents without sections,
    such as null or empty texts, also get this row. Every input row therefore appears in the output,
    including duplicates and rows with a null id, and its counts sum to ``doc_tokens``.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {', '.join(ATTRIBUTION_RULES)}")
    tokenizer_broadcast = broadcast_tokenizer(docs_df.sparkSession, tokenizer)
    pattern = re.compile(sections) if isinstance(sections, str) else None

    def count_partition_tokens(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoder = Encoder(tokenizer_broadcast.value)
        for doc_id, text, spans in rows:
            if pattern:
                doc_sections = [
                    (match.lastgroup, *match.span()) for match in pattern.finditer(text)
                ]
            else:
                doc_sections = _clip_overlapping_spans(spans, len(text))
            starts, ends = encoder.spans(text)
            bounds = np.array(
                [section[1:] for section in doc_sections], np.int64
            ).reshape(-1, 2)
            token_counts, crossing_counts = (
                counts.tolist()
                for counts in attribute_tokens(starts, ends, bounds, rule)
            )
            for index, section in enumerate(doc_sections):
                yield doc_id, index, *section, token_counts[index], crossing_counts[
                    index
                ], len(starts)
            if sum(token_counts) < len(starts) or not doc_sections:
                yield doc_id, None, None, None, None, len(starts) - sum(
                    token_counts
                ), None, len(starts)

    spans_col = (F.lit(None) if pattern else sections).cast(_SPANS_TYPE).alias("spans")
    return map_rows(
        docs_df.select(
            "doc_id", F.coalesce("text", F.lit("")).alias("text"), spans_col
        ),
        count_partition_tokens,
        _COUNTS_SCHEMA,
    )


def count_field_tokens(
    records_df: DataFrame,
    fields: Sequence[str],
    *,
    separator: str = "\n",
    rule: str = "middle",
    tokenizer: str | None = None,
) -> DataFrame:
    """Concatenate ``fields`` and count tokens per field with :func:`count_section_tokens`, treating nulls as empty."""
    values = [F.coalesce(F.col(field).cast("string"), F.lit("")) for field in fields]
    spans, start = [], F.lit(0)
    for field, value in zip(fields, values):
        spans.append(
            F.struct(
                F.lit(field).alias("name"),
                start.alias("start"),
                (start + F.length(value)).alias("end"),
            )
        )
        start += F.length(value) + len(separator)
    concatenated_df = records_df.select(
        "doc_id",
        F.concat_ws(separator, *values).alias("text"),
        F.array(*spans).alias("spans"),
    )
    return count_section_tokens(
        concatenated_df, F.col("spans"), rule=rule, tokenizer=tokenizer
    )
