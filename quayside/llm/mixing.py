"""Sample a weighted mix of sources, with a cap on the number of epochs per source.

Sizes are measured in words. Each source's target is proportional to its weight. Sources that cannot reach
it within ``max_epochs`` are capped, and the shortfall is redistributed to the others by weight.

A null ``source`` is treated as its own source and a null text has no words. A source with no words or
zero weight contributes nothing. Rows with the same ``doc_id``, including null, are sampled together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.frames import aggregate, with_columns, sum_or_zero
from quayside.functions.joins import lookup_join
from quayside.functions.ordering import with_global_row_number
from quayside.session import checkpointed

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Non-null join key that preserves the sort order of the source column, nulls last.
_SOURCE_KEY = "coalesce(concat('=', source), '?')"

# The top 12 bits of a 63-bit random draw identify its stratum.
_STRATUM_SHIFT = 51


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a weighted mix of sources.

    ``weights`` is either a mapping from source to weight, with 0 for unlisted sources, or a sequence
    assigned round-robin to the sources in code point order, nulls last. ``scale`` is the size of the mix
    as a multiple of the corpus size. The mix is smaller if the sources cannot supply that much.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0

    def __post_init__(self) -> None:
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(*values, self.scale, self.max_epochs) < 0:
            raise ValueError(
                "A recipe needs weights, and none of its numbers may be negative"
            )


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD_PATTERN)), F.lit(0)).cast("long")


def _with_random_draw(
    docs_df: DataFrame, seed: int, *columns: Column | str
) -> DataFrame:
    draw = F.expr(f"shiftrightunsigned(xxhash64({seed}L, doc_id), 1) AS draw")
    return docs_df.select(F.expr(f"{_SOURCE_KEY} AS source_key"), draw, *columns)


def _with_source_weights(
    sources_df: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources_df.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    round_robin_weight = F.lit([float(weight) for weight in weights])[
        ((F.col("place") - 1) % len(weights)).cast("int")
    ]
    return (
        with_global_row_number(sources_df, ["source_key"], "place")
        .withColumn("weight", round_robin_weight)
        .drop("place")
    )


def water_fill(sources_df: DataFrame, scale: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` word count to a materialised DataFrame with ``source_size`` and ``weight``.

    The water-filling level is the number of words per unit of weight. Each iteration caps the sources at
    their epoch limit and raises the level for the rest, until it converges. Only one row of totals is
    collected to the driver per iteration.
    """
    cap_sql = f"{float(max_epochs)}D * source_size"
    level = 0.0
    while True:
        is_capped_sql = f"{cap_sql} <= {level}D * weight"
        corpus_size, capped_size, uncapped_weight = sources_df.selectExpr(
            sum_or_zero("source_size"),
            sum_or_zero("source_size", is_capped_sql),
            sum_or_zero("CAST(weight AS DECIMAL(28, 14))", f"NOT {is_capped_sql}"),
        ).first()
        next_level = (
            (scale * corpus_size - max_epochs * capped_size) / float(uncapped_weight)
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return with_columns(
                sources_df, target=f"least({cap_sql}, {level}D * weight)"
            )
        level = next_level


def _compute_draw_cutoffs(doc_sizes_df: DataFrame, quotas_df: DataFrame) -> DataFrame:
    """Return, per source, the highest draw included in its partial epoch of ``quota`` words.

    Documents are added in draw order as long as each brings the total closer to the quota. Sizes are
    aggregated by stratum first, so only the stratum where the quota is reached (1/4096 of a source) is sorted.
    """
    doc_sizes_df = with_columns(
        doc_sizes_df, stratum=f"shiftright(draw, {_STRATUM_SHIFT})"
    )
    strata_df = aggregate(doc_sizes_df, ["source_key", "stratum"], words="sum(size)")
    strata_df = with_columns(
        strata_df,
        before="sum(words) OVER (PARTITION BY source_key ORDER BY stratum) - words",
    )
    strata_df = strata_df.join(
        quotas_df.select("source_key", "quota").hint("merge"), "source_key"
    )
    cutoff_strata_df = strata_df.filter("before < quota AND quota <= before + words")
    cutoff_strata_df = checkpointed(
        cutoff_strata_df.selectExpr(
            "source_key", "stratum", "quota - before AS lacking"
        )
    )

    stratum_docs_df = lookup_join(
        doc_sizes_df, cutoff_strata_df, ["source_key", "stratum"], "inner"
    )
    draws_df = aggregate(
        stratum_docs_df, ["source_key", "lacking", "draw"], words="sum(size)"
    )
    draws_df = with_columns(
        draws_df,
        midpoint="sum(words) OVER (PARTITION BY source_key ORDER BY draw) - words / 2",
    )
    last_draw_sql = "max(IF(midpoint < lacking, draw, NULL))"
    return aggregate(
        draws_df, ["source_key"], last_draw=f"coalesce({last_draw_sql}, min(draw) - 1)"
    )


def _build_sampling_plan(
    docs_df: DataFrame, config: MixConfig
) -> tuple[DataFrame, DataFrame]:
    """Return per-document sizes and draws, and a per-source plan with the target, full epochs and draw cutoff."""
    doc_sizes_df = checkpointed(
        _with_random_draw(
            docs_df, config.seed, "doc_id", "source", word_count("text").alias("size")
        )
    )
    sources_df = checkpointed(
        aggregate(doc_sizes_df, ["source_key", "source"], source_size="sum(size)")
    )
    targets_df = water_fill(
        _with_source_weights(sources_df, config.weights),
        config.scale,
        config.max_epochs,
    ).drop("source")
    targets_df = with_columns(
        targets_df, epochs="coalesce(floor(try_divide(target, source_size)), 0)"
    )
    quotas_df = with_columns(targets_df, quota="target - epochs * source_size")
    return doc_sizes_df, checkpointed(
        targets_df.join(
            _compute_draw_cutoffs(doc_sizes_df, quotas_df).hint("merge"),
            "source_key",
            "left",
        )
    )


def _with_copy_counts(draws_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    return with_columns(
        lookup_join(draws_df, plan_df, ["source_key"]),
        copies="int(epochs + IF(draw <= last_draw, 1, 0))",
    )


def compute_repetitions(docs_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many times each row appears in the mix. ``docs_df`` must also have a ``source`` column.

    Returns ``doc_id``, ``size``, the source's ``source_size`` and ``target``, ``taken`` (words sampled),
    ``copies`` and ``source``. Documents are never split, so a source deviates from its target by at most
    half a document. The result is deterministic for a given seed, regardless of partitioning.
    """
    repetitions_df = with_columns(
        _with_copy_counts(*_build_sampling_plan(docs_df, config)), taken="size * copies"
    )
    return repetitions_df.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def mix(docs_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row of ``docs_df``, unchanged, as many times as :func:`compute_repetitions` specifies."""
    _, plan_df = _build_sampling_plan(docs_df, config)
    copy_counts_df = _with_copy_counts(
        _with_random_draw(docs_df, config.seed, F.struct("*").alias("row")), plan_df
    )
    return copy_counts_df.selectExpr("row", "explode(array_repeat(0, copies))").select(
        "row.*"
    )
