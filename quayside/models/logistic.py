"""Logistic regression on discretized features, so optimizer cost does not grow with the number of examples."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.frames import aggregate, sum_or_zero
from quayside.session import checkpointed

log = logging.getLogger(__name__)

_MAX_ITERATIONS = 50


def discretize(value: str, low: float, high: float, step: float, missing: float) -> str:
    """Build SQL that fills nulls with ``missing``, clamps to [low, high] and rounds to a multiple of ``step``."""
    clamped = f"least(greatest(coalesce(DOUBLE({value}), {missing}D), {low}D), {high}D)"
    return f"(rint({clamped} / {step}D) * {step}D)"


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression model: an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    @property
    def probability(self) -> str:
        """SQL expression that computes the predicted probability from the feature columns."""
        weighted_terms = "".join(
            f" + {weight!r}D * {feature}" for feature, weight in self.weights.items()
        )
        return f"1 / (1 + exp(-({self.intercept!r}D{weighted_terms})))"


def fit_logistic(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> LogisticModel:
    """Fit a model of the boolean ``label_col`` on features binned with :func:`discretize`, without sampling.

    Examples with the same features and label are aggregated into one weighted row, so the optimizer iterates
    over that grid instead of the full dataset. With a single class or no examples, the model predicts the
    smoothed base rate.
    """
    labeled_points = examples.selectExpr(*feature_cols, f"DOUBLE({label_col}) AS label")
    grid = checkpointed(
        aggregate(labeled_points, [*feature_cols, "label"], weight="count(*)")
    )
    num_positive, num_negative = aggregate(
        grid,
        positive=sum_or_zero("weight", where="label = 1"),
        negative=sum_or_zero("weight", where="label = 0"),
    ).first()
    if not num_positive or not num_negative:
        return LogisticModel(math.log((num_positive + 1) / (num_negative + 1)), {})
    training_data = grid.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(feature_cols)})"))
    )
    model = LogisticRegression(
        weightCol="weight", regParam=1e-4, tol=1e-5, maxIter=_MAX_ITERATIONS
    ).fit(training_data)
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        log.warning(
            "The model of %s had not converged after %d iterations",
            label_col,
            _MAX_ITERATIONS,
        )
    # Round off floating-point noise caused by summation order so that scores are reproducible across runs.
    weights = [round(float(weight), 6) for weight in model.coefficients]
    return LogisticModel(round(model.intercept, 6), dict(zip(feature_cols, weights)))


def season_features(date_col: str) -> dict[str, str]:
    """Return SQL expressions that one-hot encode the quarter, with Q1 as the baseline."""
    return {
        f"in_q{quarter}": f"IF(quarter({date_col}) = {quarter}, 1D, 0D)"
        for quarter in (2, 3, 4)
    }
