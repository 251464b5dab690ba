"""Logistic regression on a few features, using Newton's method with one aggregation per iteration.

Unlike in Spark ML, the intercept is regularised, so a solution exists even if all labels are equal.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passagework.sources.versions import VersionedFolder

_MAX_ITERATIONS = 100


@dataclass(frozen=True)
class LogisticModel:
    """A logistic model. ``coefficients`` holds the intercept, then one weight per feature."""

    features: list[str]
    coefficients: list[float]

    def logit(self) -> Column:
        intercept, *weights = self.coefficients
        terms = (F.col(name) * weight for name, weight in zip(self.features, weights))
        return sum(terms, F.lit(intercept))

    def probability(self) -> Column:
        return 1 / (1 + F.exp(-self.logit()))

    def save(self, spark: SparkSession, folder: str) -> None:
        versions = VersionedFolder(spark, folder)
        versions.commit(versions.current(), [], asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LogisticModel":
        return cls(**VersionedFolder(spark, folder).committed().properties)


def fit_logistic(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    l2_penalty: float = 1.0,
    tolerance: float = 1e-4,
) -> LogisticModel:
    """Minimise the total log loss plus ``l2_penalty`` times half the sum of squared coefficients.

    ``df`` is scanned once per iteration, so it should be materialised. Empty input yields all-zero
    coefficients. A step that would increase the objective is halved.
    """
    best = np.zeros(len(feature_cols) + 1)
    step = 0.0
    best_objective = np.inf
    for _ in range(_MAX_ITERATIONS):
        trial = best - step
        loss, gradient, hessian = _compute_loss_and_derivatives(
            df, feature_cols, label_col, trial
        )
        objective = loss + l2_penalty * (trial @ trial) / 2
        if objective > best_objective * (1 + 1e-9):
            step /= 2
            continue
        best, best_objective = trial, objective
        step = np.linalg.solve(
            hessian + l2_penalty * np.eye(len(best)), gradient + l2_penalty * best
        )
        if np.abs(step).max() < tolerance:
            return LogisticModel(list(feature_cols), (best - step).tolist())
    raise RuntimeError(f"the fit did not converge in {_MAX_ITERATIONS} steps")


def _compute_loss_and_derivatives(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, coefficients: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the total log loss, its gradient and its Hessian at ``coefficients``."""
    model = LogisticModel(list(feature_cols), coefficients.tolist())
    logit = model.logit()
    predicted = F.col("_predicted")
    actual = F.col(label_col).cast("double")
    inputs = [F.lit(1.0), *map(F.col, feature_cols)]
    error = predicted - actual
    curvature = predicted * (1 - predicted)
    terms = [
        F.greatest(logit, F.lit(0.0)) + F.log1p(F.exp(-F.abs(logit))) - actual * logit,
        *(error * x for x in inputs),
        *(curvature * x * y for x in inputs for y in inputs),
    ]
    sums = (
        df.withColumn("_predicted", model.probability()).agg(*map(F.sum, terms)).first()
    )
    totals = np.array([total or 0.0 for total in sums])
    size = len(inputs)
    return totals[0], totals[1 : size + 1], totals[size + 1 :].reshape(size, size)
