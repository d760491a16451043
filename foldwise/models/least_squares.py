"""Linear regression from the moments of the rows: plain, ridge, Bayesian, lasso and Huber."""

import warnings
from collections import ChainMap, defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from foldwise.arrays import row_products
from foldwise.functions import ColumnOrName
from foldwise.functions.vectors import weighted_sum
from foldwise.models.moments import (
    NEGLIGIBLE_VARIANCE,
    Moments,
    measure_moments,
    pooled,
    get_reference_row,
)
from foldwise.models.sums import ExampleBatch
from foldwise.models.training import ModelLearner, TrainingSet, score_column


class ConvergenceWarning(RuntimeWarning):
    """A solver reached its limit of steps, and returns the best model that it has found."""


class LinearModel(NamedTuple):
    """An intercept plus a weighted sum of the features."""

    intercept: float
    weights: np.ndarray

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return self.intercept + row_products(features, self.weights)


def linear_column(model: LinearModel, features: ColumnOrName = "features") -> Column:
    """The model's prediction as a native expression."""
    return weighted_sum(features, model.weights) + float(model.intercept)


def minimise_quadratic(
    curvature: np.ndarray, pull: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """The ``w`` that minimises ``w'Cw / 2 - pull'w + l1'|w|``.

    This is the feature-sign search of Lee, Battle, Raina and Ng (2007): admit the weight that is
    pulled hardest, solve for the admitted ones, and stop short where one would change its sign.
    """
    weights = np.zeros(len(pull))
    signs = np.zeros(len(pull))
    curvature = curvature + np.diag(NEGLIGIBLE_VARIANCE * np.diag(curvature) + 1e-300)
    for _ in range(20 * len(pull) + 1):
        active = (signs != 0) | (l1 == 0)
        target = np.zeros(len(pull))
        target[active] = np.linalg.solve(
            curvature[np.ix_(active, active)], (pull - l1 * signs)[active]
        )
        if (flips := np.flatnonzero(signs * target < 0)).size:
            shares = weights[flips] / (weights - target)[flips]
            weights += shares.min() * (target - weights)
            weights[flips[shares.argmin()]] = signs[flips[shares.argmin()]] = 0
            continue
        weights = target
        force = pull - curvature @ weights
        excess = np.where(active, 0, np.abs(force) - l1 * (1 + 1e-6))
        if excess.max() <= 0:
            break
        signs[excess.argmax()] = np.sign(force[excess.argmax()])
    else:
        warnings.warn(
            "the search for sparse weights did not settle", ConvergenceWarning, 2
        )
    return weights


def _compute_moments(training: TrainingSet) -> dict[int, Moments]:
    """The moments of each fit, from one pass that all linear learners share."""
    return training.derived("moments", lambda: measure_moments(training.rows))


@dataclass(frozen=True)
class LeastSquares(ModelLearner):
    """Minimises half the mean squared error + ``l1`` * sum |w| + ``l2`` / 2 * sum w².

    The intercept is free. Where features depend on each other, the smallest weights are taken.
    """

    l1: float = 0.0
    l2: float = 0.0

    def solve(self, moments: Moments) -> LinearModel:
        """The fit to the rows that these moments describe."""
        covariance = moments.scatter / moments.weight
        pull = covariance[:-1, -1]
        curvature = covariance[:-1, :-1] + self.l2 * np.eye(len(pull))
        if self.l1:
            weights = minimise_quadratic(curvature, pull, np.full(len(pull), self.l1))
        else:
            weights = (
                np.linalg.pinv(curvature, NEGLIGIBLE_VARIANCE, hermitian=True) @ pull
            )
        return LinearModel(moments.means[-1] - moments.means[:-1] @ weights, weights)

    def solve_without_each(
        self, folds: Mapping[int, Moments]
    ) -> dict[int, LinearModel]:
        """For each fold, the fit to all the others. No row is read again for that."""
        return {
            fold: self.solve(pooled(folds[other] for other in folds if other != fold))
            for fold in folds
            if len(folds) > 1
        }

    def fit(self, training: TrainingSet) -> dict[int, LinearModel]:
        return {
            fit: self.solve(part) for fit, part in _compute_moments(training).items()
        }


@dataclass(frozen=True)
class BayesianRidge(ModelLearner):
    """Ridge regression with the penalty under which the labels are most probable (MacKay 1992).

    The penalty follows from the moments, so it takes no folds and no second pass, and it suits
    features of any scale.
    """

    def penalty(self, moments: Moments) -> float:
        """The ``l2`` with the highest evidence; 0 where any would give the same fit."""
        spreads, directions = np.linalg.eigh(moments.scatter[:-1, :-1])
        varies = spreads > NEGLIGIBLE_VARIANCE * spreads.max(initial=0)
        spreads = spreads[varies]
        pulls = moments.scatter[-1, :-1] @ directions[:, varies]
        if not pulls.any():
            return 0.0
        penalty = spreads[-1]
        reach = 1 / NEGLIGIBLE_VARIANCE
        squares = moments.scatter[-1, -1]
        # The evidence may have several peaks, so ever finer grids close in on the highest.
        for _ in range(3):
            tried = penalty * np.geomspace(1 / reach, reach, 201)[:, None]
            misfits = squares - (pulls**2 / (spreads + tried)).sum(axis=1)
            surprise = (moments.weight - 1) * np.log(
                misfits.clip(NEGLIGIBLE_VARIANCE * squares)
            )
            penalty = tried[
                (surprise + np.log1p(spreads / tried).sum(axis=1)).argmin(), 0
            ]
            reach = tried[1, 0] / tried[0, 0]
        return float(penalty / moments.weight)

    def solve(self, moments: Moments) -> LinearModel:
        """The fit to the rows that these moments describe."""
        return LeastSquares(l2=self.penalty(moments)).solve(moments)

    def fit(self, training: TrainingSet) -> dict[int, LinearModel]:
        return {
            fit: self.solve(part) for fit, part in _compute_moments(training).items()
        }


@dataclass(frozen=True)
class TunedLeastSquares(ModelLearner):
    """For each fit, the candidate with the lowest mean ``error`` in cross-validation on its rows.

    ``error`` makes an aggregate from a prediction and a label. However many candidates and folds
    there are, one pass gives their models and a second their errors.
    """

    candidates: Sequence[LeastSquares]
    error: Callable[[Column, str], Column]
    n_folds: int = 10

    def fit(self, training: TrainingSet) -> dict[int, LinearModel]:
        part = F.expr(f"fit * {self.n_folds:d} + pmod(xxhash64(id), {self.n_folds:d})")
        with TrainingSet(training.rows.withColumn("fit", part)) as parts:
            folds = defaultdict(dict)
            for number, moments in measure_moments(parts.rows).items():
                folds[number // self.n_folds][number] = moments
            predictions = (
                score_column(
                    dict(ChainMap(*map(candidate.solve_without_each, folds.values())))
                )
                for candidate in self.candidates
            )
            per_part = parts.rows.groupBy("fit").agg(
                *(self.error(p, "label") for p in predictions)
            )
            errors = {
                number: np.array(rest, float) for number, *rest in per_part.collect()
            }
        return {
            fit: self.candidates[sum(map(errors.get, own)).argmin()].solve(
                pooled(own.values())
            )
            for fit, own in folds.items()
        }


@dataclass(frozen=True)
class HuberRegression(ModelLearner):
    """A linear fit whose loss grows only linearly beyond ``delta``, so outliers cannot dominate.

    Each pass repeats least squares with less weight on the rows that the last fit missed widely.
    """

    delta: float = 0.2
    max_passes: int = 100
    tolerance: float = 0.01

    def fit(self, training: TrainingSet) -> dict[int, LinearModel]:
        rows = training.cached_rows
        measure = partial(
            measure_moments, about=get_reference_row(rows), n_tasks=training.n_tasks
        )
        models = {
            fit: LeastSquares().solve(part) for fit, part in measure(rows).items()
        }
        moving = set(models)

        def weigh(examples: ExampleBatch) -> np.ndarray:
            errors = np.abs(examples.label - models[examples.fit](examples.features))
            return examples.weight * self.delta / np.maximum(errors, self.delta)

        for _ in range(self.max_passes):
            if not moving:
                break
            unsettled = rows.filter(F.col("fit").isin(*moving))
            for fit, moments in measure(unsettled, weigh).items():
                old, models[fit] = models[fit], LeastSquares().solve(moments)
                if (
                    _rms_prediction_difference(old, models[fit], moments)
                    < self.tolerance * self.delta
                ):
                    moving.remove(fit)
        if moving:
            warnings.warn(
                f"{self} has not settled for {len(moving)} fits", ConvergenceWarning, 2
            )
        return models


def _rms_prediction_difference(
    old: LinearModel, new: LinearModel, moments: Moments
) -> float:
    """The root mean square difference between the predictions of two models."""
    step = new.weights - old.weights
    shift = new.intercept - old.intercept + moments.means[:-1] @ step
    return np.sqrt(
        shift**2 + abs(step @ moments.scatter[:-1, :-1] @ step) / moments.weight
    )
