"""Logistic regression and support vector classifiers, fitted by Newton's method.

With tens or hundreds of features, one pass can aggregate the full Hessian. A few dozen passes then
fit all folds and grid settings together, whereas MLlib's quasi-Newton solvers take up to several
hundred per fold and setting. Sufficiently small fits run all their iterations in a single task.

A kernel grid search on a very large dataset is warm-started on a sample, then continues on all
rows with the same stopping criterion. This saves most of its passes.
"""

import warnings
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import product
from typing import ClassVar, NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.arrays import row_products
from foldwise.models.least_squares import (
    ConvergenceWarning,
    LinearModel,
    minimise_quadratic,
)
from foldwise.models.tallies import (
    FitTable,
    RowBatch,
    Training,
    lookup_by_fit,
    sum_over_rows,
)
from foldwise.models.training import Model, ModelLearner, TrainingSet
from foldwise.operators.joins import GroupValues
from foldwise.operators.sampling import uniform
from foldwise.runtime import materialise

MAX_PASSES = 200
# Fractions of the Newton step whose loss each pass also computes, in case the full step overshoots.
BACKTRACKING_STEP_SIZES = 0.5 ** np.arange(1, 13)
# Smaller kernel values do not affect any sum, but their products would underflow, which is slow.
UNDERFLOW_EXPONENT = 100
# Beyond this exponent, a kernel value is smaller than the intercept's rounding error.
SATURATION_EXPONENT = 45
# Rows per batch, chosen so that their kernel values fit in the CPU cache.
KERNEL_BATCH_SIZE = 256
# A warm start is worthwhile for fits that exceed this multiple of the per-task row limit.
WARM_START_THRESHOLD = 8
# A cold start takes about this many passes, so a warm start is capped at the same number.
WARM_START_MAX_PASSES = 16

# The features, labels and weights of a batch, as input to an optimisation problem.
type Examples = tuple[np.ndarray, np.ndarray, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return (1 + np.tanh(values / 2)) / 2


@dataclass(frozen=True)
class _Search:
    """Solver state for one fit: the best and next trial coefficients, with the intercept first."""

    best: np.ndarray
    trial: np.ndarray
    softness: float
    objective: float = np.inf
    is_done: bool = False
    is_stuck: bool = False

    @classmethod
    def from_zero(cls, width: int) -> "_Search":
        """Create a zero-initialised state for ``width`` features."""
        return cls(np.zeros(width + 1), np.zeros(width + 1), 1.0)

    @property
    def n_sums(self) -> int:
        """The number of values aggregated per pass for this state."""
        return (
            len(BACKTRACKING_STEP_SIZES)
            + 2
            + len(self.best) * (len(self.best) + 3) // 2
        )

    @property
    def model(self) -> LinearModel:
        """The best linear model so far."""
        return LinearModel(self.best[0], self.best[1:])

    @property
    def points(self) -> np.ndarray:
        """The trial point and its backtracking candidates, as columns."""
        return self.best[:, None] + np.outer(
            self.trial - self.best, [1, *BACKTRACKING_STEP_SIZES]
        )


@dataclass(frozen=True)
class _MarginProblem:
    """Minimise ``c`` times the weighted losses plus a penalty on all but the intercept.

    The loss of a signed margin m is s * log(1 + exp((target - m) / s)). With target 0 and smoothing
    s = 1 this is the logistic loss. With target 1 it approaches the hinge loss as s decreases, and
    s is reduced until the relative duality gap of the hinge problem is within ``hinge_gap``.
    """

    c: float
    penalty: str = "l2"
    fit_intercept: bool = True
    hinge_gap: float | None = None

    def measure(self, rows: Examples, state: _Search) -> np.ndarray:
        """Compute the candidate losses and the trial point's duality gap, gradient and Hessian."""
        features, labels, weights = rows
        design = np.column_stack(
            [np.full(len(features), float(self.fit_intercept)), features]
        )
        signs = 2 * labels - 1
        weights = self.c * weights
        smoothing = state.softness
        violations = bool(self.hinge_gap) - signs[:, None] * (design @ state.points)
        losses = weights @ (smoothing * np.logaddexp(0, violations / smoothing))
        duals = sigmoid(violations[:, 0] / smoothing)
        gap = weights @ (np.maximum(violations[:, 0], 0) - duals * violations[:, 0])
        gradient = -(weights * duals * signs) @ design
        design *= np.sqrt(weights * duals * (1 - duals) / smoothing)[:, None]
        hessian = (design.T @ design)[np.tri(len(gradient), dtype=bool)]
        return np.concatenate([losses, [gap], gradient, hessian])

    def advance(self, state: _Search, sums: np.ndarray) -> _Search:
        """Return the next state: take a new Newton step, or backtrack if the last one overshot."""
        points, width = state.points, len(state.best)
        losses, (gap,), gradient, lower = np.split(
            sums, np.cumsum([points.shape[1], 1, width])
        )
        penalised = np.arange(width) > 0
        l1 = penalised * float(self.penalty == "l1")
        l2 = penalised * float(self.penalty == "l2")
        objectives = losses + l1 @ np.abs(points) + l2 @ points**2 / 2
        if objectives[0] > state.objective:
            is_stuck = objectives.min() >= state.objective
            trial = points[:, objectives.argmin()]
            return replace(state, trial=trial, is_done=is_stuck, is_stuck=is_stuck)

        current = state.trial
        gradient = gradient + l2 * state.trial
        hessian = np.zeros((width, width))
        hessian[np.tri(width, dtype=bool)] = lower
        hessian += np.tril(hessian, -1).T + np.diag(l2 + 1e-9)
        hessian += 1e-12 * np.diag(np.diag(hessian))
        target = minimise_quadratic(hessian, hessian @ current - gradient, l1)
        expected_decrease = gradient @ (current - target) + l1 @ (
            np.abs(current) - np.abs(target)
        )
        next_state = _Search(current, target, state.softness, objectives[0])
        if (
            expected_decrease
            > (self.hinge_gap / 4 if self.hinge_gap else 1e-5) * objectives[0] + 1e-6
        ):
            return next_state
        if self.hinge_gap and gap > self.hinge_gap * objectives[0] + 1e-3:
            return _Search(target, target, state.softness / 2.5)
        return replace(next_state, is_done=True)


def _examples(rows: RowBatch) -> Examples:
    return rows.features, rows.label, rows.weight


def _solve_newton(
    problems: Sequence[_MarginProblem],
    starts: Sequence[_Search],
    derive: Callable[[RowBatch], Sequence[Examples]],
    max_passes: int,
) -> Training[list[_Search]]:
    """Return the final solver state of each problem. ``derive`` builds the examples for each."""
    states = list(starts)

    def compute_sums(active: Mapping[int, _Search], rows: RowBatch) -> np.ndarray:
        if rows.memo is None or rows.memo[0] is not derive:
            rows.memo = derive, derive(rows)
        return np.hstack(
            [problems[i].measure(rows.memo[1][i], state) for i, state in active.items()]
        )

    for _ in range(max_passes):
        if not (
            active := {i: state for i, state in enumerate(states) if not state.is_done}
        ):
            break
        sums = yield from sum_over_rows(
            len(active) * states[0].n_sums, partial(compute_sums, active)
        )
        for i, problem_sums in zip(active, np.split(sums, len(active)), strict=True):
            states[i] = problems[i].advance(states[i], problem_sums)
    return states


def _build_fit_table(training: TrainingSet, derived_width: int = 0) -> FitTable:
    rows = training.rows.withColumn("count", F.lit(1))
    return FitTable(
        rows, training.sizes, training.width, derived_width=derived_width
    ).by_fit()


def _warn_not_converged(unconverged: Iterable) -> None:
    if unconverged := set(unconverged):
        warnings.warn(
            f"not settled in {MAX_PASSES} passes: {unconverged}", ConvergenceWarning, 3
        )


def _solve_linear(
    problems: Sequence[_MarginProblem], training: TrainingSet
) -> list[dict[int, LinearModel]]:
    """Return the best linear model for each problem and fit."""
    starts = [_Search.from_zero(training.width)] * len(problems)
    solver = partial(
        _solve_newton,
        problems,
        starts,
        lambda rows: [_examples(rows)] * len(problems),
        MAX_PASSES,
    )
    results = _build_fit_table(training).train_each(solver)
    _warn_not_converged(
        problems[i]
        for states in results.values()
        for i, state in enumerate(states)
        if not state.is_done
    )
    return [
        {fit: states[i].model for fit, states in results.items()}
        for i in range(len(problems))
    ]


@dataclass(frozen=True)
class Logistic(ModelLearner):
    """Logistic regression: ``c`` times the log loss, plus sum |w| ('l1') or sum w^2 / 2 ('l2')."""

    c: float = 1.0
    penalty: str = "l2"
    fit_intercept: bool = True

    def __post_init__(self) -> None:
        if self.penalty not in ("l1", "l2"):
            raise ValueError(f"unknown penalty {self.penalty!r}")

    def _problem(self) -> _MarginProblem:
        return _MarginProblem(self.c, self.penalty, self.fit_intercept)

    def log_odds(self, training: TrainingSet) -> dict[int, LinearModel]:
        """Train a linear model of the log odds of class 1 for each fit."""
        return _solve_linear([self._problem()], training)[0]

    def fit(self, training: TrainingSet) -> Mapping[int, Model]:
        return self.fit_each([self], training)[0]

    @classmethod
    def fit_each(
        cls, settings: Sequence["Logistic"], training: TrainingSet
    ) -> list[Mapping[int, Model]]:
        return [
            {
                fit: lambda x, log_odds=model: sigmoid(log_odds(x))
                for fit, model in models.items()
            }
            for models in _solve_linear(
                [setting._problem() for setting in settings], training
            )
        ]


@dataclass(frozen=True)
class LinearSvm(ModelLearner):
    """Linear SVM: ``c`` times the hinge loss plus sum w^2 / 2, solved to relative ``tolerance``."""

    gives_probability: ClassVar[bool] = False
    c: float = 1.0
    tolerance: float = 0.005

    def fit(self, training: TrainingSet) -> dict[int, LinearModel]:
        return self.fit_each([self], training)[0]

    @classmethod
    def fit_each(
        cls, settings: Sequence["LinearSvm"], training: TrainingSet
    ) -> list[dict[int, LinearModel]]:
        problems = [
            _MarginProblem(setting.c, hinge_gap=setting.tolerance)
            for setting in settings
        ]
        return _solve_linear(problems, training)


def balance_classes(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add a ``weight`` column that gives each of the two classes half of its group's weight."""
    positive_rate = GroupValues(df.groupBy(*by).agg(F.avg("label").alias("_ones")), by)
    weight = F.expr("0.5D / IF(label = 1, _ones, 1 - _ones)")
    return positive_rate.onto(df).withColumn("weight", weight).drop("_ones")


def _sample_landmarks(training: TrainingSet, seed: int, n_landmarks: int) -> np.ndarray:
    """Sample up to ``n_landmarks`` distinct training vectors, in seeded random order."""
    row_hash = F.xxhash64(F.lit(seed), "fit", "id")
    n_candidates = 4 * n_landmarks

    def take_candidates(rows: DataFrame) -> list[tuple]:
        return [
            tuple(row.features)
            for row in rows.orderBy(row_hash).select("features").take(n_candidates)
        ]

    # Pre-filter on the hash to avoid computing features for rows very unlikely to be selected.
    max_hash = 2**64 * 16 * n_candidates // sum(training.sizes.values()) - 2**63
    candidates = (
        take_candidates(training.rows.filter(row_hash <= max_hash))
        if max_hash < 2**63
        else []
    )
    if len(candidates) < n_candidates:
        candidates = take_candidates(training.rows)
    return np.array(list(dict.fromkeys(candidates))[:n_landmarks])


class KernelMap(NamedTuple):
    """Nystroem feature map that approximates a Gaussian kernel (Williams and Seeger 2001)."""

    landmarks: np.ndarray
    gamma: float
    unit_length: bool
    basis: np.ndarray | None = None

    @classmethod
    def fit(cls, training: TrainingSet, svm: "KernelSvm") -> "KernelMap":
        """Sample training vectors as landmarks and orthonormalise their kernel functions."""
        sample_args = svm.seed, svm.n_landmarks
        landmarks = training.derived(
            ("landmarks", *sample_args),
            partial(_sample_landmarks, training, *sample_args),
        )
        kernel = cls(landmarks, svm.gamma or 1 / training.width, svm.unit_length)
        eigvals, eigvecs = np.linalg.eigh(kernel.likeness(kernel.landmarks))
        is_significant = eigvals > 1e-8 * eigvals[-1]
        return kernel._replace(
            basis=eigvecs[:, is_significant] / np.sqrt(eigvals[is_significant])
        )

    def likeness(
        self, features: np.ndarray, matmul: Callable = np.matmul
    ) -> np.ndarray:
        """Compute the kernel value between each row and each landmark."""
        rows = self._placed(features)
        landmarks = self._placed(self.landmarks)
        row_sq_norms = (rows**2).sum(axis=1)[:, None]
        landmark_sq_norms = (landmarks**2).sum(axis=1)
        values = matmul(rows, landmarks.T)
        for start in range(0, len(rows), KERNEL_BATCH_SIZE):
            chunk = values[start : start + KERNEL_BATCH_SIZE]
            chunk *= -2
            chunk += row_sq_norms[start : start + KERNEL_BATCH_SIZE] + landmark_sq_norms
            chunk *= -self.gamma
            np.exp(chunk.clip(-UNDERFLOW_EXPONENT, 0, out=chunk), out=chunk)
        return values

    def with_far_rows_pooled(self, rows: RowBatch) -> Examples:
        """Collapse rows that are far from every landmark into one weighted row per label.

        The kernel cannot distinguish these rows, and with a large ``gamma`` nearly all rows qualify.
        """
        if self._is_far(rows.features[:: len(rows.features) // 64 + 1]).mean() < 0.2:
            return _examples(rows)
        is_far = self._is_far(rows.features)
        _, first_idx, label_idx = np.unique(
            rows.label[is_far], return_index=True, return_inverse=True
        )
        keep_idx = np.append(np.flatnonzero(~is_far), np.flatnonzero(is_far)[first_idx])
        weights = np.append(
            rows.weight[~is_far], np.bincount(label_idx, rows.weight[is_far])
        )
        return rows.features[keep_idx], rows.label[keep_idx], weights

    def _is_far(self, features: np.ndarray) -> np.ndarray:
        rows = self._placed(features)
        landmarks = self._placed(self.landmarks)
        nearest = (rows @ (-2 * landmarks.T) + (landmarks**2).sum(axis=1)).min(axis=1)
        return self.gamma * (nearest + (rows**2).sum(axis=1)) > SATURATION_EXPONENT

    def _placed(self, vectors: np.ndarray) -> np.ndarray:
        if not self.unit_length:
            return vectors
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-300)


class KernelModel(NamedTuple):
    """A linear model over landmark kernel values, with optional calibration to log odds.

    Without ``calibration``, the score is the raw margin.
    """

    kernel: KernelMap
    linear: LinearModel
    calibration: LinearModel | None = None

    def margin(self, features: np.ndarray) -> np.ndarray:
        """Compute the decision function. Positive values favour class 1."""
        return self.linear(self.kernel.likeness(features, row_products))

    def __call__(self, features: np.ndarray) -> np.ndarray:
        margin = self.margin(features)
        return (
            margin
            if self.calibration is None
            else sigmoid(self.calibration(margin[:, None]))
        )


def _solve_with_warm_start(
    problems: Sequence[_MarginProblem],
    guesses: Sequence[_Search],
    width: int,
    derive: Callable[[RowBatch], Sequence[Examples]],
    max_passes: int,
) -> Training[list[_Search]]:
    """Run ``_solve_newton`` from ``guesses``, or from zero if missing or slow to converge."""
    warm_starts = [_Search(guess.best, guess.best, guess.softness) for guess in guesses]
    states = yield from _solve_newton(
        problems, warm_starts, derive, min(max_passes, WARM_START_MAX_PASSES)
    )
    cold_start = _Search.from_zero(width)
    starts = [
        state if state.is_done and not state.is_stuck else cold_start
        for state in states
    ]
    return (
        yield from _solve_newton(
            problems, starts or [cold_start] * len(problems), derive, max_passes
        )
    )


def _solve_kernel_problems(
    kernel: KernelMap,
    hinges: Sequence[_MarginProblem],
    calibrated: bool,
    max_passes: int,
    guesses: tuple[Sequence[_Search], Sequence[_Search]] = ((), ()),
    is_large: bool = False,
) -> Training[tuple[list[_Search], list[_Search]]]:
    """Return the final margin and calibration states for hinge problems that share a kernel."""
    get_examples = kernel.with_far_rows_pooled if is_large else _examples

    def project_onto_basis(rows: RowBatch) -> list[Examples]:
        features, *rest = get_examples(rows)
        return [(kernel.likeness(features) @ kernel.basis, *rest)] * len(hinges)

    def compute_margins(rows: RowBatch) -> list[Examples]:
        features, *rest = get_examples(rows)
        kernel_matrix = kernel.likeness(features)
        return [
            (_build_kernel_model(kernel, state).linear(kernel_matrix)[:, None], *rest)
            for state in states
        ]

    states = yield from _solve_with_warm_start(
        hinges, guesses[0], kernel.basis.shape[1], project_onto_basis, max_passes
    )
    calibration_problems = [_MarginProblem(c=1.0)] * len(states) if calibrated else []
    return states, (
        yield from _solve_with_warm_start(
            calibration_problems, guesses[1], 1, compute_margins, max_passes
        )
    )


def _build_kernel_model(
    kernel: KernelMap, margin: _Search, calibration: _Search | None = None
) -> KernelModel:
    linear = LinearModel(margin.best[0], kernel.basis @ margin.best[1:])
    return KernelModel(
        kernel,
        linear,
        calibration and LinearModel(calibration.best[0], calibration.best[1:].clip(0)),
    )


def _with_warm_starts(
    solvers: Mapping[tuple[int, "KernelSvm"], Callable],
    training: TrainingSet,
    width: int,
) -> dict[tuple[int, "KernelSvm"], Callable]:
    """Return solvers for very large fits, warm-started on a sample small enough for one task."""
    sample_size = _build_fit_table(training, width).task_rows * 9 // 10
    sizes = {fit: training.sizes[fit] for fit, _ in solvers}
    if not (
        sizes := {
            fit: n
            for fit, n in sizes.items()
            if n > WARM_START_THRESHOLD * sample_size > 0
        }
    ):
        return {}
    weight_scale = lookup_by_fit(sizes) / sample_size
    sampled_df = training.rows.filter(uniform("id", 0) * weight_scale < 1)
    with TrainingSet(
        materialise(sampled_df.withColumn("weight", F.col("weight") * weight_scale))
    ) as sample:
        keys = [key for key in solvers if key[0] in sample.sizes]
        results = _build_fit_table(sample, width).train(
            [(key[0], solvers[key]) for key in keys]
        )
    return {
        key: partial(solvers[key], states)
        for key, states in zip(keys, results, strict=True)
    }


def _train_kernel_models(
    kernel: KernelMap, solver: Callable[[], Training], calibrated: bool, max_passes: int
) -> Training[list[tuple[KernelModel, bool]]]:
    """Train kernel models with ``solver`` and return each with its convergence flag."""
    states = yield from solver()
    margins = [
        LinearModel(state.best[0], kernel.basis @ state.best[1:]) for state in states
    ]
    if not calibrated:
        return [
            (KernelModel(kernel, margin), state.is_done)
            for margin, state in zip(margins, states, strict=True)
        ]

    def compute_margins(features: np.ndarray) -> list[np.ndarray]:
        kernel_matrix = kernel.likeness(features)
        return [margin(kernel_matrix)[:, None] for margin in margins]

    problems = [_MarginProblem(c=1.0)] * len(states)
    starts = [_Search.from_zero(1)] * len(states)
    platt_states = yield from _solve_newton(
        problems, starts, compute_margins, max_passes
    )
    calibrations = (
        LinearModel(platt_state.best[0], platt_state.best[1:].clip(0))
        for platt_state in platt_states
    )
    return [
        (
            KernelModel(kernel, margin, calibration),
            state.is_done and platt_state.is_done,
        )
        for margin, calibration, state, platt_state in zip(
            margins, calibrations, states, platt_states, strict=True
        )
    ]


@dataclass(frozen=True)
class KernelSvm(ModelLearner):
    """A support vector classifier with the RBF kernel exp(-gamma * squared distance).

    Rows are compared with a fixed number of landmarks rather than with each other, so the cost is
    linear in the row count. A non-decreasing sigmoid maps margins to probabilities (Platt 1999).
    ``gamma`` defaults to 1 / number of features. With ``unit_length``, vectors are L2-normalised
    so that only their directions are compared. With ``first_guess``, a very large fit is
    warm-started on a sample, as in a grid search, then solved on all rows to the same ``tolerance``.
    """

    c: float = 1.0
    gamma: float | None = None
    n_landmarks: int = 128
    seed: int = 0
    tolerance: float = 0.01
    unit_length: bool = False
    first_guess: bool = field(default=False, repr=False)

    def fit(self, training: TrainingSet) -> dict[int, KernelModel]:
        return self.fit_each([self], training)[0]

    @classmethod
    def fit_each(
        cls, settings: Sequence["KernelSvm"], training: TrainingSet
    ) -> list[dict[int, KernelModel]]:
        """Fit all settings in shared passes. Settings that differ only in ``c`` share a kernel."""
        groups = defaultdict(list)
        for setting in settings if training.sizes else ():
            groups[replace(setting, c=1)].append(setting)
        kernels, solvers = {base: KernelMap.fit(training, base) for base in groups}, {}
        width = max((kernel.basis.shape[1] for kernel in kernels.values()), default=0)
        table = _build_fit_table(training, width)
        for fit, (base, group) in product(training.sizes, groups.items()):
            problems = [
                _MarginProblem(setting.c, hinge_gap=base.tolerance) for setting in group
            ]
            solver_args = kernels[base], problems, base.gives_probability, MAX_PASSES
            is_large = table.sizes[fit] > table.task_rows
            solvers[fit, base] = partial(
                _solve_kernel_problems, *solver_args, is_large=is_large
            )

        warm_start_bases = {
            base for base, group in groups.items() if base.first_guess or len(group) > 1
        }
        warm_start_solvers = {
            key: solver for key, solver in solvers.items() if key[1] in warm_start_bases
        }
        solvers |= _with_warm_starts(warm_start_solvers, training, width)
        results = table.train([(fit, solver) for (fit, _), solver in solvers.items()])
        final_states = {
            (setting, fit): states
            for (fit, base), result in zip(solvers, results, strict=True)
            for setting, *states in zip(
                groups[base], *filter(None, result), strict=True
            )
        }
        _warn_not_converged(
            setting
            for (setting, _), states in final_states.items()
            for state in states
            if not state.is_done
        )
        return [
            {
                fit: _build_kernel_model(
                    kernels[replace(setting, c=1)], *final_states[setting, fit]
                )
                for fit in training.sizes
            }
            for setting in settings
        ]


@dataclass(frozen=True)
class KernelMarginClassifier(KernelSvm):
    """An uncalibrated kernel SVM that classifies by the sign of its margin, like ``LinearSvm``."""

    gives_probability: ClassVar[bool] = False
