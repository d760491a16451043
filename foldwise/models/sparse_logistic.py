"""Logistic regression on sparse vectors that are too high-dimensional for a full Hessian.

Each pass is linear in the stored entries and sums one gradient value per used slot (feature index).
Plain L-BFGS takes hundreds of passes here, as a few slots occur in nearly all rows and the rest are
rare. Each pass therefore also sums a dense Hessian block for the most frequent slots and the
diagonal for the rest. With this preconditioner, L-BFGS converges in a few dozen passes.
"""

import warnings
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.arrays import batch_udf
from foldwise.models.least_squares import ConvergenceWarning
from foldwise.models.margins import BACKTRACKING_STEP_SIZES, sigmoid
from foldwise.models.sums import sum_batches
from foldwise.runtime import materialise, ship_package

# Bounds driver memory, as the solver keeps about twenty copies of the weights there.
MAX_USED_SLOTS = 1 << 22
# Size of the dense Hessian block, which covers the intercept and the most frequent slots.
DENSE_BLOCK_SIZE = 64
LBFGS_HISTORY_SIZE = 10
STEP_SIZES = np.array([1, *BACKTRACKING_STEP_SIZES])


def _with_list_values(lists: pa.Array, values: np.ndarray) -> pa.Array:
    """Build a list array from ``values`` with the same list lengths as ``lists``."""
    end_offsets = lists.value_lengths().to_numpy().cumsum(dtype=np.int32)
    return pa.ListArray.from_arrays(np.append(np.int32(0), end_offsets), values)


class SparseLinearModel(NamedTuple):
    """A log-odds model: an intercept and ``weights`` for sorted ``slots``. Other weights are 0."""

    intercept: float
    slots: np.ndarray
    weights: np.ndarray

    def __call__(self, rows: DataFrame) -> DataFrame:
        """Add ``slot_weights`` (one per slot in ``features``), ``log_odds`` and ``p1`` columns."""
        weights_bc = rows.sparkSession.sparkContext.broadcast(
            (
                np.append(self.slots, np.iinfo(np.int32).max),
                np.append(self.weights, 0.0),
            )
        )

        def lookup_weights(slots: pa.Array) -> pa.Array:
            (model_slots, weights), row_slots = (
                weights_bc.value,
                pc.list_flatten(slots).to_numpy(),
            )
            idx = np.searchsorted(model_slots, row_slots)
            return _with_list_values(
                slots, np.where(model_slots[idx] == row_slots, weights[idx], 0.0)
            )

        products = (
            "zip_with(features.values, slot_weights, (value, weight) -> value * weight)"
        )
        log_odds = f"aggregate({products}, {self.intercept!r}D, (a, b) -> a + b)"
        slot_weights = batch_udf(lookup_weights, "array<double>")("features.slots")
        return (
            rows.withColumn("slot_weights", slot_weights)
            .withColumn("log_odds", F.expr(log_odds))
            .withColumn("p1", F.expr("1 / (1 + exp(-log_odds))"))
        )


def _reindex_slots(df: DataFrame, used_slots: np.ndarray) -> DataFrame:
    """Map slots to ``places``, their 1-based indices in ``used_slots``. Index 0 is the intercept."""
    slots_bc = df.sparkSession.sparkContext.broadcast(
        (used_slots, used_slots.argsort())
    )

    def reindex_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, sort_order = slots_bc.value
        for batch in batches:
            sorted_idx = np.searchsorted(
                slots, pc.list_flatten(batch["slots"]), sorter=sort_order
            )
            indices = _with_list_values(
                batch["slots"], (1 + sort_order[sorted_idx]).astype(np.int32)
            )
            yield batch.drop_columns("slots").append_column("places", indices)

    ship_package(df.sparkSession)
    rows = df.select("label", "features.values", "features.slots").hint("rebalance")
    return rows.mapInArrow(
        reindex_batches, "label DOUBLE, values ARRAY<DOUBLE>, places ARRAY<INT>"
    )


class _PassResult(NamedTuple):
    """The ``objectives`` at each of the ``STEP_SIZES``, and the derivatives at the full step."""

    objectives: np.ndarray
    gradient: np.ndarray
    diagonal: np.ndarray
    block: np.ndarray

    def direction(self, history: Sequence[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Compute the L-BFGS search direction from past steps and their gradient differences."""
        residual, alphas = -self.gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ residual / (step @ grad_diff))
            residual = residual - alphas[-1] * grad_diff
        direction = residual / self.diagonal
        direction[: len(self.block)] = np.linalg.solve(
            self.block, residual[: len(self.block)]
        )
        for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        return direction


def _evaluate_step(
    rows: DataFrame, n_tasks: int, c: float, weights: np.ndarray, step: np.ndarray
) -> _PassResult:
    size = len(weights)
    n_dense = min(len(weights), DENSE_BLOCK_SIZE)

    def compute_sums(batch: pa.RecordBatch) -> np.ndarray:
        signs, row = 2 * batch["label"].to_numpy() - 1, pc.list_parent_indices(
            batch["places"]
        )
        col, value = (
            pc.list_flatten(batch[name]).to_numpy() for name in ("places", "values")
        )
        row, n_rows = row.to_numpy(), len(signs)
        margin, delta = (
            w[0] + np.bincount(row, value * w[col], n_rows) for w in (weights, step)
        )
        losses = np.logaddexp(0, -signs * (margin + STEP_SIZES[:, None] * delta)).sum(
            axis=1
        )
        error_prob = sigmoid(-signs * (margin + delta))
        row_grad = -signs * error_prob
        row_hess = error_prob * (1 - error_prob)
        gradient = np.bincount(
            np.append(col, 0), np.append(value * row_grad[row], row_grad.sum()), size
        )
        dense = np.eye(1, n_dense).repeat(n_rows, axis=0)
        is_dense = col < n_dense
        dense[row[is_dense], col[is_dense]] = value[is_dense]
        diagonal = np.bincount(col, value**2 * row_hess[row], size)
        block = (dense.T * row_hess) @ dense
        return np.concatenate([losses, gradient, diagonal, block.ravel()])

    offsets = np.cumsum([len(STEP_SIZES), size, size, n_dense**2])
    sums = c * sum_batches(rows, compute_sums, offsets[-1], n_tasks)
    losses, gradient, diagonal, block = np.split(sums, offsets[:-1])
    l2 = np.append(1e-9, np.ones(size - 1))
    penalties = [l2 @ (weights + step_size * step) ** 2 / 2 for step_size in STEP_SIZES]
    return _PassResult(
        losses + penalties,
        gradient + l2 * (weights + step),
        diagonal + l2,
        block.reshape(n_dense, n_dense) + np.diag(l2[:n_dense]),
    )


@dataclass(frozen=True)
class SparseLogistic:
    """Minimise ``c`` times the log loss plus sum w^2 / 2. The intercept is not regularised.

    Training stops when the next step's expected relative decrease is within ``tolerance``.
    """

    c: float = 1.0
    max_passes: int = 200
    tolerance: float = 1e-5

    def fit(self, df: DataFrame) -> SparseLinearModel | None:
        """Fit on sparse ``features`` and a ``label``. Return None unless both 0 and 1 occur."""
        labelled_df = df.filter("label IS NOT NULL").selectExpr(
            "features", "double(label) AS label"
        )
        if labelled_df.agg(F.avg("label")).first()[0] in (None, 0, 1):
            return None
        slot_counts_df = (
            labelled_df.select(F.explode("features.slots").alias("slot"))
            .groupBy("slot")
            .count()
        )
        slot_counts = slot_counts_df.limit(MAX_USED_SLOTS + 1).toArrow()
        if len(slot_counts) > MAX_USED_SLOTS:
            raise ValueError(
                f"more than {MAX_USED_SLOTS} slots are in use; hash into fewer"
            )
        used_slots = slot_counts.sort_by(
            [("count", "descending"), ("slot", "ascending")]
        )["slot"].to_numpy()
        weights = self._minimum(
            materialise(_reindex_slots(labelled_df, used_slots)), 1 + len(used_slots)
        )
        return SparseLinearModel(
            float(weights[0]), np.sort(used_slots), weights[1 + used_slots.argsort()]
        )

    def _minimum(self, rows: DataFrame, size: int) -> np.ndarray:
        weights = np.zeros(size)
        step = np.zeros(size)
        previous = None
        history = deque(maxlen=LBFGS_HISTORY_SIZE)
        n_tasks = rows.rdd.getNumPartitions()
        for _ in range(self.max_passes):
            current = _evaluate_step(rows, n_tasks, self.c, weights, step)
            if previous and current.objectives[0] > previous.objectives[0]:
                step = step * BACKTRACKING_STEP_SIZES[current.objectives[1:].argmin()]
                continue
            if previous:
                history.append((step, current.gradient - previous.gradient))
            weights = weights + step
            step = current.direction(history)
            previous = current
            if -current.gradient @ step <= self.tolerance * current.objectives[0]:
                return weights + step
        warnings.warn(f"{self} has not settled", ConvergenceWarning, 3)
        return weights

    def objective(self, model: SparseLinearModel, scored_df: DataFrame) -> float:
        """Compute the regularised objective from training rows with the model's ``log_odds``."""
        neg_margin = "IF(label = 1, -log_odds, log_odds)"
        loss_df = scored_df.selectExpr(
            f"sum(greatest({neg_margin}, 0) + log1p(exp(-abs(log_odds))))"
        )
        return self.c * loss_df.first()[0] + float(model.weights @ model.weights) / 2
