"""Tests that kernel grids warm-started on a sample still converge on the full dataset."""

from functools import partial

import numpy as np
import pytest
from pytest import approx

from foldwise.models import margins, tallies
from foldwise.models.margins import KernelMap, KernelMarginClassifier
from foldwise.models.training import TrainingSet
from tests.support import make_training_df

N_ROWS = 12_000
RNG = np.random.default_rng(0)
POINTS = RNG.normal(size=(N_ROWS, 2))
LABELS = 1.0 * ((POINTS**2).sum(axis=1) + RNG.normal(size=N_ROWS) > 1.5)


@pytest.mark.parametrize(
    "sampled_labels", [LABELS, 1 - LABELS], ids=["fair", "misleading"]
)
def test_warm_start_matches_cold_start_within_tolerance(
    spark, monkeypatch, sampled_labels
):
    svm = KernelMarginClassifier(n_landmarks=12)
    problem = margins._MarginProblem(10, hinge_gap=0.01)
    monkeypatch.setattr(
        tallies, "TASK_VALUES", 1500 * (12 + tallies.ROW_OVERHEAD_VALUES)
    )
    with TrainingSet(make_training_df(spark, POINTS, sampled_labels)) as training:
        kernel = KernelMap.fit(training, svm)
        cold_solver = partial(
            margins._solve_kernel_problems, kernel, [problem], False, margins.MAX_PASSES
        )
        (warm_solver,) = margins._with_warm_starts(
            {(0, svm): cold_solver}, training, 12
        ).values()
    passes = []
    original_answer = tallies.AggregationRequest.answer
    monkeypatch.setattr(
        tallies.AggregationRequest,
        "answer",
        lambda *args: passes.append(1) or original_answer(*args),
    )

    def run_solver(solver):
        passes.clear()
        batch = tallies.RowBatch(
            np.arange(N_ROWS), POINTS, LABELS, np.ones(N_ROWS), None, None
        )
        model = tallies.train_locally(batch, solver())[0][0].model
        margin_violations = 1 - (2 * LABELS - 1) * model(
            kernel.likeness(POINTS) @ kernel.basis
        )
        return 10 * margin_violations.clip(
            0
        ).sum() + model.weights @ model.weights / 2, len(passes)

    (objective, n_warm_passes), (expected, n_cold_passes) = run_solver(
        warm_solver
    ), run_solver(cold_solver)
    assert objective == approx(expected, rel=0.01)
    assert sampled_labels is not LABELS or n_warm_passes <= n_cold_passes / 2
