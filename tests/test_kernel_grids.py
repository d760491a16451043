"""Tests for kernel classifier parameter grids whose training data is too large for one task."""

import numpy as np
from pytest import approx

from foldwise.models import tallies
from foldwise.models.margins import KernelSvm
from foldwise.models.training import TrainingSet
from foldwise.models.validation import build_param_grid
from tests.support import make_training_df


def test_all_kernels_and_fits_share_aggregation_passes(spark, monkeypatch):
    points = np.random.default_rng(0).normal(size=(300, 2))
    df = make_training_df(
        spark, points, np.sin(9 * points[:, 1]) < points[:, 0], np.arange(300) % 2
    )
    param_grid = build_param_grid(
        KernelSvm(n_landmarks=8, tolerance=0.2), c=(0.1, 1), gamma=(0.1, 1, 3)
    )
    requests_per_pass = []
    original_answers = tallies._answers

    def spy_answers(chunks, requests):
        requests_per_pass.append(len(requests))
        return original_answers(chunks, requests)

    with TrainingSet(df) as training:
        single_task_models = KernelSvm.fit_each(param_grid, training)
        monkeypatch.setattr(tallies, "TASK_VALUES", 0)
        monkeypatch.setattr(tallies, "_answers", spy_answers)
        distributed_models = KernelSvm.fit_each(param_grid, training)
    assert requests_per_pass[0] == 3 * 2
    for actual, expected in zip(distributed_models, single_task_models, strict=True):
        for fit_id in (0, 1):
            assert actual[fit_id](points) == approx(expected[fit_id](points), abs=1e-6)


def test_pooling_rows_far_from_all_landmarks_does_not_change_model(spark, monkeypatch):
    points = np.random.default_rng(1).normal(size=(400, 3))
    labels = 1.0 * (points[:, 0] > 0.5)
    svm = KernelSvm(gamma=200, n_landmarks=8, tolerance=0.2)
    with TrainingSet(make_training_df(spark, points, labels)) as training:
        unpooled_model = svm.fit(training)[0]
        monkeypatch.setattr(tallies, "TASK_VALUES", 0)
        assert svm.fit(training)[0](points) == approx(unpooled_model(points), abs=1e-9)
    batch = tallies.RowBatch(np.arange(400), points, labels, np.ones(400), None, None)
    _, pooled_labels, weights = unpooled_model.kernel.with_far_rows_pooled(batch)
    assert len(pooled_labels) < 100 and (weights.sum(), weights @ pooled_labels) == (
        400,
        labels.sum(),
    )
