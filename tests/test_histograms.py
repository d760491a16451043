"""Tests comparing histogram subtraction with histograms computed from every row."""

import numpy as np
import pytest
from pytest import approx

from foldwise.models import trees
from foldwise.models.tallies import RowBatch, train_locally


@pytest.mark.parametrize("n_choices, share", [(None, 0.05), (8, 0.05), (None, 0.5)])
def test_subtraction_aggregates_only_smaller_children_and_builds_same_tree(
    monkeypatch, n_choices, share
):
    rng = np.random.default_rng(0)
    n_rows = 40_000
    scan_sizes = []
    original_sums = trees._sums
    bins = (
        rng.integers(1, 4, (n_rows, 24)) * (rng.random((n_rows, 24)) < share)
    ).astype("u1")
    labels = bins.sum(axis=1) + rng.normal(size=n_rows)
    weights = rng.integers(0, 3, n_rows) * 1.0
    monkeypatch.setattr(
        trees,
        "_sums",
        lambda *args: scan_sizes.append(len(args[-1].row)) or original_sums(*args),
    )

    def fit_and_predict():
        scan_sizes.clear()
        rows = RowBatch(
            np.arange(n_rows),
            bins,
            labels,
            weights,
            np.ones(n_rows, int),
            np.zeros(n_rows),
        )
        trainer = trees.grow(
            lambda batch: (batch.weight[None], batch.label), 24, 6, None, n_choices
        )
        return train_locally(rows, trainer)[0](bins), sum(scan_sizes)

    actual, n_scanned = fit_and_predict()
    monkeypatch.setattr(trees, "_sums_of_all_features", lambda *_: None)
    expected, n_scanned_baseline = fit_and_predict()
    assert actual == approx(expected) and n_scanned < 0.6 * n_scanned_baseline
