"""Test vector jobs against NumPy reference implementations and held-out labels."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx
from foldwise.models.validation import build_param_grid
from foldwise.plans.vectors import classifiers, features
from tests import brute_force
from tests.made_up import BROKEN_VECTORS, GOOD_VECTORS, TRUE_CLASSES
from tests.support import read_csv, to_pandas, write_tables

IDS = np.array([row[0] for row in GOOD_VECTORS])
POINTS = np.array([row[2] for row in GOOD_VECTORS])
CLASSES = np.array([TRUE_CLASSES[vector_id] for vector_id in IDS])
IS_LABELLED = np.array([row[1] in (0, 1) for row in GOOD_VECTORS])


def sort_by_distance(point, candidate_indices):
    distances = ((POINTS[candidate_indices] - point) ** 2).sum(axis=1).round(9)
    return candidate_indices[np.argsort(distances, kind="stable")]


def stratified_folds(n_folds):
    folds = np.full(len(IDS), -1)
    for label in (0, 1):
        class_indices = np.flatnonzero(IS_LABELLED & (CLASSES == label))
        for fold, fold_indices in enumerate(np.array_split(class_indices, n_folds)):
            folds[fold_indices] = fold
    return folds


def holdout_accuracy(predictions) -> float:
    return np.mean((np.asarray(predictions) == CLASSES)[~IS_LABELLED])


def test_pca_components_match_svd(spark, built):
    centred = POINTS - POINTS[IS_LABELLED].mean(axis=0)
    components = np.linalg.svd(centred[IS_LABELLED])[2][:12]
    expected = (
        centred
        @ np.array([pc * np.sign(pc[np.abs(pc).argmax()]) for pc in components]).T
    )
    pca_pdf = to_pandas(
        features.vector_whitened_pca(spark, built), "vector_id", "component"
    )
    assert pca_pdf.projection.unstack().to_numpy() == approx(expected, abs=1e-8)
    assert np.cov(pca_pdf.whitened.unstack()[IS_LABELLED].T) == approx(
        np.eye(12), abs=1e-9
    )


def test_components_without_variance_are_zero(spark, tmp_path):
    rows = [(n, [0, 1, 1, None][n], list(POINTS[n])) for n in range(4)]
    pca_df = features.vector_whitened_pca(
        spark, write_tables(tmp_path, dense_vectors=rows)
    )
    assert pca_df.count() == 4 * 12
    nonzero_df = pca_df.where("projection != 0 OR whitened != 0")
    assert {row.component for row in nonzero_df.collect()} == {1, 2}


@pytest.mark.parametrize(
    "job, labels",
    [
        (features.vector_whitened_pca, [1, None]),
        (classifiers.vector_naive_bayes, [None, None]),
        (classifiers.vector_logistic_regression, [1, 1, None]),
        (classifiers.vector_weighted_linear_svm, [0, 0, None]),
    ],
)
def test_insufficient_training_data_returns_no_rows(spark, tmp_path, job, labels):
    rows = [(n, label, list(POINTS[n])) for n, label in enumerate(labels)]
    assert job(spark, write_tables(tmp_path, dense_vectors=rows)).collect() == []


@pytest.mark.parametrize("n_vectors", [60, len(IDS)], ids=["separable", "overlapping"])
def test_linear_classifiers_converge_to_optimum(spark, tmp_path, n_vectors):
    input_dir = write_tables(
        tmp_path, dense_vectors=GOOD_VECTORS[:n_vectors] + BROKEN_VECTORS
    )
    train_indices = np.flatnonzero(IS_LABELLED[:n_vectors])
    points = POINTS[train_indices]
    labels = CLASSES[train_indices]

    weights_df = classifiers.vector_logistic_regression(spark, input_dir)
    models = to_pandas(weights_df, "penalty", "c_value", "feature_no").groupby(
        level=[0, 1]
    )
    assert len(models) == 4
    for (penalty, c), model in models:
        objective, min_objective = brute_force.minimise_logistic_loss(
            points, labels, c, penalty
        )
        assert list(model.objective) == approx(
            [objective(model.weight.to_numpy())] * 41
        )
        assert model.objective.max() <= 1.0002 * min_objective

    model = to_pandas(
        classifiers.vector_weighted_linear_svm(spark, input_dir), "feature_no"
    )
    intercept = model.weight[0]
    weights = model.weight.to_numpy()[1:]
    costs = 10 * len(labels) / (2 * np.bincount(labels)[labels])
    hinge_losses = np.maximum(0, 1 - (2 * labels - 1) * (intercept + points @ weights))
    assert model.objective[0] == approx(weights @ weights / 2 + costs @ hinge_losses)
    lower_bound = brute_force.solve_svm_dual(points @ points.T, labels, costs)[2]
    assert model.objective[0] <= 1.01 * lower_bound


def test_kernel_classifier_approximates_exact_rbf_svm(spark, built):
    pca_pdf = to_pandas(
        features.vector_whitened_pca(spark, built), "vector_id", "component"
    )
    points = pca_pdf.whitened.unstack().to_numpy()
    kernel = np.exp(-((points[:, None] - points[IS_LABELLED]) ** 2).sum(axis=2) / 12)
    dual_coefs, intercept, _ = brute_force.solve_svm_dual(
        kernel[IS_LABELLED], CLASSES[IS_LABELLED], 10
    )
    exact_margins = kernel @ dual_coefs + intercept

    scores_pdf = to_pandas(
        classifiers.vector_kernel_classifier(spark, built), "vector_id"
    )
    assert np.corrcoef(scores_pdf.margin, exact_margins)[0, 1] > 0.98
    assert (
        holdout_accuracy(scores_pdf.prediction)
        >= holdout_accuracy(exact_margins > 0) - 0.01
    )
    assert scores_pdf.sort_values("margin").p1.is_monotonic_increasing
    assert scores_pdf.p1[IS_LABELLED].mean() == approx(
        CLASSES[IS_LABELLED].mean(), abs=0.01
    )
    assert scores_pdf.margin.iloc[100:130].nunique() == 1
