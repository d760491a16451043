"""Test learners against brute-force and MLlib references, plus their underlying aggregations."""

import random

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pytest import approx

from foldwise.functions.vectors import unit_length
from foldwise.models import formulas, margins, tallies, validation
from foldwise.models.evolution import GeneticSearch, Generation, depth_of
from foldwise.models.forests import ForestClassifier
from foldwise.models.least_squares import (
    BayesianRidge,
    ConvergenceWarning,
    HuberRegression,
    LeastSquares,
    TunedLeastSquares,
)
from foldwise.models.margins import KernelSvm, LinearSvm, Logistic
from foldwise.models.moments import measure_moments
from foldwise.models.training import TrainingSet, score_column
from foldwise.models.validation import build_param_grid
from foldwise.operators.metrics import mean_absolute_error
from foldwise.runtime import create_small_dataframe
from tests.support import make_training_df, to_pandas

RNG = np.random.default_rng(0)
FEATURES = RNG.integers(0, 12, (400, 4)).astype(float)
SIGNAL = 3 * (FEATURES[:, 0] > 5) + FEATURES[:, 1] * FEATURES[:, 2] / 20
LABELS = SIGNAL + RNG.normal(0, 0.5, 400)


def fit_single_model(spark, learner, features=FEATURES, labels=LABELS):
    with TrainingSet(make_training_df(spark, features, labels)) as training:
        return learner.fit(training)[0]


def predict_scores(model, df):
    scored_df = df.select("id", score_column({0: model}, fit=F.lit(0)).alias("score"))
    return to_pandas(scored_df, "id").score.to_numpy()


def predictions(learner, training, df):
    return to_pandas(
        learner.predict(training, df.withColumn("fit", F.lit(0))), "id"
    ).score.values


@pytest.mark.parametrize("n_partitions", [1, 7])
def test_moments_are_independent_of_partitioning(spark, n_partitions):
    features = FEATURES + [0, 0, 0, 1e9]
    fit_ids = np.minimum(np.arange(400) // 399, 1) * 5
    expected = np.cov(np.column_stack([FEATURES, LABELS])[:399].T)
    moments = measure_moments(
        TrainingSet(
            make_training_df(spark, features, LABELS, fit_ids).repartition(n_partitions)
        ).rows
    )
    assert {fit_id: stats.weight for fit_id, stats in moments.items()} == {0: 399, 5: 1}
    assert moments[0].scatter / 398 == approx(expected, abs=1e-6)


def test_folds_share_one_cache_and_recompute_after_eviction(spark):
    spark.catalog.clearCache()
    df = make_training_df(spark, FEATURES, LABELS).withColumn("fold", F.col("id") % 10)
    with validation.build_cv_training_set(df, 10) as training:
        before = training.cached_rows.collect()
        leaves = (
            training.cached_rows._jdf.queryExecution().optimizedPlan().collectLeaves()
        )
        assert (len(before), leaves.size(), leaves.head().stats().rowCount().get()) == (
            3600,
            1,
            400,
        )
        spark.catalog.clearCache()
        assert training.cached_rows.where("true").collect() == before


def test_deep_forest_learns_rule_that_depth_six_underfits(spark):
    bits = (np.random.default_rng(5).random((3000, 12)) < 0.06).astype(float)
    df = make_training_df(spark, bits, bits.any(axis=1))

    def held_out_accuracy(forest):
        with TrainingSet(df.where("id < 2000")) as training:
            p1 = predictions(forest, training, df.where("id >= 2000"))
        return np.mean((p1 > 0.5) == bits[2000:].any(axis=1))

    assert held_out_accuracy(ForestClassifier(1, depth=6, split_features="all")) < 0.85
    assert held_out_accuracy(ForestClassifier(1, split_features="all")) == 1


def test_solvers_warn_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(margins, "MAX_PASSES", 1)
    for learner in (Logistic(), HuberRegression(max_passes=1, tolerance=0)):
        with pytest.warns(ConvergenceWarning):
            fit_single_model(spark, learner, labels=LABELS > 3)


def test_batched_grid_fit_returns_separate_model_per_setting(spark):
    with TrainingSet(make_training_df(spark, FEATURES / 6, LABELS > 3)) as training:
        for grid in (
            build_param_grid(Logistic(), c=(0.01, 10)),
            build_param_grid(KernelSvm(), c=(0.1, 10)),
        ):
            batched_models = grid[0].fit_each(grid, training)
            expected = grid[1].fit(training)[0](FEATURES / 6)
            assert (
                batched_models[1][0](FEATURES / 6)
                == approx(expected)
                != batched_models[0][0](FEATURES / 6)
            )


def test_huber_regression_ignores_outliers(spark):
    labels = FEATURES @ [1, -2, 0, 0.5] + 1e4 * (np.arange(400) % 50 == 0)
    model = fit_single_model(spark, HuberRegression(), labels=labels)
    assert model.weights == approx([1, -2, 0, 0.5], abs=0.01)


@pytest.mark.parametrize("scale", [1e-4, 1, 1e4])
def test_bayesian_ridge_penalty_maximises_marginal_likelihood(spark, scale):
    features = scale * FEATURES[:30]
    labels = LABELS[:30]
    centred = features - features.mean(axis=0)
    targets = labels - labels.mean()

    def log_evidence(l2):
        covariance = np.eye(30) + centred @ centred.T / (30 * l2)
        mahalanobis_sq = targets @ np.linalg.solve(covariance, targets)
        return -np.linalg.slogdet(covariance)[1] - 29 * np.log(mahalanobis_sq)

    coarse_l2 = max(scale**2 * np.geomspace(1e-3, 1e2, 200), key=log_evidence)
    best_l2 = max(coarse_l2 * np.geomspace(0.9, 1.1, 2000), key=log_evidence)
    moments = measure_moments(
        TrainingSet(make_training_df(spark, features, labels)).rows
    )[0]
    assert BayesianRidge().penalty(moments) == approx(best_l2, rel=1e-3)
    weights = np.linalg.solve(
        centred.T @ centred + 30 * best_l2 * np.eye(4), centred.T @ targets
    )
    assert fit_single_model(spark, BayesianRidge(), features, labels).weights == approx(
        weights, rel=1e-3
    )


def test_bayesian_ridge_handles_noiseless_labels_and_constant_features(spark):
    duplicated = np.tile(FEATURES, 2)
    labels = 5 + 2 * FEATURES[:, 0]
    assert fit_single_model(spark, BayesianRidge(), duplicated, labels)(
        duplicated
    ) == approx(labels)
    assert fit_single_model(spark, BayesianRidge(), 0 * FEATURES)(FEATURES) == approx(
        LABELS.mean()
    )
    assert fit_single_model(spark, BayesianRidge(), FEATURES[:1], [7])(
        FEATURES
    ) == approx(7)


def test_tuning_selects_lowest_error_penalty_per_fit(spark):
    features = np.random.default_rng(1).normal(size=(120, 30))
    fit_ids = np.arange(120) % 2
    labels = np.where(
        fit_ids, features.sum(axis=1), np.random.default_rng(2).normal(size=120)
    )
    learner = TunedLeastSquares(
        build_param_grid(LeastSquares(), l1=(10, 1e-6)), mean_absolute_error
    )
    with TrainingSet(make_training_df(spark, features, labels, fit_ids)) as training:
        models = learner.fit(training)
    assert not models[0].weights.any()
    assert models[1].weights == approx(np.ones(30), abs=1e-3)


@pytest.mark.parametrize(
    "learner", [Logistic(0.1, "l1"), Logistic(0.1, fit_intercept=False)]
)
def test_logistic_regression_matches_mllib(spark, learner):
    df = make_training_df(spark, FEATURES, LABELS > 3)
    mllib_model = LogisticRegression(
        regParam=1 / (learner.c * 400),
        elasticNetParam=float(learner.penalty == "l1"),
        fitIntercept=learner.fit_intercept,
        standardization=False,
        tol=1e-10,
    ).fit(df.withColumn("features", array_to_vector("features")).coalesce(1))
    with TrainingSet(df) as training:
        model = learner.log_odds(training)[0]
    assert model.intercept == approx(mllib_model.intercept, abs=0.02)
    assert model.weights == approx(mllib_model.coefficients.toArray(), abs=0.02)


def test_kernel_svm_separates_concentric_classes(spark):
    points = np.random.default_rng(3).normal(size=(900, 2))
    is_outer = np.hypot(*points.T) > 1.2
    p1 = fit_single_model(spark, KernelSvm(c=10), points[:600], is_outer[:600])(
        points[600:]
    )
    assert np.mean((p1 > 0.5) == is_outer[600:]) > 0.95
    assert p1.mean() == approx(is_outer[600:].mean(), abs=0.03)


@pytest.mark.parametrize(
    "formula, value",
    [
        (("div", -6, 3), 2),
        (("div", 1, 0), 0),
        (("diff", 1, 2), 0),
        (("absdiff", 1, -2), 3),
        (("log", 0.5), 0),
        (("exp", 1000), 1000),
        (("log", ("exp", 709.7)), 709.7),
    ],
)
def test_protected_operations(spark, formula, value):
    assert formulas.evaluate(formula, {}) == approx(value)
    assert spark.sql(f"SELECT {formulas.to_sql(formula)}").first()[0] == approx(value)


def test_sql_formula_evaluation_matches_numpy(spark):
    nested_formula = "a"
    for level in range(30):
        nested_formula = (
            ("exp", nested_formula) if level % 2 else ("div", "b", nested_formula)
        )
    candidates = [
        nested_formula,
        *GeneticSearch(["a", "b"], n_candidates=40).breed(0, None),
    ]
    columns = {
        "a": np.array([0.0, -1.5, 0.3, 2.0]),
        "b": np.array([0.7, 0.0, -0.2, 1.0]),
    }
    df = create_small_dataframe(
        spark, zip(*columns.values(), strict=True), "a DOUBLE, b DOUBLE"
    )
    sql_rows = df.coalesce(1).selectExpr(*map(formulas.to_sql, candidates)).collect()
    for formula, values in zip(candidates, np.transpose(sql_rows), strict=True):
        assert values == approx(
            formulas.evaluate(formula, columns) + np.zeros(4)
        ), formula


def test_genetic_search_respects_max_depth():
    search = GeneticSearch(["a"], max_depth=5, mutation_rate=0.9)
    parents = None
    for generation_no in range(20):
        candidates = search.breed(generation_no, parents)
        errors = [
            random.Random(generation_no).random() - depth_of(formula)
            for formula in candidates
        ]
        parents = Generation(candidates, errors)
    assert max(map(depth_of, candidates)) == 5


@pytest.mark.parametrize(
    "learner", [Logistic(10), LinearSvm(), KernelSvm(n_landmarks=16)]
)
def test_distributed_newton_solver_matches_single_task(spark, monkeypatch, learner):
    single_task_scores = fit_single_model(spark, learner, FEATURES / 6, LABELS > 3)(
        FEATURES / 6
    )
    monkeypatch.setattr(tallies, "TASK_VALUES", 0)
    distributed_scores = fit_single_model(spark, learner, FEATURES / 6, LABELS > 3)(
        FEATURES / 6
    )
    assert distributed_scores == approx(single_task_scores, abs=1e-6)
