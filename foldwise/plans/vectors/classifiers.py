"""Single-model classification jobs for dense vectors."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.numeric import round_for_comparison
from foldwise.models.least_squares import LinearModel, linear_column
from foldwise.models.margins import KernelSvm, LinearSvm, Logistic, balance_classes
from foldwise.models.simple import NaiveBayes
from foldwise.models.training import TrainingSet, score_column
from foldwise.models.validation import build_param_grid
from foldwise.plans.vectors.features import filter_labelled, read_vectors, whitened
from foldwise.runtime import run_in_parallel, create_small_dataframe
from foldwise.sources.tables import Inputs

COEFFICIENTS_SCHEMA = "feature_no INT, weight DOUBLE, objective DOUBLE"
# Loss expressions over the signed margin, which is positive for a correct prediction.
LOG_LOSS = "greatest(-margin, 0D) + log1p(exp(-abs(margin)))"
HINGE_LOSS = "greatest(1 - margin, 0D)"


def vector_naive_bayes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Classify all vectors with Gaussian naive Bayes."""
    vectors_df = read_vectors(spark, inputs)
    with TrainingSet(vectors_df) as training_set:
        scored_df = NaiveBayes().predict(
            training_set, vectors_df if training_set.sizes else vectors_df.limit(0)
        )
    return scored_df.withColumn(
        "prediction", (round_for_comparison("score") > 0.5).cast("int")
    ).selectExpr(
        "id AS vector_id", "label IS NULL AS is_test", "score AS p1", "prediction"
    )


def vector_kernel_classifier(
    spark: SparkSession, inputs: Inputs, *, c: float = 10, n_landmarks: int = 256
) -> DataFrame:
    """Classify whitened vectors using an RBF-kernel SVM with calibrated probabilities."""
    vectors_df = whitened(read_vectors(spark, inputs))
    with TrainingSet(vectors_df) as training_set:
        models = KernelSvm(c, n_landmarks=n_landmarks).fit(training_set)
    margins = {fit_id: model.margin for fit_id, model in models.items()}
    scored_df = vectors_df.withColumns(
        {"margin": score_column(margins), "p1": score_column(models)}
    )
    return scored_df.selectExpr(
        "id AS vector_id",
        "label IS NULL AS is_test",
        "margin",
        "p1",
        "int(p1 > 0.5) AS prediction",
    )


def _get_binary_training_data(vectors_df: DataFrame) -> DataFrame:
    """Return the labelled vectors, or an empty DataFrame if either class is missing."""
    labelled_df = filter_labelled(vectors_df)
    min_label, max_label = labelled_df.agg(F.min("label"), F.max("label")).first()
    return labelled_df if min_label != max_label else labelled_df.limit(0)


def _compute_total_loss(
    training_set: TrainingSet, model: LinearModel, loss_expr: str
) -> float:
    margins_df = training_set.rows.withColumn(
        "margin", F.expr("2 * label - 1") * linear_column(model)
    )
    return margins_df.selectExpr(f"sum(weight * ({loss_expr}))").first()[0]


def _build_coefficient_rows(model: LinearModel, objective: float) -> list[tuple]:
    return [
        (index, weight, objective)
        for index, weight in enumerate([model.intercept, *model.weights])
    ]


def vector_logistic_regression(
    spark: SparkSession, inputs: Inputs, *, c_values: Sequence[int] = (1, 1000)
) -> DataFrame:
    """Fit logistic regression with L1 and L2 penalties and return the weights and objective values.

    Feature 0 is the intercept. A larger ``c_value`` means weaker regularisation.
    """

    def fit_coefficients(estimator: Logistic) -> list[tuple]:
        model = estimator.log_odds(training_set)[0]
        penalties = {
            "l1": np.abs(model.weights).sum(),
            "l2": model.weights @ model.weights / 2,
        }
        objective = (
            estimator.c * _compute_total_loss(training_set, model, LOG_LOSS)
            + penalties[estimator.penalty]
        )
        return [
            (estimator.penalty, estimator.c, *row)
            for row in _build_coefficient_rows(model, objective)
        ]

    with TrainingSet(
        _get_binary_training_data(read_vectors(spark, inputs))
    ) as training_set:
        estimators = (
            build_param_grid(Logistic(), penalty=("l1", "l2"), c=c_values)
            if training_set.sizes
            else []
        )
        rows = [
            row
            for model_rows in run_in_parallel(spark, fit_coefficients, estimators)
            for row in model_rows
        ]
    return create_small_dataframe(
        spark, rows, f"penalty STRING, c_value INT, {COEFFICIENTS_SCHEMA}"
    )


def vector_weighted_linear_svm(
    spark: SparkSession, inputs: Inputs, *, c: float = 10
) -> DataFrame:
    """Fit a linear SVM with hinge loss and balanced class weights.

    Feature 0 is the intercept.
    """
    rows = []
    with TrainingSet(
        balance_classes(_get_binary_training_data(read_vectors(spark, inputs)))
    ) as training_set:
        for model in LinearSvm(c).fit(training_set).values():
            penalty = model.weights @ model.weights / 2
            rows += _build_coefficient_rows(
                model,
                c * _compute_total_loss(training_set, model, HINGE_LOSS) + penalty,
            )
    return create_small_dataframe(spark, rows, COEFFICIENTS_SCHEMA)
