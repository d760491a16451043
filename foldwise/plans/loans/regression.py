"""Regression models for loan loss."""

from collections.abc import Mapping, Sequence
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.vectors import assemble_vector
from foldwise.models.boosting import BoostedTrees, GradientBoosting
from foldwise.models.least_squares import LeastSquares
from foldwise.models.moments import Moments, measure_moments, pooled
from foldwise.models.training import TrainingSet, score_column
from foldwise.operators.metrics import mean_absolute_error
from foldwise.operators.sampling import assign_consecutive_folds
from foldwise.operators.scaling import VectorScaler
from foldwise.plans.loans.features import (
    to_examples,
    fit_scaler,
    get_measure_columns,
    read_loans,
    standardised,
)
from foldwise.plans.loans.ingest import parse_loans
from foldwise.runtime import materialise, resolve_output_folder, create_small_dataframe
from foldwise.sources import csv_records
from foldwise.sources.model_store import ModelStore
from foldwise.sources.sinks import write_report, materialise_table, write_csv
from foldwise.sources.tables import Inputs, get_optional_path

LOSS_MODEL = GradientBoosting("squared", n_trees=100, depth=3, learning_rate=0.1)
SUBMISSION_HEADER = {"loan_id": "id", "predicted_loss": "loss"}


def loan_loss_prediction(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    n_trees: int = LOSS_MODEL.n_trees,
    depth: int = LOSS_MODEL.depth,
    learning_rate: float = LOSS_MODEL.learning_rate,
) -> DataFrame:
    """Predict the loss of every loan with boosted trees, and write the test predictions."""
    loans = standardised(to_examples(read_loans(spark, inputs, output))).withColumn(
        "fit", F.lit(0)
    )
    with TrainingSet(loans) as training:
        scored_df = GradientBoosting("squared", n_trees, depth, learning_rate).predict(
            training, loans
        )
    predictions = materialise(
        scored_df.selectExpr(
            "id AS loan_id", "label IS NULL AS is_test", "score AS predicted_loss"
        )
    )
    test_df = predictions.filter("is_test")
    write_csv(
        test_df, resolve_output_folder(spark, output), "predictions", SUBMISSION_HEADER
    )
    return predictions


class LossModel(NamedTuple):
    """The feature names, imputing scaler and boosted trees needed to score a loan."""

    measures: Sequence[str]
    scaler: VectorScaler
    trees: BoostedTrees


def train_and_save_loss_model(spark: SparkSession, inputs: Inputs, folder: str) -> None:
    """Fit imputation, scaling and boosted trees, and save them as the folder's latest model."""
    loans = read_loans(spark, inputs, folder)
    examples = to_examples(loans)
    scaler = fit_scaler(examples)
    with TrainingSet(
        examples.withColumn("features", scaler.standardise("features"))
    ) as training:
        if not training.sizes:
            raise ValueError("there are no loans with a loss to fit the model to")
        model = LossModel(
            get_measure_columns(loans), scaler, LOSS_MODEL.fit(training)[0]
        )
    ModelStore(spark, f"{folder}/loss_model").save(model)


def loan_delivery_scoring(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Score incoming loans with a saved loss model, and quarantine invalid records.

    The ``loss_model`` input points to a previous output of this job. If omitted, a model is first
    trained on ``loans`` and saved. Files can be passed as ``loans_csv``. Reports the MAE for
    labelled loans and writes the predictions for unlabelled loans.
    """
    folder = resolve_output_folder(spark, output)
    model_folder = get_optional_path(inputs, "loss_model")
    if model_folder is None:
        train_and_save_loss_model(spark, inputs, folder)
    model = ModelStore(spark, f"{model_folder or folder}/loss_model").load()

    records = csv_records.read_records(spark, inputs, ["loans"])
    parsed_df = materialise(parse_loans(records, "id", [*model.measures, "loss"]))
    csv_records.quarantine_records(parsed_df, folder)
    scaled_features = model.scaler.standardise(
        assemble_vector(*model.measures, missing=None)
    )
    predicted_loss = F.when(
        F.col("status") == "ok",
        score_column({0: model.trees}, scaled_features, F.lit(0)),
    )
    predictions = materialise(
        parsed_df.select(
            "record_id",
            "status",
            "loan_id",
            "loss",
            predicted_loss.alias("predicted_loss"),
        )
    )
    mae = mean_absolute_error("predicted_loss", "loss").alias("mae")
    write_report(
        predictions.agg(F.count("loss").alias("n_losses"), mae),
        folder,
        "delivery_error",
    )
    unlabelled_df = predictions.filter("status = 'ok' AND loss IS NULL")
    write_csv(unlabelled_df, folder, "predictions", SUBMISSION_HEADER)
    return predictions


def _build_folds(loans: DataFrame, n_folds: int) -> TrainingSet:
    """Build a standardised training set with consecutive fold ids in the ``fit`` column."""
    labelled_df = to_examples(loans).filter("label IS NOT NULL")
    folds = assign_consecutive_folds(labelled_df, "id", n_folds, name="fit")
    return TrainingSet(standardised(folds))


def _fold_errors(
    folds: TrainingSet,
    moments: Mapping[int, Moments],
    estimators: Sequence[LeastSquares],
) -> list[tuple[float, ...]]:
    """Return each estimator's MAE on each holdout fold when fitted on the remaining folds.

    All models are solved from the per-fold moments, so evaluating any number takes one extra pass.
    """
    predictions = (
        score_column(estimator.solve_without_each(moments)) for estimator in estimators
    )
    errors = folds.rows.groupBy("fit").agg(
        *(mean_absolute_error(p, "label") for p in predictions)
    )
    return list(zip(*sorted(errors.collect()), strict=True))[1:]


def loan_linear_cross_validation(
    spark: SparkSession, inputs: Inputs, *, n_folds: int = 10
) -> DataFrame:
    """Estimate the mean absolute error of a least-squares model by cross-validation."""
    rows = []
    with _build_folds(read_loans(spark, inputs), n_folds) as folds:
        if len(folds.sizes) == n_folds:
            (errors,) = _fold_errors(
                folds, measure_moments(folds.rows), [LeastSquares()]
            )
            rows = [
                (k, folds.sizes[k], error, fmean(errors))
                for k, error in enumerate(errors)
            ]
    return create_small_dataframe(
        spark, rows, "fold INT, n_loans BIGINT, mae DOUBLE, mean_mae DOUBLE"
    )


def loan_penalized_regression(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    alphas: Sequence[float] = (1.0, 0.01, 0.00001),
    n_folds: int = 10,
) -> DataFrame:
    """Select the lasso and ridge regularisation strengths by cross-validation.

    Ties go to the larger alpha. The best model for each penalty is refitted on all training loans,
    and its coefficients for the standardised features are written.
    """
    estimators = {("lasso", alpha): LeastSquares(l1=alpha) for alpha in alphas}
    estimators |= {("ridge", alpha): LeastSquares(l2=alpha) for alpha in alphas}
    loans, mean_errors = read_loans(spark, inputs, output), {}
    with _build_folds(loans, n_folds) as folds:
        moments = measure_moments(folds.rows)
        if len(moments) == n_folds:
            fold_errors = _fold_errors(folds, moments, list(estimators.values()))
            mean_errors = dict(zip(estimators, map(fmean, fold_errors), strict=True))

    best_alphas = {}
    for penalty, alpha in sorted(
        mean_errors, key=lambda params: (mean_errors[params], -params[1])
    ):
        best_alphas.setdefault(penalty, alpha)
    feature_names = ["intercept", *get_measure_columns(loans)]
    weight_rows = []
    for params in best_alphas.items():
        model = estimators[params].solve(pooled(moments.values()))
        named_weights = zip(
            feature_names, [model.intercept, *model.weights], strict=True
        )
        weight_rows += [(*params, name, weight) for name, weight in named_weights]
    schema = "penalty STRING, alpha DOUBLE, feature_name STRING, weight DOUBLE"
    materialise_table(
        create_small_dataframe(spark, weight_rows, schema),
        resolve_output_folder(spark, output),
        "weights",
    )

    rows = [
        (*params, error, params in best_alphas.items())
        for params, error in mean_errors.items()
    ]
    schema = "penalty STRING, alpha DOUBLE, mean_mae DOUBLE, is_best BOOLEAN"
    return create_small_dataframe(spark, rows, schema)
