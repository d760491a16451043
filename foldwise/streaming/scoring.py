"""Streaming jobs for model scoring and monitoring."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.numeric import count_from_log, log_count
from foldwise.functions.vectors import assemble_vector
from foldwise.models.least_squares import LeastSquares, LinearModel, linear_column
from foldwise.models.training import TrainingSet
from foldwise.operators.encoders import OneHot
from foldwise.operators.joins import GroupValues
from foldwise.operators.metrics import CONFUSION_COLUMNS, with_metrics
from foldwise.plans.issues import features
from foldwise.plans.issues.counts import for_each_count, select_predictions
from foldwise.plans.scores.classifiers import model_confusion
from foldwise.runtime import resolve_output_folder
from foldwise.sources.journal import Journal
from foldwise.sources.tables import Inputs, read_table
from foldwise.streaming.arrivals import StreamingInputs
from foldwise.streaming.sinks import (
    UpsertTable,
    append_to_parquet,
    foreach_update_batch,
)

# A small ridge penalty keeps the weights of rare tags bounded.
COUNT_MODEL = LeastSquares(l2=1e-4)
# Cap predictions at the largest count an issue can store, even for outlier dates.
MAX_LOG_COUNT = math.log(2**31)


def _build_feature_vector(encoder: OneHot) -> Column:
    return F.concat(assemble_vector(*features.AGE_COLUMNS), encoder.encode())


def _open_count_model_journal(spark: SparkSession, folder: str) -> Journal:
    return Journal(spark, f"{folder}/count_models", "tag_type STRING, tag_code INT")


def fit_and_save_count_models(spark: SparkSession, inputs: Inputs, folder: str) -> None:
    """Fit a linear model to each log-transformed count and save it with its encoders.

    Existing models in the folder are reused so that scoring stays consistent across restarts.
    """
    journal = _open_count_model_journal(spark, folder)
    if 0 in journal:
        return
    issues = features.filter_training_issues(features.read_features(spark, inputs))
    encoder = features.fit_one_hot_encoder(issues)
    examples = for_each_count(
        issues.withColumn("features", _build_feature_vector(encoder))
    )
    with TrainingSet(examples.withColumn("label", log_count("label"))) as training_set:
        models = COUNT_MODEL.fit(training_set)
    if not models:
        raise ValueError("there are no training issues to fit the count models to")
    journal.commit(
        0,
        read_table(spark, inputs, "tag_codes").select("tag_type", "tag_code"),
        codes=encoder.codes,
        models=[
            [models[fit_id].intercept, models[fit_id].weights.tolist()]
            for fit_id in sorted(models)
        ],
    )


def score_issues(issues: DataFrame, folder: str) -> DataFrame:
    """Predict counts for batch or streaming issues using the models saved in ``folder``.

    The models run as native Spark expressions, so scoring needs no Python on the executors.
    """
    journal = _open_count_model_journal(issues.sparkSession, folder)
    metadata = journal.note(0)
    tag_codes = GroupValues(journal.read_last(), ["tag_type"])
    features_df = features.derive_features(
        features.with_test_flag(issues), tag_codes
    ).withColumn("features", _build_feature_vector(OneHot(metadata["codes"])))
    log_predictions = {
        f"log_{fit_id}": F.least(
            linear_column(LinearModel(*params)), F.lit(MAX_LOG_COUNT)
        )
        for fit_id, params in enumerate(metadata["models"])
    }
    return select_predictions(
        features_df.withColumns(log_predictions),
        list(map(count_from_log, log_predictions)),
    )


def stream_issue_scoring(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Predict views, votes and comments for incoming issues and append the results to a table."""
    folder = resolve_output_folder(spark, output)
    fit_and_save_count_models(spark, inputs, folder)
    sources = StreamingInputs(spark, inputs, folder)
    predictions = score_issues(sources.stream("issues"), folder)
    sources.catch_up(
        {"predictions": append_to_parquet(predictions, f"{folder}/predictions")}
    )
    return spark.read.schema(predictions.schema).parquet(f"{folder}/predictions")


def stream_classifier_metrics(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Incrementally update each classifier's confusion counts, accuracy and F1 as scores arrive."""
    folder = resolve_output_folder(spark, output)
    sources = StreamingInputs(spark, inputs, folder)
    confusion_counts = model_confusion(sources.stream("class_scores"))
    metrics_df = with_metrics(confusion_counts).select(
        "model_name", *CONFUSION_COLUMNS, "accuracy", "f1"
    )
    metrics_table = UpsertTable(
        spark, f"{folder}/metrics", metrics_df.schema.toDDL(), ["model_name"]
    )
    sources.catch_up(
        {"metrics": foreach_update_batch(metrics_df, metrics_table.upsert)}
    )
    return metrics_table.read()
