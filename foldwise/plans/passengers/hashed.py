"""A survival classifier that uses feature hashing to avoid building a ticket vocabulary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions import sparse
from foldwise.models.sparse_logistic import SparseLogistic
from foldwise.operators import metrics
from foldwise.plans.passengers import features
from foldwise.plans.passengers.classifiers import SUBMISSION_HEADER
from foldwise.runtime import (
    materialise,
    resolve_output_folder,
    create_small_dataframe,
    spread,
)
from foldwise.sources.sinks import write_report, write_csv
from foldwise.sources.tables import Inputs

SCORED_PASSENGERS_SCHEMA = (
    "passenger_id BIGINT, split STRING, slots ARRAY<INT>, slot_values ARRAY<DOUBLE>,"
    " slot_weights ARRAY<DOUBLE>, intercept DOUBLE, objective DOUBLE, p1 DOUBLE, prediction INT"
)


def passenger_hashed_classifier(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    width: int = 1 << 20,
    c: float = 1000.0,
) -> DataFrame:
    """Predict survival by logistic regression on L2-normalised hashed feature vectors.

    Each row includes the model weights at its feature indices to explain the prediction. Reports
    validation metrics against the majority-class baseline and writes the test predictions.
    Returns an empty DataFrame unless the training split contains both classes.
    """
    folder = resolve_output_folder(spark, output)
    passengers = features.with_splits(features.read_passengers(spark, inputs))
    hashed_vector = sparse.hash_features(
        F.map_keys("features"), F.map_values("features"), width
    )
    examples = materialise(
        features.with_feature_map(spread(passengers, "passenger_id"))
        .withColumns(
            {"features": sparse.unit_length(hashed_vector), "label": F.col("survived")}
        )
        .select("passenger_id", "split", "label", "features")
    )
    estimator = SparseLogistic(c)
    model = estimator.fit(examples.filter("split = 'train'"))
    if model is None:
        return create_small_dataframe(spark, [], SCORED_PASSENGERS_SCHEMA)

    scored_df = materialise(
        model(examples).withColumn("prediction", F.expr("int(p1 > 0.5)"))
    )
    confusion_df = metrics.confusion_counts(
        scored_df.filter("split = 'validation'"), ["split"]
    )
    write_report(metrics.gain_over_majority(confusion_df), folder, "validation_metrics")
    write_csv(
        scored_df.filter("split = 'test'"), folder, "predictions", SUBMISSION_HEADER
    )
    return scored_df.select(
        "passenger_id",
        "split",
        "features.slots",
        F.col("features.values").alias("slot_values"),
        "slot_weights",
        F.lit(model.intercept).alias("intercept"),
        F.lit(estimator.objective(model, scored_df.filter("split = 'train'"))).alias(
            "objective"
        ),
        "p1",
        "prediction",
    )
