"""Deterministic shuffling and exact stratified sampling of the training passengers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators import sampling
from foldwise.plans.passengers.features import filter_labelled, read_passengers
from foldwise.sources.tables import Inputs

SEED = 29


def _read_labels(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return filter_labelled(read_passengers(spark, inputs)).select(
        "passenger_id", "survived"
    )


def _stratified_sample(
    labels_df: DataFrame, quota: sampling.Quota, seed: int
) -> DataFrame:
    return sampling.mark_exact_sample(
        labels_df, "passenger_id", quota, seed, ["survived"]
    ).selectExpr(
        "passenger_id", "survived", "group_size AS class_size", "quota", "drawn AS kept"
    )


def passenger_seeded_shuffle(
    spark: SparkSession, inputs: Inputs, *, seed: int = SEED
) -> DataFrame:
    """Assign row numbers to the training passengers in a seeded random order."""
    return sampling.number_rows_randomly(
        _read_labels(spark, inputs), "passenger_id", seed, "shuffled_no"
    )


def passenger_balanced_sample(
    spark: SparkSession, inputs: Inputs, *, limit: int | None = None, seed: int = SEED
) -> DataFrame:
    """Sample ``limit`` training passengers per class, defaulting to the minority class size."""
    labels_df = _read_labels(spark, inputs)
    if limit is None:
        limit = (
            labels_df.groupBy("survived").count().agg(F.min("count")).first()[0] or 0
        )
    return _stratified_sample(labels_df, sampling.fixed_quota(limit), seed)


def passenger_proportional_sample(
    spark: SparkSession, inputs: Inputs, *, percent: int = 25, seed: int = SEED
) -> DataFrame:
    """Sample an exact percentage, rounded down, of the training passengers in each class."""
    return _stratified_sample(
        _read_labels(spark, inputs), sampling.percent_quota(percent), seed
    )
