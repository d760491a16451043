"""Data profiling, baselines and exports for issues and their counts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.dates import days_before
from foldwise.functions.numeric import log_count
from foldwise.functions.text import byte_count, word_count
from foldwise.operators.frequencies import summarise, value_counts
from foldwise.operators.metrics import rmsle
from foldwise.operators.scaling import CountScale
from foldwise.plans.issues.features import (
    COUNT_COLUMNS,
    filter_training_issues,
    read_issues,
)
from foldwise.runtime import resolve_output_folder
from foldwise.sources.schemas import TARGETS
from foldwise.sources.sinks import write_csv
from foldwise.sources.tables import Inputs

# The end of the training period.
TRAINING_END = datetime(2013, 4, 30, 23, 51, 37)


def issue_value_counts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute source, tag and count value frequencies, including nulls, per train/test split."""
    columns = ["source_name", "tag_type", *COUNT_COLUMNS]
    return value_counts(
        read_issues(spark, inputs), columns, ["is_test"]
    ).withColumnsRenamed({"n_rows": "n_issues", "share": "issue_share"})


def issue_count_summary(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute summary statistics for the counts and age in days of the training issues.

    The gap between mean and median indicates how heavy-tailed a count is, and the minimum and
    maximum give the range seen in training.
    """
    issues = filter_training_issues(read_issues(spark, inputs))
    age = days_before("created_time", TRAINING_END).alias("days_before")
    measures = issues.select(*COUNT_COLUMNS, age)
    return summarise(
        measures.unpivot([], None, "column_name", "value"), "value", ["column_name"]
    )


def issue_target_scaling(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Log-transform and scale each training count to [0, 1], then apply the inverse transform."""
    training = filter_training_issues(read_issues(spark, inputs))
    target_structs = (
        F.struct(
            F.lit(column.removeprefix("num_")).alias("target_name"),
            log_count(column).alias("log_value"),
            scaler.scale(column).alias("scaled"),
            scaler.restore(scaler.scale(column)).alias("restored"),
        )
        for column, scaler in CountScale.fit(training, COUNT_COLUMNS).items()
    )
    return training.select("issue_id", F.inline(F.array(*target_structs)))


def issue_zero_baseline(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Evaluate an all-zero baseline on the training issues and write its test predictions."""
    issues = read_issues(spark, inputs)
    predictions = issues.filter("is_test").selectExpr(
        "issue_id", *(f"0 AS {column}" for column in COUNT_COLUMNS)
    )
    write_csv(predictions, resolve_output_folder(spark, output), "predictions")

    errors = issues.agg(
        F.expr("count_if(NOT is_test) AS n_training"),
        F.expr("count_if(is_test) AS n_test"),
        *(
            rmsle(F.lit(0.0), F.expr(f"IF(is_test, NULL, num_{t})")).alias(t)
            for t in TARGETS
        ),
    )
    overall_rmsle = F.sqrt(sum(F.pow(target, 2) for target in TARGETS) / len(TARGETS))
    return (
        errors.withColumn("all", overall_rmsle)
        .unpivot(["n_training", "n_test"], [*TARGETS, "all"], "target_name", "rmsle")
        .select("target_name", "n_training", "n_test", "rmsle")
    )


def issue_text_length_export(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Export the training issues' word counts, text lengths, age and counts as headerless CSV."""
    text_lengths = filter_training_issues(read_issues(spark, inputs)).select(
        "issue_id",
        word_count("summary").alias("summary_words"),
        byte_count("summary").alias("summary_bytes"),
        word_count("description").alias("description_words"),
        byte_count("description").alias("description_bytes"),
        days_before("created_time", TRAINING_END).alias("days_before"),
        "num_votes",
        "num_comments",
        "num_views",
    )
    write_csv(text_lengths, resolve_output_folder(spark, output), "text_lengths")
    return text_lengths
