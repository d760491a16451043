"""Evaluation and blending of log-scale count forecasts from external models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.numeric import count_from_log, finite_or_null
from foldwise.operators.frequencies import summarise
from foldwise.operators.metrics import fold_summary, mean_absolute_error, rmsle
from foldwise.runtime import resolve_output_folder
from foldwise.sources.schemas import TARGETS
from foldwise.sources.sinks import write_csv
from foldwise.sources.tables import Inputs, read_table

# Offset subtracted by each inverse log transform. Most counts are 0, so a lower prediction can
# reduce the error.
INVERSE_OFFSETS = {"plain": 1.0, "lowered": 1.1}


def _read_forecasts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read the forecasts, replacing non-finite forecasts and negative actuals with null."""
    return read_table(spark, inputs, "count_forecasts").withColumns(
        {
            "log_forecast": finite_or_null("log_forecast"),
            "actual": F.expr("IF(actual >= 0, actual, NULL)"),
        }
    )


def forecast_errors(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each model's errors per target and overall ('all'), with a zero-forecast baseline."""
    predictions_df = (
        _read_forecasts(spark, inputs)
        .filter(F.col("target_name").isin(*TARGETS))
        .dropna(subset=["log_forecast", "actual"])
        .withColumn("predicted", count_from_log("log_forecast"))
    )
    grouping_sets = [["model_name", "target_name"], ["model_name"]]
    errors_df = predictions_df.groupingSets(
        grouping_sets, "model_name", "target_name"
    ).agg(
        F.count("*").alias("n_rows"),
        rmsle("predicted", "actual").alias("rmsle"),
        rmsle(F.lit(0.0), "actual").alias("zero_rmsle"),
        mean_absolute_error("predicted", "actual").alias("mae"),
    )
    return errors_df.fillna({"target_name": "all"})


def forecast_fold_summary(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Summarise RMSLE across folds for each inverse log transform."""
    group_keys = ["model_name", "target_name"]
    error_exprs = (
        rmsle(count_from_log("log_forecast", offset=offset), "actual").alias(inverse)
        for inverse, offset in INVERSE_OFFSETS.items()
    )
    fold_errors_df = (
        _read_forecasts(spark, inputs)
        .dropna(subset=["fold", "log_forecast", "actual"])
        .groupBy(*group_keys, "fold")
        .agg(*error_exprs)
        .unpivot(group_keys, list(INVERSE_OFFSETS), "inverse", "error")
    )
    return fold_summary(fold_errors_df, "error", [*group_keys, "inverse"])


def forecast_blend(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Average the models' forecasts on the log scale, and write three predicted counts per case."""
    mean_exprs = {
        f"num_{target}": F.avg(
            F.when(F.col("target_name") == target, F.col("log_forecast"))
        )
        for target in TARGETS
    }
    is_valid = F.col("target_name").isin(*TARGETS) & F.isnotnull("log_forecast")
    blended_df = (
        _read_forecasts(spark, inputs)
        .groupBy("case_id")
        .agg(
            F.count_if(is_valid).cast("int").alias("n_forecasts"),
            *(count_from_log(mean).alias(name) for name, mean in mean_exprs.items()),
        )
    )
    header = {"case_id": "id", **{name: name for name in mean_exprs}}
    write_csv(blended_df, resolve_output_folder(spark, output), "predictions", header)
    return blended_df


def forecast_summary(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare the distributions of predicted and observed counts, per model and target."""
    group_keys = ["model_name", "target_name"]
    unpivoted_df = (
        _read_forecasts(spark, inputs)
        .withColumn("predicted", count_from_log("log_forecast"))
        .unpivot(group_keys, ["predicted", "actual"], "series", "value")
    )
    return summarise(unpivoted_df, "value", [*group_keys, "series"])
