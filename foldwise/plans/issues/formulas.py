"""Symbolic regression on the log-transformed view counts of issues."""

import math
from collections.abc import Sequence
from statistics import fmean, pstdev

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.functions.dates import days_before
from foldwise.functions.numeric import count_from_log, finite_or_null, log_count
from foldwise.models.evolution import GeneticSearch, Generation, best_formula
from foldwise.models.formulas import Formula, formula_errors, to_sql, to_text
from foldwise.operators import sampling
from foldwise.operators.encoders import OneHot
from foldwise.operators.scaling import VectorScaler
from foldwise.plans.issues import features
from foldwise.plans.issues.features import AGE_REFERENCE_DATE, filter_training_issues
from foldwise.plans.issues.views import view_examples
from foldwise.runtime import materialise, resolve_output_folder, create_small_dataframe
from foldwise.sources.journal import Journal, compute_fingerprint
from foldwise.sources.sinks import write_report, write_csv
from foldwise.sources.tables import Inputs

# Formula variables: d is the age in days, h the hour, x the latitude and y the longitude.
CANDIDATE_FORMULAS = (
    ("log", "d"),
    ("div", ("log", "d"), "h"),
    ("log", ("exp", ("add", "d", "d"))),
    ("absdiff", ("sin", "x"), ("cos", "y")),
    ("diff", ("mul", 0.01, "d"), ("exp", ("cos", "h"))),
    ("mul", ("sin", "h"), ("log", "y")),
)
# Search input x1 is the age in days; the rest are the one-hot encoding of these categories.
SEARCH_ENCODER = OneHot(
    {"city": range(4), "source_code": (0, 1, 3, 4, 5, 6), "tag_code": range(8)}
)
SEARCH_INPUTS = tuple(f"x{number}" for number in range(1, 20))
GENERATION_ERRORS_SCHEMA = (
    "generation INT, mean DOUBLE, deviation DOUBLE, minimum DOUBLE, maximum DOUBLE,"
    " n_overflowing INT"
)


def issue_formula_scores(
    spark: SparkSession,
    inputs: Inputs,
    *,
    formulas: Sequence[Formula] = CANDIDATE_FORMULAS,
) -> DataFrame:
    """Rank candidate formulas by RMSLE on the training issues, in a single scan."""
    issues = filter_training_issues(features.read_issues(spark, inputs)).select(
        days_before("created_time", AGE_REFERENCE_DATE).alias("d"),
        F.hour("created_time").alias("h"),
        F.zeroifnull(finite_or_null("latitude")).alias("x"),
        F.zeroifnull(finite_or_null("longitude")).alias("y"),
        log_count("num_views").alias("log_views"),
    )
    rank = F.row_number().over(Window.orderBy("rmsle", "formula_no"))
    return formula_errors(issues, formulas, "log_views").select(
        "formula_no",
        F.col("n_rows").alias("n_issues"),
        "rmsle",
        rank.alias("formula_rank"),
    )


def _build_search_examples(
    issues: DataFrame, held_percent: int, seed: int
) -> DataFrame:
    quota = sampling.percent_quota(held_percent, round_up=True)
    flagged_issues = sampling.mark_exact_sample(
        issues, "issue_id", quota, seed, ["is_test"]
    )
    examples = view_examples(flagged_issues, features.slot_vector(SEARCH_ENCODER))
    scaler = VectorScaler.fit(filter_training_issues(examples), "features")
    split = F.expr(
        "CASE WHEN is_test THEN 'test' WHEN drawn THEN 'held' ELSE 'fit' END AS split"
    )
    scaled_features = scaler.standardise("features").alias("features")
    return materialise(examples.select("id", split, scaled_features, "label"))


def _summarise_errors(generation: Generation) -> list[float | None]:
    """Return the mean, standard deviation, min and max of finite errors, and the overflow count."""
    finite_errors = list(filter(math.isfinite, generation.errors))
    stats = [
        stat_fn(finite_errors) if finite_errors else None
        for stat_fn in (fmean, pstdev, min, max)
    ]
    return [*stats, len(generation.errors) - len(finite_errors)]


def issue_formula_search(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    n_generations: int = 50,
    n_candidates: int = 100,
    crossover_rate: float = 0.9,
    mutation_rate: float = 0.1,
    tournament_size: int = 2,
    held_percent: int = 40,
    seed: int = 29,
) -> DataFrame:
    """Fit a formula by genetic search, evaluate it on a holdout set and predict test issue views.

    A rerun with the same issues and parameters resumes after the last checkpointed generation.
    """
    folder = resolve_output_folder(spark, output)
    issues = features.read_features(spark, inputs)
    examples = _build_search_examples(issues, held_percent, seed)
    search = GeneticSearch(
        SEARCH_INPUTS,
        n_candidates,
        crossover_rate,
        mutation_rate,
        tournament_size,
        seed,
    )
    journal = Journal(
        spark, f"{folder}/progress/{compute_fingerprint(issues, search, held_percent)}"
    )
    generations = search.run(examples.filter("split = 'fit'"), n_generations, journal)
    selected_formula = best_formula(generations)

    input_exprs = (
        f"features[{index}] AS {name}" for index, name in enumerate(SEARCH_INPUTS)
    )
    predictions = materialise(
        examples.selectExpr("*", *input_exprs).selectExpr(
            "id AS issue_id",
            "split",
            "label",
            f"{to_sql(selected_formula)} AS formula_value",
        )
    ).withColumns(
        {
            "formula": F.lit(to_text(selected_formula)),
            "predicted_views": count_from_log("formula_value"),
        }
    )

    error_stats = [
        (index, *_summarise_errors(generation))
        for index, generation in enumerate(generations)
    ]
    write_report(
        create_small_dataframe(spark, error_stats, GENERATION_ERRORS_SCHEMA),
        folder,
        "generation_errors",
    )
    rmsle = F.expr("sqrt(avg(pow(greatest(formula_value, 0D) - label, 2))) AS rmsle")
    write_report(
        predictions.filter("split != 'test'").groupBy("split", "formula").agg(rmsle),
        folder,
        "winner",
    )
    header = {"issue_id": "id", "predicted_views": "num_views"}
    write_csv(predictions.filter("split = 'test'"), folder, "predictions", header)
    return predictions.select(
        "issue_id", "split", "formula", "formula_value", "predicted_views"
    )
