"""Tuning of the number of gradient-boosted trees for a count target."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.numeric import COMPARISON_DECIMALS, clip_negative
from foldwise.models import validation
from foldwise.models.boosting import GradientBoosting, staged_scores
from foldwise.operators.joins import GroupValues
from foldwise.operators.metrics import rmsle
from foldwise.operators.sampling import assign_consecutive_folds
from foldwise.plans.issues import features
from foldwise.runtime import (
    materialise,
    resolve_output_folder,
    create_small_dataframe,
    spread,
)
from foldwise.sources.schemas import TARGETS
from foldwise.sources.sinks import write_report, write_csv
from foldwise.sources.tables import Inputs


def build_count_target_folds(
    spark: SparkSession, inputs: Inputs, target: str, n_folds: int
) -> DataFrame:
    """Return all issues with the raw count as the label and training rows in consecutive folds."""
    if target not in TARGETS:
        raise ValueError(f"unknown count {target!r}; choose from {', '.join(TARGETS)}")
    issues = features.with_compact_vector(features.read_features(spark, inputs))
    examples = issues.selectExpr(
        "issue_id AS id", "features", f"num_{target} AS label", "is_test"
    )
    return assign_consecutive_folds(examples, "id", n_folds, among=~F.col("is_test"))


def issue_tree_count_search(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    target: str = "views",
    tree_counts: Sequence[int] = (100, 300, 500, 1000),
    n_folds: int = 10,
    seed: int = 29,
) -> DataFrame:
    """Select the number of boosted trees by cross-validation, and use it to score the test issues.

    The fold models and the final model are trained together. Only the largest ensemble is fitted,
    since the smaller ones are prefixes of it. Ties go to the lower tree count. Returns an empty
    DataFrame if there are fewer training issues than folds.
    """
    folder = resolve_output_folder(spark, output)
    folds = build_count_target_folds(spark, inputs, target, n_folds)
    tree_grid = sorted(set(tree_counts))
    pred_col = f"predicted_{target}"
    with validation.build_cv_training_set(folds, n_folds, with_final=True) as training:
        if training.sizes.get(n_folds, 0) < n_folds:
            schema = f"n_trees INT, fold INT, {pred_col} DOUBLE, mean_rmsle DOUBLE, is_best BOOLEAN"
            return create_small_dataframe(spark, [], f"issue_id BIGINT, {schema}")
        models = GradientBoosting("squared", max(tree_grid), depth=3, seed=seed).fit(
            training
        )

    scored_df = staged_scores(
        models, spread(validation.assign_holdout_fits(folds, n_folds), "id"), tree_grid
    )
    scored_df = materialise(scored_df.withColumn(pred_col, clip_negative("score")))
    holdout_df = scored_df.filter("NOT is_test")
    fold_errors = materialise(
        holdout_df.groupBy("n_trees", "fold").agg(
            rmsle(pred_col, "label").alias("rmsle")
        )
    )
    mean_errors = fold_errors.groupBy("n_trees").agg(F.avg("rmsle").alias("mean_rmsle"))
    _, best_n_trees = min(
        (round(error, COMPARISON_DECIMALS), n_trees)
        for n_trees, error in mean_errors.collect()
    )
    test_df = scored_df.filter(f"is_test AND n_trees = {best_n_trees}")

    write_report(fold_errors, folder, "fold_errors")
    write_csv(test_df, folder, "predictions", {"id": "id", pred_col: f"num_{target}"})
    return (
        GroupValues(mean_errors, ["n_trees"])
        .onto(holdout_df.union(test_df).withColumnRenamed("id", "issue_id"))
        .selectExpr(
            "issue_id",
            "n_trees",
            "fold",
            pred_col,
            "mean_rmsle",
            f"n_trees = {best_n_trees} is_best",
        )
    )
