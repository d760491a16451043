"""Model selection for a count target, using configurable scorers."""

from collections.abc import Mapping
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.numeric import clip_negative
from foldwise.models import validation
from foldwise.models.forests import ForestRegressor
from foldwise.models.least_squares import LeastSquares
from foldwise.models.scorers import F1, MAE, RMSLE, Scorer
from foldwise.models.training import Learner
from foldwise.operators.joins import GroupValues
from foldwise.plans.issues.tree_count import build_count_target_folds
from foldwise.runtime import (
    run_in_parallel,
    materialise,
    resolve_output_folder,
    create_small_dataframe,
)
from foldwise.sources.sinks import write_report, write_csv
from foldwise.sources.tables import Inputs

CANDIDATE_MODELS = {
    "tree_3": ForestRegressor(n_trees=1, depth=3),
    "tree_8": ForestRegressor(n_trees=1, depth=8),
    "tree_30": ForestRegressor(n_trees=1, depth=30),
    "lasso_1": LeastSquares(l1=1),
    "lasso_0.01": LeastSquares(l1=0.01),
    "lasso_0.00001": LeastSquares(l1=0.00001),
}
SCORERS = {"rmsle": RMSLE, "mae": MAE, "f1": F1}


def issue_scorer_search(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    target: str = "views",
    candidates: Mapping[str, Learner] = CANDIDATE_MODELS,
    scorers: Mapping[str, Scorer] = SCORERS,
    n_folds: int = 10,
) -> DataFrame:
    """Cross-validate count regressors and predict the test issues with each scorer's best model.

    Each candidate is trained once per fold, regardless of the number of scorers. Ties go to the
    earlier candidate. Writes a report of per-fold scores and each scorer's test predictions.
    Returns an empty DataFrame if there are fewer training issues than folds.
    """
    if not candidates or not scorers:
        raise ValueError("give at least one candidate and one scorer")
    folder = resolve_output_folder(spark, output)
    prediction_column = f"predicted_{target}"
    folds = materialise(build_count_target_folds(spark, inputs, target, n_folds))
    with validation.build_cv_training_set(folds, n_folds, with_final=True) as training:
        if training.sizes.get(n_folds, 0) < n_folds:
            key_schema = "issue_id BIGINT, scorer STRING, candidate STRING, fold INT"
            schema = f"{key_schema}, {prediction_column} DOUBLE, mean_score DOUBLE, is_best BOOLEAN"
            return create_small_dataframe(spark, [], schema)
        grids = {target: list(candidates.values())}
        holdout_examples = validation.assign_holdout_fits(folds, n_folds)
        predictions = validation.predict_with_grids(grids, training, holdout_examples)
        predictions = materialise(
            predictions.withColumn("prediction", clip_negative("score"))
        )

    candidate_name = F.get(F.lit(list(candidates)), "setting_no").alias("candidate")
    fold_scores = materialise(
        validation.fold_scores(predictions.filter("NOT is_test"), scorers)
    )
    fold = F.col("fit").alias("fold")
    write_report(
        fold_scores.select("scorer", candidate_name, fold, "score"),
        folder,
        "fold_scores",
    )
    ranks = validation.rank_settings(fold_scores, scorers).drop("model_name")
    result = (
        GroupValues(ranks, ["scorer", "setting_no"])
        .onto(predictions.withColumn("scorer", F.explode(F.lit(list(scorers)))))
        .filter("is_best OR NOT is_test")
        .withColumnsRenamed({"id": "issue_id", "prediction": prediction_column})
        .select(
            "issue_id",
            "scorer",
            candidate_name,
            "fold",
            prediction_column,
            "mean_score",
            "is_best",
        )
    )

    def write_test_predictions(scorer_name: str) -> None:
        test_predictions = result.filter(
            F.isnull("fold") & (F.col("scorer") == scorer_name)
        )
        header = {"issue_id": "id", prediction_column: f"num_{target}"}
        write_csv(
            test_predictions,
            folder,
            f"predictions/by_{quote(scorer_name, safe='')}",
            header,
        )

    run_in_parallel(spark, write_test_predictions, scorers)
    return result
