"""Cross-validation and grid search for multiple learners on the same folds."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import reduce
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.numeric import round_for_comparison
from foldwise.models.scorers import ACCURACY, Scorer
from foldwise.models.training import Learner, TrainingSet
from foldwise.operators.sampling import assign_consecutive_folds
from foldwise.runtime import run_in_parallel, materialise

# Candidate hyperparameter settings by model name. A grid may mix learner classes.
type Grids = Mapping[str, Sequence[Learner]]

TRIALS_SCHEMA = "model_name STRING, setting_no INT, mean_score DOUBLE, half_deviation DOUBLE, is_best BOOLEAN"


class Trial(NamedTuple):
    """The cross-validation result for one setting in a grid."""

    model_name: str
    setting_no: int
    mean_score: float
    half_deviation: float
    is_best: bool


def build_param_grid[L: Learner](base: L, **param_values: Sequence) -> list[L]:
    """Return a copy of the base learner for every combination of parameter values."""
    return [
        replace(base, **dict(zip(param_values, values, strict=True)))
        for values in product(*param_values.values())
    ]


def override_grid_params(
    grids: Grids, learner_cls: type[Learner], **overrides: object
) -> Grids:
    """Return the grids with parameters, such as depth, overridden on each ``learner_cls`` instance.

    Overrides set to ``None`` are ignored.
    """
    overrides = {name: value for name, value in overrides.items() if value is not None}
    return {
        name: [
            replace(s, **overrides) if isinstance(s, learner_cls) else s
            for s in settings
        ]
        for name, settings in grids.items()
    }


def replicate_per_fit(df: DataFrame, n_fits: int) -> DataFrame:
    """Replicate every row once for each ``fit`` from 0 to ``n_fits - 1``."""
    return df.withColumn("fit", F.expr(f"explode(sequence(0, {n_fits - 1:d}))"))


def build_cv_training_set(
    df: DataFrame, n_folds: int, with_final: bool = False
) -> TrainingSet:
    """Build a training set where fit k excludes ``fold`` k and final fit ``n_folds`` uses all."""
    folds_df = df.filter("fold IS NOT NULL").select("id", "features", "label", "fold")
    n_fits = n_folds + with_final
    return TrainingSet(
        folds_df,
        lambda base_df: replicate_per_fit(base_df, n_fits).filter("fit != fold"),
    )


def assign_holdout_fits(df: DataFrame, n_folds: int) -> DataFrame:
    """Assign each row to the fit that held it out, or to the final fit if it has no fold."""
    return df.withColumn("fit", F.coalesce("fold", F.lit(n_folds)))


def decide(scored: DataFrame, learner: Learner) -> DataFrame:
    """Replace a classifier's ``score`` with ``p0``, ``p1`` and ``prediction``. Ties predict 0."""
    p1, threshold = (
        ("score", 0.5) if learner.gives_probability else ("double(NULL)", 0.0)
    )
    return scored.selectExpr(
        "* EXCEPT (score)",
        f"1 - {p1} AS p0",
        f"{p1} AS p1",
        f"int(score > {threshold}) AS prediction",
    )


def predict_with_grids(
    grids: Grids,
    training: TrainingSet,
    test_df: DataFrame,
    postprocess: Callable[
        [DataFrame, Learner], DataFrame
    ] = lambda scored, learner: scored,
) -> DataFrame:
    """Predict a ``score`` per row and setting, identified by ``model_name`` and ``setting_no``.

    Settings with the same model name and learner class share passes over the data. ``postprocess``
    is called with the scores of each such group and one of its learners.
    """
    groups = defaultdict(list)
    for name, settings in grids.items():
        for index, setting in enumerate(settings):
            groups[name, type(setting)].append(index)

    def predict_group(group_key: tuple[str, type[Learner]]) -> DataFrame:
        (name, learner_cls), indices = group_key, groups[group_key]
        settings = [grids[name][index] for index in indices]
        scored = postprocess(
            learner_cls.predict_each(settings, training, test_df), settings[0]
        )
        grid_index = F.expr(f"array({', '.join(map(str, indices))})[setting_no]")
        return scored.withColumns({"setting_no": grid_index, "model_name": F.lit(name)})

    return reduce(
        DataFrame.unionByName, run_in_parallel(training.spark, predict_group, groups)
    )


def classify_with_grids(
    grids: Grids, training: TrainingSet, test_df: DataFrame
) -> DataFrame:
    """Classify each row with every setting, identified by ``model_name`` and ``setting_no``."""
    return predict_with_grids(grids, training, test_df, decide)


def classify(
    learners: Mapping[str, Learner], training: TrainingSet, test_df: DataFrame
) -> DataFrame:
    """Classify each row with every classifier, identified by ``model_name``."""
    grids = {name: [learner] for name, learner in learners.items()}
    return classify_with_grids(grids, training, test_df).drop("setting_no")


def cross_validate(grids: Grids, df: DataFrame, n_folds: int) -> DataFrame:
    """Return every setting's out-of-fold predictions for labelled rows that have a ``fold``."""
    with build_cv_training_set(df, n_folds) as training:
        return classify_with_grids(grids, training, assign_holdout_fits(df, n_folds))


def describe_settings(grids: Grids) -> Column:
    """Return the ``repr`` of the setting identified by ``model_name`` and ``setting_no``."""
    descriptions = F.array(
        *(F.lit([repr(setting) for setting in grid]) for grid in grids.values())
    )
    return F.map_from_arrays(F.lit(list(grids)), descriptions)[F.col("model_name")][
        F.col("setting_no")
    ]


def fold_scores(
    predictions: DataFrame, scorers: Mapping[str, Scorer], by: Sequence[str] = ()
) -> DataFrame:
    """Score each setting's ``prediction`` per fit and ``scorer`` in a single aggregation."""
    scores = (
        F.struct(
            F.lit(name).alias("scorer"),
            scorer.aggregate(F.col("prediction"), F.col("label"))
            .cast("double")
            .alias("score"),
        )
        for name, scorer in scorers.items()
    )
    group_cols = [*by, "model_name", "setting_no", "fit"]
    per_fit = predictions.groupBy(*group_cols).agg(F.array(*scores).alias("scores"))
    return per_fit.select(*group_cols, F.inline("scores"))


def rank_settings(
    scores: DataFrame, scorers: Mapping[str, Scorer], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``fold_scores`` into ``mean_score`` and ``half_deviation``, and flag ``is_best``.

    The best setting is chosen per scorer and model, respecting ``higher_is_better``. Fits are
    weighted equally, and ties go to the earlier setting. Null and NaN means rank last.
    """
    maximised = [name for name, scorer in scorers.items() if scorer.higher_is_better]
    direction = F.when(F.col("scorer").isin(maximised), 1).otherwise(-1)
    sort_key = F.nanvl(direction * round_for_comparison("mean_score"), F.lit(None))
    window = Window.partitionBy(*by, "scorer", "model_name").orderBy(
        sort_key.desc(), "setting_no"
    )
    return (
        scores.groupBy(*by, "scorer", "model_name", "setting_no")
        .agg(
            F.expr("avg(score) AS mean_score"),
            F.expr("stddev_pop(score) / 2 AS half_deviation"),
        )
        .withColumn("is_best", F.row_number().over(window) == 1)
    )


def grid_scores(
    predictions: DataFrame, scorer: Scorer, by: Sequence[str] = ()
) -> DataFrame:
    """Score the predictions and apply ``rank_settings`` with a single scorer."""
    scorers = {"only": scorer}
    return rank_settings(fold_scores(predictions, scorers, by), scorers, by).drop(
        "scorer"
    )


def best_settings(scores: DataFrame) -> dict[str, int]:
    """Return the best ``setting_no`` for each model."""
    return dict(scores.filter("is_best").select("model_name", "setting_no").collect())


def tune(
    grids: Grids, df: DataFrame, n_folds: int, scorer: Scorer = ACCURACY
) -> list[Trial]:
    """Evaluate every classifier with stratified cross-validation on the labelled rows."""
    labelled_df = df.filter("label IS NOT NULL").select("id", "features", "label")
    folds_df = materialise(
        assign_consecutive_folds(labelled_df, "id", n_folds, ["label"])
    )
    scores = grid_scores(cross_validate(grids, folds_df, n_folds), scorer)
    return sorted(Trial(*row) for row in scores.select(*Trial._fields).collect())


def select_best_learners(grids: Grids, trials: Sequence[Trial]) -> dict[str, Learner]:
    """Return each model's best setting, falling back to its first if it has no trials."""
    best = {trial.model_name: trial.setting_no for trial in trials if trial.is_best}
    return {name: settings[best.get(name, 0)] for name, settings in grids.items()}
