"""Random forest jobs for vectors: out-of-bag grid search, model persistence and batch scoring."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.models import validation
from foldwise.models.chain import TransformPipeline, PcaProjector
from foldwise.models.forest_tables import ForestTable
from foldwise.models.forests import FOREST_DEPTH, ForestClassifier
from foldwise.models.out_of_bag import out_of_bag_scores
from foldwise.models.scorers import ACCURACY, Scorer
from foldwise.models.training import TrainingSet
from foldwise.operators import metrics
from foldwise.operators.joins import GroupValues
from foldwise.plans.vectors.features import (
    N_COMPONENTS,
    filter_labelled,
    read_vectors,
    filter_unlabelled,
)
from foldwise.plans.vectors.ingest import parse_vector_feeds, with_row_numbers
from foldwise.runtime import materialise, resolve_output_folder, create_small_dataframe
from foldwise.sources.csv_records import quarantine_records
from foldwise.sources.model_store import ModelStore
from foldwise.sources.sinks import write_report, write_csv
from foldwise.sources.tables import Inputs, get_optional_path

SEARCH_RESULT_SCHEMA = (
    "vector_id BIGINT, n_trees INT, split_features STRING, is_test BOOLEAN, p1 DOUBLE,"
    " prediction INT, out_of_bag_score DOUBLE, is_best BOOLEAN"
)

_fit_whitening = partial(
    PcaProjector.fit, vector="features", n_components=N_COMPONENTS, whiten=True
)


def _add_predictions(scored: DataFrame) -> DataFrame:
    # Partial scores summed over several batches of trees can slightly exceed 1.
    clipped = scored.withColumn("score", F.expr("IF(score > 1, 1D, score)"))
    return validation.decide(clipped, ForestClassifier())


def vector_forest_search(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    tree_counts: Sequence[int] = (10, 100, 500),
    split_features: Sequence[str] = ("sqrt", "1", "all"),
    depth: int = FOREST_DEPTH,
    scorer: Scorer = ACCURACY,
) -> DataFrame:
    """Select the forest with the best out-of-bag score, save it and score the test vectors.

    Each training vector gets one row per parameter combination, predicted by the trees that did not
    sample it. If every tree sampled it, it has no prediction and is excluded from the score. Each
    test vector gets one row from the best model, with ties broken in favour of fewer trees. The
    output can be passed to ``vector_delivery_scoring`` as ``forest_chain``. Without training
    vectors, the result is empty and nothing is saved.
    """
    folder = resolve_output_folder(spark, output)
    vectors = read_vectors(spark, inputs)
    if filter_labelled(vectors).isEmpty():
        return create_small_dataframe(spark, [], SEARCH_RESULT_SCHEMA)
    search_space = {
        "n_trees": sorted(set(tree_counts)),
        "split_features": dict.fromkeys(split_features),
    }
    param_grid = validation.build_param_grid(
        ForestClassifier(depth=depth), **search_space
    )
    whitening = _fit_whitening(filter_labelled(vectors))
    examples = materialise(whitening(filter_labelled(vectors)))
    with TrainingSet(examples) as training_set:
        oob_predictions = materialise(
            _add_predictions(out_of_bag_scores(param_grid, training_set))
        )

    valid_predictions = oob_predictions.filter("p1 IS NOT NULL").withColumn(
        "model_name", F.lit("forest")
    )
    param_arrays = {
        param: F.lit([getattr(forest, param) for forest in param_grid])
        for param in search_space
    }
    scores = materialise(
        validation.grid_scores(valid_predictions, scorer).selectExpr(
            "model_name", "setting_no", "mean_score AS out_of_bag_score", "is_best"
        )
    )
    param_columns = {
        param: F.get(values, "setting_no") for param, values in param_arrays.items()
    }
    write_report(
        scores.withColumns(param_columns).drop("model_name"), folder, "grid_scores"
    )

    best_index = validation.best_settings(scores).get("forest", 0)
    pipeline = TransformPipeline(
        [whitening, ForestTable.fit(examples, param_grid[best_index])]
    )
    ModelStore(spark, f"{folder}/forest_chain").save(pipeline)
    test_predictions = _add_predictions(
        pipeline(filter_unlabelled(vectors))
    ).withColumn("setting_no", F.lit(best_index))
    write_csv(
        test_predictions, folder, "predictions", {"id": "Id", "prediction": "Solution"}
    )
    return (
        GroupValues(scores.drop("model_name"), ["setting_no"])
        .onto(oob_predictions.drop("fit").unionByName(test_predictions))
        .withColumns(param_columns | {"is_best": F.col("setting_no") == best_index})
        .selectExpr("id AS vector_id", "label IS NULL AS is_test", "*")
        .select(
            "vector_id",
            *search_space,
            "is_test",
            "p1",
            "prediction",
            "out_of_bag_score",
            "is_best",
        )
    )


def vector_delivery_scoring(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    n_trees: int = 100,
) -> DataFrame:
    """Score delivered vectors with a saved whitening and forest pipeline; quarantine bad records.

    If the ``forest_chain`` input points to a previous output of this job or ``vector_forest_search``,
    ``dense_vectors`` is not read. Otherwise a forest of ``n_trees`` is trained and saved first,
    which requires labelled vectors. Delivered labels are only used for the metrics report. Test
    predictions are keyed by their row number in the feed.
    """
    folder = resolve_output_folder(spark, output)
    model_folder = get_optional_path(inputs, "forest_chain")
    store = ModelStore(spark, f"{model_folder or folder}/forest_chain")
    if model_folder is None:
        fit_forest = partial(ForestTable.fit, forest=ForestClassifier(n_trees))
        store.save(
            TransformPipeline.fit(
                filter_labelled(read_vectors(spark, inputs)), _fit_whitening, fit_forest
            )
        )

    parsed = parse_vector_feeds(spark, inputs)
    quarantine_records(parsed, folder)
    valid_vectors = parsed.filter("status = 'ok'").selectExpr(
        "record_id AS id", "features"
    )
    scored = _add_predictions(valid_vectors.transform(store.load())).selectExpr(
        "id record_id", "p1", "prediction"
    )
    records = with_row_numbers(parsed).select(
        "record_id", "feed", "row_no", "status", "class_label"
    )
    result = materialise(records.join(scored, "record_id", "left"))

    labelled = result.withColumnRenamed("class_label", "label").filter(
        "label IS NOT NULL"
    )
    write_report(
        metrics.with_metrics(metrics.confusion_counts(labelled, ["feed"])),
        folder,
        "metrics",
    )
    test_predictions = result.filter("status = 'ok' AND feed = 'vectors_test'")
    write_csv(
        test_predictions,
        folder,
        "predictions",
        {"row_no": "Id", "prediction": "Solution"},
    )
    return result
