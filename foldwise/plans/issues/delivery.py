"""Batch scoring of incoming issues with saved encoders and models, without the training table."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.numeric import clip_negative
from foldwise.models.chain import (
    FeatureAssembler,
    TransformPipeline,
    PcaProjector,
    IndicatorEncoder,
    ModelPredictor,
)
from foldwise.operators.joins import GroupValues
from foldwise.plans.issues import counts, features
from foldwise.plans.issues.counts import MEDIAN_BOOSTING, PREDICTIONS
from foldwise.plans.issues.features import (
    CODE_COLUMNS,
    COUNT_COLUMNS,
    SOURCE_COMPONENTS,
)
from foldwise.plans.issues.ingest import parse_issue_records
from foldwise.plans.issues.topics import ISSUE_TEXT_COLUMNS, build_topic_estimators
from foldwise.runtime import materialise, resolve_output_folder
from foldwise.sources.csv_records import quarantine_records
from foldwise.sources.model_store import ModelStore
from foldwise.sources.tables import Inputs, get_optional_path, read_table

FEATURE_ASSEMBLER = FeatureAssembler(
    ("days_before", *CODE_COLUMNS, "coordinates", "city_distance"), to_unit_length=True
)


@dataclass(frozen=True)
class IssueFeatures:
    """Pipeline stage that derives time, location, source and tag features. Requires an ``id``."""

    tag_codes: DataFrame
    carried: Sequence[str]

    def __call__(self, issues: DataFrame) -> DataFrame:
        tag_lookup = GroupValues(self.tag_codes, ["tag_type"])
        return features.derive_features(
            features.with_test_flag(issues), tag_lookup, "id", *self.carried
        )


def _fit_count_models(training: DataFrame) -> TransformPipeline:
    vectors = materialise(
        training.select("issue_id", "is_test", "features", *COUNT_COLUMNS)
    )
    models = counts.fit_count_models(
        vectors, dict.fromkeys(COUNT_COLUMNS, [MEDIAN_BOOSTING])
    )
    return TransformPipeline(
        [
            ModelPredictor(name, *models[c])
            for name, c in zip(PREDICTIONS, COUNT_COLUMNS, strict=True)
        ]
    )


def train_and_save_count_pipeline(
    spark: SparkSession, inputs: Inputs, folder: str
) -> None:
    """Fit the end-to-end count prediction pipeline and save it as the latest model version."""
    training = features.filter_training_issues(features.read_issues(spark, inputs))
    if training.isEmpty():
        raise ValueError("there are no training issues to fit the count models to")
    tag_codes = read_table(spark, inputs, "tag_codes").select("tag_type", "tag_code")
    pipeline = TransformPipeline.fit(
        training.withColumn("id", F.col("issue_id")),
        lambda _: IssueFeatures(tag_codes, ISSUE_TEXT_COLUMNS),
        *build_topic_estimators(),
        partial(IndicatorEncoder.fit, columns=CODE_COLUMNS),
        partial(PcaProjector.fit, vector="source_code", n_components=SOURCE_COMPONENTS),
        lambda _: FEATURE_ASSEMBLER,
        _fit_count_models,
    )
    ModelStore(spark, f"{folder}/count_chain").save(pipeline)


def issue_delivery_scoring(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Predict counts for incoming issues from text and categories, and quarantine invalid records.

    If the ``count_chain`` input points to a previous output of this job, neither ``issues`` nor
    ``tag_codes`` is read. Otherwise, the encoders and models are fitted and saved first. Each
    record is scored independently, regardless of its ID and counts. Files can be supplied as
    ``issues_train`` and ``issues_test``; predictions are written for the latter.
    """
    folder = resolve_output_folder(spark, output)
    model_path = get_optional_path(inputs, "count_chain")
    if model_path is None:
        train_and_save_count_pipeline(spark, inputs, folder)
    pipeline = ModelStore(spark, f"{model_path or folder}/count_chain").load()

    parsed = parse_issue_records(spark, inputs)
    quarantine_records(parsed, folder)
    predictions = pipeline(
        parsed.filter("status = 'ok'").withColumn("id", F.col("record_id"))
    ).select(
        F.col("id").alias("record_id"),
        "terms",
        "weights",
        "coordinates",
        *(clip_negative(name).alias(name) for name in PREDICTIONS),
    )
    records = parsed.select("record_id", "status", "issue_id", "feed")
    result = materialise(records.join(predictions, "record_id", "left"))
    valid_records = result.filter("status = 'ok'")
    counts.report_predictions(valid_records, folder)
    counts.write_predictions(valid_records.filter("feed = 'issues_test'"), folder)
    return result.drop("feed")
