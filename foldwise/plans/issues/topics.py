"""Latent topic modelling of issue text over the full vocabulary."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.numeric import doubles
from foldwise.models.chain import (
    TransformPipeline,
    Recipe,
    TfidfEncoder,
    TopicProjector,
)
from foldwise.plans.issues.features import filter_training_issues, read_issues
from foldwise.plans.issues.text import REPORT_TEXT
from foldwise.runtime import resolve_output_folder
from foldwise.sources.model_store import ModelStore
from foldwise.sources.sinks import materialise_table
from foldwise.sources.tables import Inputs

ISSUE_TEXT_COLUMNS = (*REPORT_TEXT, "tag_type")
N_TOPICS = 20


def build_topic_estimators(n_components: int = N_TOPICS) -> tuple[Recipe, Recipe]:
    """Return estimators for the stages that map an issue's text and tag to ``coordinates``."""
    fit_tfidf = partial(TfidfEncoder.fit, texts=ISSUE_TEXT_COLUMNS)
    return fit_tfidf, partial(TopicProjector.fit, n_components=n_components)


def get_topic_encoder_store(spark: SparkSession, folder: str) -> ModelStore:
    """Return the ``issue_latent_topics`` encoder store. Encoder input needs an ``id`` column."""
    return ModelStore(spark, f"{folder}/topic_encoder")


def issue_latent_topics(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    n_components: int = N_TOPICS,
) -> DataFrame:
    """Fit TF-IDF and a latent topic projection on the training issues, and save the encoder.

    Returns each term's loading on each component. Also writes the topic coordinates of all issues,
    computed with the reloaded encoder.
    """
    folder = resolve_output_folder(spark, output)
    issues = read_issues(spark, inputs).selectExpr(
        "issue_id AS id", "is_test", *ISSUE_TEXT_COLUMNS
    )
    encoder_store = get_topic_encoder_store(spark, folder)
    encoder_store.save(
        TransformPipeline.fit(
            filter_training_issues(issues), *build_topic_estimators(n_components)
        )
    )

    encoder = encoder_store.load()
    coordinates = encoder(issues).selectExpr("id AS issue_id", "is_test", "coordinates")
    materialise_table(coordinates, folder, "coordinates")
    tfidf, projector = encoder.steps
    loadings = tfidf.vocabulary.join(projector.directions, "term").select(
        "term", "rarity", F.posexplode("loadings").alias("place", "loading")
    )
    return loadings.select(
        "term",
        (F.col("place") + 1).alias("component"),
        "rarity",
        "loading",
        F.get(doubles(projector.singular_values), "place").alias("singular_value"),
    )
