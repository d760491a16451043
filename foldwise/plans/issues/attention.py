"""Binary classification of whether an issue is viewed, using text and categorical features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions import sparse
from foldwise.functions.vectors import assemble_vector
from foldwise.models.chain import TfidfEncoder
from foldwise.models.sparse_logistic import SparseLogistic
from foldwise.operators import metrics
from foldwise.operators.encoders import feature_map
from foldwise.operators.sampling import bernoulli_mask
from foldwise.plans.issues import features
from foldwise.plans.issues.text import REPORT_TEXT
from foldwise.runtime import materialise, resolve_output_folder, create_small_dataframe
from foldwise.sources.sinks import write_report
from foldwise.sources.tables import Inputs


def issue_viewed_classifier(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    text_width: int = 1 << 20,
    code_width: int = 1 << 16,
    c: float = 1.0,
    held_share: float = 0.2,
    seed: int = 29,
) -> DataFrame:
    """Predict whether each issue gets any views, using logistic regression on sparse features.

    The feature vector concatenates the hashed TF-IDF of the report, the hashed city, source and
    tag, and the age in years. About ``held_share`` of the training issues are held out from both
    vocabulary and model fitting, and used to report the gain over the majority-class baseline.
    Returns an empty DataFrame unless the training split contains both classes.
    """
    issues = features.read_issues(spark, inputs)
    split = F.when(F.col("is_test"), "test").when(
        bernoulli_mask("id", held_share, seed), "held_out"
    )
    examples = (
        features.derive_features(
            issues, features.read_tag_codes(spark, inputs), *REPORT_TEXT
        )
        .withColumnRenamed("issue_id", "id")
        .withColumn("split", split.otherwise("train"))
        .withColumn("codes", feature_map([], features.CODE_COLUMNS))
        .selectExpr("*", "days_before / 365 AS years", "int(num_views > 0) AS label")
    )
    is_training = F.col("split") == "train"
    feature_vector = sparse.concatenate(
        sparse.hash_features("terms", "weights", text_width),
        sparse.hash_features(F.map_keys("codes"), F.map_values("codes"), code_width),
        sparse.from_dense(assemble_vector("years")),
    )
    encoded = TfidfEncoder.fit(examples.filter(is_training), REPORT_TEXT)(examples)
    vectors = materialise(
        encoded.select("id", "split", "label", feature_vector.alias("features"))
    )
    model = SparseLogistic(c).fit(vectors.filter(is_training))
    if model is None:
        return create_small_dataframe(
            spark, [], "issue_id BIGINT, split STRING, p1 DOUBLE, prediction INT"
        )

    predictions = materialise(
        model(vectors).selectExpr(
            "id", "split", "label", "p1", "int(p1 > 0.5) AS prediction"
        )
    )
    counts = metrics.confusion_counts(
        predictions.filter("split = 'held_out'"), ["split"]
    )
    write_report(
        metrics.gain_over_majority(counts),
        resolve_output_folder(spark, output),
        "held_out_metrics",
    )
    return predictions.withColumnRenamed("id", "issue_id").drop("label")
