"""Vector validation, normalisation, PCA projection and fold assignment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.categories import to_binary_label
from foldwise.functions.numeric import doubles, ratio
from foldwise.functions.vectors import posexplode_vector, l2_norm, is_valid_vector
from foldwise.models.moments import fit_pca
from foldwise.operators.sampling import assign_consecutive_folds
from foldwise.runtime import materialise, create_small_dataframe
from foldwise.sources.schemas import VECTOR_WIDTH
from foldwise.sources.tables import Inputs, read_table

N_COMPONENTS = 12


def read_vectors(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read the valid vectors as examples for a single fit. Test vectors have a null label."""
    return (
        read_table(spark, inputs, "dense_vectors")
        .filter(is_valid_vector("features", VECTOR_WIDTH))
        .select(
            F.lit(0).alias("fit"),
            F.col("vector_id").alias("id"),
            to_binary_label("class_label").alias("label"),
            "features",
        )
    )


def filter_labelled(vectors: DataFrame) -> DataFrame:
    """Return the labelled (training) vectors."""
    return vectors.filter("label IS NOT NULL")


def filter_unlabelled(vectors: DataFrame) -> DataFrame:
    """Return the unlabelled (test) vectors."""
    return vectors.filter("label IS NULL")


def whitened(vectors: DataFrame) -> DataFrame:
    """Replace ``features`` with its whitened PCA projection, fitted on the training vectors."""
    pca = fit_pca(filter_labelled(vectors), N_COMPONENTS)
    zeros = doubles([0] * N_COMPONENTS)
    features = pca.column("features", whiten=True) if pca else zeros
    return materialise(vectors.withColumn("features", features))


def assign_stratified_folds(
    vectors: DataFrame, n_folds: int, fold_col: str = "fold"
) -> DataFrame:
    """Split each class into consecutive folds, ordered by id. Test vectors get no fold."""
    return assign_consecutive_folds(
        vectors, "id", n_folds, ["label"], fold_col, F.isnotnull("label")
    )


def vector_unit_length(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """L2-normalise each vector and return one row per element. A zero vector stays zero."""
    return (
        read_vectors(spark, inputs)
        .withColumn("vector_length", l2_norm("features"))
        .select("id", "vector_length", posexplode_vector("features", "value"))
        .withColumn("scaled", ratio("value", "vector_length"))
        .selectExpr(
            "id AS vector_id", "place + 1 AS feature_no", "vector_length", "scaled"
        )
    )


def vector_whitened_pca(
    spark: SparkSession, inputs: Inputs, *, n_components: int = N_COMPONENTS
) -> DataFrame:
    """Fit PCA on the training vectors and return raw and whitened projections of all vectors."""
    vectors = read_vectors(spark, inputs)
    pca = fit_pca(filter_labelled(vectors), n_components)
    if pca is None:
        schema = "vector_id BIGINT, component INT, projection DOUBLE, whitened DOUBLE"
        return create_small_dataframe(spark, [], schema)
    return (
        vectors.select("id", posexplode_vector(pca.column("features"), "projection"))
        .withColumn(
            "whitened", F.col("projection") * F.get(doubles(pca.whitening), "place")
        )
        .selectExpr(
            "id AS vector_id", "place + 1 AS component", "projection", "whitened"
        )
    )


def vector_fold_assignment(
    spark: SparkSession, inputs: Inputs, *, n_plain: int = 10, n_stratified: int = 5
) -> DataFrame:
    """Assign the labelled vectors to consecutive folds, both plain and stratified by class."""
    vectors = materialise(
        filter_labelled(read_vectors(spark, inputs)).select("id", "label")
    )
    plain_folds = assign_consecutive_folds(vectors, "id", n_plain, name="plain_fold")
    return assign_stratified_folds(
        plain_folds, n_stratified, "stratified_fold"
    ).selectExpr(
        "id AS vector_id", "label AS class_label", "plain_fold", "stratified_fold"
    )
