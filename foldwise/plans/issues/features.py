"""Issue feature engineering. Rows with all three counts are training data; the rest, test data."""

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions import dates
from foldwise.functions.categories import recode
from foldwise.functions.geo import nearest_centre
from foldwise.functions.numeric import bucket, doubles
from foldwise.functions.vectors import assemble_vector, posexplode_vector, unit_length
from foldwise.models.moments import fit_pca
from foldwise.operators.encoders import OneHot
from foldwise.operators.joins import GroupValues, lookup
from foldwise.runtime import materialise, resolve_output_folder
from foldwise.sources.schemas import TARGETS
from foldwise.sources.sinks import materialise_table
from foldwise.sources.tables import Inputs, get_optional_path, read_table

# Reference date for computing issue age, and the age bin edges in days.
AGE_REFERENCE_DATE = datetime(2013, 10, 1)
AGE_EDGES = range(50, 451, 50)
# Latitude and longitude of the centres of Chicago, New Haven, Oakland and Richmond.
CITY_CENTRES = (
    (41.8819, -87.6278),
    (41.3100, -72.9236),
    (37.8044, -122.2708),
    (37.5410, -77.4329),
)
# Category code for each reporting channel.
SOURCE_CODES = {
    "NA": 0,
    "remote_api_created": 1,
    "city_initiated": 3,
    "web": 4,
    "New Map Widget": 5,
    "Map Widget": 5,
    "android": 6,
    "Mobile Site": 6,
    "iphone": 6,
}
MISSING_CODE = 0
UNLISTED_TAG_CODE = 99

COUNT_COLUMNS = tuple(f"num_{target}" for target in TARGETS)
AGE_COLUMNS = ("days_before", "weeks_before", "hour_of_day")
CODE_COLUMNS = ("city", "source_code", "tag_code")
SOURCE_COMPONENTS = 5
FEATURE_TABLE_SCHEMA = (
    "issue_id BIGINT, days_before INT, weeks_before INT, hour_of_day INT, city INT,"
    " city_distance DOUBLE, source_code INT, tag_code INT, latitude DOUBLE, longitude DOUBLE,"
    " num_views INT, num_votes INT, num_comments INT, is_test BOOLEAN"
)


def with_test_flag(issues: DataFrame) -> DataFrame:
    """Add ``is_test``, which is true unless all three counts are non-null and non-negative."""
    has_counts = " AND ".join(f"{column} >= 0" for column in COUNT_COLUMNS)
    return issues.withColumn("is_test", F.expr(f"({has_counts}) IS NOT TRUE"))


def read_issues(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read all issues and add the ``is_test`` flag."""
    return with_test_flag(read_table(spark, inputs, "issues"))


def filter_training_issues(issues: DataFrame) -> DataFrame:
    """Return only the training issues."""
    return issues.filter("NOT is_test")


def read_tag_codes(spark: SparkSession, inputs: Inputs) -> GroupValues:
    """Read the lookup table that maps ``tag_type`` to ``tag_code``."""
    tag_codes = read_table(spark, inputs, "tag_codes").select("tag_type", "tag_code")
    return GroupValues(tag_codes, ["tag_type"])


def _with_ages(issues: DataFrame) -> DataFrame:
    issues_with_age = issues.withColumn(
        "days_before", dates.days_before("created_time", AGE_REFERENCE_DATE)
    )
    return issues_with_age.withColumns(
        {
            "weeks_before": dates.days_to_weeks("days_before"),
            "hour_of_day": F.hour("created_time"),
        }
    )


def derive_features(
    issues: DataFrame, tag_codes: GroupValues, *passthrough_columns: str
) -> DataFrame:
    """Derive time, location, source and tag features for stored or incoming issues.

    ``passthrough_columns`` are also included in the output.
    """
    fallback_code_sql = f"IF(tag_type IS NULL, {MISSING_CODE}, {UNLISTED_TAG_CODE})"
    return (
        _with_ages(tag_codes.onto(issues))
        .withColumns(
            {
                "nearest": nearest_centre("latitude", "longitude", CITY_CENTRES),
                "source_code": recode(
                    "source_name", SOURCE_CODES, missing=MISSING_CODE
                ),
            }
        )
        .selectExpr(
            "issue_id",
            "is_test",
            *AGE_COLUMNS,
            "nearest.place AS city",
            "nearest.distance AS city_distance",
            "source_code",
            f"coalesce(tag_code, {fallback_code_sql}) AS tag_code",
            "latitude",
            "longitude",
            *COUNT_COLUMNS,
            *passthrough_columns,
        )
    )


def read_features(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read all issues and derive their features, keeping coordinates and counts."""
    return derive_features(read_issues(spark, inputs), read_tag_codes(spark, inputs))


def issue_feature_table(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Build and write the feature table for model jobs, partitioned by ``is_test``."""
    features = read_features(spark, inputs)
    feature_table = materialise_table(
        features, resolve_output_folder(spark, output), "issue_features", ["is_test"]
    )
    return feature_table.drop("latitude", "longitude", *COUNT_COLUMNS)


def load_features(spark: SparkSession, inputs: Inputs, folder: str) -> DataFrame:
    """Load the saved feature table.

    The ``issue_features`` input points to an output of ``issue_feature_table``. If it is omitted,
    that job runs first and writes to ``folder``.
    """
    features_path = get_optional_path(inputs, "issue_features")
    if features_path is None:
        issue_feature_table(spark, inputs, folder)
    return spark.read.schema(FEATURE_TABLE_SCHEMA).parquet(
        f"{features_path or folder}/issue_features"
    )


def fit_one_hot_encoder(features: DataFrame) -> OneHot:
    """Fit a one-hot encoder on the cities, sources and tags of the training issues."""
    return OneHot.fit(filter_training_issues(features), CODE_COLUMNS)


def slot_vector(codes: OneHot) -> Column:
    """Build a vector of the age in days followed by the one-hot encoded categories."""
    return F.concat(assemble_vector("days_before"), codes.encode())


def slot_names(codes: OneHot) -> list[str]:
    """Return the feature name for each index of ``slot_vector``."""
    one_hot_names = (
        f"{name.removesuffix('_code')}_{code}"
        for name in CODE_COLUMNS
        for code in codes.codes[name]
    )
    return ["days_before", *one_hot_names]


def full_vector(codes: OneHot) -> Column:
    """Build a vector of coordinates, age features and one-hot encoded categories.

    Missing coordinates are imputed as 0, the same value as unset ones.
    """
    return F.concat(
        assemble_vector("latitude", "longitude", *AGE_COLUMNS), codes.encode()
    )


def with_compact_vector(features: DataFrame) -> DataFrame:
    """Add a unit-length ``features`` vector of age, city, source principal components and tag."""
    encoder = fit_one_hot_encoder(features)
    encoded_sources = filter_training_issues(features).select(
        F.col("issue_id").alias("id"), encoder.encode("source_code").alias("features")
    )
    source_vector = doubles([])
    if pca := fit_pca(encoded_sources, SOURCE_COMPONENTS):
        # Source codes have low cardinality, so precompute the projection for each code.
        known_codes = encoder.codes["source_code"]
        *projections, unseen_projection = map(
            doubles, pca(np.eye(len(known_codes) + 1, len(known_codes)))
        )
        projection_by_code = F.map_from_arrays(
            F.lit(list(known_codes)), F.array(*projections)
        )
        source_vector = F.coalesce(
            F.try_element_at(projection_by_code, "source_code"), unseen_projection
        )
    subvectors = (
        assemble_vector("days_before"),
        encoder.encode("city"),
        source_vector,
        encoder.encode("tag_code"),
    )
    # Many issues share the same age and codes, so compute one vector per distinct join key.
    join_keys = ["days_before", *CODE_COLUMNS]
    passthrough_columns = ["issue_id", "is_test", *COUNT_COLUMNS]
    issues = materialise(features.select(*passthrough_columns, *join_keys))
    n_partitions = features.sparkSession.sparkContext.defaultParallelism
    distinct_keys = issues.select(*join_keys).distinct().repartition(n_partitions)
    vectors = distinct_keys.withColumn("features", F.concat(*subvectors))
    normalised = vectors.withColumn("features", unit_length("features"))
    return materialise(
        lookup(issues, normalised, join_keys, null_safe=True).select(
            *passthrough_columns, "features"
        )
    )


def issue_time_features(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Derive weekday, time-of-day and age features from each issue's creation time."""
    return (
        _with_ages(read_table(spark, inputs, "issues"))
        .withColumns(
            {
                "is_monday": dates.weekday_flag("created_time"),
                "day_part": dates.day_part("created_time"),
                "age_bin": bucket("days_before", AGE_EDGES),
            }
        )
        .selectExpr(
            "issue_id",
            "is_monday",
            "hour_of_day",
            "day_part",
            *(f"int(day_part = {part}) AS part_{part}" for part in range(4)),
            "days_before",
            "weeks_before",
            "age_bin",
        )
    )


def issue_one_hot(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return one row per issue and non-zero feature: age, and one-hot city, source and tag."""
    features = read_features(spark, inputs)
    encoder = fit_one_hot_encoder(features)
    return (
        features.select(
            "issue_id", posexplode_vector(slot_vector(encoder), "feature_value")
        )
        .filter("feature_value != 0")
        .withColumn("feature_name", F.get(F.lit(slot_names(encoder)), "place"))
        .selectExpr("issue_id", "place AS slot", "feature_name", "feature_value")
    )
