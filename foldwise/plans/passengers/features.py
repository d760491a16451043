"""Passenger features. Rows where ``survived`` is 0 or 1 are training rows, the rest test rows."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions import text
from foldwise.functions.categories import to_binary_label, recode_by_substring, recode
from foldwise.functions.numeric import bucket, finite_or_null
from foldwise.operators import encoders, sampling
from foldwise.operators.impute import Fill, Imputer
from foldwise.operators.target_encoding import out_of_fold_rates, target_rates
from foldwise.runtime import resolve_output_folder
from foldwise.sources.sinks import write_report, materialise_table
from foldwise.sources.tables import Inputs, read_table

# Title codes and the name substrings that map to them, in match priority order.
TITLES = (
    (1, (", Miss.", ", Ms.", ", Dona.")),
    (2, (", Mrs.",)),
    (3, (", Mr.",)),
    (4, (", Master",)),
    (5, (", Rev",)),
    (6, (", Dr.",)),
    (7, (", Major.", ", Col.")),
    (-1, (", Mme.", "Lady.", "Sir.", "Mlle.", "the Countess.")),
    (-2, (", Don.", "Capt.", "Jonkheer.")),
)
SHORT_TITLES = ((3, (", Mrs.",)), (2, (", Ms.",)), (1, (", Mr.",)))
OTHER_SHORT_TITLE = 4

# Deck letters from top to bottom, two encodings of the embarkation port, and the fare bin edges.
DECKS = "ABCDEFG"
PORT_CODES = {"C": 0, "Q": 5, "S": 10}
PORT_INDEXES = {"C": 0, "S": 1, "Q": 2}
FARE_EDGES = (10, 30, 50, 100)

TITLE_FLAGS = {"is_miss": "= 1", "is_mrs": "= 2", "is_mr": "= 3", "is_other": ">= 4"}
FILLS = {
    "age_filled": Fill("age", "median"),
    "port_filled": Fill("port_code", "rounded_mean"),
    "port_by_mode": Fill("port_code", "mode"),
    "fare_filled": Fill("fare", "mean", ["pclass"]),
    "fare_by_median": Fill("fare", "median", ["pclass"]),
    "deck_filled": Fill("deck_code", "mode", ["pclass"]),
}
MODEL_FILLS = ("age_filled", "port_filled", "fare_filled", "deck_filled")
MODEL_FEATURES = (
    "pclass",
    "sibsp",
    "parch",
    "sex_code",
    "fare_bin",
    *MODEL_FILLS,
    *TITLE_FLAGS,
    "surname_rate",
)
FEATURE_SET_SCHEMA = (
    "passenger_id BIGINT, pclass INT, sibsp INT, parch INT, sex_code INT, fare_bin INT,"
    " age_filled DOUBLE, port_filled INT, fare_filled DOUBLE, deck_filled INT, is_miss BOOLEAN,"
    " is_mrs BOOLEAN, is_mr BOOLEAN, is_other BOOLEAN, surname_rate DOUBLE, surname STRING,"
    " split STRING, survived INT"
)


def _with_unknowns_as_null(passengers: DataFrame) -> DataFrame:
    return passengers.withColumns(
        {
            "survived": to_binary_label("survived"),
            "age": finite_or_null("age"),
            "fare": finite_or_null("fare"),
        }
    )


def read_passengers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read the passengers, replacing invalid labels and non-finite ages and fares with null."""
    return _with_unknowns_as_null(read_table(spark, inputs, "passengers"))


def filter_labelled(passengers: DataFrame) -> DataFrame:
    """Return the passengers with a non-null ``survived`` label."""
    return passengers.filter("survived IS NOT NULL")


def _deck_code(default: int | None = None) -> Column:
    return recode_by_substring(
        "cabin", [(code, [deck]) for code, deck in enumerate(DECKS)], default
    )


def with_name_fields(passengers: DataFrame) -> DataFrame:
    """Add the title codes, title flags, surname and given name parsed from ``full_name``."""
    parsed_df = passengers.withColumns(
        {
            "title_code": recode_by_substring("full_name", TITLES),
            "short_title": recode_by_substring(
                "full_name", SHORT_TITLES, OTHER_SHORT_TITLE
            ),
            "surname": text.surname("full_name"),
            "given_name": text.given_name("full_name"),
        }
    )
    return parsed_df.withColumns(
        {
            flag: F.expr(f"(title_code {condition}) IS TRUE")
            for flag, condition in TITLE_FLAGS.items()
        }
    )


def with_codes(passengers: DataFrame) -> DataFrame:
    """Add numeric codes for sex, port, cabin and fare, and the number of relatives aboard."""
    return passengers.withColumns(
        {
            "sex_code": F.expr("int(sex <=> 'male')"),
            "port_code": recode("embarked", PORT_CODES),
            "port_index": recode("embarked", PORT_INDEXES),
            "family_size": F.expr("bigint(sibsp) + parch"),
            "deck_code": _deck_code(),
            "fare_bin": bucket("fare", FARE_EDGES, missing=0),
        }
    )


def with_imputed_values(encoded_df: DataFrame, *output_columns: str) -> DataFrame:
    """Add the given ``FILLS`` columns, fitting the imputer on all labelled passengers."""
    return Imputer(
        filter_labelled(encoded_df), {name: FILLS[name] for name in output_columns}
    ).transform(encoded_df)


def with_base_features(passengers: DataFrame) -> DataFrame:
    """Add ``surname`` and all model features except the label-dependent ``surname_rate``."""
    return with_imputed_values(with_codes(with_name_fields(passengers)), *MODEL_FILLS)


def passenger_name_fields(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Parse each name into title codes, title flags, surname and given name."""
    return with_name_fields(read_passengers(spark, inputs)).select(
        "passenger_id",
        "title_code",
        "short_title",
        *TITLE_FLAGS,
        "surname",
        "given_name",
    )


def passenger_category_codes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Encode sex, port, cabin and fare as numeric codes, and add the family size."""
    code_columns = (
        "sex_code",
        "port_code",
        "port_index",
        "family_size",
        "deck_code",
        "fare_bin",
    )
    return with_codes(read_passengers(spark, inputs)).select(
        "passenger_id", *code_columns
    )


def _read_imputed_columns(
    spark: SparkSession, inputs: Inputs, *output_columns: str
) -> DataFrame:
    encoded_df = with_codes(read_passengers(spark, inputs))
    return with_imputed_values(encoded_df, *output_columns).select(
        "passenger_id", *output_columns
    )


def passenger_impute_overall(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Impute age with the training median, and port code with the rounded mean or mode."""
    return _read_imputed_columns(
        spark, inputs, "age_filled", "port_filled", "port_by_mode"
    )


def passenger_impute_by_class(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Impute fare with the mean or median, and deck with the mode, per passenger class."""
    return _read_imputed_columns(
        spark, inputs, "fare_filled", "fare_by_median", "deck_filled"
    )


def passenger_target_encoding(
    spark: SparkSession, inputs: Inputs, *, deck_prior: float = 0.5
) -> DataFrame:
    """Target-encode surname and deck by survival rate. A missing deck is its own category."""
    passengers = read_passengers(spark, inputs).withColumns(
        {"surname": text.surname("full_name"), "deck": _deck_code(default=-1)}
    )
    encoded_df = target_rates(passengers, "surname", "survived")
    return target_rates(
        encoded_df, "deck", "survived", deck_prior, counted=passengers
    ).selectExpr(
        "passenger_id",
        "surname_rate",
        "surname_others_rate AS others_rate",
        "deck_rate",
    )


def passenger_fold_target_encoding(
    spark: SparkSession, inputs: Inputs, *, n_folds: int = 10
) -> DataFrame:
    """Apply out-of-fold target encoding to surnames to prevent label leakage."""
    passengers = read_passengers(spark, inputs).withColumn(
        "surname", text.surname("full_name")
    )
    folds = sampling.assign_consecutive_folds(
        passengers, "passenger_id", n_folds, among=F.isnotnull("survived")
    )
    return out_of_fold_rates(folds, "surname", "survived", "fold").select(
        "passenger_id", "fold", "prior", "surname_rate"
    )


def with_feature_map(passengers: DataFrame) -> DataFrame:
    """Add ``features``, a sparse map of the raw numeric columns plus port, sex and ticket."""
    numeric_columns = ["age", "fare", "parch", "pclass", "sibsp"]
    categorical_columns = ["embarked", "sex", "ticket"]
    return passengers.withColumn(
        "features", encoders.feature_map(numeric_columns, categorical_columns)
    )


def passenger_map_vectors(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Convert feature maps to sparse vectors indexed by the sorted training vocabulary."""
    features_df = with_feature_map(read_passengers(spark, inputs))
    return encoders.index_entries(
        features_df, filter_labelled(features_df), "passenger_id", "features"
    )


def passenger_hashed_features(
    spark: SparkSession, inputs: Inputs, *, width: int = 1 << 20
) -> DataFrame:
    """Hash feature maps into fixed-width sparse vectors, without fitting a vocabulary."""
    features_df = with_feature_map(read_passengers(spark, inputs))
    return encoders.hash_entries(features_df, "passenger_id", "features", width)


def with_splits(
    passengers: DataFrame, validation_percent: int = 10, seed: int = 0
) -> DataFrame:
    """Add ``split``: 'test' if unlabelled, 'validation' for a stratified sample, else 'train'."""
    quota = sampling.percent_quota(validation_percent)
    flagged_df = sampling.mark_exact_sample(
        passengers, "passenger_id", quota, seed, ["survived"]
    )
    split = F.expr("IF(survived IS NULL, 'test', IF(drawn, 'validation', 'train'))")
    return flagged_df.select(*passengers.columns, split.alias("split"))


def load_feature_set(
    spark: SparkSession,
    folder: str,
    name: str,
    split: str | None = None,
    label: int | None = None,
) -> DataFrame:
    """Load a saved feature set, pruning partitions by ``split`` and ``label`` if given."""
    df = spark.read.schema(FEATURE_SET_SCHEMA).parquet(f"{folder}/feature_sets/{name}")
    for column, value in {"split": split, "survived": label}.items():
        if value is not None:
            df = df.filter(F.col(column) == value)
    return df


def passenger_feature_sets(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    name: str = "default",
    validation_percent: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Write the train, validation and test splits with the 14 model features under ``name``.

    The validation split is stratified by label, and its labels are excluded from ``surname_rate``.
    The surname is also written so that cross-validation can recompute the target encoding.
    """
    if not re.fullmatch(r"[A-Za-z0-9][\w-]*", name):
        raise ValueError(
            f"a feature set's name may have only letters, digits, _ and -: {name!r}"
        )
    folder = resolve_output_folder(spark, output)
    raw_df = read_table(spark, inputs, "passengers").selectExpr(
        "*", "survived AS as_recorded"
    )
    passengers = with_base_features(_with_unknowns_as_null(raw_df))
    splits_df = with_splits(passengers, validation_percent, seed).withColumn(
        "training_label", F.expr("IF(split = 'train', survived, NULL)")
    )
    features_df = target_rates(splits_df, "surname", "training_label").selectExpr(
        "passenger_id", "split", "as_recorded AS survived", *MODEL_FEATURES, "surname"
    )
    saved_df = materialise_table(
        features_df, folder, f"feature_sets/{name}", ["split", "survived"]
    )
    split_counts = saved_df.groupBy("split", "survived").agg(
        F.count("*").alias("n_passengers")
    )
    write_report(split_counts, folder, f"set_sizes_{name}")
    return saved_df.drop("surname")
