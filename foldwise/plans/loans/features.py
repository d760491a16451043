"""Loan feature imputation and scaling. Loans with a known loss are training rows, the rest test."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.numeric import finite_or_null
from foldwise.functions.vectors import assemble_vector, posexplode_vector
from foldwise.operators.impute import approximate_medians
from foldwise.operators.scaling import VectorScaler
from foldwise.plans.loans.ingest import parse_loans
from foldwise.runtime import resolve_output_folder, create_small_dataframe
from foldwise.sources import csv_records
from foldwise.sources.sinks import materialise_table
from foldwise.sources.tables import Inputs, get_optional_path, read_table

CSV_INPUTS = ("loans_train", "loans_test")


def _read_csv(
    spark: SparkSession, inputs: Inputs, feed: str, output: str | None
) -> DataFrame:
    """Read a plain or gzipped CSV whose header lists an id, any features and optional ``loss``."""
    records = csv_records.read_records(spark, inputs, [feed])
    header = csv_records.get_first_record(records)
    if header is None:
        raise ValueError(f"{feed} has no header line")
    id_header, *value_columns = (name.strip('" ') for name in header.split(","))
    parsed_df = parse_loans(records, id_header, value_columns, exported=True)
    csv_records.quarantine_records(
        parsed_df, resolve_output_folder(spark, output), feed
    )
    loans = parsed_df.filter("status = 'ok'").drop(*records.columns, "status")
    return (
        loans
        if "loss" in value_columns
        else loans.withColumn("loss", F.lit(None).cast("double"))
    )


def read_loans(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Read the ``loans_train`` and ``loans_test`` CSV inputs if given, otherwise the loans table.

    Repeated header rows are skipped, and records that do not match the header are quarantined.
    """
    feeds = [feed for feed in CSV_INPUTS if get_optional_path(inputs, feed)]
    feed_dfs = [_read_csv(spark, inputs, feed, output) for feed in feeds]
    return (
        reduce(DataFrame.unionByName, feed_dfs)
        if feed_dfs
        else read_table(spark, inputs, "loans")
    )


def get_measure_columns(loans: DataFrame) -> list[str]:
    """Return the feature column names: all columns except ``loan_id`` and ``loss``."""
    return [name for name in loans.columns if name not in ("loan_id", "loss")]


def to_examples(loans: DataFrame) -> DataFrame:
    """Convert loans to ``id``, ``features`` and ``label``, setting non-finite values to null."""
    return loans.select(
        F.col("loan_id").alias("id"),
        assemble_vector(*get_measure_columns(loans), missing=None).alias("features"),
        finite_or_null("loss").alias("label"),
    )


def fit_scaler(examples: DataFrame) -> VectorScaler:
    """Fit a feature scaler on the training loans."""
    return VectorScaler.fit(examples.filter("label IS NOT NULL"), "features")


def standardised(examples: DataFrame) -> DataFrame:
    """Impute each feature with its training mean, then standardise it."""
    return examples.withColumn("features", fit_scaler(examples).standardise("features"))


def loan_impute_and_scale(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Impute each feature with its training mean; add standardised and min-max scaled values."""
    loans = read_loans(spark, inputs)
    examples = to_examples(loans)
    scaler = fit_scaler(examples)
    value = F.col("value")
    feature_index = F.col("place")
    return examples.select("id", posexplode_vector("features", "value")).select(
        F.col("id").alias("loan_id"),
        F.get(F.lit(get_measure_columns(loans)), feature_index).alias("feature_name"),
        scaler.filled(value, feature_index).alias("filled"),
        scaler.standardised(value, feature_index).alias("standardised"),
        scaler.ranged(value, feature_index).alias("ranged"),
    )


def approx_loan_medians(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Compute approximate feature medians in one scan, and write the loans imputed with them."""
    loans = read_loans(spark, inputs, output)
    medians = approximate_medians(
        to_examples(loans).filter("label IS NOT NULL"), "features"
    )
    stats_by_index = {index: stats for index, *stats in medians.collect()}
    feature_stats = [
        (name, *stats_by_index.get(i, (0, 0, None)))
        for i, name in enumerate(get_measure_columns(loans))
    ]

    imputed_columns = {
        name: F.coalesce(finite_or_null(name), F.lit(median))
        for name, _, _, median in feature_stats
    }
    materialise_table(
        loans.withColumns(imputed_columns),
        resolve_output_folder(spark, output),
        "filled_loans",
    )
    schema = (
        "feature_name STRING, n_present BIGINT, n_missing BIGINT, fill_value DOUBLE"
    )
    return create_small_dataframe(spark, feature_stats, schema)
