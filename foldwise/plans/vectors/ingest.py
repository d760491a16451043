"""Ingestion of delivered vectors from headerless numeric CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.text import DECIMAL_NUMBER, is_full_match
from foldwise.functions.vectors import is_valid_vector
from foldwise.operators.ordering import number_rows
from foldwise.runtime import materialise, resolve_output_folder
from foldwise.sources import csv_records
from foldwise.sources.schemas import VECTOR_WIDTH
from foldwise.sources.sinks import write_table
from foldwise.sources.tables import Inputs

VECTOR_VALUES_PATTERN = (
    f" *{DECIMAL_NUMBER} *(?:, *{DECIMAL_NUMBER} *){{{VECTOR_WIDTH - 1}}}"
)


def parse_vector_feeds(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Parse both feeds and add a ``status``. Only 'ok' records have a label and features parsed."""
    records = csv_records.read_records(spark, inputs, ["vectors_train", "vectors_test"])
    has_label = F.col("feed") == "vectors_train"
    matches_layout = F.when(
        has_label, is_full_match("record_text", f" *[01] *,{VECTOR_VALUES_PATTERN}")
    ).otherwise(is_full_match("record_text", VECTOR_VALUES_PATTERN))
    numbers = F.when(
        matches_layout, F.split("record_text", ",").try_cast("array<double>")
    )
    return materialise(
        records.withColumn("numbers", numbers)
        .withColumn("features", F.slice("numbers", -VECTOR_WIDTH, VECTOR_WIDTH))
        .withColumn("is_ok", is_valid_vector("features", VECTOR_WIDTH))
        .selectExpr(
            "record_id",
            "feed",
            "IF(is_ok, NULL, record_text) AS record_text",
            "IF(is_ok, 'ok', 'rejected') AS status",
            "IF(is_ok AND feed = 'vectors_train', int(numbers[0]), NULL) AS class_label",
            "IF(is_ok, features, NULL) AS features",
        )
    )


def with_row_numbers(parsed: DataFrame) -> DataFrame:
    """Add ``row_no``, the 1-based position of each record in its feed."""
    row_numbers = number_rows(
        parsed.select("record_id", "feed"), ["record_id"], "row_no", by=["feed"]
    )
    return parsed.join(row_numbers, ["record_id", "feed"])


def vector_csv_ingest(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Load labelled and unlabelled records into a ``dense_vectors`` table and quarantine bad ones.

    Training records start with their label. Records have no id, so ``row_no`` gives their position
    in the feed, including rejected records. File paths can be passed as ``vectors_train`` and
    ``vectors_test``.
    """
    folder = resolve_output_folder(spark, output)
    parsed = parse_vector_feeds(spark, inputs)
    csv_records.quarantine_records(parsed, folder)
    numbered = with_row_numbers(parsed)
    valid_vectors = numbered.filter("status = 'ok'").withColumnRenamed(
        "record_id", "vector_id"
    )
    write_table(valid_vectors, folder, "dense_vectors", "feed", "row_no")
    return numbered.select(
        "record_id", "feed", "row_no", "status", "class_label", "features"
    )
