"""Ingestion of passenger CSV records."""

from pyspark.sql import DataFrame, SparkSession

from foldwise.runtime import materialise, resolve_output_folder
from foldwise.sources import csv_records
from foldwise.sources.csv_records import (
    IDENTIFIER,
    LABEL,
    OPTIONAL_DECIMAL,
    SMALL_NUMBER,
    TEXT,
)
from foldwise.sources.sinks import write_table
from foldwise.sources.tables import Inputs

FIELDS = {
    "passenger_id": IDENTIFIER,
    "survived": LABEL,
    "pclass": SMALL_NUMBER,
    "full_name": TEXT,
    "sex": TEXT,
    "age": OPTIONAL_DECIMAL,
    "sibsp": SMALL_NUMBER,
    "parch": SMALL_NUMBER,
    "ticket": TEXT,
    "fare": OPTIONAL_DECIMAL,
    "cabin": TEXT,
    "embarked": TEXT,
}
LAYOUTS = {
    "passengers_train": FIELDS,
    "passengers_test": {
        name: field_type for name, field_type in FIELDS.items() if name != "survived"
    },
}


def passenger_csv_ingest(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Load training and test records into one ``passengers`` table, and quarantine invalid ones.

    CSV files can be passed as ``passengers_train`` and ``passengers_test``. Returns every
    record with its parse status.
    """
    folder = resolve_output_folder(spark, output)
    records = csv_records.read_records(spark, inputs, list(LAYOUTS))
    parsed_df = materialise(
        csv_records.parse_records(records, LAYOUTS, heading="PassengerId")
    )
    write_table(parsed_df.filter("status = 'ok'"), folder, "passengers")
    csv_records.quarantine_records(parsed_df, folder)
    return parsed_df.selectExpr(
        "record_id", "status", "feed = 'passengers_test' AS is_test", *FIELDS
    )
