"""Ingestion of issue records. Files can be supplied as ``issues_train`` and ``issues_test``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators.joins import deduplicate_by_key
from foldwise.runtime import materialise, resolve_output_folder
from foldwise.sources import csv_records
from foldwise.sources.csv_records import (
    IDENTIFIER,
    OPTIONAL_COUNT,
    OPTIONAL_DECIMAL,
    TEXT,
    TIME,
)
from foldwise.sources.journal import Journal, compute_fingerprint
from foldwise.sources.schemas import SCHEMAS
from foldwise.sources.sinks import write_table
from foldwise.sources.tables import Inputs, read_table

FIELDS = {
    "issue_id": IDENTIFIER,
    "latitude": OPTIONAL_DECIMAL,
    "longitude": OPTIONAL_DECIMAL,
    "summary": TEXT,
    "description": TEXT,
    "num_votes": OPTIONAL_COUNT,
    "num_comments": OPTIONAL_COUNT,
    "num_views": OPTIONAL_COUNT,
    "source_name": TEXT,
    "created_time": TIME,
    "tag_type": TEXT,
}
LAYOUTS = {
    "issues_train": FIELDS,
    "issues_test": {
        name: field_type
        for name, field_type in FIELDS.items()
        if field_type != OPTIONAL_COUNT
    },
}


def parse_issue_records(
    spark: SparkSession, inputs: Inputs, max_record_lines: int | None = None
) -> DataFrame:
    """Parse each incoming record into a ``status`` and, if that is 'ok', its typed fields."""
    records = csv_records.read_records(
        spark, inputs, list(LAYOUTS), multiline=True, max_record_lines=max_record_lines
    )
    return materialise(csv_records.parse_records(records, LAYOUTS, heading="id"))


def issue_csv_ingest(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    max_record_lines: int | None = None,
) -> DataFrame:
    """Load training and test records into one ``issues`` table, and quarantine invalid records.

    Returns every record with its status. A record in a file may span any number of lines unless
    ``max_record_lines`` is set, in which case a quote still open after that many lines is treated
    as unmatched.
    """
    folder = resolve_output_folder(spark, output)
    parsed = parse_issue_records(spark, inputs, max_record_lines)
    write_table(parsed.filter("status = 'ok'"), folder, "issues")
    csv_records.quarantine_records(parsed, folder)
    return parsed.select("record_id", "status", *FIELDS)


def _upsert(existing: DataFrame, valid_records: DataFrame) -> DataFrame:
    """Upsert the latest record per ``issue_id`` into ``existing``, adding an ``outcome`` column."""
    latest_records = deduplicate_by_key(
        valid_records.select("record_id", *FIELDS), ["issue_id"], "-record_id"
    )
    existing_keys = existing.select("issue_id", F.lit("replaced").alias("outcome"))
    upserts = latest_records.join(existing_keys, "issue_id", "left").fillna(
        {"outcome": "inserted"}
    )
    unchanged = existing.join(
        latest_records.select("issue_id"), "issue_id", "left_anti"
    )
    return unchanged.withColumn("outcome", F.lit("kept")).unionByName(
        upserts.drop("record_id")
    )


def issue_delivery_upsert(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Merge new and re-sent issues into the stored table, which starts as a copy of ``issues``.

    The merge writes a new version that readers see only once it is whole. If the table's current
    version came from this same delivery, nothing is written.
    """
    folder = resolve_output_folder(spark, output)
    table = Journal(
        spark, f"{folder}/issue_table", f"{SCHEMAS['issues']}, outcome STRING"
    )
    if 0 not in table:
        issues = read_table(spark, inputs, "issues")
        table.commit(0, issues.withColumn("outcome", F.lit("kept")), delivery=None)

    parsed = parse_issue_records(spark, inputs)
    batch_fingerprint = compute_fingerprint(
        parsed.select("record_id", "feed", "record_text")
    )
    version = table.steps()[-1]
    if table.note(version)["delivery"] != batch_fingerprint:
        csv_records.quarantine_records(parsed, folder, batch_fingerprint)
        merged = _upsert(table.read_last(), parsed.filter("status = 'ok'"))
        table.commit(version + 1, merged, delivery=batch_fingerprint)
    return table.read_last().selectExpr(
        "issue_id", "outcome", "* EXCEPT (issue_id, outcome)"
    )
