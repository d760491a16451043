"""Ingestion of loan CSV records with a known or inferred schema."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.text import DECIMAL_NUMBER, LONG_DIGITS, is_full_match
from foldwise.functions.vectors import posexplode_vector
from foldwise.runtime import resolve_output_folder, create_small_dataframe
from foldwise.sources import csv_records
from foldwise.sources.sinks import materialise_table
from foldwise.sources.tables import Inputs

# From narrowest to widest: a column takes the widest type that any of its values needs.
TYPES = ("bigint", "double", "string")
PROFILE_SCHEMA = (
    "column_no INT, column_name STRING, inferred_type STRING, n_present BIGINT, n_missing BIGINT,"
    " min_value DOUBLE, max_value DOUBLE"
)


def parse_loans(
    records: DataFrame,
    id_header: str,
    value_columns: Sequence[str],
    exported: bool = False,
) -> DataFrame:
    """Add ``status``, ``loan_id`` and ``value_columns``. Only 'ok' records get parsed values.

    The status is 'header' if the first field is ``id_header``, 'ok' for an id followed by one
    finite or missing number per value column, and 'rejected' otherwise. Set ``exported`` for files
    from other tools to also accept quoted fields, and NaN or infinity as missing-value markers.
    """
    quote_pattern = '"?' if exported else ""
    missing_pattern = "NA|[+-]?(?i:nan|inf|infinity)" if exported else "NA"

    def build_field_pattern(value_pattern: str) -> str:
        return f" *+{quote_pattern}(?:{value_pattern}){quote_pattern} *+"

    number_pattern = build_field_pattern(f"{DECIMAL_NUMBER}|{missing_pattern}|")
    fields = F.split(F.translate("record_text", '" ', ""), ",")
    has_overflow = F.exists(
        "fields",
        lambda f: f.rlike("[0-9]") & F.abs(f.try_cast("double")).eqNullSafe(math.inf),
    )
    matches_schema = is_full_match(
        "record_text",
        f"{build_field_pattern(LONG_DIGITS)}(?>,{number_pattern}(?![^,])){{{len(value_columns)}}}",
    )
    status = (
        F.when(
            is_full_match(
                "record_text", f"{build_field_pattern(re.escape(id_header))}(?s:,.*)?"
            ),
            "header",
        )
        .when(matches_schema & ~has_overflow, "ok")
        .otherwise("rejected")
    )
    validated_df = records.withColumn("fields", fields).withColumn("status", status)
    masked_df = validated_df.withColumn(
        "fields", F.expr("IF(status = 'ok', fields, NULL)")
    )
    return masked_df.selectExpr(
        *records.columns,
        "status",
        "bigint(fields[0])",
        *(
            f"try_cast(fields[{index}] AS DOUBLE)"
            for index in range(1, len(value_columns) + 1)
        ),
    ).toDF(*records.columns, "status", "loan_id", *value_columns)


def _profile_columns(valid_df: DataFrame, column_names: list[str]) -> list[tuple]:
    """Compute each column's inferred type, non-null and null counts, min and max in one scan."""
    type_rank = (
        F.when(is_full_match("value", f"[+-]?{LONG_DIGITS}"), 0)
        .when(is_full_match("value", DECIMAL_NUMBER), 1)
        .when(F.isnotnull("value"), 2)
    )
    numeric_value = F.col("value").try_cast("double")
    stats_df = (
        valid_df.select(posexplode_vector("fields", "value"))
        .groupBy("place")
        .agg(
            F.max(type_rank),
            F.count("value"),
            F.count("*"),
            F.min(numeric_value),
            F.max(numeric_value),
        )
    )
    stats_by_index = {index: stats for index, *stats in stats_df.collect()}
    profile = []
    for index, name in enumerate(column_names):
        max_type_rank, n_present, n_rows, min_value, max_value = stats_by_index.get(
            index, (None, 0, 0, None, None)
        )
        dtype = "double" if max_type_rank is None else TYPES[max_type_rank]
        min_max = (None, None) if dtype == "string" else (min_value, max_value)
        profile.append(
            (index + 1, name, dtype, n_present, n_rows - n_present, *min_max)
        )
    return profile


def _cast_to_inferred_types(valid_df: DataFrame, profile: list[tuple]) -> DataFrame:
    """Cast fields to their inferred types, suffixing blank or duplicate names with the position."""
    lowercase_names = [name.lower() for _, name, *_ in profile]
    column_names = [
        (
            name
            if name and lowercase_names.count(name.lower()) == 1
            else f"{name}_{column_no}"
        )
        for column_no, name, *_ in profile
    ]
    casts = (
        f"CAST(fields[{column_no - 1}] AS {dtype})"
        for column_no, _, dtype, *_ in profile
    )
    return valid_df.selectExpr(*casts).toDF(*column_names)


def loan_csv_type_inference(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Infer each column's type from all of its values, and write the records with that schema.

    The first record is the header. Repeated header rows are skipped, and records with a different
    field count are quarantined. Files can be passed as ``loans_csv``. Returns a column profile.
    """
    folder = resolve_output_folder(spark, output)
    records = csv_records.read_records(spark, inputs, ["loans"])
    header = csv_records.get_first_record(records)
    if header is None:
        return create_small_dataframe(spark, [], PROFILE_SCHEMA)
    column_names = [name.strip(" ") for name in header.split(",")]

    fields_expr = "transform(split(record_text, ','), f -> IF(trim(f) IN ('', 'NA'), NULL, trim(f)))"
    status = (
        F.when(F.col("record_text") == header, "header")
        .when(F.regexp_count("record_text", F.lit(",")) == len(column_names) - 1, "ok")
        .otherwise("rejected")
    )
    parsed_df = records.withColumns({"fields": F.expr(fields_expr), "status": status})
    valid_df = parsed_df.filter("status = 'ok'")
    profile = _profile_columns(valid_df, column_names)
    materialise_table(
        _cast_to_inferred_types(valid_df, profile), folder, "delivered_loans"
    )
    csv_records.quarantine_records(parsed_df, folder)
    return create_small_dataframe(spark, profile, PROFILE_SCHEMA)
