"""Strict parsing of delivered CSV records.

Spark's CSV parser tolerates malformed quoting and reads tokens such as ``NaN`` as numbers. This
module validates deliveries against a declared layout instead, so that a malformed record is
quarantined rather than partially parsed.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.text import (
    DECIMAL_NUMBER,
    INT_DIGITS,
    LONG_DIGITS,
    is_full_match,
)
from foldwise.runtime import spread
from foldwise.sources.schemas import SCHEMAS
from foldwise.sources.sinks import quarantine
from foldwise.sources.tables import Inputs, get_optional_path, read_table
from foldwise.sources.text_files import (
    CSV_FIELD_PATTERN,
    read_lines,
    read_multiline_csv,
)


class FieldType(NamedTuple):
    """The SQL type of a field, and the regex its content must match unless it is free text."""

    sql_type: str
    content: str | None = None

    @property
    def pattern(self) -> str:
        """The regex that matches the raw field, quoted or unquoted."""
        return (
            f'"(?:{self.content})"|(?:{self.content})'
            if self.content
            else CSV_FIELD_PATTERN
        )


TEXT = FieldType("STRING")
IDENTIFIER = FieldType("BIGINT", f" *{LONG_DIGITS} *")
SMALL_NUMBER = FieldType("INT", f" *{INT_DIGITS} *")
LABEL = FieldType("INT", " *[01] *")
OPTIONAL_COUNT = FieldType("INT", f" *(?:-?{INT_DIGITS} *)?")
OPTIONAL_DECIMAL = FieldType("DOUBLE", f" *(?:{DECIMAL_NUMBER} *)?")
TIME = FieldType("TIMESTAMP_NTZ", r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d")

type Layout = Mapping[str, FieldType]


def read_records(
    spark: SparkSession,
    inputs: Inputs,
    feeds: Sequence[str],
    multiline: bool = False,
    max_record_lines: int | None = None,
) -> DataFrame:
    """Read the feeds' raw records as ``record_id``, ``feed`` and ``record_text``.

    Reads CSV files if ``inputs`` has a path under a feed's name (suffixed with ``_csv`` if a table
    has the same name), and otherwise the ``csv_records`` table. Set ``multiline`` if quoted fields
    in the files may span lines. The number of lines per record is unlimited by default.
    """
    feed_dfs = []
    read_multiline = partial(read_multiline_csv, max_record_lines=max_record_lines)
    for feed_index, feed in enumerate(feeds):
        if path := get_optional_path(
            inputs, f"{feed}_csv" if feed in SCHEMAS else feed
        ):
            records = (read_multiline if multiline else read_lines)(spark, path)
            feed_dfs.append(
                records.select(
                    (F.col("record_no") + (feed_index << 48))
                    .cast("bigint")
                    .alias("record_id"),
                    F.lit(feed).alias("feed"),
                    F.col("text").alias("record_text"),
                )
            )
    if feed_dfs:
        return reduce(DataFrame.unionByName, feed_dfs)
    table_records = read_table(spark, inputs, "csv_records").filter(
        F.col("feed").isin(*feeds)
    )
    return spread(table_records, "record_id")


def get_first_record(records: DataFrame) -> str | None:
    """Return the text of the record with the lowest ``record_id``, or None for empty input."""
    return records.agg(F.min_by("record_text", "record_id")).first()[0]


def _split_quoted_fields(record_col: str) -> Column:
    """Split a correctly quoted record into unquoted values. Empty fields become null."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record_col), F.lit(f",({CSV_FIELD_PATTERN})")
    )

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        unquoted = F.when(field.startswith('"'), unescaped).otherwise(field)
        return F.when(~field.isin("", '""'), unquoted)

    return F.transform(raw_fields, unquote)


def _typed_field_sql(
    name: str, field_type: FieldType, layouts: Mapping[str, Layout]
) -> str:
    """Build SQL that extracts a field by its position in the feed's layout and casts it."""
    when_clauses = " ".join(
        f"WHEN '{feed}' THEN {list(layout).index(name)}"
        for feed, layout in layouts.items()
        if name in layout
    )
    return f"try_cast(get(fields, CASE feed {when_clauses} END) AS {field_type.sql_type}) AS {name}"


def parse_records(
    records: DataFrame, layouts: Mapping[str, Layout], heading: str
) -> DataFrame:
    """Parse each record using its feed's layout, adding ``status`` and the typed fields.

    The status is 'header' if the first field is ``heading``, 'ok' if the record matches its layout,
    and otherwise 'rejected'. The typed fields are null unless the status is 'ok'.
    """
    field_types = {
        name: field_type
        for layout in layouts.values()
        for name, field_type in layout.items()
    }
    layout_checks = [
        F.when(
            F.col("feed") == feed,
            is_full_match(
                "record_text",
                ",".join(f"(?:{field_type.pattern})" for field_type in layout.values()),
            ),
        )
        for feed, layout in layouts.items()
    ]
    parsed = records.withColumn(
        "fields",
        F.when(F.coalesce(*layout_checks), _split_quoted_fields("record_text")),
    ).selectExpr(
        "*",
        *(
            _typed_field_sql(name, field_type, layouts)
            for name, field_type in field_types.items()
        ),
    )

    # The regexes do not catch invalid dates (30 February) or values that overflow a double (1e999).
    checks = ["fields IS NOT NULL"]
    checks += [
        f"{name} IS NOT NULL"
        for name, field_type in field_types.items()
        if field_type == TIME
    ]
    checks += [
        f"NOT abs({name}) <=> double('inf')"
        for name, field_type in field_types.items()
        if field_type == OPTIONAL_DECIMAL
    ]
    status = (
        F.when(
            is_full_match("record_text", f'(?:{heading}|"{heading}")(?s:,.*)?'),
            "header",
        )
        .when(F.expr(" AND ".join(checks)), "ok")
        .otherwise("rejected")
    )
    return parsed.withColumn("status", status).selectExpr(
        *records.columns,
        "status",
        *(f"IF(status = 'ok', {name}, NULL) AS {name}" for name in field_types),
    )


def quarantine_records(
    parsed: DataFrame, folder: str, delivery: str | None = None
) -> None:
    """Quarantine the rejected records with their raw text."""
    rejected = parsed.filter("status = 'rejected'").select(
        "record_id", "feed", "record_text"
    )
    quarantine(rejected, folder, delivery)
