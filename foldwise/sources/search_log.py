"""Parsing of the raw search log, which has tab-separated lines in three layouts.

session   session id, M, day, user id
page      session id, time, Q or T, page number, query id, terms, then url,domain per result
click     session id, time, C, page number, URL id
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.text import LONG_DIGITS, is_full_match, strip
from foldwise.runtime import run_in_parallel, spread
from foldwise.sources.sinks import quarantine, write_table
from foldwise.sources.tables import (
    Inputs,
    conform_to_schema,
    get_optional_path,
    read_table,
    get_table_path,
)
from foldwise.sources.text_files import read_lines

LINE_PATTERNS = {
    "session": rf"{LONG_DIGITS}\tM\t{LONG_DIGITS}\t{LONG_DIGITS}(?s:\t.*)?",
    "click": rf"{LONG_DIGITS}\t{LONG_DIGITS}\tC\t{LONG_DIGITS}\t{LONG_DIGITS}(?s:\t.*)?",
    "page": (
        rf"{LONG_DIGITS}\t{LONG_DIGITS}\t[QT]\t{LONG_DIGITS}\t{LONG_DIGITS}\t[^\t]*+"
        rf"(?:\t{LONG_DIGITS},{LONG_DIGITS})*+"
    ),
}
TABLE_BY_KIND = {
    "session": "search_sessions",
    "page": "search_pages",
    "click": "search_clicks",
}


def get_log_path(inputs: Inputs) -> str:
    """Return the ``log_files`` path if given, otherwise the path of the ``search_log`` table."""
    return get_optional_path(inputs, "log_files") or get_table_path(
        inputs, "search_log"
    )


def read_log(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read the log at ``get_log_path`` as ``line_no`` and ``line``."""
    if path := get_optional_path(inputs, "log_files"):
        return read_lines(spark, path).toDF("line_no", "line")
    return spread(read_table(spark, inputs, "search_log"), "line_no")


def parse_log(lines: DataFrame) -> DataFrame:
    """Parse each line into its ``kind`` and typed fields. Lines matching no layout are 'rejected'."""
    kind_exprs = [
        F.when(is_full_match("text", pattern), kind)
        for kind, pattern in LINE_PATTERNS.items()
    ]
    classified = lines.withColumn("text", strip("line")).withColumns(
        {
            "kind": F.coalesce(*kind_exprs, F.lit("rejected")),
            "fields": F.split("text", "\t"),
        }
    )

    def bigint_field_sql(name: str, index: int, *kinds: str) -> str:
        kinds_sql = ", ".join(f"'{kind}'" for kind in kinds)
        return f"IF(kind IN ({kinds_sql}), try_cast(get(fields, {index}) AS BIGINT), NULL) AS {name}"

    return classified.selectExpr(
        "line_no",
        "kind",
        "IF(kind = 'rejected', NULL, get(fields, IF(kind = 'session', 1, 2))) AS record_type",
        bigint_field_sql("session_id", 0, "session", "page", "click"),
        bigint_field_sql("day_no", 2, "session"),
        bigint_field_sql("user_id", 3, "session"),
        bigint_field_sql("time_passed", 1, "page", "click"),
        bigint_field_sql("serp_id", 3, "page", "click"),
        bigint_field_sql("query_id", 4, "page"),
        "IF(kind = 'page', get(fields, 5), NULL) AS terms",
        """IF(kind = 'page', transform(slice(fields, 7, size(fields)), result -> named_struct(
               'url_id', try_cast(substring_index(result, ',', 1) AS BIGINT),
               'domain_id', try_cast(substring_index(result, ',', -1) AS BIGINT))), NULL)
           AS results""",
        bigint_field_sql("url_id", 4, "click"),
        "IF(kind = 'rejected', line, NULL) AS rejected_line",
    )


def filter_lines_by_kind(parsed: DataFrame, kind: str) -> DataFrame:
    """Return the parsed lines of one kind, conformed to their table's schema plus ``line_no``."""
    return conform_to_schema(
        parsed.filter(F.col("kind") == kind), TABLE_BY_KIND[kind], "line_no"
    )


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return ``line_no`` and ``line`` for the lines that match no layout."""
    return parsed.filter("kind = 'rejected'").selectExpr(
        "line_no", "rejected_line AS line"
    )


def write_log_tables(parsed: DataFrame, folder: str) -> None:
    """Write the session, page and click tables of a parsed log, and quarantine rejected lines."""

    def write(kind: str) -> None:
        if kind == "rejected":
            quarantine(get_rejected_lines(parsed), folder)
        else:
            write_table(
                filter_lines_by_kind(parsed, kind),
                folder,
                TABLE_BY_KIND[kind],
                "line_no",
            )

    run_in_parallel(parsed.sparkSession, write, [*TABLE_BY_KIND, "rejected"])
