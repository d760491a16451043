"""Read plain or gzipped text files as numbered records."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.functions.text import is_full_match
from foldwise.operators.joins import GroupValues, lookup
from foldwise.operators.ordering import running_totals
from foldwise.runtime import materialise, spread

FILE_SPLIT_COLUMNS = ["file_path", "file_block_start"]
QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'
CSV_FIELD_PATTERN = f'"{QUOTED_TEXT_PATTERN}"|[^",]*+'
LINES_PER_SLICE = 1_000_000


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List each file's path, size and modification time without reading its contents."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "length", "modificationTime")
    )


def _number_records(source_df: DataFrame, text: str) -> DataFrame:
    """Number records from 1 by file path and position in the file, without a global sort.

    Tasks read each split in order, so only the record counts of the preceding splits are needed.
    """
    records = materialise(
        source_df.selectExpr(
            *(f"_metadata.{field}" for field in FILE_SPLIT_COLUMNS),
            "monotonically_increasing_id() AS serial",
            f"{text} AS text",
        )
    )
    split_stats = records.groupBy(*FILE_SPLIT_COLUMNS).agg(
        F.count("*").alias("n_records"), F.max("serial").alias("last_serial")
    )
    split_ends = GroupValues(
        running_totals(split_stats, FILE_SPLIT_COLUMNS, {"last_no": "n_records"}),
        FILE_SPLIT_COLUMNS,
    )
    return split_ends.onto(spread(records, "serial")).selectExpr(
        "last_no - (last_serial - serial) AS record_no",
        "text",
        "file_block_start = 0 AND last_serial - serial = n_records - 1 AS is_first",
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``record_no`` and ``text`` for every line. Lines may end in LF or CRLF."""
    lines = _number_records(
        spark.read.text(path, lineSep="\n"), r"regexp_replace(value, r'\r\z', '')"
    )
    return lines.drop("is_first")


def _with_preceding_aggregate(
    lines: DataFrame, name: str, total: Callable[[str], Column], value: str
) -> DataFrame:
    """Add the sum or maximum of an SQL expression over all preceding lines (0 if there are none).

    The aggregate is computed within each slice, then combined with that of the preceding slices.
    """
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    values_df = lines.withColumn("_value", F.expr(value))
    slice_aggs = values_df.groupBy("slice").agg(total("_value").alias("_value"))
    prior_slices_agg = total("_value").over(preceding_window.orderBy("slice"))
    carry_df = slice_aggs.select("slice", prior_slices_agg.alias("_carried"))
    within_slice_agg = total("_value").over(
        preceding_window.partitionBy("slice").orderBy("line_no")
    )
    partials = F.zeroifnull("_carried"), F.zeroifnull(within_slice_agg)
    combined = partials[0] + partials[1] if total is F.sum else F.greatest(*partials)
    joined_df = GroupValues(carry_df, ["slice"]).onto(values_df)
    return joined_df.withColumn(name, combined).drop("_value", "_carried")


def _continuations(lines: DataFrame, max_record_lines: int | None) -> DataFrame:
    """Map each continuation line's ``line_no`` to ``record_no``, the first line of its record.

    Whether a line starts inside quotes depends on all preceding lines, but each line can only
    reset, preserve or toggle the quote state. The state is therefore derived from the last reset
    and the number of toggles since, so no task has to scan a file from the beginning.
    """
    fields_pattern = f"(?:,(?:{CSV_FIELD_PATTERN})(?=,|\\r?\\z))*+"
    open_quote_pattern = f',"{QUOTED_TEXT_PATTERN}'
    line_flags = lines.select(
        "line_no",
        F.expr(f"line_no div {LINES_PER_SLICE} AS slice"),
        "is_first",
        is_full_match(
            F.concat(F.lit(","), "text"), fields_pattern + open_quote_pattern
        ).alias("opens"),
        is_full_match(
            "text", f'{QUOTED_TEXT_PATTERN}(?:"{fields_pattern}{open_quote_pattern})?'
        ).alias("stays"),
        is_full_match("text", f'{QUOTED_TEXT_PATTERN}"{fields_pattern}\\r?').alias(
            "closes"
        ),
    ).withColumn("breaks", F.expr("is_first OR NOT (stays OR closes)"))
    toggles_state = "opens AND closes AND NOT breaks"
    resets_state = "breaks OR opens != closes"
    state_df = _with_preceding_aggregate(
        materialise(line_flags), "flips", F.sum, f"int({toggles_state})"
    )
    state_df = _with_preceding_aggregate(
        state_df,
        "settled",
        F.max,
        f"IF({resets_state}, 2 * line_no + (int(opens) + flips) % 2, 0)",
    ).withColumn("continues", F.expr("(settled + flips) % 2 = 1 AND NOT breaks"))
    state_df = _with_preceding_aggregate(
        state_df, "record_no", F.max, "IF(continues, 0, line_no)"
    )
    continuation_lines = materialise(
        state_df.filter("continues").select("line_no", "record_no", "closes")
    )
    closing_lines = continuation_lines.filter("closes")
    if max_record_lines is not None:
        closing_lines = closing_lines.filter(
            f"line_no - record_no < {max_record_lines:d}"
        )
    return lookup(
        continuation_lines,
        closing_lines.select("record_no"),
        ["record_no"],
        "left_semi",
    ).drop("closes")


def read_multiline_csv(
    spark: SparkSession, path: str, max_record_lines: int | None = None
) -> DataFrame:
    """Return ``record_no`` and raw ``text`` for each record in CSV files with multiline fields.

    An opening quote is only recognised at the start of a field. If it is not validly closed, its
    line becomes a separate record and parsing resumes on the next line, so a malformed record never
    consumes valid ones. Records are numbered by their first line and may span any number of lines.
    If ``max_record_lines`` is set, a quote that stays open past that limit is treated as unclosed.
    """
    lines = _number_records(spark.read.text(path, lineSep="\n"), "value")
    lines = lines.withColumnRenamed("record_no", "line_no")
    text = r"array_join(sort_array(collect_list((line_no, text))).text, '\n')"
    return (
        lines.join(_continuations(lines, max_record_lines), "line_no", "left")
        .groupBy(F.coalesce("record_no", "line_no").alias("record_no"))
        .agg(F.expr(rf"regexp_replace({text}, r'\r\z', '') AS text"))
    )
