"""Shared test helpers."""

import csv
import math
import uuid
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from foldwise.runtime import create_small_dataframe
from foldwise.sources.journal import Journal
from foldwise.sources.schemas import RESULT_LIST_TYPE, SCHEMAS

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<DOUBLE>": pa.list_(pa.float64()),
    "RESULTS": pa.list_(pa.struct([("url_id", pa.int64()), ("domain_id", pa.int64())])),
}


def write_rows(path, table: str, rows) -> None:
    columns = (
        c.split()
        for c in SCHEMAS[table].replace(RESULT_LIST_TYPE, "RESULTS").split(",")
    )
    schema = pa.schema([(name, ARROW_TYPES[sql_type]) for name, sql_type in columns])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder, **tables) -> str:
    for name, rows in tables.items():
        write_rows(Path(folder) / f"{name}.parquet", name, rows)
    return str(folder)


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> str:
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(
            (non_floats, [round(value, 5) for value in row if isinstance(value, float)])
        )

    return sorted(zip(*table.to_pydict().values(), strict=True), key=sort_key)


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-8, abs_tol=1e-8)
    return found == expected


def assert_same_rows(df, expected: pa.Table) -> None:
    """Assert that the DataFrame has the expected columns and rows, ignoring row order."""
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected), (len(actual), len(expected))
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(map(_values_match, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )


def to_pandas(df, *keys: str) -> pd.DataFrame:
    """Convert to pandas, indexed and sorted by the given keys, which must be unique."""
    return (
        df.toArrow()
        .to_pandas()
        .set_index(list(keys), verify_integrity=True)
        .sort_index()
    )


def read_csv(folder, header: list[str] | None = None) -> list[list[str]]:
    """Read the rows of all part files in order, checking and skipping the header if one is given."""
    rows = []
    part_paths = sorted(Path(folder).glob("part-*"))
    assert part_paths, f"nothing was written to {folder}"
    for path in part_paths:
        with path.open(newline="") as file:
            reader = csv.reader(file)
            assert header is None or next(reader) == header
            rows += reader
    return rows


def read_report(output: str, name: str) -> pd.DataFrame:
    return pd.concat(
        map(pd.read_csv, sorted(Path(output, "reports", name).glob("part-*")))
    )


def make_training_df(spark, features, labels, fit_ids=0):
    """Build a training DataFrame, using each row's position as its id."""
    fit_ids = np.broadcast_to(fit_ids, len(features)).tolist()
    rows = zip(
        fit_ids,
        range(len(fit_ids)),
        map(list, features),
        map(float, labels),
        strict=True,
    )
    return create_small_dataframe(
        spark, rows, "fit INT, id BIGINT, features ARRAY<DOUBLE>, label DOUBLE"
    )


def rms(values) -> float:
    return float(np.sqrt(np.mean(np.square(np.asarray(values, float)))))


def get_executed_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def configured(spark, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopped_at(journal: str, step: int):
    """Inject and expect a failure after a step's rows are written but before the step is committed."""
    original_commit = Journal.commit

    def failing_commit(self, step_number, rows=None, **metadata):
        if step_number == step and journal in self.path(step_number):
            if rows is not None:
                rows.write.mode("overwrite").parquet(self.path(step_number))
            raise InterruptedError("stopped by the test")
        original_commit(self, step_number, rows, **metadata)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="by the test"
    ):
        patch.setattr(Journal, "commit", failing_commit)
        yield


def get_modification_times(folder, pattern: str) -> dict[Path, int]:
    """Return each matching file's modification time, to verify that a rerun does not rewrite it."""
    mtimes = {path: path.stat().st_mtime_ns for path in Path(folder).glob(pattern)}
    assert mtimes
    return mtimes


def count_jobs(spark, action) -> int:
    """Return the number of Spark jobs triggered by the action."""
    job_group_id = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group_id))
