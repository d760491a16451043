"""Path resolution and schema enforcement for a job's input tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from foldwise.sources.schemas import SCHEMAS

# A folder containing ``<table>.parquet`` for each table, or a mapping of input names to paths.
type Inputs = str | Mapping[str, str]

# (stored type, declared type) pairs that can be cast without loss.
ALLOWED_TYPE_WIDENINGS = {("int", "bigint"), ("int", "double"), ("float", "double")}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from an input or has an incompatible type."""


def get_optional_path(inputs: Inputs, name: str) -> str | None:
    """Return the path of an optional input, such as raw files in place of a table, or None."""
    return inputs.get(name) if isinstance(inputs, Mapping) else None


def get_table_path(inputs: Inputs, name: str) -> str:
    """Return the path of the named table."""
    if not isinstance(inputs, Mapping):
        return f"{inputs}/{name}.parquet"
    if name not in inputs:
        raise ValueError(f"no path is given for the table {name}")
    return inputs[name]


def conform_to_schema(df: DataFrame, name: str, *extra_columns: str) -> DataFrame:
    """Select and cast the named table's declared columns, or raise an error listing mismatches."""
    actual_types = dict(df.dtypes)
    expected_types = {
        f.name: f.dataType.simpleString() for f in StructType.fromDDL(SCHEMAS[name])
    }
    mismatches = [
        f"{column} should be {dtype} but is {actual_types.get(column, 'absent')}"
        for column, dtype in expected_types.items()
        if actual_types.get(column) != dtype
        and (actual_types.get(column), dtype) not in ALLOWED_TYPE_WIDENINGS
    ]
    if mismatches:
        raise SchemaMismatchError(f"{name}: {'; '.join(mismatches)}")
    columns = (
        (
            column
            if actual_types[column] == dtype
            else f"CAST({column} AS {dtype}) AS {column}"
        )
        for column, dtype in expected_types.items()
    )
    return df.selectExpr(*columns, *extra_columns)


def read_table(spark: SparkSession, inputs: Inputs, name: str) -> DataFrame:
    """Read a Parquet table with its declared schema.

    The stored schema is validated rather than overridden, because Spark would read a misnamed
    column as all nulls.
    """
    return conform_to_schema(spark.read.parquet(get_table_path(inputs, name)), name)
