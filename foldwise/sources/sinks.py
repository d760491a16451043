"""Output writers. Each result has its own path in the output folder and is overwritten on rerun."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from foldwise.files import HadoopDirectory
from foldwise.sources.tables import conform_to_schema

logger = logging.getLogger(__name__)


def _create_overwrite_writer(df: DataFrame, folder: str, name: str) -> DataFrameWriter:
    """Create an overwrite-mode writer, using a marker file to avoid replacing unrelated data."""
    output_dir = HadoopDirectory(df.sparkSession, folder)
    marker_file = f"_claims/{name}.claim"
    if marker_file not in output_dir:
        if name in output_dir:
            raise FileExistsError(
                f"{folder}/{name} is not a job's result; choose another output"
            )
        output_dir.create(marker_file, b"")
    logger.info("writing %s/%s", folder, name)
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def write_csv(
    df: DataFrame, folder: str, name: str, header: Mapping[str, str] | None = None
) -> None:
    """Write CSV part files. Sort order is preserved when the files are read in name order.

    ``header`` maps the columns to write to their header names. If omitted, all columns are written
    without a header line.
    """
    if header:
        df = df.select(
            *(
                F.col(column).alias(header_name)
                for column, header_name in header.items()
            )
        )
    _create_overwrite_writer(df, folder, name).csv(
        f"{folder}/{name}", header=bool(header), escape='"'
    )


def materialise_table(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    path = f"{folder}/{name}"
    _create_overwrite_writer(df, folder, name).partitionBy(*partition_by).parquet(path)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(*df.columns) if partition_by else stored_df


def write_table(df: DataFrame, folder: str, table: str, *extra_columns: str) -> None:
    """Write a table with its declared schema, so that the folder can be another job's input."""
    materialise_table(
        conform_to_schema(df, table, *extra_columns), folder, f"{table}.parquet"
    )


def write_report(summary: DataFrame, folder: str, name: str) -> None:
    """Write a small, human-readable summary as a single CSV file under ``reports``."""
    header = {column: column for column in summary.columns}
    sorted_df = summary.repartition(1).sortWithinPartitions(*header)
    write_csv(sorted_df, folder, f"reports/{name}", header)


def quarantine(rejected: DataFrame, folder: str, delivery: str | None = None) -> None:
    """Quarantine rejected input with its raw text, partitioned by ``delivery`` if given."""
    materialise_table(
        rejected,
        folder,
        f"quarantine/delivery={delivery}" if delivery else "quarantine",
    )
