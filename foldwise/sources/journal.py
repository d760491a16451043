"""Progress checkpoints that let an interrupted job resume without repeating work."""

import hashlib
import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from foldwise.files import HadoopDirectory
from foldwise.runtime import create_small_dataframe


def compute_fingerprint(rows: DataFrame, *settings: object) -> str:
    """Return a short hash of the rows and settings that is independent of row order.

    A checkpoint keyed by this hash is never resumed with different input or settings.
    """
    checksum = rows.selectExpr(
        "count(*)", "sum(CAST(xxhash64(*) AS DECIMAL(38, 0)))"
    ).first()
    return hashlib.sha256(repr((tuple(checksum), settings)).encode()).hexdigest()[:16]


class Journal:
    """A folder of numbered steps, each with Parquet data, a small JSON metadata note, or both.

    The note is the commit marker: it is written last and published by a single rename. Readers
    ignore steps without a note, so commits are atomic. Only one job may write at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str | None = None,
        partition_by: Sequence[str] = (),
    ):
        self._partition_by = partition_by
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._notes = HadoopDirectory(spark, f"{folder}/_notes")

    def path(self, step: int) -> str:
        """Return the path of a step's data folder."""
        return f"{self._folder}/step={step}"

    def __contains__(self, step: int) -> bool:
        return f"{step}.json" in self._notes

    def steps(self) -> list[int]:
        """Return the committed steps in ascending order."""
        names = self._notes.names()
        return sorted(
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        )

    def note(self, step: int) -> dict[str, Any]:
        """Return the metadata committed with a step."""
        return json.loads(self._notes.read(f"{step}.json"))

    def commit(self, step: int, rows: DataFrame | None = None, **metadata: Any) -> None:
        """Commit a step. This is a no-op if the step is already committed."""
        if step in self:
            return
        if rows is not None:
            rows.write.mode("overwrite").partitionBy(*self._partition_by).parquet(
                self.path(step)
            )
        elif self._schema:
            HadoopDirectory(self._spark, self._folder).create_folder(f"step={step}")
        self._notes.create(f"{step}.json", json.dumps(metadata).encode())

    def read(self, steps: Sequence[int] | None = None) -> DataFrame:
        """Read the given steps, or all committed steps by default, with a ``step`` column."""
        schema = f"{self._schema}, step BIGINT"
        steps = self.steps() if steps is None else steps
        if not steps:
            return create_small_dataframe(self._spark, [], schema)
        reader = self._spark.read.schema(schema).option("basePath", self._folder)
        return reader.parquet(*map(self.path, steps))

    def read_last(self) -> DataFrame:
        """Read the latest committed step, for journals where each step is a full snapshot."""
        return self.read(self.steps()[-1:]).drop("step")
