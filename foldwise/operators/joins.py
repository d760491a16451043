"""Join helpers that handle skewed keys."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldwise.runtime import ship_package, create_small_dataframe

MAX_BROADCAST_GROUPS = 10_000


def _join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str, null_safe: bool
):
    if not null_safe:
        return rows.join(table, keys, how)
    aliases = {key: f"_their_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return rows.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join rows to a lookup table of any size with unique keys, splitting hot keys across tasks.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a
    shuffle and nothing downstream relies on the join's partitioning. A table just aggregated on the
    join keys breaks the first condition, which would leave a hot key in a single task. Adding a
    hash of the keys as an extra join key forces dedicated shuffles, so both conditions hold. Spark
    still broadcasts the table when runtime statistics show it is small.
    """
    left_types = dict(rows.dtypes)
    right_types = dict(table.dtypes)
    if mismatched_keys := [key for key in keys if left_types[key] != right_types[key]]:
        raise TypeError(
            f"the two sides give different types to {', '.join(mismatched_keys)}"
        )
    key_hash = F.hash(*keys)
    hashed_dfs = rows.withColumn("_route", key_hash), table.withColumn(
        "_route", key_hash
    )
    return _join(*hashed_dfs, [*keys, "_route"], how, null_safe).drop("_route")


class GroupValues:
    """Per-group statistics that are computed once and can be joined to any DataFrame.

    Without grouping columns they are added as literals. Up to ``MAX_BROADCAST_GROUPS`` groups are
    broadcast to avoid shuffling the rows; larger tables are joined with ``lookup``. Joins are
    null-safe, so null is treated as a regular group.
    """

    def __init__(self, table: DataFrame, by: Sequence[str] = ()):
        self._table = table
        self._by = list(by)
        self._head = table.take(MAX_BROADCAST_GROUPS + 1)

    def onto(self, rows: DataFrame) -> DataFrame:
        """Add the statistics as columns, with nulls for rows that have no matching group."""
        schema = self._table.schema
        if not self._by:
            values = self._head[0].asDict() if self._head else {}
            return rows.withColumns(
                {f.name: F.lit(values.get(f.name)).cast(f.dataType) for f in schema}
            )
        if len(self._head) > MAX_BROADCAST_GROUPS:
            return lookup(rows, self._table, self._by, null_safe=True)
        table = F.broadcast(
            create_small_dataframe(rows.sparkSession, self._head, schema)
        )
        return _join(rows, table, self._by, "left", null_safe=True)


def deduplicate_by_key(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Keep the row with the lowest value of the SQL expression ``order`` for each key.

    Uses an aggregate rather than a window, so duplicates are reduced map-side before the shuffle.
    """
    values = F.struct(*(column for column in rows.columns if column not in keys))
    deduplicated = rows.groupBy(*keys).agg(
        F.min_by(values, F.expr(order)).alias("_first")
    )
    return deduplicated.select(*keys, "_first.*").select(*rows.columns)


def cogroup_by_task(
    left: DataFrame,
    right: DataFrame,
    n_tasks: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str | StructType,
) -> DataFrame:
    """Cogroup by the 0-based ``_task`` and apply ``func`` to groups with rows on both sides."""

    def apply_if_matched(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        return (
            func(left_table, right_table)
            if len(left_table) and len(right_table)
            else pa.table({})
        )

    ship_package(left.sparkSession)
    left_grouped, right_grouped = (
        df.toDF(*df.columns).repartitionById(max(n_tasks, 1), "_task").groupBy("_task")
        for df in (left, right)
    )
    return left_grouped.cogroup(right_grouped).applyInArrow(apply_if_matched, schema)
