"""Ranks, running totals and medians over groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions import ColumnOrName
from foldwise.operators.joins import GroupValues
from foldwise.runtime import materialise


def running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    measures: Mapping[str, ColumnOrName],
    by: Sequence[str] = (),
    slice_by: Column | None = None,
) -> DataFrame:
    """Add each measure's inclusive cumulative sum, and its group total as ``<name>_total``.

    ``order_by`` must be unique within a group. A plain window would send a whole group to one task,
    so rows are range-partitioned into slices, summed within each slice, and offset by the totals
    of the preceding slices. Slice boundaries are sampled unless ``slice_by`` is given, which must
    be non-decreasing in the sort order and distribute the rows evenly.
    """
    if slice_by is None:
        # Sampled range boundaries are non-deterministic, so materialise the slices before reuse.
        partitioned = df.repartitionByRange(*by, *order_by)
        sliced = materialise(partitioned.withColumn("_slice", F.spark_partition_id()))
    else:
        sliced = df.withColumn("_slice", slice_by)
    slice_keys = [*by, "_slice"]

    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_totals = sliced.groupBy(*slice_keys).agg(
        *(F.sum(value).alias(name) for name, value in measures.items())
    )
    offsets = slice_totals.select(
        *slice_keys,
        *(
            F.zeroifnull(F.sum(name).over(preceding_window)).alias(f"_before_{name}")
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in measures),
    )

    running_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_sums = {
        name: F.col(f"_before_{name}") + F.sum(value).over(running_window)
        for name, value in measures.items()
    }
    result = GroupValues(offsets, slice_keys).onto(sliced).withColumns(cumulative_sums)
    return result.drop("_slice", *(f"_before_{name}" for name in measures))


def number_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    name: str,
    by: Sequence[str] = (),
    start: int = 1,
    slice_by: Column | None = None,
) -> DataFrame:
    """Assign consecutive row numbers within each group in sort order, beginning at ``start``."""
    numbered = running_totals(df, order_by, {name: F.lit(1)}, by, slice_by)
    return numbered.withColumn(name, F.col(name) + (start - 1)).drop(f"{name}_total")


def exact_medians(
    df: DataFrame, column: str, by: Sequence[str] = (), name: str = "median"
) -> DataFrame:
    """Return each group's median, ignoring nulls and averaging the middle two for an even count.

    Unlike Spark's ``median``, this does not hold all of a group's distinct values in one task's
    memory.
    """
    counts = (
        df.filter(F.isnotnull(column))
        .groupBy(*by, column)
        .agg(F.count("*").alias("_n"))
    )
    cumulative_counts = running_totals(counts, [column], {"_place": "_n"}, by)
    middle_values = cumulative_counts.filter(
        "2 * _place >= _place_total AND 2 * (_place - _n) <= _place_total"
    )
    return middle_values.groupBy(*by).agg(F.avg(column).alias(name))


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    name: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), each task keeps only
    its local top ``k`` before the shuffle, so large groups do not cause skew.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(name, rank).filter(F.col(name) <= k)
