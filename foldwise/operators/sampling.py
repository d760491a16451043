"""Deterministic random ordering, sampling, holdout splits and fold assignment.

Randomness comes from a seeded hash of a unique integer key, so results are independent of row
order and partitioning, and are stable across task retries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.operators.joins import GroupValues
from foldwise.operators.ordering import number_rows, running_totals

# Number of leading hash bits used as the slice ID. Hashes are uniform, so slices are balanced.
SLICE_BITS = 13

# Maps a group's size to its sample size.
type Quota = Callable[[Column], Column]


def ticket(key: str, seed: int | Column) -> Column:
    """Return a seeded 64-bit hash of the key. It is collision-free for integer keys."""
    return F.xxhash64(F.lit(seed).cast("bigint"), F.col(key).cast("bigint"))


def uniform(key: str, seed: int | Column) -> Column:
    """Return a uniform random number in [0, 1) for each key."""
    return F.shiftrightunsigned(ticket(key, seed), 11) / float(1 << 53)


def bernoulli_mask(key: str, probability: float, seed: int) -> Column:
    """Return a mask that is true with the given probability, independently for each key."""
    return uniform(key, seed) < probability


def number_rows_randomly(df: DataFrame, key: str, seed: int, name: str) -> DataFrame:
    """Assign row numbers in random order, starting at 1."""
    key_hash = ticket(key, seed)
    return number_rows(
        df, [key_hash], name, slice_by=F.shiftright(key_hash, 64 - SLICE_BITS)
    )


def fixed_quota(limit: int) -> Quota:
    """Return a quota of ``limit`` rows per group, capped at the group size."""
    if limit < 0:
        raise ValueError(f"a sample cannot have {limit} rows")
    return lambda size: F.least(size, F.lit(limit))


def percent_quota(percent: int | Column, round_up: bool = False) -> Quota:
    """Return a percentage quota per group, using integer arithmetic to keep it exact."""
    if isinstance(percent, int) and not 0 <= percent <= 100:
        raise ValueError(f"a sample cannot have {percent}% of the rows")
    return lambda size: F.call_function(
        "div", size * percent + (99 if round_up else 0), F.lit(100)
    )


def mark_exact_sample(
    df: DataFrame, key: str, quota: Quota, seed: int | Column, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``group_size``, ``quota`` and a ``drawn`` flag set on exactly ``quota`` rows per group.

    The rows with the lowest key hashes are sampled. Cumulative counts identify the slice where the
    quota is reached, and only that slice is sorted to find the cutoff hash. The full rows are never
    shuffled.
    """
    df = df.withColumn("_ticket", ticket(key, seed))
    hashes = df.select(
        *by, "_ticket", F.shiftright("_ticket", 64 - SLICE_BITS).alias("_slice")
    )
    group_window = Window.partitionBy(*by)
    slice_counts = (
        hashes.groupBy(*by, "_slice")
        .agg(F.count("*").alias("_n"))
        .withColumn("group_size", F.sum("_n").over(group_window))
        .withColumn(
            "_before", F.sum("_n").over(group_window.orderBy("_slice")) - F.col("_n")
        )
        .withColumn("quota", quota(F.col("group_size")).cast("bigint"))
    )
    cutoff_slices = GroupValues(
        slice_counts.filter(
            "greatest(quota, 1) BETWEEN _before + 1 AND _before + _n"
        ).selectExpr(
            *by,
            "group_size",
            "quota",
            "_slice AS _last_slice",
            "quota - _before AS _last_place",
        ),
        by,
    )
    cutoff_hashes = GroupValues(
        cutoff_slices.onto(hashes)
        .filter("_slice = _last_slice")
        .withColumn(
            "_place",
            F.row_number().over(Window.partitionBy(*by, "_slice").orderBy("_ticket")),
        )
        .filter("_place = _last_place")
        .selectExpr(*by, "_ticket AS _last_ticket"),
        by,
    )
    return (
        cutoff_hashes.onto(cutoff_slices.onto(df))
        .withColumn("drawn", F.expr("coalesce(_ticket <= _last_ticket, false)"))
        .drop("_ticket", "_last_ticket", "_last_slice", "_last_place")
    )


def assign_consecutive_folds(
    df: DataFrame,
    key: str,
    n_folds: int,
    by: Sequence[str] = (),
    name: str = "fold",
    among: Column | bool = True,
) -> DataFrame:
    """Split each group, ordered by its unique key, into folds whose sizes differ by at most one.

    Remainder rows go to the first folds. Rows for which ``among`` is not true get a null fold. Only
    the keys are sorted; rows are then assigned by comparing their key with each fold's lower bound.
    """
    if n_folds < 2:
        raise ValueError("validation needs at least two folds")
    among = F.lit(among)
    ranked_keys = running_totals(
        df.filter(among).select(*by, key), [key], {"_place": F.lit(1)}, by
    )
    fold_size = f"(_place_total div {n_folds})"
    remainder = f"(_place_total % {n_folds})"
    start_ranks = ", ".join(
        f"{k} * {fold_size} + least({k}, {remainder}) + 1" for k in range(n_folds)
    )
    lower_bounds = (
        ranked_keys.filter(f"_place IN ({start_ranks})")
        .groupBy(*by)
        .agg(F.collect_list(key).alias("_starts"))
    )
    fold = F.when(
        among, F.expr(f"array_size(filter(_starts, start -> start <= `{key}`)) - 1")
    )
    return GroupValues(lower_bounds, by).onto(df).withColumn(name, fold).drop("_starts")


def assign_random_folds(
    df: DataFrame,
    key: str,
    n_folds: int,
    seed: int,
    by: Sequence[str] = (),
    name: str = "fold",
    among: Column | bool = True,
) -> DataFrame:
    """Assign folds like ``assign_consecutive_folds``, but in random order.

    The key is hashed twice so that folds are independent of samples that use the same seed.
    """
    hashed = df.withColumn("_order", F.xxhash64(ticket(key, seed)))
    return assign_consecutive_folds(hashed, "_order", n_folds, by, name, among).drop(
        "_order"
    )
