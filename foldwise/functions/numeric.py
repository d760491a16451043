"""Numeric expressions for missing-value handling, bucketing and log transforms."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldwise.functions import ColumnOrName, as_column

# Floating-point sums vary slightly with row order, so round before comparing with a threshold.
COMPARISON_DECIMALS = 9


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, as_column(value))


def round_for_comparison(value: ColumnOrName) -> Column:
    """Round a value so that comparisons do not depend on summation order."""
    return F.round(value, COMPARISON_DECIMALS)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def bucket(
    value: ColumnOrName, edges: Sequence[float], missing: int | None = None
) -> Column:
    """Return the bucket index for ascending, left-inclusive ``edges``, or ``missing`` for null."""
    value = as_column(value)
    bucket_expr = F.when(F.isnull(value), F.lit(missing))
    for index, edge in enumerate(edges):
        bucket_expr = bucket_expr.when(value < edge, index)
    return bucket_expr.otherwise(len(edges))


def clip_negative(value: ColumnOrName) -> Column:
    """Clip negative values to 0. Unlike ``greatest``, this preserves nulls."""
    value = as_column(value)
    return F.when(value < 0, 0.0).otherwise(value)


def log_count(count: ColumnOrName, base: float = math.e) -> Column:
    """Return ``log(1 + count)`` in the given base."""
    return F.log1p(count) if base == math.e else F.log1p(count) / math.log(base)


def count_from_log(
    value: ColumnOrName, base: float = math.e, offset: float = 1.0
) -> Column:
    """Invert ``log_count``, clipping at 0. An offset greater than 1 shrinks small counts to 0."""
    power = F.exp(value) if base == math.e else F.pow(F.lit(float(base)), value)
    return clip_negative(power - offset)


def doubles(values: Iterable[float]) -> Column:
    """Build an array literal of finite doubles in a single ``expr`` call, regardless of length."""
    return F.expr(
        f"CAST(array({', '.join(f'{float(v)!r}D' for v in values)}) AS ARRAY<DOUBLE>)"
    )
