"""Column expressions for dense vectors, stored as arrays of doubles."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldwise.functions import ColumnOrName
from foldwise.functions.numeric import doubles, ratio


def assemble_vector(*col_names: str, missing: float | None = 0.0) -> Column:
    """Assemble numeric or boolean columns into a vector, using ``missing`` for null/NaN/inf."""
    fill_value = "NULL" if missing is None else f"{float(missing)!r}D"
    exprs = (
        f"IF(abs(double(`{name}`)) < double('inf'), double(`{name}`), {fill_value})"
        for name in col_names
    )
    return F.expr(f"array({', '.join(exprs)})")


def is_valid_vector(vector: ColumnOrName, size: int) -> Column:
    """Check that the vector has exactly ``size`` elements, all finite. Never returns null."""
    is_valid = (F.size(vector) == size) & F.forall(
        vector, lambda value: F.abs(value) < math.inf
    )
    return F.coalesce(is_valid, F.lit(False))


def _accumulate_norm(length: Column, value: Column) -> Column:
    return F.hypot(length, value)


def l2_norm(vector: ColumnOrName) -> Column:
    """Compute the L2 norm, using ``hypot`` to avoid overflow from squaring."""
    return F.aggregate(vector, F.lit(0.0), _accumulate_norm)


def unit_length(vector: ColumnOrName) -> Column:
    """L2-normalise a vector. Zero vectors are returned unchanged."""
    # Spark cannot use a lambda that captures another lambda's variable in a Python UDF's input.
    norms = F.array_repeat(l2_norm(vector), F.size(vector))
    return F.zip_with(vector, norms, ratio)


def weighted_sum(vector: ColumnOrName, weights: Sequence[float]) -> Column:
    """Compute the dot product of a vector column and constant weights."""
    products = F.zip_with(
        vector, doubles(weights), lambda value, weight: value * weight
    )
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)


def posexplode_vector(vector: ColumnOrName, value_col: str) -> Column:
    """Explode a non-empty vector into one row per element, with its 0-based index in ``place``.

    Uses the outer variant because Spark adds a non-empty check to a plain explode, which evaluates
    the vector expression two more times.
    """
    return F.posexplode_outer(vector).alias("place", value_col)
