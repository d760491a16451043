"""Arithmetic formulas over columns, built from operations that are defined for every input.

A formula is a column name, a constant, or a tuple of an operation and its arguments, such as
``("div", ("log", "d"), "h")``.
"""

import math
import sys
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

type Formula = str | float | Sequence

MAX_EXPONENT = math.log(sys.float_info.max)


class Operation(NamedTuple):
    """An operation in SQL and NumPy. The SQL uses each argument once, so nesting is cheap."""

    n_arguments: int
    sql: str
    on_arrays: Callable[..., np.ndarray]


OPERATIONS = {
    "add": Operation(2, "({} + {})", np.add),
    "mul": Operation(2, "({} * {})", np.multiply),
    "div": Operation(
        2,
        "coalesce(abs(try_divide({}, {})), 0D)",
        lambda a, b: np.where(b == 0, 0, np.abs(a / b)),
    ),
    "diff": Operation(2, "greatest({} - {}, 0D)", lambda a, b: np.maximum(a - b, 0)),
    "absdiff": Operation(2, "abs({} - {})", lambda a, b: np.abs(a - b)),
    "log": Operation(
        1, "ln(greatest(abs({}), 1D))", lambda a: np.log(np.maximum(np.abs(a), 1))
    ),
    "exp": Operation(
        1,
        f"transform(array({{}}), _a -> IF(_a > {MAX_EXPONENT!r}D, _a, exp(_a)))[0]",
        lambda a: np.where(a > MAX_EXPONENT, a, np.exp(a)),
    ),
    "sin": Operation(1, "sin({})", np.sin),
    "cos": Operation(1, "cos({})", np.cos),
}


def is_leaf(formula: Formula) -> bool:
    """Return whether the formula is a column or a constant."""
    return isinstance(formula, str | float | int)


def to_text(formula: Formula) -> str:
    """Format the formula as a human-readable string, such as ``div(log(d),h)``."""
    if is_leaf(formula):
        is_column = isinstance(formula, str)
        return formula if is_column else np.format_float_positional(formula, trim="0")
    return f"{formula[0]}({','.join(map(to_text, formula[1:]))})"


def to_sql(formula: Formula) -> str:
    """Convert the formula to a Spark SQL expression."""
    if is_leaf(formula):
        return (
            f"double(`{formula}`)"
            if isinstance(formula, str)
            else f"{float(formula)!r}D"
        )
    return OPERATIONS[formula[0]].sql.format(*map(to_sql, formula[1:]))


def evaluate(formula: Formula, columns: Mapping[str, np.ndarray]) -> np.ndarray:
    """Evaluate the formula in NumPy. A search tries thousands, too many for Spark to compile."""
    if is_leaf(formula):
        return columns[formula] if isinstance(formula, str) else np.float64(formula)
    arguments = [evaluate(argument, columns) for argument in formula[1:]]
    with np.errstate(all="ignore"):
        return OPERATIONS[formula[0]].on_arrays(*arguments)


def formula_errors(
    df: DataFrame, formulas: Sequence[Formula], log_target_col: str
) -> DataFrame:
    """Compute ``formula_no``, ``n_rows`` and ``rmsle`` for each log-count formula in one scan."""
    error_exprs = (
        f"sqrt(avg(pow(greatest({to_sql(formula)}, 0D) - `{log_target_col}`, 2)))"
        for formula in formulas
    )
    return (
        df.selectExpr(
            "count(*) AS n_rows", f"array({', '.join(error_exprs)}) AS errors"
        )
        .filter("n_rows > 0")
        .select("n_rows", F.posexplode("errors").alias("place", "rmsle"))
        .selectExpr("place + 1 AS formula_no", "n_rows", "rmsle")
    )
