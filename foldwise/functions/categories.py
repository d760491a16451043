"""Numeric encoding of categorical values and text labels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldwise.functions import ColumnOrName, as_column

type Rules = Sequence[tuple[int, Sequence[str]]]


def recode(
    value: ColumnOrName,
    codes: Mapping[str, int],
    default: int | None = None,
    missing: int | None = None,
) -> Column:
    """Map categories to codes, using ``default`` for unknown values and ``missing`` for nulls."""
    lookup = F.map_from_arrays(F.lit(list(codes)), F.lit(list(codes.values())))
    encoded = F.coalesce(F.try_element_at(lookup, as_column(value)), F.lit(default))
    return F.when(F.isnull(value), F.lit(missing)).otherwise(encoded)


def recode_by_substring(
    text: ColumnOrName, rules: Rules, default: int | None = None
) -> Column:
    """Return the code of the first rule with a matching substring, or ``default`` if none match."""
    matches = [
        F.when(F.contains(text, F.lit(substring)), code)
        for code, substrings in rules
        for substring in substrings
    ]
    return F.coalesce(*matches, F.lit(default))


def one_hot_encode(col_name: str, codes: Sequence[int]) -> Column:
    """One-hot encode a column as an array. Null and unknown codes produce all zeros."""
    indicators = ", ".join(f"double(`{col_name}` <=> {int(code)})" for code in codes)
    return F.expr(f"CAST(array({indicators}) AS ARRAY<DOUBLE>)")


def to_binary_label(value: ColumnOrName) -> Column:
    """Return the label if it is 0 or 1, otherwise null."""
    value = as_column(value)
    return F.when(value.isin(0, 1), value)
