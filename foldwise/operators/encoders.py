"""Encoders that convert category codes and feature maps into vectors."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.categories import one_hot_encode
from foldwise.operators.joins import lookup
from foldwise.operators.ordering import number_rows
from foldwise.runtime import collect_bounded

MAX_INDICATORS = 10_000


@dataclass(frozen=True)
class OneHot:
    """One-hot encoder holding each column's training codes in ascending order, none dropped."""

    codes: Mapping[str, Sequence[int]]

    @classmethod
    def fit(cls, train_df: DataFrame, columns: Sequence[str]) -> "OneHot":
        """Collect all columns' codes in one scan. Use ``index_entries`` for high cardinality."""
        distinct_codes = train_df.unpivot(
            [], list(columns), "column", "code"
        ).distinct()
        collected = collect_bounded(
            distinct_codes, "codes to give indicators", MAX_INDICATORS
        )
        pairs = sorted(pair for pair in collected if pair.code is not None)
        return cls(
            {
                name: [code for column, code in pairs if column == name]
                for name in columns
            }
        )

    def encode(self, *columns: str) -> Column:
        """One-hot encode the given columns (default: all) into a single vector."""
        return F.concat(
            *(one_hot_encode(name, self.codes[name]) for name in columns or self.codes)
        )


def feature_map(numeric_cols: Sequence[str], texts: Sequence[str]) -> Column:
    """Build a sparse feature map: numeric values by column name, and 1 for each ``column=text``.

    Zeros, nulls, non-finite numbers and empty strings are omitted.
    """
    entries = [f"('{name}', double(`{name}`))" for name in numeric_cols]
    entries += [
        f"(concat('{name}=', nullif(string(`{name}`), '')), 1D)" for name in texts
    ]
    is_valid = "e -> e.col1 IS NOT NULL AND e.col2 != 0 AND abs(e.col2) < double('inf')"
    return F.expr(f"map_from_entries(filter(array({', '.join(entries)}), {is_valid}))")


def index_entries(
    df: DataFrame, train_df: DataFrame, key: str, features_col: str
) -> DataFrame:
    """Return one row per map entry, with its index (``slot``) in the sorted training vocabulary.

    The vocabulary may grow with the data, so it stays a DataFrame. Unseen features are dropped.
    """
    names = train_df.select(
        F.explode(F.map_keys(features_col)).alias("feature_name")
    ).distinct()
    vocabulary = number_rows(names, ["feature_name"], "slot", start=0)
    entries = df.select(
        key, F.explode(features_col).alias("feature_name", "feature_value")
    )
    return lookup(entries, vocabulary, ["feature_name"], "inner").select(
        key, "feature_name", "slot", "feature_value"
    )


def hash_entries(
    df: DataFrame, key: str, features_col: str, n_buckets: int
) -> DataFrame:
    """Hash features into one row per map entry, with ``slot``, ``slot_sign`` and ``slot_value``.

    Signed hashing makes collisions cancel on average (Weinberger et al. 2009). Needs no shuffle.
    """
    hashed = df.selectExpr(
        key,
        f"""transform(map_entries(`{features_col}`), entry -> named_struct(
            'feature_name', entry.key,
            'feature_value', entry.value,
            'slot', int(pmod(xxhash64(entry.key), {n_buckets:d})),
            'slot_sign', IF(xxhash64(entry.key) < 0, -1, 1))) AS entries""",
    )
    slot_sums_expr = """transform(entries, own -> struct(
        own.feature_name, own.feature_value, own.slot, own.slot_sign,
        aggregate(entries, 0D, (total, other) ->
            IF(other.slot = own.slot, total + other.slot_sign * other.feature_value, total))
        AS slot_value))"""
    return hashed.selectExpr(key, f"inline({slot_sums_expr})")
