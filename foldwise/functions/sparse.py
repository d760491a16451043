"""Sparse vectors, held as a ``size`` with the rising non-zero ``slots`` and their ``values``.

A vector may be millions of slots wide and costs only its entries. All are native expressions.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldwise.functions import ColumnOrName, as_column, vectors

SPARSE_VECTOR_TYPE = "STRUCT<size: INT, slots: ARRAY<INT>, values: ARRAY<DOUBLE>>"


def _evaluate_once(value: ColumnOrName, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.transform(F.array(value), lambda own: use(own))[0]


def _make_sparse_vector(size: Column, slots: Column, values: Column) -> Column:
    return F.struct(size, slots, values).cast(SPARSE_VECTOR_TYPE)


def from_entries(
    slots: ColumnOrName, values: ColumnOrName, size: int | Column
) -> Column:
    """The vector of slots and values in any order. Values that share a slot are added up."""

    def summed(entries: Column) -> Column:
        def ends_run(place: Column) -> Column:
            return ~entries[place].slot.eqNullSafe(F.get(entries, place + 1).slot)

        def totals(ends: Column) -> Column:
            def total(last: Column, run: Column) -> Column:
                first = F.coalesce(F.get(ends, run - 1) + 1, F.lit(0))
                own = F.slice(entries, first + 1, last - first + 1)
                value = F.aggregate(
                    own, F.lit(0.0), lambda so_far, entry: so_far + entry.value
                )
                return F.struct(entries[last].slot.alias("slot"), value.alias("value"))

            return F.filter(F.transform(ends, total), lambda entry: entry.value != 0)

        return _evaluate_once(
            F.filter(F.transform(entries, lambda _, place: place), ends_run), totals
        )

    pairs = F.zip_with(
        slots, values, lambda s, v: F.struct(s.alias("slot"), v.alias("value"))
    )
    entries = _evaluate_once(F.sort_array(pairs), summed)
    return _evaluate_once(
        entries, lambda own: _make_sparse_vector(F.lit(size), own.slot, own.value)
    )


def from_dense(vector: ColumnOrName) -> Column:
    """A dense vector as a sparse one. Nulls count as 0."""
    return _evaluate_once(
        vector, lambda v: from_entries(F.transform(v, lambda _, n: n), v, F.size(v))
    )


def hash_features(names: ColumnOrName, values: ColumnOrName, size: int) -> Column:
    """Named values in the slots, and with the signs, that ``encoders.hash_entries`` gives them."""
    slots = F.transform(names, lambda name: F.pmod(F.xxhash64(name), F.lit(size)))
    signed = F.zip_with(
        names, values, lambda n, v: F.when(F.xxhash64(n) < 0, -v).otherwise(v)
    )
    return from_entries(slots, signed, size)


def concatenate(*blocks: ColumnOrName) -> Column:
    """Sparse vectors side by side as one."""

    def followed_by(left: Column, right: Column) -> Column:
        slots = F.concat(
            left.slots, F.transform(right.slots, lambda slot: slot + left.size)
        )
        return _make_sparse_vector(
            left.size + right.size, slots, F.concat(left["values"], right["values"])
        )

    nothing = _make_sparse_vector(F.lit(0), F.array(), F.array())
    return F.aggregate(F.array(*map(as_column, blocks)), nothing, followed_by)


def unit_length(vector: ColumnOrName) -> Column:
    """The vector scaled to length 1. A zero vector stays zero."""
    return _evaluate_once(
        vector,
        lambda v: _make_sparse_vector(
            v.size, v.slots, vectors.unit_length(v["values"])
        ),
    )
