"""Planar distances between geographic coordinates, in degrees."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldwise.functions import ColumnOrName
from foldwise.functions.numeric import finite_or_null

type Position = tuple[float, float]


def planar_distance(latitude: Column, longitude: Column, centre: Position) -> Column:
    """Return the Euclidean distance in degrees, accurate enough to distinguish distant cities."""
    return F.hypot(latitude - centre[0], longitude - centre[1])


def nearest_centre(
    latitude: ColumnOrName, longitude: ColumnOrName, centres: Sequence[Position]
) -> Column:
    """Return a struct with the ``distance`` and index (``place``) of the nearest centre.

    Ties are broken by lowest index. Returns null if either coordinate is null, NaN or infinite.
    """
    latitude, longitude = finite_or_null(latitude), finite_or_null(longitude)
    candidates = [
        F.struct(
            planar_distance(latitude, longitude, centre).alias("distance"),
            F.lit(index).alias("place"),
        )
        for index, centre in enumerate(centres)
    ]
    return F.when(
        F.isnotnull(latitude) & F.isnotnull(longitude),
        F.array_min(F.array(*candidates)),
    )
