"""Date and time features for timezone-naive timestamps, independent of the session time zone."""

from collections.abc import Sequence
from datetime import datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldwise.functions import ColumnOrName, as_column

MONDAY = 0
HOURS_PER_DAY_PART = 6


def days_before(timestamp: ColumnOrName, anchor: datetime) -> Column:
    """Count the 24-hour periods from ``timestamp`` to ``anchor``, rounding down."""
    # Align the 24-hour periods with calendar days so that datediff can count them.
    shift = anchor - datetime.combine(anchor.date(), time()) + timedelta(microseconds=1)
    shifted = as_column(timestamp) - F.expr(
        f"INTERVAL '{shift.total_seconds():.6f}' SECOND"
    )
    return F.datediff(F.expr(f"DATE '{anchor.date()}'"), shifted.cast("date")) - 1


def days_to_weeks(days: ColumnOrName) -> Column:
    """Convert days to whole weeks, rounding towards negative infinity."""
    return F.floor(as_column(days) / 7).cast("int")


def day_part(timestamp: ColumnOrName) -> Column:
    """Return the six-hour bucket of the day, from 0 (night) to 3 (evening)."""
    return F.floor(F.hour(timestamp) / HOURS_PER_DAY_PART).cast("int")


def weekday_flag(
    timestamp: ColumnOrName, weekdays: Sequence[int] = (MONDAY,)
) -> Column:
    """Return 1 if the timestamp falls on one of ``weekdays`` (Monday is 0), otherwise 0."""
    return F.weekday(timestamp).isin(*weekdays).cast("int")
