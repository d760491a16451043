"""Native Spark column expressions for both batch and streaming DataFrames."""

from pyspark.sql import Column
from pyspark.sql import functions as F

type ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. Column inputs are returned unchanged."""
    return F.col(value) if isinstance(value, str) else value
