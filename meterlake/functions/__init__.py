"""Column expressions composed of Spark built-in functions. Each accepts a Column or a column name."""

from pyspark.sql import Column
from pyspark.sql.functions import col

type ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column
