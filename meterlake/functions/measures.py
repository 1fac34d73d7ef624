"""Aggregation and metric helpers for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

from meterlake.functions import ColumnOrName, as_column


def total(amount: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(amount), lit(0))


def rounded_total(amount: ColumnOrName, decimals: int = 6) -> Column:
    """Sum a column and round the result to hide floating-point differences caused by summation order."""
    return F.round(total(amount), decimals)


def percent(
    numerator: ColumnOrName, denominator: ColumnOrName, decimals: int
) -> Column:
    """Return a percentage rounded half up, or null if the denominator is 0."""
    return F.round(try_divide(as_column(numerator) * 100.0, denominator), decimals)


def is_out_of_range(score: ColumnOrName, bounds: tuple[float, float]) -> Column:
    """Check whether a score is outside the inclusive bounds. Returns null for a null score."""
    return ~as_column(score).between(*bounds)


def null_if_out_of_range(score: ColumnOrName, bounds: tuple[float, float]) -> Column:
    """Return the score if it is within the inclusive bounds, otherwise null."""
    score = as_column(score)
    return when(score.between(*bounds), score)


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column with its keyword name, for use in `select` or `agg`."""
    return [column.alias(name) for name, column in columns.items()]
