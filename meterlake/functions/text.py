"""String cleaning and inspection helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, substring_index, trim, upper

from meterlake.functions import ColumnOrName


def normalise_category(text: ColumnOrName) -> Column:
    """Trim and lowercase a category value."""
    return lower(trim(text))


def normalise_currency_code(text: ColumnOrName) -> Column:
    """Trim and uppercase a currency code."""
    return upper(trim(text))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether a string is empty or contains only spaces."""
    return trim(text) == ""


def base_name(path: ColumnOrName) -> Column:
    """Return the part of a path after the last slash."""
    return substring_index(path, "/", -1)
