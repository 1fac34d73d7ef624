"""Strict string parsers. Invalid input returns null, regardless of the session's ANSI mode or time zone.

Spark's casts alone are too permissive for dirty feeds: they accept `1d` as a number, `yes` as a boolean and `2025` as a
date. Each parser here validates the format first.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    length,
    lit,
    size,
    substring,
    trim,
    when,
    xxhash64,
)

from meterlake.functions import ColumnOrName, as_column

_NUMBER_PATTERN = r"^ *+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_DATE_PREFIX_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d"
_DATE_PATTERN = _DATE_PREFIX_PATTERN + r"\z"
_TIMESTAMP_PATTERN = (
    _DATE_PREFIX_PATTERN + r"(?:[T ]\d\d:\d\d:\d\d(?:\.\d++)?(?:Z|[+-]\d\d:\d\d)?)?\z"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values, which indicate failed readings, with null."""
    return when(F.abs(number) < math.inf, as_column(number))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number as a double. Sign, decimal point, exponent and surrounding spaces are optional."""
    text = as_column(text)
    return when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def parse_decimal(text: ColumnOrName, data_type: str) -> Column:
    """Parse a numeric string as the given decimal type, rounding half up. Returns null on invalid input or overflow."""
    text = as_column(text)
    # Handle zero first: the cast would try to expand an extreme exponent such as that of 1e-999999999.
    is_zero = parse_number(text) == 0
    return when(is_zero, lit(0).cast(data_type)).when(
        ~is_zero, text.try_cast(data_type)
    )


def parse_boolean(text: ColumnOrName) -> Column:
    """Parse `true` or `false`, case-insensitively."""
    text = as_column(text)
    return when(text.rlike(r"^(?i:true|false)\z"), text.try_cast("boolean"))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid calendar date in YYYY-MM-DD format."""
    text = as_column(text)
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO date or datetime as a timestamp. Defaults to UTC if no time zone is given."""
    text = trim(text)
    has_zone = text.endswith("Z") | substring(text, -6, 1).isin("+", "-")
    text_with_zone = (
        when(length(text) == 10, concat(text, lit("T00:00:00Z")))
        .when(has_zone, text)
        .otherwise(concat(text, lit("Z")))
    )
    return when(text.rlike(_TIMESTAMP_PATTERN), text_with_zone.try_cast("timestamp"))


def parse_as(text: ColumnOrName, data_type: str) -> Column:
    """Parse a string as one of the data types used by the CSV sources."""
    if data_type.startswith("decimal"):
        return parse_decimal(text, data_type)
    return {
        "string": as_column,
        "double": parse_number,
        "boolean": parse_boolean,
        "date": parse_date,
    }[data_type](text)


def parse_json(text: ColumnOrName, data_type: str) -> Column:
    """Text that is exactly one standard JSON object or array, as that struct type or as `array<string>`.

    `from_json` stops after the first value and ignores what follows, so two lines glued together would pass as one
    good line. The text is therefore read as the first of two list items. The second holds the text's hash, which the
    text cannot supply itself by closing the list early.
    """
    sentinel = xxhash64(text).cast("string")
    is_struct = data_type.startswith("struct<")
    item_type = (
        f"{data_type.removesuffix('>')}, _seal: string>" if is_struct else data_type
    )
    prefix, suffix = (',{"_seal":"', '"}]') if is_struct else (',["', '"]]')
    wrapped = concat(lit("["), text, lit(prefix), sentinel, lit(suffix))

    def has_sentinel(items: Column) -> Column:
        last = get(items, 1)
        return (size(items) == 2) & (
            (last["_seal"] if is_struct else get(last, 0)) == sentinel
        )

    return get(
        get(
            F.filter(
                array(from_json(wrapped, f"array<{item_type}>", _STRICT_JSON_OPTIONS)),
                has_sentinel,
            ),
            0,
        ),
        0,
    )
