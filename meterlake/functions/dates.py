"""Date expressions that do not depend on the session time zone."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr, floor, trunc, unix_seconds

from meterlake.functions import ColumnOrName, as_column

# A date, an ISO date string, or None for a null date. A UTC offset can shift a valid timestamp into year 0 or 10000,
# which Python's date type cannot represent, so dates collected from the data are always passed as strings.
type Day = date | str | None

SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def month_start(day: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def format_date(day: ColumnOrName) -> Column:
    """Cast a date to a string so it can be safely collected to the driver."""
    return as_column(day).cast("string")


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return the dates from `start_date` to `end_date`, inclusive."""
    return [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def is_before(day: Day, cutoff: date) -> bool:
    """Check whether a date is non-null and before the cutoff. Years after 9999 have a leading plus sign."""
    return (
        day is not None
        and not str(day).startswith("+")
        and str(day) < cutoff.isoformat()
    )


def is_in_dates(column: str, dates: Collection[Day]) -> Column:
    """Check whether a date column's value is in `dates`, where None matches null. The result is never null."""
    literals = ", ".join(f"DATE '{day}'" for day in dates if day is not None)
    in_clause = f"`{column}` IN ({literals})" if literals else "false"
    return expr(
        f"`{column}` IS NULL OR {in_clause}"
        if None in dates
        else f"`{column}` IS NOT NULL AND {in_clause}"
    )
