"""Source timestamp parsing and date arithmetic, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    month,
    unix_seconds,
    when,
    year,
)

SECONDS_PER_DAY = 86_400

# Timestamp format used by the source system.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Regex for TIME_FORMAT; the casts below reject invalid dates. Unlike format-based parsing,
# a regex plus a cast is unaffected by the session's time parser policy.
TIME_REGEX = r"\A(?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def parse_day(text: Column) -> Column:
    """Parse a source-format timestamp string to a date; return null if it is invalid."""
    return when(text.rlike(TIME_REGEX), text.try_cast("date"))


def parse_instant(text: Column) -> Column:
    """Parse a source-format timestamp string as UTC; return null if it is invalid."""
    return when(text.rlike(TIME_REGEX), concat(text, lit("Z")).try_cast("timestamp"))


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def months_since(date_col: Column, start_date: date) -> Column:
    """Return the signed number of calendar months from ``start_date`` to ``date_col``."""
    return (year(date_col) - start_date.year) * 12 + month(date_col) - start_date.month


def completed_years(birth: Column, on: date) -> Column:
    """Return age in whole years as of ``on``, or null if the birth date is null or after ``on``."""
    before_birthday = month(birth) * 100 + dayofmonth(birth) > on.month * 100 + on.day
    return when(birth <= lit(on), on.year - year(birth) - before_birthday.cast("int"))
