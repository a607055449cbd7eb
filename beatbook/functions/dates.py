"""Parse date strings such as ``07/04/2021 09:30:00 PM`` as wall-clock time.

A string is valid only if it matches this format exactly and is a real calendar date; anything else
returns null instead of raising. Spark's datetime parser isn't used because it shifts times that fall in
a daylight saving gap of the session time zone, and the input it accepts depends on session config.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    make_date,
    make_dt_interval,
    substring,
    try_make_timestamp_ntz,
    when,
)

_NON_LEAP_MONTH_DAY = (
    r"(?:0[1-9]|1[0-2])/(?:0[1-9]|1[0-9]|2[0-8])"
    r"|(?:0[13-9]|1[0-2])/(?:29|30)"
    r"|(?:0[13578]|1[02])/31"
)
_MULTIPLE_OF_FOUR = r"(?:0[48]|[2468][048]|[13579][26])"
_LEAP_DAY = rf"02/29/(?:[0-9][0-9]{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00)"
_TIME_OF_DAY = r"(?:0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [AaPp][Mm]"
DATE_PATTERN = (
    rf"(?:(?:{_NON_LEAP_MONTH_DAY})/(?!0000)[0-9]{{4}}|{_LEAP_DAY}) {_TIME_OF_DAY}"
)


def _extract_int(date_str: Column, start: int, length: int = 2) -> Column:
    return substring(date_str, start, length).try_cast("int")


def _extract_date_parts(date_str: Column) -> tuple[Column, Column, Column]:
    return (
        _extract_int(date_str, 7, 4),
        _extract_int(date_str, 1),
        _extract_int(date_str, 4),
    )


def _extract_hour(date_str: Column) -> Column:
    return (
        _extract_int(date_str, 12) % 12
        + substring(date_str, 21, 1).isin("P", "p").cast("int") * 12
    )


def is_valid_date_text(date_str: Column) -> Column:
    """Return whether the date string is valid, or null for null input."""
    return date_str.rlike(rf"\A{DATE_PATTERN}\z")


def parse_hour(date_str: Column) -> Column:
    """Parse the hour of day (0-23); 12 AM is 0 and 12 PM is 12."""
    return when(is_valid_date_text(date_str), _extract_hour(date_str))


def parse_date(date_str: Column) -> Column:
    """Parse the string as a date."""
    return when(is_valid_date_text(date_str), make_date(*_extract_date_parts(date_str)))


def parse_timestamp(date_str: Column) -> Column:
    """Parse the string as a ``timestamp_ntz``."""
    parts = (
        *_extract_date_parts(date_str),
        _extract_hour(date_str),
        _extract_int(date_str, 15),
        _extract_int(date_str, 18),
    )
    return when(is_valid_date_text(date_str), try_make_timestamp_ntz(*parts))


def hours_interval(hours: int) -> Column:
    """Return ``hours`` as a day-time interval, for comparison with timestamp differences."""
    return make_dt_interval(hours=lit(hours))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds between two ``timestamp_ntz`` values."""
    return (end - start).cast("bigint")


def to_wall_clock_seconds(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to seconds since 0001-01-01, with no time zone or daylight saving adjustment."""
    return seconds_between(lit("0001-01-01").cast("timestamp_ntz"), timestamp)
