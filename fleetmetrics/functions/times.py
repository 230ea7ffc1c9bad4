"""Timestamp parsing and UTC date arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# Pad each supported format to include seconds and a time zone, then parse it. An explicit zone
# triples the parsing cost, so it is omitted for the most common format if the session uses UTC.
_PARSE_TIME_SQL = """
    try_to_timestamp(CASE
        WHEN octet_length({text}) = 19 AND current_timezone() IN ('UTC', 'Etc/UTC') THEN {text}
        WHEN length(trim({text})) = length('yyyy-MM-dd') THEN trim({text}) || ' 00:00:00Z'
        WHEN length(trim({text})) = length('yyyy-MM-dd HH:mm') THEN trim({text}) || ':00Z'
        WHEN length(trim({text})) = length('yyyy-MM-dd HH:mm:ss') THEN trim({text}) || 'Z'
        WHEN trim({text}) RLIKE '-.*[.][0-9]+$' THEN trim({text}) || 'Z'
        WHEN length(trim({text})) > length('yyyy-MM-dd HH:mm:ss') THEN {text}
    END)
"""


def parse_time(col_name: str) -> Column:
    """Parse a string column as a timestamp, returning null for invalid values.

    Accepts ``yyyy-MM-dd``, optionally followed by a space or ``T`` and ``HH:mm`` or
    ``HH:mm:ss``. Seconds may have a fraction and an offset; without an offset, UTC is assumed.
    """
    return F.expr(_PARSE_TIME_SQL.format(text=f"`{col_name}`"))


def epoch_day(seconds: Column) -> Column:
    """Convert epoch seconds to whole days since 1970-01-01."""
    return F.floor(seconds / SECONDS_PER_DAY).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(epoch_day(F.unix_seconds(timestamp)))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return (F.pmod(F.unix_seconds(timestamp), SECONDS_PER_DAY) / SECONDS_PER_HOUR).cast(
        "int"
    )


def month_number(date: Column | str) -> Column:
    """Return a month index that increases by one with each calendar month."""
    return F.year(date) * 12 + F.month(date)


def to_hours(seconds: Column) -> Column:
    """Convert seconds to fractional hours. Sum whole seconds first to keep totals exact."""
    return seconds / SECONDS_PER_HOUR
