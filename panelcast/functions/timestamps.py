"""Column expressions for timestamps with a UTC offset. All are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches yyyy-MM-dd HH:mm:ss[+-]HH:MM, from year 1 onward.
_OFFSET_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d[+-]\d\d:\d\d\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def date_literal(day: date) -> Column:
    """Return a literal column for any date. Plain `lit` fails on dates before year 1000, such as `date.min`."""
    return F.lit(day.isoformat()).cast("date")


def parse_offset_timestamp(text: Column) -> Column:
    """The instant in text such as `2023-01-03 00:00:00-05:00`; null for any other form or an unreal time."""
    return F.when(text.rlike(_OFFSET_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def to_naive_utc(timestamp: Column) -> Column:
    """Convert a timestamp to a timezone-naive timestamp in UTC."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), F.expr(_EPOCH))


def utc_date(timestamp: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def format_local_midnight(day: Column, timezone: str) -> Column:
    """The start of `day` in `zone` with the offset then in force, such as `2023-07-03 00:00:00-04:00`."""
    midnight = day.cast("timestamp_ntz")
    offset = F.timestamp_diff(
        "MINUTE", F.convert_timezone(F.lit(timezone), F.lit("UTC"), midnight), midnight
    )
    sign = F.when(offset < 0, "-").otherwise("+")
    hours, minutes = (
        F.lpad(part.cast("string"), 2, "0")
        for part in (F.floor(F.abs(offset) / 60), F.abs(offset) % 60)
    )
    return F.concat(midnight.cast("string"), sign, hours, F.lit(":"), minutes)
