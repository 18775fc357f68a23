"""Timestamp, date and ISO-8601 helpers, all independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_format,
    date_from_unix_date,
    expr,
    from_utc_timestamp,
    lit,
    pmod,
    replace,
    timestamp_add,
    trunc,
    unix_micros,
    when,
)

MICROS_PER_SECOND = 1_000_000

_ISO_INSTANT = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?"
    r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)\z"
)


def parse_iso8601(text: Column) -> Column:
    """Parse ``YYYY-MM-DDThh:mm:ss[.ffffff]`` with ``Z`` or a UTC offset.

    Return null for any other format and for invalid timestamps or offsets.
    """
    return when(text.rlike(_ISO_INSTANT), text.try_cast("timestamp"))


def format_iso8601(instant: Column) -> Column:
    """Format a timestamp in UTC with ``+00:00``, omitting fractional seconds if they are zero."""
    utc_ntz = timestamp_add(
        "MICROSECOND", unix_micros(instant), expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    text = date_format(utc_ntz, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return concat(replace(text, lit(".000000")), lit("+00:00"))


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def micros_to_seconds(duration_micros: Column) -> Column:
    """Convert microseconds to seconds, rounding down."""
    return _floor_divide(duration_micros, MICROS_PER_SECOND)


def time_bucket(instant: Column | str, width: timedelta) -> Column:
    """Return the index of a timestamp's fixed-``width`` bucket, counted from the Unix epoch."""
    return _floor_divide(unix_micros(instant), to_micros(width))


def calendar_day(instant: Column | str, zone: str = "UTC") -> Column:
    """Return the date of a timestamp in the given time zone."""
    epoch_day = time_bucket(_to_local_time(instant, zone), timedelta(days=1))
    return date_from_unix_date(epoch_day.cast("int"))


def day_bounds(day: date, zone: str = "UTC") -> tuple[datetime, datetime]:
    """Return the UTC bounds ``[start, end)`` of a calendar day in the given time zone."""
    start, end = (
        datetime.combine(local_date, time.min, ZoneInfo(zone)).astimezone(timezone.utc)
        for local_date in (day, day + timedelta(days=1))
    )
    return start, end


def hour_of_day(instant: Column | str, zone: str = "UTC") -> Column:
    return pmod(
        time_bucket(_to_local_time(instant, zone), timedelta(hours=1)), 24
    ).cast("int")


def week_start(instant: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return trunc(calendar_day(instant), "week")


def month_start(instant: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(calendar_day(instant), "month")


def _to_local_time(instant: Column | str, zone: str) -> Column | str:
    return instant if zone == "UTC" else from_utc_timestamp(instant, zone)


def _floor_divide(value: Column, divisor: int) -> Column:
    """Floor-divide using integer arithmetic; ``/`` would cast to double and lose precision."""
    return call_function("div", value - pmod(value, divisor), lit(divisor))
