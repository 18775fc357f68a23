from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import struct
from newsdesk.functions.times import (
    calendar_day,
    format_iso8601,
    hour_of_day,
    parse_iso8601,
    week_start,
)
from tests.rows import make_timestamp, evaluate

timestamps = st.datetimes(datetime(1000, 1, 1), timezones=st.just(timezone.utc))
array_elements = (
    st.none() | st.sampled_from(["null", "NuLL"]) | st.text('a"\\{}, \n\x0b 😀')
)


@given(st.lists(timestamps, min_size=20))
def test_iso8601_matches_python_isoformat_and_round_trips(spark, values):
    texts = evaluate(spark, format_iso8601, values, "timestamp")
    assert texts == [value.isoformat() for value in values]
    assert evaluate(spark, parse_iso8601, texts) == values


def test_parse_iso8601_applies_utc_offsets(spark):
    texts = [
        "2024-04-08T00:00:00Z",
        "2024-04-07T19:00:00-05:00",
        "2024-04-08T05:30:00.000+05:30",
    ]
    assert evaluate(spark, parse_iso8601, texts) == [make_timestamp()] * 3


def test_parse_iso8601_returns_null_for_invalid_or_unsupported_input(spark):
    texts = [
        *["2024-02-30T00:00:00Z", "2024-04-08T24:00:00Z", "2024-04-08T00:00:60Z"],
        *[
            "2024-04-08T00:00:00",
            "2024-04-08 00:00:00Z",
            "2024-04-08T00:00:00.1234567Z",
        ],
        *[
            "2024-04-08T00:00:00+24:00",
            "2024-04-08T00:00:00Z\n",
            "0000-01-01T00:00:00Z",
            "",
            None,
        ],
    ]
    assert evaluate(spark, parse_iso8601, texts) == [None] * len(texts)


def test_local_days_and_hours_follow_daylight_saving(spark):
    zone = "Europe/Brussels"
    starts = [datetime(2024, 3, 30), datetime(2024, 10, 26), datetime(1969, 12, 30)]
    values = [
        start.replace(tzinfo=timezone.utc) + timedelta(hours=hour, microseconds=-1)
        for start in starts
        for hour in range(60)
    ]

    def extract_day_and_hour(value):
        day = calendar_day(value, zone)
        hour = hour_of_day(value, zone)
        return struct(day.alias("day"), hour.alias("hour"))

    local_times = [value.astimezone(ZoneInfo(zone)) for value in values]
    expected = [
        {"day": local_time.date(), "hour": local_time.hour}
        for local_time in local_times
    ]
    assert evaluate(spark, extract_day_and_hour, values, "timestamp") == expected


def test_weeks_start_on_monday(spark):
    values = [
        make_timestamp(microseconds=-1),
        make_timestamp(),
        make_timestamp(days=6, hours=23),
    ]
    mondays = [date(2024, 4, 1), date(2024, 4, 8), date(2024, 4, 8)]
    assert evaluate(spark, week_start, values, "timestamp") == mondays
