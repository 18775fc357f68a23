from datetime import timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st

from newsdesk.operators.lookup import Lookup
from newsdesk.operators.marks import (
    INITIAL_WATERMARK,
    plan_accounts,
    posts_since_mark,
    take_until_stale,
)
from newsdesk.schemas import FETCHED_POSTS, HEADLINES, OUTLETS
from tests.rows import (
    make_timestamp,
    make_df,
    headline,
    outlet,
    table,
    collect_sorted_tuples,
)


def make_timeline(spark, dates):
    rows = [
        {"fetch_id": 1, "feed_pos": pos, "account": "krant", "date": date}
        for pos, date in enumerate(dates, start=1)
    ]
    return make_df(spark, FETCHED_POSTS, rows)


def make_watermark_at_ten(spark):
    return Lookup.of(
        table(
            spark,
            "account string, since timestamp",
            [("krant", make_timestamp(hours=10))],
        )
    )


def test_take_until_stale_stops_at_stale_post_while_filter_skips_it(spark):
    stale_time_with_offset = make_timestamp(hours=9, minutes=45).astimezone(
        timezone(timedelta(hours=1))
    )
    posts = make_timeline(
        spark,
        [
            make_timestamp(hours=11),
            None,
            make_timestamp(hours=10),
            stale_time_with_offset,
            make_timestamp(hours=12),
        ],
    )
    assert collect_sorted_tuples(
        posts_since_mark(posts, make_watermark_at_ten(spark)), "feed_pos"
    ) == [(1,), (3,), (5,)]
    assert collect_sorted_tuples(
        take_until_stale(posts, make_watermark_at_ten(spark)), "feed_pos"
    ) == [(1,), (3,)]


@settings(max_examples=3)
@given(st.lists(st.integers(8, 12), min_size=5))
def test_take_until_stale_matches_watermark_filter_on_newest_first_feed(spark, hours):
    posts = make_timeline(
        spark, [make_timestamp(hours=hour) for hour in sorted(hours, reverse=True)]
    )
    truncated = take_until_stale(posts, make_watermark_at_ten(spark))
    filtered = posts_since_mark(posts, make_watermark_at_ten(spark))
    assert collect_sorted_tuples(truncated, "feed_pos") == collect_sorted_tuples(
        filtered, "feed_pos"
    )


def test_listed_accounts_are_polled_only_when_store_is_empty(spark):
    outlets = make_df(
        spark, OUTLETS, [outlet("nieuw"), outlet("wereld", importance="international")]
    )
    assert collect_sorted_tuples(
        plan_accounts(make_df(spark, HEADLINES, []), outlets)
    ) == [("nieuw", INITIAL_WATERMARK, "listed", True)]
    assert collect_sorted_tuples(
        plan_accounts(make_df(spark, HEADLINES, [headline(1, "wereld")]), outlets)
    ) == [
        ("nieuw", INITIAL_WATERMARK, "listed", False),
        ("wereld", make_timestamp(), "stored", True),
    ]
