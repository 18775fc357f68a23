"""Tests that the streaming country report tracks outlet changes, with or without new headlines."""

import pytest
from pyspark.errors import StreamingQueryException

from newsdesk.plans.store import Store
from newsdesk.schemas import HEADLINES, OUTLETS
from newsdesk.streaming.country_report import CountryReport
from tests.rows import make_timestamp, make_df, headline, outlet, collect_sorted_tuples

TODAY = make_timestamp().date()
EARLIER = make_timestamp(days=-400).date()


@pytest.fixture
def store(spark, tmp_path):
    seeded_store = Store(spark, str(tmp_path))
    rows = [
        headline(1),
        headline(2, "tv"),
        headline(3, "tv", make_timestamp(days=-400)),
    ]
    seeded_store.headlines.append(make_df(spark, HEADLINES, rows))
    seeded_store.outlets.append(make_df(spark, OUTLETS, [outlet("krant")]))
    return seeded_store


def start(report, store, every=None):
    return report.start(
        store.headlines.read_stream(0), f"{store.root}/checkpoint", every
    )


def test_running_report_reflects_new_and_updated_outlets(spark, store):
    report = CountryReport(store.outlets, store.root)
    query = start(report, store, "200 milliseconds")

    def await_report():
        query.processAllAvailable()
        return report.read()

    try:
        initial_report = await_report()
        store.outlets.replace(
            make_df(spark, OUTLETS, [outlet(a, "zuid") for a in ("krant", "tv")])
        )
        assert collect_sorted_tuples(await_report()) == [
            (EARLIER, "zuid", 1),
            (TODAY, "zuid", 2),
        ]
        store.headlines.append(
            make_df(spark, HEADLINES, [headline(4, date=make_timestamp(days=-400))])
        )
        assert collect_sorted_tuples(await_report()) == [
            (EARLIER, "zuid", 2),
            (TODAY, "zuid", 2),
        ]
        rewritten = report.day_reports.read_batches(report.day_reports.labels()[-1])
        assert collect_sorted_tuples(rewritten, "day") == [(EARLIER,)]
        store.outlets.replace(make_df(spark, OUTLETS, []))
        assert collect_sorted_tuples(await_report()) == []
    finally:
        query.stop()
    assert collect_sorted_tuples(initial_report) == [(TODAY, "noord", 1)]


def test_crash_before_publish_does_not_double_count_rows(spark, store, monkeypatch):
    def crash(*_):
        raise InterruptedError("power cut")

    report = CountryReport(store.outlets, store.root)
    monkeypatch.setattr(report.day_reports, "append_once", crash)
    with pytest.raises(StreamingQueryException, match="power cut"):
        start(report, store).awaitTermination()
    store.outlets.append(make_df(spark, OUTLETS, [outlet("tv", "Noord")]))
    store.headlines.append(make_df(spark, HEADLINES, [headline(4)]))
    report = CountryReport(store.outlets, store.root)
    start(report, store).awaitTermination()
    expected = [(EARLIER, "Noord", 1), (TODAY, "Noord", 1), (TODAY, "noord", 2)]
    assert collect_sorted_tuples(report.read()) == expected
