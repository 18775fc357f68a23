"""Streaming jobs produce the same tables regardless of arrival order or restarts."""

import random
from collections import Counter
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from newsdesk.operators.marks import INITIAL_WATERMARK
from newsdesk.plans.store import ACCOUNT_LOG, Store
from newsdesk.schemas import FETCHED_POSTS, HEADLINES, LANDED_POSTS, OUTLETS
from newsdesk.session import STATE_SETTINGS
from newsdesk.sources.table import UpsertTable
from newsdesk.streaming import counts, runner
from newsdesk.streaming.bursts import BurstDetector
from newsdesk.streaming.ingest import start_ingest
from newsdesk.streaming.replay import replay_in_batches
from newsdesk.streaming.since_mark import WatermarkFilter
from newsdesk.streaming.updates import run_incremental_updates
from tests.rows import (
    make_timestamp,
    make_df,
    headline,
    make_landed_line,
    outlet,
    payload,
    count_scanned_rows,
    table,
    collect_sorted_tuples,
)


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a function that writes rows to the inbox and runs a streaming query over them.

    With ``crash``, the query fails after writing the batch but before Spark commits it to the
    checkpoint, so the batch is replayed on restart.
    """
    original_start = runner.start

    def start_with_crash(stream, handler, *options):
        def handle_then_crash(batch_df, label):
            handler(batch_df, label)
            raise InterruptedError("power cut")

        return original_start(stream, handle_then_crash, *options)

    def run(start_query, spec, rows, crash=False):
        inbox = str(tmp_path / "inbox")
        checkpoint = str(tmp_path / "checkpoint")
        make_df(spark, spec, rows).coalesce(1).write.mode("append").parquet(inbox)
        stream = spark.readStream.schema(spec.ddl).parquet(inbox)
        monkeypatch.setattr(
            runner, "start", start_with_crash if crash else original_start
        )
        if not crash:
            start_query(stream, checkpoint).awaitTermination()
            return
        with pytest.raises(StreamingQueryException, match="power cut"):
            start_query(stream, checkpoint).awaitTermination()

    return run


def make_post_snapshot(fetch_id, **overrides):
    row = {
        "fetch_id": fetch_id,
        "feed_pos": 1,
        "cycle_no": 1,
        "account": "krant",
        "id": 1,
    }
    return {**row, "fetched_at": make_timestamp(hours=fetch_id), **overrides}


def test_ingest_deduplicates_posts_and_persists_polled_accounts(
    spark, tmp_path, gazetteer, deliver
):
    store = Store(spark, str(tmp_path / "store"))
    outlets = [
        outlet("krant"),
        outlet("stil"),
        outlet("ver", importance="international"),
    ]
    start_query = partial(
        start_ingest, store, make_df(spark, OUTLETS, outlets), gazetteer
    )
    first_batch = [
        make_landed_line(1, "krant", payload(1, make_timestamp(hours=9), "first")),
        make_landed_line(2, "krant", "{"),
    ]
    second_batch = [
        make_landed_line(3, "krant", payload(1, make_timestamp(hours=9), "edited")),
        make_landed_line(4, "krant", payload(2, make_timestamp(hours=1), "late")),
        make_landed_line(5, "stil", payload(3, text="quiet")),
        make_landed_line(6, "ver", payload(4)),
    ]
    deliver(start_query, LANDED_POSTS, first_batch, crash=True)
    deliver(start_query, LANDED_POSTS, second_batch)
    stored_rows = collect_sorted_tuples(store.headlines.read(), "id", "headline")
    assert stored_rows == [(1, "first"), (2, "late"), (3, "quiet")]
    assert collect_sorted_tuples(store.quarantine.read(), "line_id", "reason") == [
        (2, "bad_json")
    ]
    added_counts = [
        (label[-1], *rest)
        for label, *rest in collect_sorted_tuples(store.headlines.added_per_batch())
    ]
    assert added_counts == [("0", "krant", 1), ("1", "krant", 1), ("1", "stil", 1)]


def test_daily_counts_are_idempotent_and_count_late_rows_by_event_date(
    spark, tmp_path, deliver
):
    daily_counts = UpsertTable(spark, str(tmp_path), counts.DAILY_COUNTS)
    start_query = partial(
        counts.start_daily_counts,
        daily_counts,
        make_df(spark, OUTLETS, [outlet("krant")]),
    )
    deliver(start_query, HEADLINES, [headline(1), headline(2, "unlisted")], crash=True)
    assert collect_sorted_tuples(daily_counts.read()) == [
        (make_timestamp().date(), "noord", 1)
    ]
    deliver(
        start_query,
        HEADLINES,
        [headline(3), headline(4, date=make_timestamp(days=-400))],
    )
    assert collect_sorted_tuples(daily_counts.read()) == [
        (make_timestamp(days=-400).date(), "noord", 1),
        (make_timestamp().date(), "noord", 2),
    ]
    assert len(daily_counts.labels()) == 2


def test_late_snapshot_does_not_overwrite_newer_engagement(spark, tmp_path, deliver):
    latest_engagement = UpsertTable(spark, str(tmp_path), counts.LATEST_ENGAGEMENT)
    start_query = partial(counts.start_latest_engagement, latest_engagement)
    deliver(
        start_query,
        FETCHED_POSTS,
        [make_post_snapshot(3, like_count=7), make_post_snapshot(2, like_count=9)],
    )
    deliver(
        start_query, FETCHED_POSTS, [make_post_snapshot(1, like_count=2, reply_count=5)]
    )
    assert collect_sorted_tuples(latest_engagement.read()) == [
        (1, make_timestamp(hours=1), make_timestamp(hours=3), None, None, 7, None, 5)
    ]


@pytest.mark.parametrize("max_lateness, n_windows", [(None, 2), ("1 day", 0)])
def test_late_mention_updates_windows_unless_past_max_lateness(
    spark, tmp_path, deliver, max_lateness, n_windows
):
    windows = UpsertTable(spark, str(tmp_path), counts.ENTITY_WINDOWS)
    start_query = partial(
        counts.start_entity_windows, windows, max_lateness=max_lateness
    )
    make_mention = partial(headline, places=["Zee", "Zee"], likes=2)
    deliver(
        start_query,
        HEADLINES,
        [
            make_mention(1),
            make_mention(2),
            make_mention(3, date=make_timestamp(days=30)),
        ],
    )
    deliver(
        start_query,
        HEADLINES,
        [make_mention(4, date=make_timestamp(hours=3, microseconds=-1))],
    )
    expected_windows = [
        (make_timestamp(hours=hours), "places", "Zee", 3, 6) for hours in (-3, 0)
    ]
    assert collect_sorted_tuples(windows.read()) == expected_windows[:n_windows]


def test_filter_uses_per_account_watermark_from_earlier_cycles(
    spark, tmp_path, deliver
):
    def make_job():
        watermarks_df = table(
            spark,
            "account string, since timestamp",
            [("slow", make_timestamp(seconds=50))],
        )
        return WatermarkFilter(spark, str(tmp_path / "job"), watermarks_df)

    def make_post(fetch_id, cycle_no, account, seconds):
        return make_post_snapshot(
            fetch_id,
            cycle_no=cycle_no,
            account=account,
            date=make_timestamp(seconds=seconds),
        )

    first_cycle = [
        make_post(1, 1, "fast", 1000),
        make_post(2, 1, "slow", 100),
        make_post(3, 1, "slow", 49),
    ]
    first_cycle_remainder = [make_post(1, 1, "fast", 1000), make_post(4, 1, "fast", 10)]
    second_cycle = [
        make_post(5, 2, "fast", 999),
        make_post(6, 2, "fast", 1000),
        make_post(7, 2, "slow", 200),
    ]
    deliver(make_job().start, FETCHED_POSTS, first_cycle, crash=True)
    deliver(make_job().start, FETCHED_POSTS, first_cycle_remainder + second_cycle)
    assert collect_sorted_tuples(make_job().passed.read(), "fetch_id", "since") == [
        (1, INITIAL_WATERMARK),
        (2, make_timestamp(seconds=50)),
        (4, INITIAL_WATERMARK),
        (6, make_timestamp(seconds=1000)),
        (7, make_timestamp(seconds=100)),
    ]


def test_deduplication_reads_only_output_from_same_cycle(spark, tmp_path, monkeypatch):
    job = WatermarkFilter(
        spark, str(tmp_path), table(spark, "account string, since timestamp", [])
    )
    original_read = job.passed.read_with_partitions
    path_counts = []

    def spy_read(paths):
        path_counts.append(len(paths))
        return original_read(paths)

    monkeypatch.setattr(job.passed, "read_with_partitions", spy_read)
    for batch_no, cycle_no in enumerate([1, 2, 3, 3]):
        posts = [
            make_post_snapshot(
                cycle_no, cycle_no=cycle_no, date=make_timestamp(hours=cycle_no)
            )
        ]
        job.handle(make_df(spark, FETCHED_POSTS, posts), str(batch_no))
    assert path_counts == [0, 0, 0, 1] and original_read().count() == 3


def test_state_store_uses_rocksdb_and_leaves_session_config_unset(
    spark, tmp_path, deliver
):
    latest_engagement = UpsertTable(spark, str(tmp_path), counts.LATEST_ENGAGEMENT)
    deliver(
        partial(counts.start_latest_engagement, latest_engagement),
        FETCHED_POSTS,
        [make_post_snapshot(1)],
    )
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    )
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


def test_single_cycle_is_replayed_in_order_across_restart(spark):
    lines_df = make_df(
        spark,
        LANDED_POSTS,
        [make_landed_line(2**62 + n, "krant", "{}") for n in range(4)],
    )
    batches = []

    def start_query(stream, checkpoint):
        return runner.start(
            stream,
            lambda batch_df, _: batches.append(collect_sorted_tuples(batch_df)),
            checkpoint,
        )

    replay_in_batches(lines_df, [lines_df.cycle_no, lines_df.line_id], start_query)
    assert batches == [
        collect_sorted_tuples(lines_df)[:2],
        collect_sorted_tuples(lines_df)[2:],
    ]


def test_incremental_updates_process_each_line_exactly_once_after_crash(
    spark, tmp_path, gazetteer, monkeypatch
):
    store = Store(spark, str(tmp_path / "store"))
    inbox = str(tmp_path / "inbox")
    outlets_df = make_df(spark, OUTLETS, [outlet("krant"), outlet("stil")])
    expected_log = [
        (1, "krant", INITIAL_WATERMARK, 2, 1, 1),
        (1, "stil", INITIAL_WATERMARK, 0, 0, 0),
        (2, "krant", make_timestamp(days=-1), 2, 0, 1),
    ]

    def write_to_inbox(*lines):
        make_df(spark, LANDED_POSTS, lines).coalesce(1).write.mode("append").parquet(
            inbox
        )

    def run_updates(target_store):
        stream = spark.readStream.schema(LANDED_POSTS.ddl).parquet(inbox)
        return run_incremental_updates(
            target_store, stream, lambda: outlets_df, gazetteer, timedelta(0)
        )

    def crash(*_):
        raise InterruptedError("power cut")

    write_to_inbox(
        make_landed_line(1, "krant", payload(1, make_timestamp(days=-1))),
        make_landed_line(2, "krant", "{"),
    )
    monkeypatch.setattr(store.update_reports, "append_once", crash)
    with pytest.raises(StreamingQueryException, match="power cut"):
        next(run_updates(store))
    updates = run_updates(Store(spark, store.root))
    replayed_update = next(updates)
    idle_update = next(updates)
    assert (
        replayed_update.n_lines,
        collect_sorted_tuples(replayed_update.accounts),
    ) == (2, [row[1:] for row in expected_log[:2]])
    assert (idle_update.n_lines, collect_sorted_tuples(idle_update.accounts)) == (
        0,
        [("krant", make_timestamp(days=-1), 0, 0, 0)],
    )
    write_to_inbox(
        make_landed_line(3, "krant", payload(2, make_timestamp(hours=1))),
        make_landed_line(4, "krant", payload(3, make_timestamp(days=-2))),
    )
    assert collect_sorted_tuples(next(updates).countries) == [("noord", 1)]
    assert collect_sorted_tuples(store.update_reports.read()) == [
        (1, None, make_timestamp().date(), 0, 2, 1, 1),
        (2, "noord", make_timestamp().date(), 1, 2, 0, 1),
    ]
    assert collect_sorted_tuples(store.account_log.read().drop("label")) == expected_log


def test_account_counts_does_not_scan_earlier_batches(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.account_log.max_batches = 3
    for n_added, label in enumerate(["first", "retried", "retried", "last"]):
        entries = [
            {"label": label, "account": name, "n_added": n_added} for name in "ab"
        ]
        store.account_log.append(make_df(spark, ACCOUNT_LOG, entries), label)
        counts_df = store.account_counts(label)
        assert collect_sorted_tuples(counts_df, "account", "n_added") == [
            ("a", n_added),
            ("b", n_added),
        ]
    assert count_scanned_rows(counts_df) == 2 and all(
        "-last/" in path for path in counts_df.inputFiles()
    )
    assert collect_sorted_tuples(store.account_counts("first"), "n_added") == [
        (0,),
        (0,),
    ]


def brute_force_bursts(posts):
    sessions = []
    for (account, date), n_posts in sorted(Counter(posts).items()):
        if (
            sessions
            and sessions[-1][0] == account
            and date - sessions[-1][2] <= timedelta(minutes=10)
        ):
            sessions[-1] = (account, sessions[-1][1], date, sessions[-1][3] + n_posts)
        else:
            sessions.append((account, date, date, n_posts))
    return [session for session in sessions if session[3] > 1]


def test_bursts_grow_and_merge_as_rows_arrive_out_of_order(spark, tmp_path):
    rng = random.Random(3)
    detector = BurstDetector(spark, str(tmp_path))
    detector.runs.max_batches = 4
    posts = []
    for batch_no, earliest in enumerate([100, 0, 40, 150, 90]):
        minutes = [5 * rng.randint(earliest, 200) for _ in range(60)]
        batch = [
            (rng.choice("ab"), make_timestamp(minutes=minute)) for minute in minutes
        ]
        detector.handle(
            table(spark, "account string, date timestamp", batch), str(batch_no)
        )
        posts += batch
        assert collect_sorted_tuples(detector.bursts()) == brute_force_bursts(posts)
