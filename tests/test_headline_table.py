"""Check that loads scan only a small part of a large store without missing matching rows."""

import random
import shutil
from datetime import date

import pytest

from newsdesk.operators.constraints import ConstraintViolation
from newsdesk.plans.delivery import Delivery
from newsdesk.plans.load import find_known_ids
from newsdesk.reports import queries
from newsdesk.schemas import HEADLINES, LANDED_POSTS, OUTLETS
from newsdesk.sources import table
from newsdesk.sources.files import FileSystem
from newsdesk.sources.headline_table import HeadlineTable, Summary
from newsdesk.sources.table import Table
from tests.rows import (
    make_timestamp,
    make_df,
    headline,
    make_landed_line,
    outlet,
    payload,
    count_scanned_rows,
    collect_sorted_tuples,
)


@pytest.fixture
def headlines(spark, tmp_path):
    """Create a table with ten IDs per day from 8 April, plus an earlier row with an outlier ID."""
    headline_table = HeadlineTable(spark, str(tmp_path))
    rows = [headline(id, date=make_timestamp(days=id // 10)) for id in range(50)]
    headline_table.append(
        make_df(
            spark, HEADLINES, [*rows, headline(900, "oud", make_timestamp(days=-7))]
        ),
        "first",
    )
    return headline_table


def get_scanned_days(df):
    return sorted(
        {path.partition("/day=2024-")[2][:5] for path in df.inputFiles()} - {""}
    )


def test_id_range_lookup_prunes_day_partitions(headlines):
    summary = headlines.summary()
    candidate_ids = summary.ids_near(
        [(-(2**63), -1), (9, 10), (45, 45), (800, 2**63 - 1)]
    )
    assert get_scanned_days(candidate_ids) == ["04-01", "04-08", "04-09", "04-12"]
    assert {(9,), (10,), (45,), (900,)} <= set(collect_sorted_tuples(candidate_ids))
    assert (
        collect_sorted_tuples(summary.ids_near([(60, 70)]))
        == collect_sorted_tuples(summary.ids_near([]))
        == []
    )


def test_daily_read_scans_only_partitions_overlapping_local_day(headlines):
    assert get_scanned_days(headlines.read_around(date(2024, 4, 10))) == ["04-10"]
    assert get_scanned_days(headlines.read_around(date(2024, 4, 10), "Asia/Tokyo")) == [
        "04-09",
        "04-10",
    ]
    assert headlines.read_around(date(2030, 1, 1)).isEmpty()


@pytest.mark.parametrize("compacted", [False, True])
def test_small_load_scans_few_rows_with_unordered_ids(spark, headlines, compacted):
    ids = random.Random(4).sample(range(1000, 2**62), 20_200)
    rows = [
        headline(id, date=make_timestamp(days=n % 20))
        for n, id in enumerate(ids[:20_000])
    ]
    headlines.append(make_df(spark, HEADLINES, rows))
    if compacted:
        headlines.compact()
    lines = [
        make_landed_line(n, "krant", payload(id))
        for n, id in enumerate([ids[7], *ids[20_000:]])
    ]
    known_ids = find_known_ids(
        headlines.summary(), Delivery.of(make_df(spark, LANDED_POSTS, lines))
    )
    assert collect_sorted_tuples(known_ids) == [(ids[7],)]
    assert (
        len(get_scanned_days(known_ids)) == 20 and count_scanned_rows(known_ids) == 1000
    )


def test_daily_read_avoids_per_batch_existence_checks(spark, headlines, monkeypatch):
    snapshot = headlines.append(
        make_df(spark, HEADLINES, [headline(70, date=make_timestamp(days=30))])
    )
    for _ in range(60):
        batch_copy = snapshot.next_folder("copy")
        shutil.copytree(
            f"{headlines.path}/{snapshot.batches[-1]}", f"{headlines.path}/{batch_copy}"
        )
        snapshot = snapshot._replace(batches=(*snapshot.batches, batch_copy))
    headlines.summary()
    plain_table = Table(
        spark, headlines.path.removesuffix("/headlines"), HEADLINES, max_batches=99
    )
    plain_table.append(
        make_df(spark, HEADLINES, [headline(71, date=make_timestamp(days=4))])
    )
    checked_paths = []
    original_exists = FileSystem.exists
    monkeypatch.setattr(
        FileSystem,
        "exists",
        lambda *args: checked_paths.append(args[1]) or original_exists(*args),
    )

    initial_day_ids = [(id,) for id in range(40, 50)]
    assert collect_sorted_tuples(
        headlines.read_around(make_timestamp(days=4).date()), "id"
    ) == [*initial_day_ids, (71,)]
    assert (
        sum("/day=" in path for path in checked_paths) == 1 and len(checked_paths) < 12
    )
    assert headlines.rollup(0).labels() == ["62"]
    headlines.summary()
    assert (
        collect_sorted_tuples(
            headlines.read_around(make_timestamp(days=4).date(), at=snapshot), "id"
        )
        == initial_day_ids
    )


def test_rollup_lags_appends_by_at_most_one_segment(spark, headlines, monkeypatch):
    monkeypatch.setattr(table, "LARGE_BATCH_BYTES", 0)
    headlines.max_batches = 2
    for id in range(60, 64):
        headlines.append(
            make_df(
                spark, HEADLINES, [headline(id, date=make_timestamp(days=20 + id % 2))]
            )
        )
    assert headlines.rollup(0).labels() == ["2", "4"]
    assert collect_sorted_tuples(
        headlines.read_around(make_timestamp(days=21).date()), "id"
    ) == [(61,), (63,)]


def test_watermarks_are_read_from_summary_and_reflect_append_and_replace(
    spark, headlines
):
    assert collect_sorted_tuples(headlines.summary().marks()) == [
        ("krant", make_timestamp(days=4)),
        ("oud", make_timestamp(days=-7)),
    ]
    headlines.append(
        make_df(spark, HEADLINES, [headline(901, "oud", make_timestamp(days=9))])
    )
    watermarks = headlines.summary().marks()
    assert collect_sorted_tuples(watermarks) == [
        ("krant", make_timestamp(days=4)),
        ("oud", make_timestamp(days=9)),
    ]
    assert all("/_summary/" in path for path in watermarks.inputFiles())
    headlines.replace(headlines.read().filter("id < 10"))
    assert collect_sorted_tuples(headlines.summary().marks()) == [
        ("krant", make_timestamp())
    ]


@pytest.mark.parametrize("query", [queries.daily_country_report, queries.published_on])
def test_daily_queries_scan_at_most_two_day_partitions(
    spark, tmp_path, headlines, query
):
    Table(spark, str(tmp_path), OUTLETS).append(
        make_df(spark, OUTLETS, [outlet("krant")])
    )
    result = query(spark, str(tmp_path), date(2024, 4, 10), "Europe/Brussels")
    assert get_scanned_days(result) == ["04-09", "04-10"] and not result.isEmpty()


def test_compaction_writes_one_file_per_day_and_preserves_rows_and_watermarks(
    spark, headlines
):
    for first_id in (100, 200):
        new_rows = [
            headline(first_id + n, "tv", make_timestamp(days=n), persons=[None, ""])
            for n in range(3)
        ]
        headlines.append(make_df(spark, HEADLINES, new_rows))
    before = collect_sorted_tuples(headlines.read()), collect_sorted_tuples(
        headlines.summary().marks()
    )
    headlines.compact()
    files = headlines.read().inputFiles()
    assert len(files) == len(get_scanned_days(headlines.read())) == 6
    assert (
        collect_sorted_tuples(headlines.read()),
        collect_sorted_tuples(headlines.summary().marks()),
    ) == before
    headlines.compact()
    assert sorted(headlines.read().inputFiles()) == sorted(files)


def test_compaction_with_missing_row_is_not_published(spark, headlines, monkeypatch):
    before = headlines.append(make_df(spark, HEADLINES, [headline(100)]))
    original_read_staged = headlines.read_staged
    monkeypatch.setattr(
        headlines,
        "read_staged",
        lambda path: original_read_staged(path).filter("id > 0"),
    )
    with pytest.raises(ConstraintViolation, match="krant on 2024-04-08"):
        headlines.compact()
    assert headlines.snapshot() == before


def test_compaction_summary_matches_full_recomputation(spark, tmp_path, headlines):
    edge_cases = [
        headline(7),
        headline(7),
        headline(None),
        headline(61, None),
        headline(62, date=None),
    ]
    headlines.append(make_df(spark, HEADLINES, edge_cases), "odd")
    headlines.compact()
    reference_table = HeadlineTable(spark, str(tmp_path / "copy"))
    reference_table.replace(headlines.read(), "odd")
    reference_table.summary()
    assert collect_sorted_tuples(headlines.rollup(1).read()) == collect_sorted_tuples(
        reference_table.rollup(1).read()
    )

    headlines.append(
        make_df(spark, HEADLINES, [headline(901, "oud", make_timestamp(days=9))])
    )
    summary = headlines.summary()
    assert headlines.rollup(1).labels() == ["1", "2"]
    assert collect_sorted_tuples(summary.marks()) == [
        (None, make_timestamp()),
        ("krant", make_timestamp(days=4)),
        ("oud", make_timestamp(days=9)),
    ]
    assert collect_sorted_tuples(summary.ids_among([7, 45, 60, 901])) == [
        (7,),
        (7,),
        (7,),
        (45,),
        (901,),
    ]


def test_watermarks_do_not_rescan_table_after_compaction(spark, headlines, monkeypatch):
    headlines.append(make_df(spark, HEADLINES, [headline(100)]))
    headlines.compact()
    monkeypatch.setattr(
        Summary, "_roll_up", lambda *_: pytest.fail("the rows were read again")
    )
    assert collect_sorted_tuples(headlines.summary().marks()) == [
        ("krant", make_timestamp(days=4)),
        ("oud", make_timestamp(days=-7)),
    ]


def test_interrupted_compaction_leaves_no_stale_summary(spark, headlines, monkeypatch):
    headlines.append(make_df(spark, HEADLINES, [headline(100)]), "more")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(headlines, "_publish_version", lambda *_: 1 / 0)
        headlines.compact()
    headlines.replace(headlines.read().filter("id < 10"), "more")
    assert collect_sorted_tuples(headlines.summary().marks()) == [
        ("krant", make_timestamp())
    ]


def test_summary_opened_during_compaction_commit_counts_each_row_once(spark, headlines):
    headlines.append(make_df(spark, HEADLINES, [headline(100)]))
    headlines.observers.append(headlines.summary)
    headlines.compact()
    assert (
        sum(
            n
            for (n,) in collect_sorted_tuples(
                headlines.summary().per_day_and_account(), "n_headlines"
            )
        )
        == 52
    )
