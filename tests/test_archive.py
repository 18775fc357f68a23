"""Loaded files move to an archive, and a crash at any step loses no file and doubles no row."""

import os
from datetime import timedelta
from itertools import chain

import pytest

from newsdesk.plans import delivery
from newsdesk.plans.archive import run_claimed_cycles
from newsdesk.plans.store import Store
from newsdesk.schemas import LANDED_POSTS, OUTLETS
from newsdesk.sources.files import FileSystem
from newsdesk.sources.landing import LandingFolder
from newsdesk.sources.timelines import read_timelines
from newsdesk.streaming.ingest import Ingest
from newsdesk.streaming.updates import run_incremental_updates
from tests.rows import (
    make_timestamp,
    make_df,
    make_landed_line,
    outlet,
    payload,
    collect_sorted_tuples,
    write_files,
)


@pytest.fixture
def landing(spark, tmp_path):
    return LandingFolder(spark, f"{tmp_path}/landed", f"{tmp_path}/archive")


@pytest.fixture
def outlets(spark):
    return make_df(spark, OUTLETS, map(outlet, ["krant", "_radio", "é tv"]))


@pytest.fixture
def restart(spark, tmp_path, outlets, gazetteer):
    """A new job, which knows only what earlier ones have stored."""
    return lambda: Ingest(
        Store(spark, f"{tmp_path}/store"), outlets, gazetteer, f"{tmp_path}/job"
    )


def read_files(folder):
    files = (path for path in folder.rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.read_bytes().decode() for path in files}


def read_archived_files(tmp_path):
    """Each archived file by the name under which it landed, oldest load first."""
    found = sorted(read_files(tmp_path / "archive").items())
    return [(path.partition("/")[2], text) for path, text in found]


def get_counts_by_file(store):
    recorded = collect_sorted_tuples(store.loaded_files.read())
    return [(path.partition("/")[2], *counts) for path, *counts in recorded]


def test_a_late_file_with_an_old_time_and_a_used_name_is_loaded_once(
    spark, tmp_path, landing, restart
):
    krant = "cycle_no=1/account=krant/a"
    other = "cycle_no=2/account=é tv/a%41"
    first = {
        krant: f"{payload(1, text='first')}\n{{",
        other: f"{payload(1)}\r\n{payload(2)}\n",
    }
    late = {
        krant: f"{payload(1, text='edited')}\n[\n{payload(3, make_timestamp(days=-400))}"
    }
    job = restart()
    write_files(tmp_path / "landed", first)
    job.work_off(landing)
    write_files(tmp_path / "landed", late)
    os.utime(tmp_path / "landed" / krant, (1e9, 1e9))
    for _ in range(2):
        job.work_off(landing)

    assert read_archived_files(tmp_path) == [*first.items(), *late.items()]
    assert not read_files(tmp_path / "landed")
    stored = collect_sorted_tuples(
        job.store.headlines.read(), "id", "account", "headline"
    )
    assert stored == [
        (1, "krant", "first"),
        (2, "é tv", "tekst"),
        (3, "krant", "tekst"),
    ]
    assert collect_sorted_tuples(job.store.quarantine.read(), "payload") == [
        ("[",),
        ("{",),
    ]
    assert get_counts_by_file(job.store) == [
        (krant, 2, 1, 1),
        (other, 2, 0, 1),
        (krant, 3, 1, 1),
    ]
    recorded = {
        path for (path,) in collect_sorted_tuples(job.store.loaded_files.read(), "path")
    }
    assert recorded == read_files(tmp_path / "archive").keys()
    assert read_timelines(spark, [landing.archive]).count() == 7


def test_a_crash_at_any_step_loses_no_file_and_doubles_no_row(
    tmp_path, landing, restart, monkeypatch
):
    names = ["cycle_no=1/account=_radio/a", "cycle_no=1/account=krant/a"]
    files = dict(zip(names, [payload(1), f"{payload(2)}\n{{"]))
    write_files(tmp_path / "landed", files)
    move = FileSystem.move
    for step in [
        "/store/quarantine/",
        "/store/headlines/v",
        "/store/loaded_files/",
        "/archive/",
    ]:

        def move_or_crash(file_system, source, target, step=step):
            if step in target:
                raise InterruptedError("power cut")
            move(file_system, source, target)

        monkeypatch.setattr(FileSystem, "move", move_or_crash)
        with pytest.raises(InterruptedError):
            restart().work_off(landing)
        assert not read_archived_files(tmp_path) and len(
            read_files(tmp_path / "landed")
        ) == len(files)

    monkeypatch.setattr(FileSystem, "move", move)
    job = restart()
    job.work_off(landing)
    assert read_archived_files(tmp_path) == [*files.items()] and not read_files(
        tmp_path / "landed"
    )
    assert collect_sorted_tuples(job.store.headlines.read(), "id") == [(1,), (2,)]
    assert collect_sorted_tuples(job.store.quarantine.read(), "reason") == [
        ("bad_json",)
    ]
    assert get_counts_by_file(job.store) == [(names[0], 1, 0, 1), (names[1], 2, 1, 1)]
    logged = collect_sorted_tuples(
        job.store.account_log.read(), "account", "n_lines", "n_rejected", "n_added"
    )
    assert logged == [("_radio", 1, 0, 1), ("krant", 2, 1, 1), ("é tv", 0, 0, 0)]


@pytest.mark.parametrize("n_moved", [1, 2])
def test_a_crash_while_claiming_does_not_split_a_delivery(
    tmp_path, landing, monkeypatch, n_moved
):
    first = "cycle_no=1/account=a/1"
    second = "cycle_no=1/account=a/2"
    newer = "cycle_no=2/3"
    write_files(tmp_path / "landed", {first: "one", second: "two"})
    moves = [FileSystem.move] * n_moved
    with monkeypatch.context() as patched, pytest.raises(IndexError):
        patched.setattr(FileSystem, "move", lambda *call: moves.pop()(*call))
        next(landing.claims())
    write_files(tmp_path / "landed", {first: "one again", newer: "three"})
    loads = []
    for label in chain(landing.claims(), landing.claims()):
        loads.append(sorted(read_files(tmp_path / "landed/_loading").values()))
        landing.finish(label)
    assert loads == [["one", "three", "two"], ["one again"]]


def test_the_hundredth_load_lists_no_more_than_the_second(
    tmp_path, landing, monkeypatch
):
    listed, n_listed = [], []
    for method in (FileSystem.names, FileSystem.files_under):

        def counting(files, folder, *prefix, method=method):
            found = list(method(files, folder, *prefix))
            listed.extend([folder, *found])
            return found

        monkeypatch.setattr(FileSystem, method.__name__, counting)
    for cycle_no in range(100):
        write_files(
            tmp_path, {f"landed/cycle_no={cycle_no}/account={n}/a": "{" for n in "ab"}
        )
        for label in landing.claims():
            landing.finish(label)
        n_listed.append(len(listed) - sum(n_listed))
    assert (
        set(n_listed[1:]) == {n_listed[1]} and len(read_archived_files(tmp_path)) == 200
    )
    assert not any(landing.archive in path for path in listed)


def test_unfinished_files_and_the_folders_of_the_newest_cycle_stay(tmp_path, landing):
    unfinished = [
        "cycle_no=8/account=a/.b",
        "cycle_no=8/_temporary/c",
        "cycle_no=8/d._COPYING_",
    ]
    ready = ["cycle_no=10/account=a/a", "cycle_no=8/account=a/a", "cycle_no=9/_SUCCESS"]
    write_files(tmp_path / "landed", dict.fromkeys([*unfinished, *ready], "{"))
    for label in landing.claims():
        write_files(tmp_path / "landed", {"cycle_no=10/account=b/during": "{"})
        landing.finish(label)
    assert [name for name, _ in read_archived_files(tmp_path)] == ready
    assert read_files(tmp_path / "landed").keys() == {
        *unfinished,
        "cycle_no=10/account=b/during",
    }
    assert (tmp_path / "landed/cycle_no=10/account=a").is_dir()


def test_a_backlog_is_claimed_in_whole_cycles_from_the_oldest_on(tmp_path, landing):
    write_files(
        tmp_path,
        {f"landed/cycle_no={n}/account=a/a": str(n) for n in (-1, 2, 9, 10, 11)},
    )
    landing.files_per_load, loads = 2, []
    for label in landing.claims():
        loads.append(sorted(read_files(tmp_path / "landed/_loading").values()))
        landing.finish(label)
    assert loads == [["-1", "2"], ["10", "9"], ["11"]]


@pytest.mark.parametrize("archive", ["landed", "landed/old", ""])
def test_an_archive_that_loads_would_list_is_refused(spark, tmp_path, archive):
    with pytest.raises(ValueError):
        LandingFolder(spark, f"{tmp_path}/landed", f"{tmp_path}/{archive}")


def test_the_update_loop_archives_a_partitioned_parquet_table(
    spark, tmp_path, landing, outlets, gazetteer
):
    landing.file_format, store = "parquet", Store(spark, f"{tmp_path}/store")
    lines = [
        make_landed_line(2, "krant", payload(1, text="first")),
        make_landed_line(1, "krant", payload(1), cycle_no=2),
    ]
    make_df(spark, LANDED_POSTS, lines).write.partitionBy("cycle_no").parquet(
        landing.root
    )
    updates = run_incremental_updates(
        store, landing, lambda: outlets, gazetteer, timedelta(0)
    )
    assert [next(updates).n_lines for _ in range(2)] == [2, 0]
    assert collect_sorted_tuples(store.headlines.read(), "headline") == [("first",)]
    assert not list((tmp_path / "landed").rglob("*.parquet"))
    assert len(list((tmp_path / "archive").rglob("*.parquet"))) == 2


def test_archived_cycles_are_not_read_again_for_a_late_line(
    spark, tmp_path, landing, outlets, gazetteer, monkeypatch
):
    store = Store(spark, f"{tmp_path}/store")
    decode = delivery.decode_lines
    n_decoded = []

    def counting(lines):
        n_decoded.append(lines.count())
        return decode(lines)

    monkeypatch.setattr(delivery, "decode_lines", counting)
    for ids in ([1, 2, 3], [4]):
        write_files(
            tmp_path,
            {"landed/cycle_no=1/account=krant/a": "\n".join(map(payload, ids))},
        )
        run_claimed_cycles(store, landing, outlets, gazetteer)
    assert sum(n_decoded) == store.headlines.read().count() == 4
    assert (
        len(store.cycle_reports.labels()) == 1
        and len(read_archived_files(tmp_path)) == 2
    )
