"""Check that files in a read-only landing folder are listed by Spark tasks and loaded once."""

import os

import pytest

from newsdesk.plans import archive
from newsdesk.plans.store import Store
from newsdesk.schemas import LANDED_POSTS, OUTLETS
from newsdesk.sources.files import FileSystem
from newsdesk.sources.kept_files import ReadOnlyLandingFolder
from tests.rows import (
    make_timestamp,
    make_df,
    make_landed_line,
    outlet,
    payload,
    collect_sorted_tuples,
    write_files,
)

KRANT = "cycle_no=1/account=krant"


@pytest.fixture
def restart(spark, tmp_path):
    """Return a factory that simulates a restart by creating a source with only persisted state."""
    (tmp_path / "landed é").mkdir()
    return lambda *options: ReadOnlyLandingFolder(
        spark, f"{tmp_path}/landed é", f"{tmp_path}/job", *options
    )


@pytest.fixture
def land(tmp_path):
    return lambda files: write_files(tmp_path / "landed é", files)


def get_pending_load_payloads(landing):
    """Return the payloads of each pending load, marking each load as finished."""
    payloads = []
    for label in landing.claims():
        payloads.append(
            [text for (text,) in collect_sorted_tuples(landing.read(label), "payload")]
        )
        landing.finish(label)
    return payloads


def test_late_replaced_and_special_character_files_are_loaded_once(
    tmp_path, restart, land, monkeypatch
):
    listed_folders = []
    original_names = FileSystem.names

    def record_listing(fs, folder, *prefix):
        listed_folders.append(folder)
        return original_names(fs, folder, *prefix)

    monkeypatch.setattr(FileSystem, "names", record_listing)
    monkeypatch.delattr(FileSystem, "files_under")
    ignored_paths = [
        f"{KRANT}/.a",
        f"{KRANT}/a._COPYING_",
        "cycle_no=1/_temporary/a",
        "_SUCCESS",
    ]
    land(
        {
            f"{KRANT}/a": "kept",
            f"{KRANT}/b": "first",
            **dict.fromkeys(ignored_paths, "hidden"),
        }
    )
    assert get_pending_load_payloads(restart()) == [["first", "kept"]]

    special_char_files = {
        f"{KRANT}/*": "star",
        f"{KRANT}/[a]{{b,c}}?": "signs",
        "cycle_no=2/account=_é/%41": "%",
    }
    land(
        {
            f"{KRANT}/b": "replaced",
            f"{KRANT}/old": "late",
            f"{KRANT}/empty": "",
            **special_char_files,
        }
    )
    os.utime(tmp_path / "landed é" / KRANT / "old", (1e9, 1e9))
    paths_before = sorted((tmp_path / "landed é").rglob("*"))
    assert get_pending_load_payloads(restart()) == [
        ["%", "late", "replaced", "signs", "star"]
    ]
    assert get_pending_load_payloads(restart()) == []
    assert sorted((tmp_path / "landed é").rglob("*")) == paths_before
    assert not any("landed é" in folder for folder in listed_folders)


def test_unfinished_claim_is_retried_with_same_label_and_files(restart, land):
    land({f"{KRANT}/a": "one"})
    label = next(restart().claims())
    land({f"{KRANT}/b": "two"})
    assert next(restart().claims()) == label
    assert get_pending_load_payloads(restart()) == [["one"], ["two"]]


def test_backlog_is_claimed_in_whole_cycles_oldest_first(spark, restart):
    landing, cycles = restart("parquet", 2), []
    lines = [make_landed_line(n, "krant", "{", cycle_no=n) for n in (10, 9, -1)]
    lines_df = make_df(spark, LANDED_POSTS, lines).coalesce(1)
    lines_df.write.mode("append").partitionBy("cycle_no").parquet(landing.root)
    for label in landing.claims():
        cycles.append(collect_sorted_tuples(landing.read(label), "cycle_no"))
        landing.finish(label)
    assert cycles == [[(-1,), (9,)], [(10,)]]


def test_late_file_is_loaded_without_rereading_finished_cycle(
    spark, tmp_path, restart, land, gazetteer, monkeypatch
):
    store = Store(spark, f"{tmp_path}/store")
    outlets = make_df(spark, OUTLETS, [outlet("krant")])
    original_run_cycles = archive.run_cycles
    line_counts = []

    def record_line_count(store, lines, *args):
        line_counts.append(lines.count())
        return original_run_cycles(store, lines, *args)

    monkeypatch.setattr(archive, "run_cycles", record_line_count)
    for name, ids in {"a": [1, 2, 3], "late": [4]}.items():
        land({f"{KRANT}/{name}": "\n".join(map(payload, ids))})
        os.utime(
            tmp_path / "landed é" / KRANT / name,
            (make_timestamp(hours=12).timestamp(),) * 2,
        )
        reports = archive.run_claimed_cycles(store, restart(), outlets, gazetteer)
    assert line_counts == [3, 1] and store.headlines.read().count() == 4
    assert collect_sorted_tuples(reports, "cycle_no", "n_added") == [(1, 3)]


def test_rejects_ledger_inside_landing_folder(spark, tmp_path):
    with pytest.raises(ValueError):
        ReadOnlyLandingFolder(spark, str(tmp_path), f"{tmp_path}/job")
