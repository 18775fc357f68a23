"""End-to-end CLI tests covering the store lifecycle, from setup to export."""

import shlex
import uuid
from datetime import datetime, timezone

import pytest

from newsdesk.cli import main
from newsdesk.plans.store import Store
from newsdesk.schemas import ANNOTATED_HEADLINES, GAZETTEER, HEADLINES, OUTLETS
from newsdesk.sources.flat_csv import read_flat_headlines
from newsdesk.sources.jdbc import Database
from newsdesk.streaming import updates
from newsdesk.streaming.monitors import Monitors
from tests.awkward import OUTLET_CSV_HEADER
from tests.rows import (
    NAMED_ENTITIES,
    make_timestamp,
    make_df,
    headline,
    generate_annotated_examples,
    outlet,
    payload,
    collect_sorted_tuples,
    write_files,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a CLI runner that expands ``@`` to the test's temp directory and returns stdout."""

    def run_command(command_line):
        main(
            [arg.replace("@", f"{tmp_path}/") for arg in shlex.split(command_line)],
            spark,
        )
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def store(spark, tmp_path, run):
    write_files(
        tmp_path,
        {"lists/a.csv": OUTLET_CSV_HEADER + "Krant,1,krant,daily,national,noord\n"},
    )
    make_df(spark, GAZETTEER, NAMED_ENTITIES).write.parquet(str(tmp_path / "names"))
    assert run("setup @store @lists") == "1 outlets added\n"
    return Store(spark, str(tmp_path / "store"))


def land(tmp_path, cycle_no, account, *lines):
    path = f"landed/cycle_no={cycle_no}/account={account}/{uuid.uuid4().hex}.jsonl"
    write_files(tmp_path, {path: "\n".join(lines)})


def test_loads_cycles_backfills_new_outlet_and_builds_reports(
    spark, tmp_path, store, run
):
    land(tmp_path, 1, "krant", payload(1, make_timestamp(hours=23), "LIVE Gent"), "{")
    land(tmp_path, 1, "tv", payload(2, make_timestamp(hours=1)))
    run("cycles @store @landed --gazetteer @names")
    assert collect_sorted_tuples(store.headlines.read(), "headline", "locations") == [
        (" Gent", ["Gent"])
    ]

    write_files(
        tmp_path, {"lists/b.csv": OUTLET_CSV_HEADER + "TV,2,tv,tv,national,zuid\n"}
    )
    assert "inserted" in run("outlets @store @lists")
    assert run("backfill @store @landed --gazetteer @names").startswith(
        "1 headlines added"
    )
    run("compact @store")

    report = run("report @store --day 2024-04-09 --zone Europe/Brussels")
    assert "noord" in report and "zuid" not in report
    run("query count_by_country @store --output @counts")
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "counts"))) == [
        ("noord", 1),
        ("zuid", 1),
    ]


def test_update_polls_until_interrupted_and_loads_late_data(
    tmp_path, store, run, monkeypatch, capsys
):
    now, sleep_calls = datetime.now(timezone.utc), []

    def fake_sleep(seconds):
        sleep_calls.append(seconds)
        if len(sleep_calls) == 2:
            raise InterruptedError
        land(tmp_path, 1, "krant", payload(2, now), "{", "{")

    (tmp_path / "landed").mkdir()
    assert run("update @store @landed --gazetteer @names").startswith(
        "0 headlines added"
    )
    land(tmp_path, 1, "krant", payload(1, now))
    assert run("update @store @landed --gazetteer @names").startswith(
        "1 headlines added, 0 lines"
    )
    monkeypatch.setattr(updates, "sleep", fake_sleep)
    with pytest.raises(InterruptedError):
        run("update @store @landed --gazetteer @names --every")
    idle_output, _, late_output = capsys.readouterr().out.partition(
        "1 headlines added, 2 lines rejected"
    )
    assert (
        idle_output.startswith("0 headlines added")
        and "|  noord|          1|" in idle_output
    )
    assert "|  noord|          2|" in late_output and sleep_calls == [10, 10]
    assert store.quarantine.read().count() == 2


@pytest.mark.parametrize("command", ["update", "stream --checkpoint @progress"])
def test_load_with_archive_reports_all_accounts_and_rows_are_queryable(
    spark, tmp_path, store, run, command
):
    store.outlets.append(make_df(spark, OUTLETS, [outlet("stil")]))
    land(tmp_path, 1, "krant", payload(1, text="Gent"), "{")
    output = run(f"{command} @store @landed --gazetteer @names --archive @archive")
    assert (
        "  krant: 1 added, 1 of 2 rejected\n  stil: 0 added, 0 of 0 rejected\n"
        in output
    )
    (archived_file,) = tmp_path.rglob("*.jsonl")
    assert archived_file.is_relative_to(tmp_path / "archive")
    statement = "SELECT country FROM headlines JOIN outlets USING (account) WHERE headline = :text"
    assert "|  noord|" in run(f"sql @store '{statement}' --set text=Gent")


def test_stream_with_ledger_loads_file_once_without_moving_it(tmp_path, store, run):
    land(tmp_path, 1, "krant", payload(1), "{")
    command = "stream @store @landed --gazetteer @names --checkpoint @progress --ledger"
    assert [run(command), run(command)] == ["  krant: 1 added, 1 of 2 rejected\n", ""]
    (source_file,) = (tmp_path / "landed").rglob("*.jsonl")
    ((path, *counts),) = collect_sorted_tuples(store.loaded_files.read())
    assert path.endswith(str(source_file)) and counts == [2, 1, 1]


def test_streamed_data_round_trips_through_export_and_import(
    spark, tmp_path, store, run
):
    land(tmp_path, 1, "krant", payload(1, text="Den Haag"))
    land(tmp_path, 2, "krant", payload(2, text="Gent"))
    run(
        "stream @store @landed --gazetteer @names --checkpoint @progress --files-per-batch 1"
    )
    assert collect_sorted_tuples(store.headlines.added_per_batch(), "n_added") == [
        (1,),
        (1,),
    ]
    run("export @store @flat")
    exported = read_flat_headlines(spark, str(tmp_path / "flat"))
    assert collect_sorted_tuples(exported, "locations") == [
        ('{"Den Haag"}',),
        ("{Gent}",),
    ]

    database = Database.embedded(spark)
    run(f"export @store {database.url}")
    assert collect_sorted_tuples(database.read(OUTLETS)) == collect_sorted_tuples(
        store.outlets.read()
    )
    target_store = Store(spark, str(tmp_path / "other"))
    target_store.create_tables()
    assert (
        run(f"import @other {database.url}")
        == "2 headlines added, 0 lists unreadable\n"
    )
    assert collect_sorted_tuples(
        target_store.headlines.read()
    ) == collect_sorted_tuples(store.headlines.read())


def test_load_can_use_saved_tagger_model(spark, tmp_path, store, run):
    make_df(spark, ANNOTATED_HEADLINES, generate_annotated_examples(200)).write.parquet(
        str(tmp_path / "marked")
    )
    run("train @marked @tagger")
    land(
        tmp_path,
        1,
        "krant",
        payload(1, text="Brand in Zwaldam geblust https://t.example/a"),
    )
    run("load @store @landed --trained @tagger")
    assert collect_sorted_tuples(store.headlines.read(), "locations") == [
        (["Zwaldam"],)
    ]
    run("retag @store --gazetteer @names")
    assert collect_sorted_tuples(store.headlines.read(), "locations") == [([],)]


def test_monitors_do_not_double_count_merged_batches(spark, store, run):
    store.headlines.max_batches = 2
    for id in range(3):
        store.headlines.append(make_df(spark, HEADLINES, [headline(id)]))
    assert "|2024-04-08|  noord|          3|" in run("watch @store")


def test_monitors_stay_consistent_across_compaction(spark, store, run):
    for id, command in enumerate(["watch @store", "watch @store", "compact @store"]):
        store.headlines.append(
            make_df(spark, HEADLINES, [headline(id, places=["Zee"])])
        )
        run(command)
    assert "|2024-04-08|  noord|          3|" in run("watch @store")
    monitors = Monitors(store)
    assert (
        collect_sorted_tuples(monitors.entity_windows.read(), "lemma", "n_headlines")
        == [("Zee", 3)] * 2
    )
    assert collect_sorted_tuples(monitors.burst_detector.bursts()) == [
        ("krant", make_timestamp(), make_timestamp(), 3)
    ]


def test_running_monitors_switch_to_compacted_table(spark, store, run, monkeypatch):
    original_start = Monitors.start

    def start_and_compact(monitors, every):
        if monitors.version:
            return original_start(monitors)
        streams = original_start(monitors, every)
        store.compact()
        store.headlines.append(make_df(spark, HEADLINES, [headline(2)]))
        return streams

    store.headlines.append(make_df(spark, HEADLINES, [headline(1)]))
    monkeypatch.setattr(Monitors, "start", start_and_compact)
    assert "|2024-04-08|  noord|          2|" in run("watch @store --every")


def test_query_accepts_only_supported_options(awkward_dir, run):
    assert "|noordzee|" in run(
        f"query keyword_share_by_week {awkward_dir} --terms noordzee"
    )
    with pytest.raises(SystemExit, match="takes no training_end"):
        run(
            f"query publishing_rhythm {awkward_dir} --zone UTC --training-end 2024-04-01"
        )


def test_missing_store_exits_with_error(run):
    with pytest.raises(SystemExit, match="no store at"):
        run("report @nowhere")
