"""Tests for store jobs under reruns, failures and interruptions."""

import os
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit, udf

from newsdesk.operators.constraints import ConstraintViolation
from newsdesk.operators.enrich import enrich_posts
from newsdesk.plans import delivery, load
from newsdesk.plans.cycles import run_cycles
from newsdesk.plans.delivery import Delivery
from newsdesk.plans.load import (
    backfill,
    commit_batch,
    load_increment,
    prepare_increment,
)
from newsdesk.plans.maintenance import import_legacy, retag
from newsdesk.plans.outlet_lists import merge_outlet_lists, bootstrap_store
from newsdesk.plans.store import Store
from newsdesk.schemas import (
    ENTITY_LABELS,
    HEADLINES,
    LANDED_POSTS,
    LEGACY_HEADLINES,
    OUTLETS,
)
from newsdesk.sources.csv_tree import read_outlet_lists
from newsdesk.sources.files import FileSystem
from newsdesk.sources.table import ConcurrentWrite
from newsdesk.sources.timelines import read_timelines
from tests.awkward import OUTLET_CSV_HEADER
from tests.rows import (
    make_timestamp,
    make_df,
    headline,
    make_landed_line,
    outlet,
    payload,
    collect_sorted_tuples,
    write_files,
)


@pytest.fixture
def store(spark, tmp_path):
    """Return a store where the accounts ``krant`` and ``stil`` have a 10:00 watermark."""
    seeded_store = Store(spark, str(tmp_path / "store"))
    rows = [
        headline(1, "krant", make_timestamp(hours=10), "Gent"),
        headline(2, "stil", make_timestamp(hours=10)),
    ]
    seeded_store.headlines.append(make_df(spark, HEADLINES, rows), "start")
    return seeded_store


@pytest.fixture
def inputs(spark, gazetteer):
    lines = [
        make_landed_line(
            1, "krant", payload(1, make_timestamp(hours=10), "stored already")
        ),
        make_landed_line(
            2, "krant", payload(3, make_timestamp(hours=10), "at the mark")
        ),
        make_landed_line(
            3, "krant", payload(4, make_timestamp(hours=9), "before the mark")
        ),
        make_landed_line(
            9, "krant", payload(5, make_timestamp(hours=12), "first seen")
        ),
        make_landed_line(
            4, "krant", payload(5, make_timestamp(hours=12), "edited"), cycle_no=2
        ),
        make_landed_line(
            5, "krant", payload(6, make_timestamp(hours=11), "late"), cycle_no=2
        ),
        make_landed_line(6, "nieuw", payload(7, make_timestamp(days=-9), "Gent")),
        make_landed_line(7, "krant", "{"),
        make_landed_line(
            8, "krant", payload(8, make_timestamp(hours=13), "newest"), cycle_no=2
        ),
    ]
    outlets = make_df(spark, OUTLETS, map(outlet, ["krant", "nieuw"]))
    return make_df(spark, LANDED_POSTS, lines), outlets, gazetteer


def ids(store):
    return [id for (id,) in collect_sorted_tuples(store.headlines.read(), "id")]


def test_incremental_load_reports_counts_and_is_idempotent(store, inputs):
    batch = load_increment(store, *inputs)
    assert (batch.delivery.n_lines, batch.delivery.n_rejected, batch.n_added) == (
        9,
        1,
        4,
    )
    added = collect_sorted_tuples(
        store.headlines.read_batches(batch.label), "id", "headline"
    )
    assert added == [(3, "at the mark"), (5, "first seen"), (6, "late"), (8, "newest")]

    assert load_increment(store, *inputs).n_added == 0
    assert store.headlines.labels() == ["start", batch.label]
    assert collect_sorted_tuples(batch.added_per_account()) == [
        ("krant", 4),
        ("stil", 0),
    ]
    expected_counts = [
        (batch.label, "krant", 4),
        ("start", "krant", 1),
        ("start", "stil", 1),
    ]
    assert collect_sorted_tuples(store.headlines.added_per_batch()) == expected_counts
    assert collect_sorted_tuples(store.quarantine.read()) == [
        (7, "krant", "bad_json", "{")
    ]


def test_uncommitted_rows_do_not_advance_watermark(spark, store, inputs):
    lines, outlets, gazetteer = inputs
    batch = prepare_increment(
        store.headlines.summary(), Delivery.of(lines), outlets, gazetteer
    )
    store.headlines.stage(batch.rows.filter("headline = 'newest'"))
    restarted_store = Store(spark, store.root)
    load_increment(restarted_store, *inputs)
    assert ids(restarted_store) == [1, 2, 3, 5, 6, 8]


def test_concurrent_load_rejects_stale_commit(store, inputs):
    lines, outlets, gazetteer = inputs
    stale_batch = prepare_increment(
        store.headlines.summary(), Delivery.of(lines), outlets, gazetteer
    )
    load_increment(store, *inputs)
    with pytest.raises(ConcurrentWrite):
        commit_batch(store, stale_batch)
    assert ids(store) == [1, 2, 3, 5, 6, 8]


def test_task_retries_do_not_change_rows_or_counts(store, inputs):
    lines, outlets, gazetteer = inputs

    @udf("string")
    def fail_first_attempt(text):
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")
        return text

    class FlakyTagger:
        def tag(self, df, key):
            return gazetteer.tag(df, key).withColumn(
                "headline", fail_first_attempt("headline")
            )

    batch = load_increment(store, lines, outlets, FlakyTagger())
    assert batch.n_added == 4 and ids(store) == [1, 2, 3, 5, 6, 8]


@pytest.mark.parametrize("probed", [0, load.MAX_PROBED_IDS])
def test_existing_id_is_skipped_regardless_of_account_and_date(
    spark, store, inputs, monkeypatch, probed
):
    monkeypatch.setattr(load, "MAX_PROBED_IDS", probed)
    lines = make_df(
        spark,
        LANDED_POSTS,
        [make_landed_line(1, "krant", payload(2, make_timestamp(days=400)))],
    )
    assert load_increment(store, lines, *inputs[1:]).n_added == 0


def test_load_writes_nothing_on_constraint_violation(store, inputs, monkeypatch):
    def enrich_with_duplicate_ids(*args):
        return enrich_posts(*args).withColumn("id", lit(9))

    monkeypatch.setattr(load, "enrich_posts", enrich_with_duplicate_ids)
    with pytest.raises(ConstraintViolation):
        run_cycles(store, *inputs)
    assert ids(store) == [1, 2]
    assert not store.quarantine.exists() and not store.cycle_reports.exists()


def test_cycles_resume_after_crash_between_load_and_report(
    spark, store, inputs, monkeypatch
):
    def crash(*_):
        raise InterruptedError

    monkeypatch.setattr(store.cycle_reports, "append", crash)
    with pytest.raises(InterruptedError):
        run_cycles(store, *inputs)
    for _ in range(2):
        reports = run_cycles(Store(spark, store.root), *inputs)
        assert collect_sorted_tuples(reports) == [
            (1, "noord", make_timestamp().date(), 3, 2),
            (2, "noord", make_timestamp().date(), 4, 1),
        ]
    assert ids(store) == [1, 2, 3, 5, 8]

    store.compact()
    assert len(store.headlines.labels()) == 1 and ids(store) == [1, 2, 3, 5, 8]


def test_late_lines_in_completed_cycle_are_processed(spark, store, inputs):
    lines, *other_inputs = inputs
    reports = collect_sorted_tuples(run_cycles(store, *inputs))
    late_lines = [
        make_landed_line(10, "stil", payload(9, make_timestamp(hours=11))),
        make_landed_line(11, "stil", "["),
    ]
    lines = lines.union(make_df(spark, LANDED_POSTS, late_lines))
    assert collect_sorted_tuples(run_cycles(store, lines, *other_inputs)) == reports
    assert ids(store) == [1, 2, 3, 5, 8, 9]
    assert collect_sorted_tuples(store.quarantine.read(), "line_id") == [(7,), (11,)]


def test_only_cycles_with_late_lines_are_reprocessed(spark, store, inputs, monkeypatch):
    lines, *other_inputs = inputs
    run_cycles(store, *inputs)
    original_decode = delivery.decode_lines
    decoded_ids = []

    def spy_decode_lines(df):
        decoded_ids.extend(row.line_id for row in df.collect())
        return original_decode(df)

    def restart_and_get_decoded_ids(*extra_lines, excluded_line_id=0):
        decoded_ids.clear()
        landed_df = lines.filter(col("line_id") != excluded_line_id).union(
            make_df(spark, LANDED_POSTS, extra_lines)
        )
        run_cycles(Store(spark, store.root), landed_df, *other_inputs)
        return sorted(decoded_ids)

    monkeypatch.setattr(delivery, "decode_lines", spy_decode_lines)
    late_line, replacement_line = (
        make_landed_line(n, "stil", payload(n, make_timestamp(hours=n)), cycle_no=2)
        for n in (11, 12)
    )
    assert restart_and_get_decoded_ids(late_line) == [4, 5, 8, 11]
    assert restart_and_get_decoded_ids(late_line) == []
    assert restart_and_get_decoded_ids(
        late_line, replacement_line, excluded_line_id=4
    ) == [5, 8, 11, 12]
    assert ids(store) == [1, 2, 3, 5, 8, 11, 12]


def test_late_line_is_retried_after_failed_load(spark, store, inputs, monkeypatch):
    lines, *other_inputs = inputs
    run_cycles(store, lines.filter("cycle_no = 1"), *other_inputs)
    late_df = make_df(
        spark,
        LANDED_POSTS,
        [
            make_landed_line(
                10, "stil", payload(9, make_timestamp(hours=11)), cycle_no=0
            )
        ],
    )
    with monkeypatch.context() as patched, pytest.raises(AttributeError):
        patched.delattr(type(store.headlines), "summary")
        run_cycles(store, late_df, *other_inputs)
    run_cycles(store, late_df, *other_inputs)
    assert ids(store) == [1, 2, 3, 5, 9]


def test_load_limits_directory_listings_with_many_batches(
    spark, store, inputs, monkeypatch
):
    store.headlines.max_batches = 3
    for n in range(100, 112):
        store.headlines.append(make_df(spark, HEADLINES, [headline(n, f"tv{n}")]))
        store.headlines.summary()
    listings, original_names = [], FileSystem.names

    def spy_names(fs, folder, prefix=""):
        listings.append(
            (folder.removeprefix(store.root), original_names(fs, folder, prefix))
        )
        return listings[-1][1]

    monkeypatch.setattr(FileSystem, "names", spy_names)
    lines = [
        make_landed_line(1, "tv100", payload(105, make_timestamp(hours=1))),
        make_landed_line(2, "tv100", payload(7, make_timestamp(hours=1))),
    ]
    assert (
        load_increment(store, make_df(spark, LANDED_POSTS, lines), *inputs[1:]).n_added
        == 1
    )
    assert max(len(entries) for _, entries in listings) < 3
    assert max(Counter(folder for folder, _ in listings).values()) == 2
    assert len(store.headlines.labels()) <= 3 and ids(store) == [
        1,
        2,
        7,
        *range(100, 112),
    ]


def test_file_load_keeps_first_occurrence_at_any_split_size(
    spark, tmp_path, inputs, configure
):
    def make_payloads(post_ids, text):
        return [payload(id, text=text) for id in post_ids]

    folder = tmp_path / "landed" / "cycle_no=1" / "account=krant"
    older_lines = [
        *make_payloads(range(200), "first"),
        "{",
        "{",
        "{",
        *make_payloads(range(200), "edited"),
    ]
    write_files(
        folder,
        {
            "z": "\n".join(older_lines),
            "a": "\n".join(make_payloads(range(9), "later file")),
        },
    )
    os.utime(folder / "z", (1e9, 1e9))
    quarantines = []
    for split_size in ("3000", "128m"):
        configure({"spark.sql.files.maxPartitionBytes": split_size})
        store = Store(spark, str(tmp_path / split_size))
        load_increment(
            store, read_timelines(spark, [str(tmp_path / "landed")]), *inputs[1:]
        )
        assert (
            collect_sorted_tuples(store.headlines.read(), "headline")
            == [("first",)] * 200
        )
        quarantines.append(collect_sorted_tuples(store.quarantine.read()))
    assert len(quarantines[0]) == 3 and quarantines[0] == quarantines[1]


def test_backfill_loads_only_new_outlets_and_is_idempotent(store, inputs):
    assert [backfill(store, *inputs).n_added for _ in range(2)] == [1, 0]
    assert ids(store) == [1, 2, 7]


def test_legacy_import_preserves_existing_rows_and_counts_malformed_lists(spark, store):
    entity_lists = dict.fromkeys(ENTITY_LABELS, "{}")
    rows = [
        headline(1, **entity_lists),
        headline(9, **{**entity_lists, "places": "{Noordzee}"}, links="{a"),
    ]
    legacy_df = make_df(spark, LEGACY_HEADLINES, rows)
    first_run, second_run = (import_legacy(store, legacy_df) for _ in range(2))
    assert (first_run.n_added, first_run.n_unreadable_lists, second_run.n_added) == (
        1,
        1,
        0,
    )
    assert collect_sorted_tuples(
        store.headlines.read(), "id", "headline", "links", "places"
    ) == [
        (1, "Gent", None, []),
        (2, "", None, []),
        (9, "", None, ["Noordzee"]),
    ]


def test_retag_updates_only_entity_columns_and_is_idempotent(store, gazetteer):
    non_entity_values = collect_sorted_tuples(
        store.headlines.read().drop(*ENTITY_LABELS)
    )
    for changed in (True, False):
        actual = collect_sorted_tuples(
            retag(store, gazetteer), "id", "locations", "changed"
        )
        assert actual == [(1, ["Gent"], changed), (2, [], False)]
    assert (
        collect_sorted_tuples(store.headlines.read().drop(*ENTITY_LABELS))
        == non_entity_values
    )


def make_outlet_lists(spark, folder, **csv_bodies):
    write_files(
        folder,
        {f"{name}.csv": OUTLET_CSV_HEADER + body for name, body in csv_bodies.items()},
    )
    return read_outlet_lists(spark, [str(folder)])


def test_bootstrap_rejects_entire_invalid_files_and_is_idempotent(
    spark, store, tmp_path
):
    outlet_lists = make_outlet_lists(
        spark,
        tmp_path / "lists",
        a="A,1,a,tv,local,noord\nB,2,b,tv,local,\n",
        b="A2,,a,tv,international,zuid\n",
        c="A3,3,a,tv,local,noord\n",
        d="D,4,d,tv,local,noord\n" * 2,
    )
    assert [bootstrap_store(store, outlet_lists) for _ in range(2)] == [1, 0]
    assert collect_sorted_tuples(store.outlets.read()) == [
        ("A2", None, "a", "tv", "international", "zuid")
    ]
    rejected_files = [
        (path[-5:], reason)
        for path, reason in collect_sorted_tuples(store.refused_lists.read())
    ]
    assert rejected_files == [("a.csv", "null_required"), ("d.csv", "repeated_account")]
    assert ids(store) == [1, 2]


def test_merging_unchanged_outlet_lists_skips_write(spark, store, tmp_path):
    existing_outlets = [outlet("a", outlet_id=1), outlet("b"), outlet("c")]
    store.outlets.append(make_df(spark, OUTLETS, existing_outlets))
    body = "".join(f"{name.upper()},,{name},daily,national,noord\n" for name in "abd")
    outlet_lists = make_outlet_lists(spark, tmp_path / "lists", new=body)
    assert collect_sorted_tuples(
        merge_outlet_lists(store, outlet_lists), "account", "outlet_id", "outcome"
    ) == [
        ("a", None, "updated"),
        ("b", None, "unchanged"),
        ("c", None, "unchanged"),
        ("d", None, "inserted"),
    ]
    files_before = store.outlets.read().inputFiles()
    assert set(
        collect_sorted_tuples(merge_outlet_lists(store, outlet_lists), "outcome")
    ) == {("unchanged",)}
    assert store.outlets.read().inputFiles() == files_before
