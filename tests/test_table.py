from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, raise_error, upper, when

from newsdesk.operators.constraints import ConstraintViolation
from newsdesk.plans import queries
from newsdesk.plans.checked_append import append_checked
from newsdesk.schemas import HEADLINES, REQUIRED_POST_COLUMNS, TableSpec
from newsdesk.sources.table import ConcurrentWrite, Table, UpsertTable
from tests.compare import run_sql
from tests.rows import make_timestamp, make_df, headline, table, collect_sorted_tuples

NOTES = TableSpec(
    "notes", {"id": "int", "text": "string"}, key=("id",), required=("id", "text")
)


def make_notes_df(spark, *rows):
    return table(spark, NOTES.ddl, rows)


@pytest.fixture
def stored(spark, tmp_path):
    target = Table(spark, str(tmp_path), NOTES)
    target.append(make_notes_df(spark, (1, "a")), "first")
    return target


def test_columns_are_matched_by_name(spark, stored):
    stored.append(
        table(spark, "extra int, text string, id int", [(0, "b", 2)]), "second"
    )
    assert collect_sorted_tuples(stored.read()) == [(1, "a"), (2, "b")]
    assert collect_sorted_tuples(stored.read_batches("second")) == [(2, "b")]


def test_failed_write_leaves_table_unchanged(spark, stored):
    failing_col = when(col("id") == 7, raise_error(lit("disk full"))).otherwise("x")
    with pytest.raises(SparkRuntimeException, match="disk full"):
        stored.append(spark.range(8, numPartitions=4).withColumn("text", failing_col))
    assert collect_sorted_tuples(stored.read()) == [(1, "a")]


def test_staged_rows_are_visible_only_after_publish(spark, stored):
    staged = stored.stage(make_notes_df(spark, (2, "b")))
    assert stored.read().count() == 1
    stored.publish(staged, "second")
    assert stored.read().count() == 2


def test_reader_keeps_snapshot_when_table_is_replaced(stored):
    snapshot_df = stored.read()
    stored.replace(snapshot_df.withColumn("text", upper("text")))
    assert (
        collect_sorted_tuples(snapshot_df),
        collect_sorted_tuples(stored.read()),
    ) == ([(1, "a")], [(1, "A")])


def test_replace_fails_on_concurrent_append_without_data_loss(
    spark, tmp_path, stored, monkeypatch
):
    concurrent_writer = Table(spark, str(tmp_path), NOTES)

    def stage_after_concurrent_append(df):
        concurrent_writer.append(make_notes_df(spark, (2, "b")))
        return concurrent_writer.stage(df)

    monkeypatch.setattr(stored, "stage", stage_after_concurrent_append)
    with pytest.raises(ConcurrentWrite):
        stored.replace(stored.read())
    assert collect_sorted_tuples(stored.read()) == [(1, "a"), (2, "b")]


def test_created_table_is_plain_parquet_partitioned_by_day(spark, tmp_path):
    headlines = Table(spark, str(tmp_path), HEADLINES)
    headlines.create()
    parquet_glob = f"{headlines.path}/version=*/*/*/*/*.parquet"
    assert duckdb.read_parquet(parquet_glob, hive_partitioning=False).columns == list(
        HEADLINES.columns
    )
    headlines.append(
        make_df(
            spark,
            HEADLINES,
            [headline(1), headline(2, date=make_timestamp(microseconds=-1))],
        )
    )
    headlines.create()
    days = duckdb.sql(
        f"SELECT id, day::VARCHAR FROM '{parquet_glob}' ORDER BY id"
    ).fetchall()
    assert days == [(1, "2024-04-08"), (2, "2024-04-07")]


def test_upserts_survive_compaction_and_replay(spark, tmp_path):
    target = UpsertTable(spark, str(tmp_path), NOTES, max_batches=3)
    for n in range(3):
        target.append_once(
            make_notes_df(spark, (0, f"v{n}"), (n + 1, "x")), f"batch-{n}"
        )
    target.append_once(make_notes_df(spark, (0, "replayed")), "batch-2")
    assert target.labels() == ["batch-2"]
    assert collect_sorted_tuples(target.read()) == [
        (0, "v2"),
        (1, "x"),
        (2, "x"),
        (3, "x"),
    ]


def test_compaction_merges_small_batches_and_skips_large_older_batch(spark, tmp_path):
    target = Table(spark, str(tmp_path), NOTES, max_batches=2)
    target.append(
        spark.range(-9000, 0).selectExpr("id", "sha(string(id)) AS text"), "heavy"
    )
    (large_batch,) = target.append(make_notes_df(spark, (0, "x")), "0").batches
    snapshot_df = target.read()
    for n in range(1, 8):
        assert (
            target.append(make_notes_df(spark, (n, "x")), str(n)) == target.snapshot()
        )
    assert target.snapshot().batches[0] == large_batch and target.labels() == [
        "0",
        "6",
        "7",
    ]
    assert collect_sorted_tuples(target.read(), "id") == [(n,) for n in range(-9000, 8)]
    assert collect_sorted_tuples(target.read_batches("3", "6", "7"), "id") == [
        (3,),
        (6,),
        (7,),
    ]
    assert snapshot_df.count() == 9001
    assert len(duckdb.read_parquet(f"{target.path}/version=*/*/*/*.parquet")) == 9008


def test_legacy_layout_without_segments_raises_instead_of_appearing_empty(
    spark, tmp_path
):
    (tmp_path / "notes" / "version=000000" / "batch=000000001-first").mkdir(
        parents=True
    )
    with pytest.raises(RuntimeError, match="segment=000000"):
        Table(spark, str(tmp_path), NOTES).exists()


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    def crash(*_):
        raise InterruptedError

    target, restarted = (
        Table(spark, str(tmp_path), NOTES, max_batches=2) for _ in range(2)
    )
    monkeypatch.setattr(target._files, "write_lines", crash)
    target.append(make_notes_df(spark, (1, "a")))
    with pytest.raises(InterruptedError):
        target.append(make_notes_df(spark, (2, "b")))
    assert collect_sorted_tuples(restarted.read(), "id") == [(1,), (2,)]
    assert len(restarted.append(make_notes_df(spark, (3, "c"))).batches) == 1
    assert collect_sorted_tuples(restarted.read(), "id") == [(1,), (2,), (3,)]


@pytest.mark.parametrize(
    "bad_row, on_conflict, complaint",
    [
        ((3, None), "error", "required"),
        ((3, None), "skip", "required"),
        ((2, "c"), "error", "repeated"),
        ((1, "c"), "error", "already stored"),
    ],
)
def test_constraint_violation_rejects_entire_batch(
    spark, stored, bad_row, on_conflict, complaint
):
    with pytest.raises(ConstraintViolation, match=complaint):
        append_checked(stored, make_notes_df(spark, (2, "b"), bad_row), on_conflict)
    assert collect_sorted_tuples(stored.read()) == [(1, "a")]


def test_skipping_conflicts_stores_each_new_key_once(spark, stored):
    assert (
        append_checked(
            stored, make_notes_df(spark, (1, "z"), (2, "c"), (2, "")), "skip"
        )
        == 1
    )
    assert collect_sorted_tuples(stored.read()) == [(1, "a"), (2, "")]


def test_empty_batch_writes_nothing(spark, stored):
    assert append_checked(stored, make_notes_df(spark)) == 0
    assert stored.labels() == ["first"]


def validate_fetches_sequentially(data_dir):
    existing_ids = set(run_sql("SELECT id FROM headlines", data_dir)["id"].to_pylist())
    fetches_by_cycle = defaultdict(lambda: defaultdict(list))
    for row in run_sql("FROM fetched_posts", data_dir).to_pylist():
        fetches_by_cycle[row["cycle_no"]][row["fetch_id"]].append(row)
    for cycle_no, fetches in sorted(fetches_by_cycle.items()):
        id_counts = Counter(row["id"] for rows in fetches.values() for row in rows)
        for fetch_id, rows in fetches.items():
            ids = {row["id"] for row in rows}
            if any(
                row[column] is None for row in rows for column in REQUIRED_POST_COLUMNS
            ):
                status = "null_required"
            elif any(id_counts[post_id] > 1 for post_id in ids):
                status = "repeated_id"
            elif ids & existing_ids:
                status = "known_id"
            else:
                status = "appended"
                existing_ids |= ids
            yield cycle_no, fetch_id, len(rows), status, len(rows) * (
                status == "appended"
            )


def test_fetch_validation_matches_sequential_reference(spark, data_root, awkward_dir):
    for data_dir in (str(data_root / "sf0.01"), awkward_dir):
        expected = sorted(validate_fetches_sequentially(data_dir))
        assert len({status for _, _, _, status, _ in expected}) == 4
        assert (
            collect_sorted_tuples(queries.append_checked(spark, data_dir)) == expected
        )
