import random

import pytest
from newsdesk.schemas import HEADLINES, LEGACY_HEADLINES, OUTLET_FILES, OUTLETS
from newsdesk.sources.csv_tree import read_outlet_lists, read_packed_outlet_lists
from newsdesk.sources.flat_csv import read_flat_headlines, write_flat_headlines
from newsdesk.sources.jdbc import Database, create_table_statement
from newsdesk.sources.timelines import read_timelines
from tests.awkward import OUTLET_CSV_HEADER
from tests.rows import (
    make_timestamp,
    make_df,
    headline,
    table,
    collect_sorted_tuples,
    write_files,
)


def test_all_roots_are_searched_for_filenames_containing_csv(spark, tmp_path):
    paths = ["x/y/a.csv", "x/b.csv.bak", "x/c.txt", "z/d e.csv", "other/f.csv"]
    write_files(
        tmp_path, {path: f'{OUTLET_CSV_HEADER}"Krant, De",1,{path}\n' for path in paths}
    )
    roots = [str(tmp_path / "x"), str(tmp_path / "z")]
    outlet_lists = read_outlet_lists(
        spark, roots, quote='"', columns=["account", "outlet"]
    )
    expected_paths = ["x/b.csv.bak", "x/y/a.csv", "z/d e.csv"]
    assert collect_sorted_tuples(outlet_lists) == [
        (f"file:{tmp_path}/{path}", path, "Krant, De") for path in expected_paths
    ]


def test_reads_paths_spark_treats_as_hidden(spark, tmp_path):
    paths = [".a.csv", "_new.csv", "_old/b.csv", "_x=1/c.csv", "ok.csv"]
    write_files(
        tmp_path / "_root",
        {path: f"{OUTLET_CSV_HEADER}{path}\r\n" for path in [*paths, "_notes"]},
    )
    outlet_lists = read_outlet_lists(
        spark, [str(tmp_path / "_root")], columns=["outlet"]
    )
    assert collect_sorted_tuples(outlet_lists) == [
        (f"file:{tmp_path}/_root/{path}", path) for path in paths
    ]


def test_strips_carriage_return_only_at_end_of_record(spark):
    body = "'a\r',1,b\r,c\rd,'e\r\n','f\r'\n'g\r'\r\nit's,2,,,,k\r\n"
    outlet_lists = read_packed_outlet_lists(
        table(spark, OUTLET_FILES.ddl, [("a.csv", OUTLET_CSV_HEADER + body)])
    )
    assert collect_sorted_tuples(outlet_lists, *OUTLETS.columns) == [
        ("a\r", 1, "b\r", "c\rd", "e\r\n", "f\r"),
        ("g\r", None, None, None, None, None),
        ("it's", 2, None, None, None, "k"),
    ]


def test_irregular_records_are_parsed_by_position(spark):
    body = (
        "'a\nb''c',1, x ,d,e,'f'\r\n\r\n\n  \n,,\r\n#g, 2,'',h\r\ni\\,+3,j,k,l,m,extra"
    )
    files = table(
        spark, OUTLET_FILES.ddl, [("a/b.csv", f"\N{BOM}{OUTLET_CSV_HEADER}{body}")]
    )
    outlet_lists = read_packed_outlet_lists(files)
    assert collect_sorted_tuples(outlet_lists, *OUTLETS.columns) == [
        (None, None, None, None, None, None),
        ("  ", None, None, None, None, None),
        ("#g", None, None, "h", None, None),
        ("a\nb'c", 1, " x ", "d", "e", "f"),
        ("i\\", 3, "j", "k", "l", "m"),
    ]
    assert outlet_lists.select("country").count() == 5


def test_packed_outlet_lists_prevent_path_traversal(spark, tmp_path):
    path = f"{'../' * 12}{tmp_path}/out.csv"
    outlet_lists = read_packed_outlet_lists(
        table(spark, OUTLET_FILES.ddl, [(path, f"{OUTLET_CSV_HEADER}a")])
    )
    assert collect_sorted_tuples(outlet_lists, "path", "outlet") == [(path, "a")]
    assert list(tmp_path.iterdir()) == []


def test_timelines_read_account_from_partition_path(spark, tmp_path):
    files = {
        "a/cycle_no=1/account=007/x.jsonl": "{}\n[]\n",
        "b/cycle_no=2/account=_tv/y": "{}",
    }
    write_files(tmp_path, files)
    lines = read_timelines(spark, [str(tmp_path / "a"), str(tmp_path / "b")])
    expected = [(1, "007", "[]"), (1, "007", "{}"), (2, "_tv", "{}")]
    assert collect_sorted_tuples(lines, "cycle_no", "account", "payload") == expected
    assert lines.select("line_id").distinct().count() == 3


def test_account_partitions_support_literal_and_escaped_special_characters(
    spark, tmp_path
):
    partition_values = ["a b+é", "100%", "c%2Fd%3De"]
    write_files(
        tmp_path, {f"cycle_no=1/account={value}/x": "{}" for value in partition_values}
    )
    lines = read_timelines(spark, [str(tmp_path)])
    assert collect_sorted_tuples(lines, "account") == [
        ("100%",),
        ("a b+é",),
        ("c/d=e",),
    ]


def test_csv_export_round_trips_arbitrary_text(spark, tmp_path):
    rng = random.Random(1)
    fragments = [*'a ,"\\\n\r\t#\x00\x85\N{BOM}😀', '""', "\r\n", "null", "\\N"]
    texts = [
        None,
        *("".join(rng.choices(fragments, k=rng.randint(0, 4))) for _ in range(5000)),
    ]
    rows = [headline(n, text=text, media=texts[-n]) for n, text in enumerate(texts)]
    headlines = make_df(spark, HEADLINES, rows)
    write_flat_headlines(headlines, str(tmp_path / "out"))
    columns = ["id", "headline", "media", "likes"]
    exported_df = read_flat_headlines(spark, str(tmp_path / "out"))
    assert collect_sorted_tuples(exported_df, *columns) == collect_sorted_tuples(
        headlines, *columns
    )


@pytest.fixture
def database(spark):
    embedded_db = Database.embedded(spark)
    embedded_db.create_table(LEGACY_HEADLINES)
    return embedded_db


def test_postgresql_ddl_has_primary_key_and_not_null_constraints():
    statement = create_table_statement(LEGACY_HEADLINES, "postgresql")
    assert (
        '"date" TIMESTAMPTZ NOT NULL, "headline" TEXT NOT NULL, "links" TEXT,'
        in statement
    )
    assert statement.count("NOT NULL") == 5 and statement.endswith(
        'PRIMARY KEY ("id"))'
    )
