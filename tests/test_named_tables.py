"""Check that store tables are queryable as SQL views that expose each published row exactly once."""

import pytest
from pyspark.errors import AnalysisException

from newsdesk.plans.load import load_increment
from newsdesk.plans.named_tables import COUNTRY_HISTORY_SQL, NamedTables
from newsdesk.plans.store import Store
from newsdesk.schemas import HEADLINES, LANDED_POSTS, OUTLETS
from newsdesk.sources.headline_table import HeadlineTable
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

HEADLINE_IDS_SQL = "SELECT id FROM headlines"


@pytest.fixture
def store(spark, tmp_path):
    seeded_store = Store(spark, str(tmp_path))
    rows = [
        headline(1, date=make_timestamp(microseconds=-1)),
        headline(2),
        headline(3, "unlisted"),
    ]
    seeded_store.headlines.append(make_df(spark, HEADLINES, rows))
    seeded_store.outlets.append(make_df(spark, OUTLETS, [outlet("krant")]))
    return seeded_store


def test_views_refresh_after_load_and_compaction(spark, store, gazetteer):
    def make_expected_report(n_today):
        return [
            (make_timestamp(days=-1).date(), "noord", 1),
            (make_timestamp().date(), "noord", n_today),
        ]

    lines = make_df(
        spark,
        LANDED_POSTS,
        [make_landed_line(1, "krant", payload(4)), make_landed_line(2, "krant", "{")],
    )
    with NamedTables(store):
        pre_load_df = spark.sql(COUNTRY_HISTORY_SQL)
        load_increment(store, lines, store.outlets.read(), gazetteer)
        assert collect_sorted_tuples(
            spark.sql(COUNTRY_HISTORY_SQL)
        ) == make_expected_report(2)
        assert collect_sorted_tuples(spark.sql("SELECT reason FROM quarantine")) == [
            ("bad_json",)
        ]
        Store(spark, f"file:{store.root}").compact()
        assert collect_sorted_tuples(
            spark.sql(COUNTRY_HISTORY_SQL)
        ) == make_expected_report(2)
        assert len(spark.table("headlines").inputFiles()) == 2
    assert collect_sorted_tuples(pre_load_df) == make_expected_report(1)


def test_external_writes_appear_once_and_only_after_publish(spark, store):
    class UnobservedHeadlineTable(HeadlineTable):
        observers = []

    external_writer = UnobservedHeadlineTable(spark, store.root)
    external_writer.max_batches = 2
    with NamedTables(store) as views:
        staged = external_writer.stage(make_df(spark, HEADLINES, [headline(4)]))
        assert collect_sorted_tuples(views.sql(HEADLINE_IDS_SQL)) == [(1,), (2,), (3,)]
        assert external_writer.publish(staged, "merged").segment == 1
        assert collect_sorted_tuples(
            views.sql(f"{HEADLINE_IDS_SQL} WHERE id > :low", {"low": 1})
        ) == [(2,), (3,), (4,)]


def test_empty_store_views_have_full_schema_and_write_no_files(spark, tmp_path):
    with NamedTables(Store(spark, str(tmp_path))) as views:
        assert collect_sorted_tuples(views.sql(COUNTRY_HISTORY_SQL)) == []
        for spec in (HEADLINES, OUTLETS):
            assert views.sql(f"SELECT * FROM {spec.name}").dtypes == [
                *spec.columns.items()
            ]
    assert not list(tmp_path.iterdir())


def test_views_support_prefix_and_restore_catalog_on_exit(spark, store):
    spark.range(7).createTempView("old_headlines")
    with NamedTables(store, "old_") as views:
        single_day_df = views.sql(
            "SELECT id FROM old_headlines_by_day WHERE day = DATE '2024-04-07'"
        )
        assert (
            collect_sorted_tuples(single_day_df) == [(1,)]
            and count_scanned_rows(single_day_df) == 1
        )
        assert spark.table("old_headlines").count() == 3
    assert spark.table("old_headlines").count() == 7 and spark.catalog.dropTempView(
        "old_headlines"
    )
    assert not spark.catalog.tableExists("old_outlets")


@pytest.mark.parametrize("name", ["headlines", "headlines_by_day", "outlets"])
def test_sql_insert_cannot_bypass_load_validation(store, name):
    with NamedTables(store) as views, pytest.raises(AnalysisException):
        views.sql(f"INSERT INTO {name} SELECT * FROM {name}")
