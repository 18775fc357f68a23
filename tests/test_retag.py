"""Tests for retagging a store: write plan, output file layout and edge-case rows."""

from collections import Counter

import pytest
from pyspark.sql.functions import input_file_name

from newsdesk.operators.lookup import BROADCAST_LIMIT_SETTING
from newsdesk.operators.tagging import Gazetteer
from newsdesk.plans.maintenance import retag
from newsdesk.plans.store import Store
from newsdesk.schemas import ENTITY_LABELS, GAZETTEER, HEADLINES
from newsdesk.sources import headline_table
from tests.rows import make_timestamp, make_df, headline, table, collect_sorted_tuples


def make_headline_row(id, text, date=make_timestamp()):
    return headline(id, date=date, text=text)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def test_tagging_and_writing_share_one_shuffle_and_one_sort(
    spark, store, gazetteer, monkeypatch
):
    plans, writer_cls = [], type(spark.range(0).write)
    original_parquet = writer_cls.parquet

    def capture_plan_and_write(self, path):
        plans.append(self._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(self, path)

    monkeypatch.setattr(writer_cls, "parquet", capture_plan_and_write)
    monkeypatch.setattr(headline_table, "MOST_DEALT_ROWS", 5)
    store.headlines.append(
        make_df(spark, HEADLINES, [make_headline_row(n, "Gent") for n in range(20)])
    )
    retag(store, gazetteer)
    assert "Exchange hashpartitioning(day" not in plans[-1]
    assert "Exchange hashpartitioning(id" not in plans[-1]
    assert (
        plans[-1].count("Exchange rangepartitioning") == plans[-1].count("Sort [") == 1
    )


def test_skewed_day_is_split_evenly_across_files(spark, store, gazetteer, monkeypatch):
    monkeypatch.setattr(headline_table, "MOST_DEALT_ROWS", 30)
    rows = [
        make_headline_row(n, "Gent", make_timestamp(days=n if n < 5 else 2))
        for n in range(100)
    ]
    retag(store, gazetteer, make_df(spark, HEADLINES, rows))
    rows_per_file = Counter(
        collect_sorted_tuples(store.headlines.read().select(input_file_name()))
    )
    assert (
        rows_per_file.total() == 100
        and max(rows_per_file.values()) <= 30
        and len(rows_per_file) <= 5 + 3
    )


@pytest.mark.parametrize("limit", ["0", "1000000"])
def test_rows_without_text_or_date_are_kept(spark, store, configure, limit):
    configure({BROADCAST_LIMIT_SETTING: limit})
    gazetteer = Gazetteer.index(table(spark, GAZETTEER.ddl, [("Gent", "GPE", "Gent")]))
    rows = [
        make_headline_row(1, None),
        make_headline_row(2, ""),
        make_headline_row(3, "Gent", None),
        make_headline_row(4, "Gent, Gent", make_timestamp(days=1)),
    ]
    source_df = make_df(spark, HEADLINES, rows)
    assert collect_sorted_tuples(
        retag(store, gazetteer, source_df), "id", "locations", "changed"
    ) == [
        (1, [], False),
        (2, [], False),
        (3, ["Gent"], True),
        (4, ["Gent", "Gent"], True),
    ]
    stored_df = store.headlines.read()
    assert collect_sorted_tuples(
        stored_df.drop(*ENTITY_LABELS)
    ) == collect_sorted_tuples(source_df.drop(*ENTITY_LABELS))


@pytest.mark.parametrize("id, n_compared", [(7, 2), (None, 0)])
def test_retag_merges_duplicate_ids_across_days(
    spark, store, gazetteer, id, n_compared
):
    rows = [
        make_headline_row(id, "Gent"),
        make_headline_row(id, "in Den Haag", make_timestamp(days=3)),
    ]
    assert (
        retag(store, gazetteer, make_df(spark, HEADLINES, rows)).count() == n_compared
    )
    assert collect_sorted_tuples(store.headlines.read(), "id", "locations") == [
        (id, ["Gent", "Den Haag"])
    ]


def test_empty_store_stays_empty(store, gazetteer):
    assert retag(store, gazetteer).isEmpty() and store.headlines.read().isEmpty()
