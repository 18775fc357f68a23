"""Tests for the physical plan properties that the jobs need to scale on a large cluster."""

import contextlib
import io
import re

import pytest
from pyspark.sql.functions import explode, lit, sequence

from newsdesk.catalog import QUERIES
from newsdesk.operators.constraints import split_known_keys
from newsdesk.operators.decode import decode_lines
from newsdesk.operators.enrich import enrich_posts
from newsdesk.operators.lookup import BROADCAST_LIMIT_SETTING, Lookup
from newsdesk.operators.ranking import first_per_group
from newsdesk.schemas import FETCHED_POSTS, HEADLINES, LANDED_POSTS
from newsdesk.sources.dataset import read_table


@pytest.fixture
def plan(configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df):
        with contextlib.redirect_stdout(io.StringIO()) as output:
            df.explain()
        return output.getvalue()

    return explain


def test_decoding_parses_each_line_once_without_shuffle_or_python_udf(
    spark, awkward_dir, plan
):
    plan_text = plan(
        decode_lines(read_table(spark, awkward_dir, LANDED_POSTS)).filter(
            "reason IS NULL"
        )
    )
    assert plan_text.count("parseJson") == 1
    assert "Exchange" not in plan_text and "Python" not in plan_text


def test_tagging_reuses_deduplication_shuffle(spark, awkward_dir, gazetteer, plan):
    posts = first_per_group(
        read_table(spark, awkward_dir, FETCHED_POSTS), ["id"], ["cycle_no"]
    )
    plan_text = plan(enrich_posts(posts, gazetteer))
    assert (
        plan_text.count("Exchange hashpartitioning(id")
        == plan_text.count("FileScan")
        == 1
    )
    assert plan_text.count("BroadcastHashJoin") == 2 and "Python" not in plan_text


def test_deduplication_runs_before_join_with_existing_ids(spark, awkward_dir, plan):
    posts = first_per_group(
        read_table(spark, awkward_dir, FETCHED_POSTS), ["id"], ["cycle_no"]
    )
    for split_df in split_known_keys(
        posts, read_table(spark, awkward_dir, HEADLINES), ["id"]
    ):
        plan_text = plan(split_df)
        assert plan_text.index("SortMergeJoin") < plan_text.index("partial_min_by")


def test_daily_report_pushes_down_date_filter_and_prunes_columns(
    spark, awkward_dir, plan
):
    plan_text = plan(QUERIES["daily_country_report"](spark, awkward_dir))
    assert "GreaterThanOrEqual(date," in plan_text and "LessThan(date," in plan_text
    assert "ReadSchema: struct<account:string,date:timestamp>" in plan_text


def test_exploded_rows_are_not_broadcast_based_on_size_estimate(spark, configure, plan):
    configure({BROADCAST_LIMIT_SETTING: "100"})
    facts = spark.range(1).select(explode(sequence("id", lit(10_000))).alias("id"))
    large_lookup = Lookup.of(spark.range(1000))
    for joined_df in (
        large_lookup.join_to(facts, ["id"]),
        facts.join(large_lookup.hinted(), "id"),
    ):
        assert "SortMergeJoin [id" in plan(joined_df)


@pytest.mark.parametrize(
    "name",
    [
        "top_entities_by_country_week",
        "top_hashtags_by_week",
        "top_headlines_by_day",
        "trending_entities",
    ],
)
def test_rankings_apply_partial_window_group_limit_before_shuffle(
    spark, awkward_dir, plan, name
):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan(QUERIES[name](spark, awkward_dir))
    )
