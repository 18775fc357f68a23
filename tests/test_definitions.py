"""Check that each query with a SQL definition returns the same result as that SQL."""

import pytest

from newsdesk.catalog import QUERIES
from newsdesk.operators.lookup import BROADCAST_LIMIT_SETTING
from newsdesk.sql_definitions import load_definition, has_definition
from tests.awkward import generate_edge_case_tables, write_dataset
from tests.compare import assert_matches_sql

QUERIES_WITH_DEFINITIONS = [name for name in QUERIES if has_definition(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_query_matches_sql_on_sample_data(spark, data_root, name):
    data_dir = str(data_root / "sf0.001")
    assert_matches_sql(QUERIES[name](spark, data_dir), load_definition(name), data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_query_matches_sql_on_edge_cases_with_broadcast_disabled(
    spark, configure, awkward_dir, name
):
    configure(
        {BROADCAST_LIMIT_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), load_definition(name), awkward_dir
    )


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    tables = dict.fromkeys(generate_edge_case_tables(), [])
    return write_dataset(spark, tmp_path_factory.mktemp("empty"), tables)


@pytest.mark.parametrize(
    "name",
    [
        "append_checked",
        "approx_frequent_entities",
        "entity_centrality",
        "entity_communities",
        "headline_topics",
        "predict_headline_likes",
    ],
)
def test_queries_without_sql_definition_return_no_rows_for_empty_tables(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []
