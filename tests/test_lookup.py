import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from newsdesk.operators.lookup import BROADCAST_LIMIT_SETTING, Lookup
from tests.rows import collect_sorted_tuples


@pytest.fixture(autouse=True)
def small_limits(configure):
    configure(
        {
            BROADCAST_LIMIT_SETTING: "1000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "16",
        }
    )


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows share one key and a third have a null key."""
    key = expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END").cast("int")
    return spark.range(9000, numPartitions=32).select(key.alias("key"))


@pytest.fixture
def values(spark):
    return spark.range(0, 9000, 2).select(
        col("id").alias("key"), F.hex("id").alias("value")
    )


def test_lookup_size_is_measured_in_bytes_not_rows(spark):
    assert Lookup.of(spark.range(10)).is_small
    assert not Lookup.of(
        spark.range(1).select(lit(["x" * 1000]).alias("texts"))
    ).is_small


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, values, how):
    joined = Lookup.of(values).join_to(facts, ["key"], how)
    assert collect_sorted_tuples(joined) == collect_sorted_tuples(
        facts.join(values, "key", how)
    )


def test_salted_join_spreads_hot_keys_across_partitions(facts, values):
    def get_max_partition_fraction(df):
        return (
            max(n for _, n in df.groupBy(spark_partition_id()).count().collect()) / 9000
        )

    assert get_max_partition_fraction(facts.join(values, "key", "left")) > 1 / 3
    assert (
        get_max_partition_fraction(Lookup.of(values).join_to(facts, ["key"], "left"))
        < 1 / 6
    )
