"""Tests for decoding landed files, using synthetic input lines."""

from pyspark.sql.functions import lit, spark_partition_id

from newsdesk.plans.archive import load_claimed_files
from newsdesk.plans.load import LoadResult
from newsdesk.plans.store import Store
from newsdesk.schemas import HEADLINES
from newsdesk.sources.landing import LandingFolder
from tests.rows import make_timestamp, make_df


def test_decoding_is_balanced_across_cores_with_skewed_file_sizes(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    values = {
        "account": "krant",
        "cycle_no": 1,
        "fetched_at": make_timestamp(),
        "payload": "{",
    }
    for ids in (
        spark.range(500 * cores, numPartitions=1),
        spark.range(-cores, 0, 1, cores),
    ):
        lines = ids.toDF("line_id").withColumns(
            {name: lit(values[name]) for name in values}
        )
        lines.write.mode("append").parquet(f"{tmp_path}/landed")
    store = Store(spark, f"{tmp_path}/store")
    partition_sizes = []

    def record_partition_sizes(delivery, label):
        partition_ids = delivery.decoded.select(spark_partition_id().alias("task"))
        partition_sizes.extend(
            n for _, n in partition_ids.groupBy("task").count().collect()
        )
        return LoadResult(make_df(spark, HEADLINES, []), 0, store.headlines.snapshot())

    landing = LandingFolder(
        spark, f"{tmp_path}/landed", f"{tmp_path}/archive", "parquet"
    )
    load_claimed_files(store, landing, record_partition_sizes)
    assert sum(partition_sizes) == 501 * cores and max(partition_sizes) <= 501 + cores
