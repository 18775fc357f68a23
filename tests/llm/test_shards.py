"""Test that cross-shard aggregation is correct for any hop count and keeps batches large."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from newsdesk.llm import shards
from newsdesk.llm.shards import CENSUS, SHARD_BYTES, Sharding, cogroup_by_shard
from newsdesk.llm.words import mix_hash64


@pytest.mark.parametrize(("fan_out", "n_hops"), [(4096, 1), (5, 2), (3, 3)])
def test_global_counts_are_correct_with_skewed_keys(
    spark, monkeypatch, fan_out, n_hops
):
    monkeypatch.setattr(shards, "MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(shards, "task_count", lambda _: 20)
    numbers = spark.range(6000)
    sharding = Sharding.plan(numbers, 0, SHARD_BYTES)
    value = when(col("id") % 3 == 0, 7).otherwise(col("id") * col("id") % 9001)
    df = numbers.select(sharding.shard_of("id"), value.alias("value"))

    def count_local_values(shard):
        return sharding.tally(mix_hash64(shard["value"].to_numpy().astype(np.uint64)))

    def attach_global_counts(shard, responses):
        counts = sharding.outcome(CENSUS, count_local_values(shard), responses)[
            "counts"
        ]
        return pa.table({"value": shard["value"], "n": counts})

    result = cogroup_by_shard(
        df,
        sharding.ask(CENSUS, df, count_local_values),
        attach_global_counts,
        "value long, n long",
    )
    result = result.collect()
    expected = Counter(row.value for row in result)
    assert len(result) == 6000 and all(row.n == expected[row.value] for row in result)
    assert sharding.n_hops == n_hops


def test_shuffle_batches_stay_large_for_100_tb_input(spark):
    sharding = Sharding.plan(spark.range(0), 100 * 10**12, SHARD_BYTES)
    hashes = mix_hash64(np.arange(650_000, dtype=np.uint64))
    batches = sharding._forward(CENSUS, sharding.tally(hashes), 20_000_000, hop=1)
    assert sharding.n_hops == 2 and len(hashes) / batches.num_rows > 200
