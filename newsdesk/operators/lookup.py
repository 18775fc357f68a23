"""Join strategy selection based on measured table sizes.

Spark's own estimate scales the size of compressed files and ignores rows added by ``explode``, so
it can try to broadcast a multi-gigabyte table. Any join side that grows with the data is therefore
either measured as a :class:`Lookup` or hinted with :func:`hint_shuffle_join`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, StringType, StructField

from newsdesk.operators.staging import materialize, materialize_and_measure
from newsdesk.session import task_count

BROADCAST_LIMIT_SETTING = "spark.newsdesk.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
BYTES_PER_FIELD = 16

# Skewed keys are split into salt buckets, sized so that this many hold an average task's rows.
_SALT_BUCKETS_PER_TASK = 4


@dataclass(frozen=True)
class Lookup:
    """A lookup table with about one row per key, and a size bound that sets the join strategy."""

    rows: DataFrame
    n_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> Lookup:
        """Eagerly materialize ``df`` and measure its size."""
        materialized, metrics = materialize_and_measure(
            df, n_bytes=estimate_total_bytes(df)
        )
        return cls(materialized, metrics["n_bytes"])

    @property
    def is_small(self) -> bool:
        conf = self.rows.sparkSession.conf
        limit = conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
        return self.n_bytes <= int(limit)

    def named(self, *columns: str) -> Lookup:
        return Lookup(self.rows.toDF(*columns), self.n_bytes)

    def join_to(
        self,
        facts: DataFrame,
        key: Sequence[str],
        how: Literal["inner", "left", "left_semi", "left_anti"] = "inner",
        sizes: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``facts`` to this table, broadcasting it if small and salting skewed keys otherwise.

        Detecting skew takes an extra pass over the key columns of ``facts``, unless ``sizes`` is
        given. It must hold the key columns followed by a weight proportional to each key's row count.
        """
        if self.is_small:
            return facts.join(broadcast(self.rows), list(key), how)
        sizes = facts.select(*key, lit(1)) if sizes is None else sizes
        skewed_keys = broadcast(_find_skewed_keys(sizes.toDF(*key, "count"), key))

        def with_bucket_count(df: DataFrame) -> DataFrame:
            joined = df.withColumn("key_hash", _key_hash(key)).join(
                skewed_keys, "key_hash", "left"
            )
            return joined.select(
                *df.columns, coalesce("n_pieces", lit(1)).alias("n_pieces")
            )

        # Salting by input partition ID spreads even identical rows and is stable across retries.
        fact_salt = pmod(spark_partition_id(), "n_pieces")
        all_salts = explode(sequence(lit(0), col("n_pieces") - 1))
        salted = with_bucket_count(facts).withColumn("salt", fact_salt).drop("n_pieces")
        replicated = (
            with_bucket_count(self.rows).withColumn("salt", all_salts).drop("n_pieces")
        )
        return salted.join(hint_shuffle_join(replicated), [*key, "salt"], how).drop(
            "salt"
        )

    def hinted(self) -> DataFrame:
        """Return the table with a broadcast hint if it is small, or a shuffle join hint otherwise.

        Use this for fixed-size tables and for joins in which no key can be skewed.
        """
        return broadcast(self.rows) if self.is_small else hint_shuffle_join(self.rows)


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge hint to one side of a join so that neither side is broadcast."""
    return df.hint("merge")


def estimate_total_bytes(df: DataFrame) -> Column:
    """Return an aggregate that estimates the in-memory size of ``df``. It is 0 only if empty."""

    def variable_bytes(field: StructField) -> Column:
        if isinstance(field.dataType, StringType):
            return zeroifnull(octet_length(field.name))
        if isinstance(field.dataType, AtomicType):
            return lit(0)
        return zeroifnull(octet_length(to_json(field.name)))

    fields = df.schema.fields
    return zeroifnull(
        F.sum(sum(map(variable_bytes, fields), lit(BYTES_PER_FIELD * len(fields))))
    )


def _find_skewed_keys(sizes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return ``key_hash, n_pieces`` for keys that need more than one salt bucket.

    There are always fewer such keys than buckets, regardless of the input row count.
    """
    total_buckets = _SALT_BUCKETS_PER_TASK * task_count(sizes.sparkSession)
    counts = sizes.groupBy(_key_hash(key).alias("key_hash")).agg(
        F.sum("count").alias("count")
    )
    n_buckets = ceil(
        col("count") / counts.agg(F.sum("count")).scalar() * total_buckets
    ).cast("int")
    return materialize(
        counts.select("key_hash", n_buckets.alias("n_pieces")).filter("n_pieces > 1")
    )


def _key_hash(key: Sequence[str]) -> Column:
    """Hash the join key as strings, so equal keys match across different integer widths."""
    return xxhash64(*[col(column).cast("string") for column in key])
