"""Not-null and unique-key constraint checks, which Parquet does not enforce on write."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    lit,
    struct,
    to_json,
    when,
    zeroifnull,
)

from newsdesk.operators.lookup import hint_shuffle_join
from newsdesk.operators.staging import materialize
from newsdesk.schemas import TableSpec


class ConstraintViolation(ValueError):
    """Raised when a batch violates a table constraint. None of the batch is written."""


def has_null_required(required: Sequence[str]) -> Column:
    return reduce(or_, (col(column).isNull() for column in required), lit(False))


def find_null_violations(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return rows with a null in a required column, listing those columns in ``missing``."""
    null_columns = [when(col(column).isNull(), column) for column in required]
    return df.filter(has_null_required(required)).withColumn(
        "missing", array_compact(array(*null_columns))
    )


def find_duplicate_keys(
    df: DataFrame, key: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return duplicate non-null keys, with ``n_rows`` and any ``extra_aggs``."""
    counts = (
        df.dropna(subset=key)
        .groupBy(*key)
        .agg(F.count("*").alias("n_rows"), *extra_aggs)
    )
    return counts.filter(col("n_rows") > 1)


def split_known_keys(
    df: DataFrame, existing: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows whose key is stored already, and the others."""
    keys = hint_shuffle_join(existing.select(*key))
    return df.join(keys, list(key), "left_semi"), df.join(keys, list(key), "left_anti")


def flag_known_keys(
    df: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add ``is_known``: whether the row's key is in ``existing``, whose keys must be unique."""
    keys = hint_shuffle_join(existing.select(*key, lit(True).alias("is_known")))
    return df.join(keys, list(key), "left").fillna({"is_known": False})


def materialize_and_validate(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, int]:
    """Materialize a batch before :func:`check_constraints`, so the rows written match those checked."""
    materialized = materialize(df.select(*spec.columns))
    return materialized, check_constraints(materialized, spec)


def check_constraints(df: DataFrame, spec: TableSpec) -> int:
    """Count rows in a single pass, raising on a null required value or a duplicate key."""
    null_aggs = [
        count_if(col(name).isNull()).alias(f"no_{name}") for name in spec.required
    ]
    per_key = df.groupBy(*spec.key).agg(F.count("*").alias("n_rows"), *null_aggs)
    key_json = to_json(struct(*spec.key)) if spec.key else lit(None)
    is_duplicate = (col("n_rows") > 1) & ~has_null_required(spec.key)
    n_rows, duplicate_key, *n_nulls = per_key.agg(
        zeroifnull(F.sum("n_rows")),
        F.min(when(is_duplicate, key_json)),
        *[F.sum(f"no_{name}") for name in spec.required],
    ).collect()[0]
    if null_counts := {
        name: count for name, count in zip(spec.required, n_nulls) if count
    }:
        raise ConstraintViolation(
            f"{spec.name}: rows without a required value: {null_counts}"
        )
    if duplicate_key:
        raise ConstraintViolation(f"{spec.name}: repeated key, such as {duplicate_key}")
    return n_rows
