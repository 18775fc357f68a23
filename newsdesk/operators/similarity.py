"""Cosine similarity between sparse profiles, using block matrix multiplication.

A self-join on feature would produce a row for every pair of owners of every feature. Instead, the
owner-by-feature matrix is split into blocks of bounded size that tasks multiply pairwise. A feature
shared by all owners then adds just one matrix column, and only sums per owner pair are emitted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)

from newsdesk.operators.lookup import Lookup
from newsdesk.operators.staging import materialize_and_measure
from newsdesk.session import task_count

OWNERS_PER_BLOCK = 256
FEATURES_PER_BLOCK = 20_000

_PRODUCT_SCHEMA = "a string, b string, n_shared bigint, dot double"


def cosine_similarities(profiles: DataFrame) -> DataFrame:
    """Compute ``a, b, n_shared, similarity``, with ``a < b``, from ``owner, feature, weight`` rows.

    Owners and features are strings, and weights are positive. Owner pairs with no shared feature
    are omitted.
    """
    profiles, metrics = materialize_and_measure(
        profiles,
        n_owners=approx_count_distinct("owner"),
        n_features=approx_count_distinct("feature"),
    )
    n_bands = max(math.ceil(metrics["n_owners"] / OWNERS_PER_BLOCK), 1)
    n_tasks = task_count(profiles.sparkSession)
    n_slices = math.ceil(
        max(metrics["n_features"] / FEATURES_PER_BLOCK, 2 * n_tasks / n_bands**2)
    )
    blocks = profiles.select(
        "*",
        pmod(xxhash64("feature"), n_slices).alias("slice"),
        pmod(xxhash64("owner"), n_bands).alias("band"),
        explode(sequence(lit(0), lit(n_bands - 1))).alias("partner"),
    ).withColumns(
        {"low": least("band", "partner"), "high": greatest("band", "partner")}
    )
    block_key = ["low", "high", "slice"]
    grouped = blocks.repartition(n_tasks, *block_key).groupBy(*block_key)
    products = grouped.applyInPandas(_multiply, _PRODUCT_SCHEMA)
    pairs = products.groupBy(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).agg(F.sum("n_shared").alias("n_shared"), F.sum("dot").alias("dot"))
    squared_norms = Lookup.of(
        profiles.groupBy("owner").agg(F.sum(F.pow("weight", 2)))
    ).hinted()
    cosine = col("dot") / sqrt(col("square_a") * col("square_b"))
    return (
        pairs.join(squared_norms.toDF("a", "square_a"), "a")
        .join(squared_norms.toDF("b", "square_b"), "b")
        .select("a", "b", "n_shared", least(cosine, lit(1.0)).alias("similarity"))
    )


def _multiply(key: Sequence[int], cells: pd.DataFrame) -> pd.DataFrame:
    """Compute partial dot products between two bands of owners over one feature slice."""
    low, high, _ = key
    row_idx, owners = pd.factorize(cells["owner"])
    col_idx, features = pd.factorize(cells["feature"])
    matrix = np.zeros((len(owners), len(features)))
    matrix[row_idx, col_idx] = cells["weight"]
    left, right = (np.unique(row_idx[cells["band"] == band]) for band in (low, high))
    indicator = (matrix > 0).astype(np.float32)
    n_shared = indicator[left] @ indicator[right].T
    dot_products = matrix[left] @ matrix[right].T
    i, j = np.nonzero(np.triu(n_shared, 1) if low == high else n_shared)
    return pd.DataFrame(
        {
            "a": owners[left[i]],
            "b": owners[right[j]],
            "n_shared": n_shared[i, j].astype(np.int64),
            "dot": dot_products[i, j],
        }
    )
