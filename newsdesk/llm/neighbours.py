"""Attach the next document's values to each document without a single-partition sort."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    explode,
    get,
    lead,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from newsdesk.llm.expressions import array_literal, uniform
from newsdesk.session import task_count

_TASK_BYTES = 128 * 1024 * 1024
# Range sizes vary, so each task gets several ranges to limit skew. Use more per task when there are
# few enough tasks for all of them to run concurrently.
_RANGES_PER_TASK = 4
_RANGES_PER_RUNNING_TASK = 32
_MAX_GUEST_SHARE = 0.05


def with_next_document(
    docs: DataFrame, add_features: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return ``doc_id, text``, the columns added by ``add_features``, and a ``next`` struct.

    ``next`` holds the next row's text and added columns. Rows are ordered by ``doc_id`` descending
    with nulls last, ties are broken by a hash of the text, and the last row wraps around to the
    first. Other input columns are ignored.

    Rows are range-partitioned on sampled ids. Each range's boundary row is also copied to the end
    of the previous range, flagged with ``is_guest``, so texts need only one shuffle and one
    ``add_features`` pass.
    """
    docs = docs.select(col("doc_id").cast("long"), "text")
    n_bytes = docs.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]
    parallelism = task_count(docs.sparkSession)
    n_partitions = max(parallelism, math.ceil(n_bytes / _TASK_BYTES))
    n_ranges = max(
        n_partitions * _RANGES_PER_TASK, parallelism * _RANGES_PER_RUNNING_TASK
    )
    boundaries = _compute_range_boundaries(docs, n_ranges)
    boundary_ids = array_literal(boundaries, "bigint")
    range_index = aggregate(
        array_literal(
            [1 << bit for bit in reversed(range(len(boundaries).bit_length()))], "int"
        ),
        lit(0),
        lambda idx, step: when(
            get(boundary_ids, idx + step) >= col("doc_id"), idx + step
        ).otherwise(idx),
    )
    range_index = when(col("doc_id").isNull(), len(boundaries) - 1).otherwise(
        range_index
    )
    is_boundary = col("doc_id").eqNullSafe(boundary_ids[col("range")])
    copy_flags = when(is_boundary, lit([0, 1])).otherwise(lit([0]))
    sort_keys = ["is_guest", col("doc_id").desc_nulls_last(), "text_hash"]
    sorted_docs = (
        docs.withColumns({"range": range_index, "text_hash": xxhash64("text")})
        .withColumn("is_guest", explode(copy_flags))
        .withColumn("range", pmod(col("range") - col("is_guest"), len(boundaries)))
        .repartition(n_partitions, "range")
        .sortWithinPartitions("range", *sort_keys)
    )
    with_features = add_features(sorted_docs)
    value_cols = ["text", *with_features.columns[len(sorted_docs.columns) :]]
    next_values = lead(struct(*value_cols)).over(
        Window.partitionBy("range").orderBy(*sort_keys)
    )
    with_next = with_features.withColumn("next", next_values)
    return with_next.filter("is_guest = 0").select("doc_id", *value_cols, "next")


def _compute_range_boundaries(docs: DataFrame, n_ranges: int) -> list[int | None]:
    """Return the maximum id and about ``n_ranges`` sampled ids, in descending order.

    Returns ``[None]`` if there are no non-null ids.
    """
    ids = docs.select("doc_id").dropna()
    n_ids, max_id = ids.agg(count("*"), F.max("doc_id")).collect()[0]
    sample_fraction = min(n_ranges / max(n_ids, 1), _MAX_GUEST_SHARE)
    sampled_ids = (
        ids.filter(uniform("doc_id") < sample_fraction).distinct().limit(2 * n_ranges)
    )
    return sorted(
        {max_id, *(doc_id for (doc_id,) in sampled_ids.collect())}, reverse=True
    )
