"""Distributed exact quantiles per group. Spark's ``percentile`` holds a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, spark_partition_id, when

from newsdesk.operators.lookup import Lookup
from newsdesk.operators.staging import materialize


def exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return ``n_values`` and one quantile column per entry of ``probabilities`` for each group.

    Quantile q lies at position q * (n - 1) of the sorted non-null values, interpolated linearly.
    Grouping columns must not be null, and groups with no non-null values are omitted.

    The distinct values are range-partitioned into evenly sized slices. Cumulative counts identify
    the slices that contain a target position, and only those are sorted, each independently.
    """
    counts = (
        df.dropna(subset=value_col)
        .groupBy(*group_by, value_col)
        .agg(count("*").alias("n"))
    )
    # Range bounds are sampled, so materialize the slices to keep both reads consistent.
    partitioned = materialize(
        counts.repartitionByRange(*group_by, value_col).withColumn(
            "slice", spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*group_by)
    slice_stats = (
        partitioned.groupBy(*group_by, "slice")
        .agg(F.sum("n").alias("size"))
        .withColumn("n_values", F.sum("size").over(group_window))
        .withColumn(
            "start", F.sum("size").over(group_window.orderBy("slice")) - col("size")
        )
    )
    positions = {
        name: (col("n_values") - 1) * float(q) for name, q in probabilities.items()
    }
    contains_position = [
        (col("start") <= ceil(position))
        & (floor(position) < col("start") + col("size"))
        for position in positions.values()
    ]
    slice_window = Window.partitionBy(*group_by, "slice").orderBy(value_col)
    candidates = Lookup.of(slice_stats.filter(reduce(or_, contains_position))).join_to(
        partitioned, [*group_by, "slice"]
    )
    ranked = candidates.withColumn("end", col("start") + F.sum("n").over(slice_window))

    def value_at(index: Column) -> Column:
        return F.min(when(index < col("end"), col(value_col))).cast("double")

    def interpolate(position: Column) -> Column:
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * (position - floor(position))

    quantiles = [
        interpolate(position).alias(name) for name, position in positions.items()
    ]
    return ranked.groupBy(*group_by, "n_values").agg(*quantiles)
