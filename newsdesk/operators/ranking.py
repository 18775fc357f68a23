"""Select the first, last or top-k rows per group without shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, max_by, min_by, row_number, struct


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep each group's first row by ``order_by``. A task shuffles at most one row per group."""
    return _one_per_group(min_by, df, group_by, order_by)


def last_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep each group's last row by ``order_by``. A task shuffles at most one row per group."""
    return _one_per_group(max_by, df, group_by, order_by)


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Keep each group's first ``k`` rows by ``order_by`` and add a 1-based ``rank_no``.

    For ``k`` up to 1000, Spark also applies the limit in each task before the shuffle.
    """
    rank_no = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank_no", rank_no).filter(col("rank_no") <= k)


def _one_per_group(
    agg_fn: Callable[[Column, Column], Column],
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    values = struct(*[column for column in df.columns if column not in group_by])
    aggregated = df.groupBy(*group_by).agg(
        agg_fn(values, struct(*order_by)).alias("picked")
    )
    return aggregated.select(*group_by, "picked.*").select(*df.columns)
