"""Readers for polled timelines: JSON Lines files with one post per line, partitioned as
``cycle_no=<n>/account=<handle>``."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract_all,
    shiftleft,
    spark_partition_id,
    struct,
    try_element_at,
    xxhash64,
)

from newsdesk.functions.text import percent_decode
from newsdesk.operators.lookup import Lookup
from newsdesk.schemas import LANDING_ORDER

_SPLIT_KEY = ["path", "split_start"]


def read_timelines(spark: SparkSession, roots: Sequence[str]) -> DataFrame:
    """Read the timelines under one or more roots into a single DataFrame of landed lines."""
    scans = [
        _with_file_metadata(spark.read.text(root, recursiveFileLookup=True))
        for root in roots
    ]
    return reduce(DataFrame.unionByName, map(as_landed_lines, scans))


def read_timeline_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the given files in a single scan, without listing their folders."""
    return as_landed_lines(
        _with_file_metadata(spark.read.text(list(paths), recursiveFileLookup=True))
    )


def stream_timelines(spark: SparkSession, root: str, **options: str) -> DataFrame:
    """Stream the timelines under a root. Callers must apply :func:`as_landed_lines` per batch."""
    return _with_file_metadata(
        spark.readStream.options(**options).text(root, recursiveFileLookup=True)
    )


def as_landed_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_id`` and ``LANDING_ORDER`` to scanned lines, unless they already have an ID.

    Lines are ordered by file modification time, path and line number. Large files are read in
    splits whose starting line numbers are unknown, so a first pass counts the lines in each split.
    """
    if "line_id" in lines.columns:
        return lines
    index_in_partition = monotonically_increasing_id() - shiftleft(
        spark_partition_id().cast("long"), 33
    )
    indexed_df = lines.withColumn("in_task", index_in_partition)
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("path").orderBy("split_start")
    )
    split_offsets = (
        indexed_df.groupBy(*_SPLIT_KEY)
        .agg(count("*").alias("n_lines"), F.max("in_task").alias("last"))
        .select(*_SPLIT_KEY, (cumulative_lines - col("last")).alias("shift"))
        .withColumn("account", _extract_partition_value("account"))
        .withColumn("cycle_no", _extract_partition_value("cycle_no").cast("int"))
    )
    line_no = (col("in_task") + col("shift")).alias("line_no")
    return (
        Lookup.of(split_offsets)
        .join_to(indexed_df, _SPLIT_KEY, "left")
        .select(
            xxhash64("path", line_no).alias("line_id"),
            *["account", "cycle_no", "fetched_at", "payload"],
            struct("fetched_at", "path", line_no).alias(LANDING_ORDER),
        )
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        col("_metadata.file_modification_time").alias("fetched_at"),
        col("value").alias("payload"),
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split_start"),
    )


def _extract_partition_value(name: str) -> Column:
    """Parse a partition value from the path, since partition discovery fails before any file lands.

    Decode twice: the path is a URI, and the writer may also have escaped the value.
    """
    path = percent_decode(col("path"))
    values = regexp_extract_all(path, lit(f"/{name}=([^/]*)(?=/)"), 1)
    missing_error = raise_error(
        concat(path, lit(f" lies in no folder named {name}=..."))
    )
    return coalesce(percent_decode(try_element_at(values, lit(-1))), missing_error)
