"""Read datasets: directories with each table as ``<name>.parquet`` or in the store layout."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from newsdesk.schemas import HEADLINES, TableSpec
from newsdesk.sources.headline_table import HeadlineTable
from newsdesk.sources.table import Table

ROW_ORIGIN_COLUMNS = ("row_index", "file_path")


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read one table of a dataset with its declared schema."""
    table = Table(spark, data_dir, spec)
    if table.exists():
        return table.read()
    return spark.read.schema(spec.ddl).parquet(f"{data_dir}/{spec.name}.parquet")


def read_headlines_covering_day(
    spark: SparkSession, data_dir: str, day: date, zone: str
) -> DataFrame:
    """Read a superset of one local day's headlines, pruning partitions when reading a store."""
    table = HeadlineTable(spark, data_dir)
    if (snapshot := table.snapshot()).batches:
        return table.read_around(day, zone, snapshot)
    return read_table(spark, data_dir, HEADLINES)


def with_row_origin(df: DataFrame) -> DataFrame:
    """Add ``ROW_ORIGIN_COLUMNS`` as a surrogate key for Parquet rows with no natural key.

    Unlike a generated ID, this key is stable across task retries.
    """
    return df.select("*", *[f"_metadata.{column}" for column in ROW_ORIGIN_COLUMNS])


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across all cores before expensive per-row work.

    Inputs with at least one file per core, or more than one split per core, are returned unchanged,
    so the shuffle is limited to what a single wave of tasks can read.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = len(df.inputFiles()) < n_cores and df.rdd.getNumPartitions() <= n_cores
    return df.repartition(n_cores) if is_small else df
