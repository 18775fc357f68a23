"""Import and export queries for a dataset directory. Each function takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsdesk.schemas import HEADLINES, LEGACY_HEADLINES, OUTLET_FILES
from newsdesk.session import new_work_folder_path
from newsdesk.sources.csv_tree import read_packed_outlet_lists
from newsdesk.sources.dataset import read_table, repartition_small_input
from newsdesk.sources.flat_csv import read_flat_headlines, write_flat_headlines
from newsdesk.sources.jdbc import Database


def scan_csv_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all delivered CSV outlet lists into one DataFrame, with each row's source file path."""
    return read_packed_outlet_lists(read_table(spark, data_dir, OUTLET_FILES))


def export_flat_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the headlines as CSV files and read them back."""
    output_dir = new_work_folder_path(spark, "flat-headlines")
    write_flat_headlines(
        repartition_small_input(read_table(spark, data_dir, HEADLINES)), output_dir
    )
    return read_flat_headlines(spark, output_dir)


def database_round_trip(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Write the legacy headlines to a database (the session's by default) and read them back."""
    database = database or Database.of_session(spark)
    database.create_table(LEGACY_HEADLINES)
    database.append_new(read_table(spark, data_dir, LEGACY_HEADLINES), LEGACY_HEADLINES)
    return database.read(LEGACY_HEADLINES)
