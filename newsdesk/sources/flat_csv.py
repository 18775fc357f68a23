"""Read and write headlines as CSV, for tools that support neither arrays nor Parquet."""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from newsdesk.functions.times import format_iso8601
from newsdesk.operators.flat_form import flatten_list_columns
from newsdesk.schemas import LEGACY_HEADLINES

FLAT_HEADLINES = replace(
    LEGACY_HEADLINES,
    name="flat_headlines",
    columns={**LEGACY_HEADLINES.columns, "date": "string"},
)

# Multiline CSV is not splittable, so cap each file at a size suitable for a single task.
ROWS_PER_FILE = 500_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # Defaults to the NUL character, which the reader would then drop from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_flat_headlines(headlines: DataFrame, output_dir: str) -> None:
    """Export headlines to a new directory, with arrays as strings and dates in ISO-8601.

    Nulls are written as empty fields and empty strings as ``""``, as PostgreSQL's ``COPY`` expects.
    """
    flat_df = flatten_list_columns(headlines).withColumn(
        "date", format_iso8601(col("date"))
    )
    writer = flat_df.select(*FLAT_HEADLINES.columns).write.option(
        "maxRecordsPerFile", ROWS_PER_FILE
    )
    writer.csv(output_dir, **_CSV_OPTIONS)


def read_flat_headlines(spark: SparkSession, input_dir: str) -> DataFrame:
    # Empty fields are always read as null, but so is any field matching nullValue, which by
    # default includes "". A random sentinel keeps empty strings distinct from nulls.
    return spark.read.csv(
        input_dir,
        schema=FLAT_HEADLINES.ddl,
        multiLine=True,
        nullValue=uuid.uuid4().hex,
        **_CSV_OPTIONS,
    )
