"""Read and write binary files directly from Spark tasks, on any file system Arrow supports.

Each task attempt writes to unique file names and returns them as rows. Spark commits those rows as
the directory's *manifest*, so files from failed or duplicate attempts are never listed or read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from newsdesk.sources.files import FileSystem, resolve_arrow_path

MANIFEST = "manifest"

Batches = Iterator[pa.RecordBatch]


def write_files(
    df: DataFrame,
    directory: str,
    write_fn: Callable[[Batches, str], Batches],
    schema: str,
) -> None:
    """Write each partition to ``directory`` with ``write_fn`` and commit its rows as the manifest.

    ``write_fn`` must return each file's ``name``. Fails if the directory already has a manifest.
    """
    directory = FileSystem(df.sparkSession, directory).qualified(directory)

    def write_partition(batches: Batches) -> Batches:
        return write_fn(batches, directory)

    df.mapInArrow(write_partition, schema).write.parquet(f"{directory}/{MANIFEST}")


def read_manifest(spark: SparkSession, directory: str, schema: str) -> DataFrame:
    """Return the committed files in ``directory``, each with its fully qualified ``path``."""
    directory = FileSystem(spark, directory).qualified(directory)
    manifest_df = spark.read.schema(schema).parquet(f"{directory}/{MANIFEST}")
    return manifest_df.withColumn("path", concat(lit(f"{directory}/"), "name"))


def create_unique_file(directory: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a file unique to this task attempt and return its name and output stream."""
    name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"
    fs, path = resolve_arrow_path(directory)
    fs.create_dir(path)
    return name, fs.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=1 << 20
    )


def open_file(path: str) -> pa.NativeFile:
    fs, path = resolve_arrow_path(path)
    return fs.open_input_file(path)
