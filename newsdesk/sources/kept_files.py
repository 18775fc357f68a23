"""Incremental ingestion from a read-only landing directory, using a ledger of processed files.

    <progress>/file_ledger/_loading/<label>    manifest of the files claimed by one load
    <progress>/file_ledger/version=...         manifests of all completed loads

Spark's file stream source lists all files on the driver and keeps their names in memory. Here the
listing runs on executors and an anti-join against the ledger finds new files, so the driver sees
only the current load's files. Listing cost still grows with the directory unless it is archived.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index

from newsdesk.operators.lookup import hint_shuffle_join
from newsdesk.operators.staging import materialize_and_measure
from newsdesk.schemas import TableSpec
from newsdesk.session import task_count, unless_set
from newsdesk.sources.files import FileSystem, resolve_arrow_path
from newsdesk.sources.landing import (
    HIDDEN_PATH_PATTERN,
    LandedFormat,
    cycle_order,
    new_label,
    read_landed,
)
from newsdesk.sources.table import Table

FILE_LEDGER = TableSpec(
    "file_ledger", {"path": "string", "n_bytes": "bigint", "modified_ns": "bigint"}
)
_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "n_bytes": pa.int64(), "modified_ns": pa.int64()}
)
# Without this setting, Spark launches one task per input path just to get the file size.
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


class ReadOnlyLandingFolder:
    """A read-only landing directory at ``root``, with its file ledger stored in ``progress``.

    Files are identified by path, size and modification time, with no age cutoff, so a replaced file
    is reloaded. A file may be deleted once its load has completed.
    With ``files_per_load``, a backlog is split at cycle boundaries into loads of about that size.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        progress: str,
        file_format: LandedFormat = "timelines",
        files_per_load: int | None = None,
    ) -> None:
        self.spark = spark
        self.root = FileSystem(spark, root).qualified(root)
        self.file_format = file_format
        self.files_per_load = files_per_load
        self.ledger = Table(spark, progress, FILE_LEDGER)
        self._files = FileSystem(spark, progress)
        self._loading = f"{self.ledger.path}/_loading"
        if self._files.qualified(self.ledger.path).startswith(f"{self.root}/"):
            raise ValueError("the ledger must lie outside the landing folder")

    def claims(self) -> Iterator[str]:
        """Claim the currently unprocessed files one load at a time, yielding each load's label.

        Claims interrupted by a crash are replayed first, with the same label and files.
        """
        yield from self._files.names(self._loading)
        ledger_df = hint_shuffle_join(self.ledger.read())
        join_keys = list(FILE_LEDGER.columns)
        new_files_df, metrics = materialize_and_measure(
            list_files(self.spark, self.root).join(ledger_df, join_keys, "left_anti")
        )
        for manifest_df in self._portions(new_files_df) if metrics["n_rows"] else []:
            label = new_label()
            self._files.move(
                self.ledger.stage(manifest_df.hint("rebalance")), self._claimed(label)
            )
            yield label

    def read(self, label: str) -> DataFrame:
        """Read a claim's records, each with the full ``path`` of its source file."""
        manifest_df = self.ledger.read_staged(self._claimed(label))
        paths = [row.path for row in manifest_df.select("path").collect()]
        with unless_set(
            self.spark, {_LISTING_PARALLELISM_SETTING: str(task_count(self.spark))}
        ):
            return read_landed(self.spark, self.root, self.file_format, paths)

    def finish(self, label: str) -> None:
        """Atomically commit a claim's files to the ledger."""
        self.ledger.publish(self._claimed(label), label)

    def _claimed(self, label: str) -> str:
        return f"{self._loading}/{label}"

    def _portions(self, new_files_df: DataFrame) -> Iterator[DataFrame]:
        """Yield each load's files in cycle order, collecting only one count per cycle."""
        if not self.files_per_load:
            yield new_files_df
            return
        cycle_col = substring_index("path", "/", 1)
        counts = dict(new_files_df.groupBy(cycle_col).count().collect())
        cycles = []
        n_files = 0
        for cycle in sorted(counts, key=cycle_order):
            cycles.append(cycle)
            n_files += counts.pop(cycle)
            if n_files >= self.files_per_load or not counts:
                yield new_files_df.filter(cycle_col.isin(cycles))
                cycles, n_files = [], 0


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List fully written files under a qualified ``root`` as ``path, n_bytes, modified_ns``.

    One task lists the root, then its subdirectories are listed in parallel. Paths are relative.
    """
    root_df = spark.range(1, numPartitions=1).select(lit("").alias("path"))
    is_visible = ~col("path").rlike(HIDDEN_PATH_PATTERN.pattern)
    return (
        root_df.mapInArrow(partial(_list_entries, root, False), FILE_LEDGER.ddl)
        .filter(is_visible)
        .repartition(spark.sparkContext.defaultParallelism, "path")
        .mapInArrow(partial(_list_entries, root, True), FILE_LEDGER.ddl)
        .filter(is_visible)
    )


def _list_entries(
    root: str, to_any_depth: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List each directory's direct children, or all its files recursively if ``to_any_depth``.

    An input path that is a file yields its own entry.
    """
    filesystem, base_path = resolve_arrow_path(root)
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        path_info = filesystem.get_file_info(posixpath.join(base_path, path))
        selector = FileSelector(
            path_info.path, allow_not_found=to_any_depth, recursive=to_any_depth
        )
        rows = [
            dict(
                zip(
                    _LISTING_SCHEMA.names,
                    (posixpath.relpath(info.path, base_path), info.size, info.mtime_ns),
                )
            )
            for info in (
                [path_info] if path_info.is_file else filesystem.get_file_info(selector)
            )
            if info.is_file or not to_any_depth
        ]
        yield pa.RecordBatch.from_pylist(rows, _LISTING_SCHEMA)
