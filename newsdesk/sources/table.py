"""Parquet tables with atomic batch commits.

    <path>/version=<n>/segment=<n>/batch=<n>-<label>/[day=<date>/]part-*.parquet

Spark writes a batch under ``<path>/_staging``, which readers skip, and a single rename commits it.
A job that fails while writing therefore leaves the table unchanged. The latest version folder is an
ordinary partitioned dataset that any Parquet reader can open. Nothing is overwritten or deleted.

When a segment is full, its small batches are compacted into one under ``<path>/_merged``. The next
segment starts with a manifest of the few folders that hold all earlier rows, so a job lists one
segment and opens few files, regardless of how many batches have been committed.

A table requires a single writer and a file system with atomic folder renames. To guard against
accidentally overlapping runs, a write that depends on the table's rows is rejected if the table
has changed since it was read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, split

from newsdesk.functions.times import calendar_day
from newsdesk.operators.ranking import last_per_group
from newsdesk.schemas import TableSpec
from newsdesk.sources.files import FileSystem

BATCHES_PER_SEGMENT = 16
# Batches of at least this size are excluded from segment compaction.
LARGE_BATCH_BYTES = 256 * 1024 * 1024
# Below this size, aggregating in a single task is faster than shuffling.
ONE_TASK_BYTES = 8 * 1024 * 1024

_MERGED = "_merged/"
_EARLIER_BATCHES = "_earlier_batches"
_OBSERVERS_BY_PATH: dict[str, list[Callable[[], None]]] = {}


class ConcurrentWrite(RuntimeError):
    """Another job modified the table concurrently. Nothing was committed; retry the job."""


class Snapshot(NamedTuple):
    """A table's state. ``batches`` lists its non-overlapping data folders, oldest first."""

    version: int = 0
    segment: int = 0
    batches: tuple[str, ...] = ()

    @property
    def labels(self) -> list[str]:
        """Batch labels. A compacted batch keeps its latest input's label for replay detection."""
        return [batch_name(folder).partition("-")[2] for folder in self.batches]

    @property
    def numbers(self) -> list[int]:
        return [int(batch_name(folder).partition("-")[0]) for folder in self.batches]

    @property
    def version_folder(self) -> str:
        return f"version={self.version:06d}"

    @property
    def segment_folder(self) -> str:
        return f"{self.version_folder}/segment={self.segment:06d}"

    def next_folder(self, label: str) -> str:
        return f"{self.segment_folder}/batch={max(self.numbers, default=0) + 1:09d}-{label}"


class Table:
    """An append-only table in the folder ``<root>/<spec.name>``."""

    parquet_options: Mapping[str, str] = {}

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        max_batches: int = BATCHES_PER_SEGMENT,
    ) -> None:
        self.spark = spark
        self.spec = spec
        self.path = f"{root}/{spec.name}"
        self.max_batches = max_batches
        self._files = FileSystem(spark, self.path)

    @property
    def observers(self) -> list[Callable[[], None]]:
        """Callbacks invoked whenever this process commits to the table's path."""
        return _OBSERVERS_BY_PATH.setdefault(self._files.qualified(self.path), [])

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest version that has at least one batch."""
        for name in reversed(self._files.names(self.path, "version=")):
            latest = self._last_segment(int(name.removeprefix("version=")))
            folder = f"{self.path}/{latest.segment_folder}"
            earlier = (
                self._files.lines(f"{folder}/{_EARLIER_BATCHES}")
                if latest.segment
                else []
            )
            current = [
                f"{latest.segment_folder}/{batch}"
                for batch in self._files.names(folder, "batch=")
            ]
            if earlier or current:
                return latest._replace(batches=(*earlier, *current))
            if self._files.names(f"{self.path}/{name}", "batch="):
                raise RuntimeError(
                    f"this table predates segments; move its batches into {folder}"
                )
        return Snapshot()

    def exists(self) -> bool:
        return bool(self.snapshot().batches)

    def create(self) -> None:
        """Create the table if it does not exist, writing one empty file with its schema."""
        if self.exists():
            return
        staging_path = self._new_staging_folder()
        self._no_rows().write.parquet(
            f"{staging_path}/day=1970-01-01" if self.spec.day_of else staging_path
        )
        self.publish(staging_path, "create")

    def labels(self) -> list[str]:
        return self.snapshot().labels

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes are not visible in the returned DataFrame."""
        return self._resolve(self.read_with_partitions())

    def read_with_partitions(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Read ``folders`` (default: all batches), including ``batch`` and any ``day`` column."""
        paths_by_base: dict[str, list[str]] = {}
        for folder in self.snapshot().batches if folders is None else folders:
            paths_by_base.setdefault(folder.partition("/segment=")[0], []).append(
                f"{self.path}/{folder}"
            )
        reader = self.spark.read.schema(self._schema)
        scans = [
            reader.option("basePath", f"{self.path}/{base}").parquet(*paths)
            for base, paths in paths_by_base.items()
        ]
        return reduce(DataFrame.union, scans or [reader.parquet()])

    def read_appended(self) -> DataFrame:
        """Read all rows with their original batch ``label``. This lists every batch folder."""
        snapshot = self.snapshot()
        folders = [f"{snapshot.version_folder}/segment=*"] if snapshot.batches else []
        rows = self.read_with_partitions(folders)
        return rows.select(*self.spec.columns, split("batch", "-", 2)[1].alias("label"))

    def read_batches(self, *labels: str) -> DataFrame:
        """Read the rows appended under ``labels``. This is cheap for batches not yet compacted."""
        snapshot = self.snapshot()
        batch_labels = zip(snapshot.batches, snapshot.labels)
        matched = {
            folder: label
            for folder, label in batch_labels
            if label in labels and _MERGED not in folder
        }
        if set(matched.values()) != set(labels):
            return self.read_appended().filter(col("label").isin(*labels)).drop("label")
        return self.read_with_partitions(list(matched)).select(*self.spec.columns)

    def read_stream(self, version: int) -> DataFrame:
        """Stream one table version: its existing rows, followed by each appended batch."""
        folder = f"{self.path}/{Snapshot(version).version_folder}"
        return (
            self.spark.readStream.schema(self._schema)
            .parquet(folder)
            .select(*self.spec.columns)
        )

    def append(
        self, rows: DataFrame, label: str = "append", based_on: Snapshot | None = None
    ) -> Snapshot:
        """Append rows as one batch, matching columns by name.

        If the rows were checked against a snapshot, pass it as ``based_on`` to detect conflicts.
        """
        return self.publish(self.stage(rows), label, based_on)

    def append_once(
        self, rows: DataFrame, label: str, based_on: Snapshot | None = None
    ) -> bool:
        """Append unless a recent batch has this label, as on a replay. Return True if appended."""
        based_on = based_on or self.snapshot()
        if label in based_on.labels:
            return False
        self.append(rows, label, based_on)
        return True

    def replace(
        self, rows: DataFrame, label: str = "replace", based_on: Snapshot | None = None
    ) -> None:
        """Start a new version that holds only ``rows``, which may derive from the old version."""
        based_on = based_on or self.snapshot()
        self._publish_version(self.stage(rows), label, based_on)

    def compact(self) -> None:
        """Rewrite the whole table as one batch, in a new version."""
        snapshot = self.snapshot()
        if len(snapshot.batches) > 1 or snapshot.segment:
            self._compact(snapshot)

    def stage(self, rows: DataFrame) -> str:
        """Write rows to a staging folder that is hidden from readers, and return its path."""
        staging_path = self._new_staging_folder()
        columns = self.spec.columns.items()
        typed_df = rows.selectExpr(
            *[f"CAST(`{name}` AS {sql_type})" for name, sql_type in columns]
        )
        if self.spec.day_of:
            # Rebalancing avoids small files and spreads a skewed day across several writers.
            # Sorting by key lets key-range scans skip most Parquet pages.
            rebalanced_df = typed_df.withColumn(
                "day", calendar_day(self.spec.day_of)
            ).hint("rebalance", "day")
            sorted_df = rebalanced_df.sortWithinPartitions("day", *self.spec.key)
            sorted_df.write.options(**self.parquet_options).partitionBy("day").parquet(
                staging_path
            )
        else:
            typed_df.write.parquet(staging_path)
        return staging_path

    def read_staged(self, staging_path: str) -> DataFrame:
        rows = (
            self.spark.read.schema(self.spec.ddl)
            .parquet(staging_path)
            .select(*self.spec.columns)
        )
        return self._in_one_task_if_small(rows, [staging_path])

    def publish(
        self, staging_path: str, label: str, based_on: Snapshot | None = None
    ) -> Snapshot:
        """Commit a folder returned by :meth:`stage` as the table's next batch."""
        before = self._unchanged_since(based_on)
        self._reveal(staging_path, before.next_folder(label))
        after = before._replace(batches=(*before.batches, before.next_folder(label)))
        n_segment_batches = sum(
            folder.startswith(after.segment_folder) for folder in after.batches
        )
        return (
            self._start_segment(after)
            if n_segment_batches >= self.max_batches
            else after
        )

    @property
    def _schema(self) -> str:
        day_ddl = ", day date" if self.spec.day_of else ""
        return f"{self.spec.ddl}, segment string, batch string{day_ddl}"

    def _resolve(self, batches: DataFrame) -> DataFrame:
        """Resolve consecutive batches to their current rows. Append-only tables keep every row."""
        return batches.select(*self.spec.columns)

    def _compact(self, snapshot: Snapshot) -> None:
        staging_path = self.stage(
            self._resolve(self.read_with_partitions(snapshot.batches))
        )
        self._publish_version(staging_path, snapshot.labels[-1], snapshot)

    def _start_segment(self, snapshot: Snapshot) -> Snapshot:
        """Compact the trailing small batches and start a new segment.

        A batch from an earlier segment is included only if it is no larger than the newer batches
        combined.
        """
        manifest, n_bytes = list(snapshot.batches), 0
        while manifest:
            size = self._files.size(f"{self.path}/{manifest[-1]}")
            from_earlier_segment = not manifest[-1].startswith(snapshot.segment_folder)
            if size >= LARGE_BATCH_BYTES or (from_earlier_segment and size > n_bytes):
                break
            manifest.pop()
            n_bytes += size
        if small_batches := snapshot.batches[len(manifest) :]:
            manifest.append(_MERGED + snapshot.next_folder(snapshot.labels[-1]))
            rows = self._resolve(self.read_with_partitions(small_batches)).hint(
                "rebalance"
            )
            self._files.move(self.stage(rows), f"{self.path}/{manifest[-1]}")
        next_snapshot = snapshot._replace(
            segment=snapshot.segment + 1, batches=tuple(manifest)
        )
        staging_path = self._new_staging_folder()
        self._files.write_lines(f"{staging_path}/{_EARLIER_BATCHES}", manifest)
        self._unchanged_since(snapshot)
        self._files.move(staging_path, f"{self.path}/{next_snapshot.segment_folder}")
        return next_snapshot

    def _last_segment(self, version: int) -> Snapshot:
        """Find the last segment by exponential search, relying on contiguous segment numbers."""
        last, step = Snapshot(version), 1
        while step:
            candidate = Snapshot(version, last.segment + step)
            exists = self._files.exists(f"{self.path}/{candidate.segment_folder}")
            last, step = (candidate, 2 * step) if exists else (last, step // 2)
        return last

    def _publish_version(
        self, staging_path: str, label: str, based_on: Snapshot
    ) -> None:
        next_snapshot = Snapshot(self._unchanged_since(based_on).version + 1)
        self._reveal(staging_path, next_snapshot.next_folder(label))

    def _reveal(self, staging_path: str, folder: str) -> None:
        self._files.move(staging_path, f"{self.path}/{folder}")
        for callback in self.observers:
            callback()

    def _unchanged_since(self, expected: Snapshot | None) -> Snapshot:
        current = self.snapshot()
        if expected not in (None, current):
            raise ConcurrentWrite(f"{self.path} changed while this job was running")
        return current

    def _in_one_task_if_small(self, rows: DataFrame, paths: Sequence[str]) -> DataFrame:
        return (
            rows.coalesce(1)
            if sum(map(self._files.size, paths)) < ONE_TASK_BYTES
            else rows
        )

    def _new_staging_folder(self) -> str:
        return f"{self.path}/_staging/{uuid.uuid4().hex}"

    def _no_rows(self) -> DataFrame:
        columns = self.spec.columns.items()
        return self.spark.range(0).select(
            *[lit(None).cast(t).alias(name) for name, t in columns]
        )


class UpsertTable(Table):
    """A merge-on-read table in which the latest batch's row supersedes older rows with its key.

    An append is therefore an upsert whose cost scales with the batch size, not the table size.
    """

    def newest(self, history_df: DataFrame) -> DataFrame:
        """Deduplicate rows from :meth:`read_with_partitions`, keeping the latest for each key."""
        return last_per_group(history_df, self.spec.key, ["batch"]).select(
            *self.spec.columns
        )

    def _resolve(self, batches: DataFrame) -> DataFrame:
        return self.newest(batches)


def batch_name(folder: str) -> str:
    """Extract the ``batch`` partition value from a folder path."""
    return folder.rpartition("/batch=")[2]
