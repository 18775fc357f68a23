"""Incremental ingestion from a landing directory, archiving files once they are loaded.

    <root>/cycle_no=7/account=a/file                     landed
    <root>/_loading/<label>/cycle_no=7/account=a/file    claimed by one load
    <archive>/<label>/cycle_no=7/account=a/file          loaded

A file's location is its only state. By contrast, Spark's file stream source tracks every file name
it has seen, and its archiving lags by one batch and is not retried on failure. Files are only
renamed to paths that do not exist yet, so they are never modified, overwritten or deleted.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import suppress
from datetime import datetime, timezone
from itertools import chain
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from newsdesk.functions.text import percent_decode
from newsdesk.schemas import LANDED_POSTS, LANDING_ORDER
from newsdesk.sources.files import FileSystem
from newsdesk.sources.timelines import read_timeline_files, read_timelines

LandedFormat = Literal["timelines", "parquet"]

_LOADING_DIR = "_loading"
# Paths that Spark readers ignore, which writers therefore use for in-progress files.
HIDDEN_PATH_PATTERN = re.compile(r"(^|/)(\.|_[^/=]*(/|$))|\._COPYING_$")
_SUCCESS_MARKER = "/_SUCCESS"
_GLOB_METACHARACTERS = re.compile(r"[\\{}\[\]*?]")


class Landing(Protocol):
    """A source that assigns each landed file to exactly one load, even across restarts."""

    def claims(self) -> Iterator[str]:
        """Yield the labels of pending loads. Each must be finished before requesting the next."""

    def read(self, label: str) -> DataFrame:
        """Read a claim's records, each with the ``path`` of its source file."""

    def finish(self, label: str) -> None:
        """Mark a claim's records as stored so that its files are not reprocessed."""


def read_landed(
    spark: SparkSession,
    base_dir: str,
    file_format: LandedFormat,
    relative_paths: Sequence[str] = (),
) -> DataFrame:
    """Read landed records with their source ``path``, limited to ``relative_paths`` if given."""
    files = [
        _GLOB_METACHARACTERS.sub(r"\\\g<0>", f"{base_dir}/{name}")
        for name in relative_paths
    ]
    if file_format == "timelines":
        lines_df = (
            read_timeline_files(spark, files)
            if files
            else read_timelines(spark, [base_dir])
        )
        return lines_df.withColumn("path", percent_decode(col(f"{LANDING_ORDER}.path")))
    reader = spark.read.schema(LANDED_POSTS.ddl)
    posts_df = (
        reader.option("basePath", base_dir).parquet(*files)
        if files
        else reader.parquet(base_dir)
    )
    path_col = percent_decode(col("_metadata.file_path")).alias("path")
    return posts_df.select(*LANDED_POSTS.columns, path_col)


class LandingFolder:
    """A landing directory at ``root``. Loaded files move to ``archive`` on the same file system.

    With ``files_per_load``, a backlog is split at cycle boundaries into loads of about that size.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        archive: str,
        file_format: LandedFormat = "timelines",
        files_per_load: int | None = None,
    ) -> None:
        self.spark = spark
        self._files = FileSystem(spark, root)
        self.root, self.archive = self._files.qualified(root), self._files.qualified(
            archive
        )
        self.file_format = file_format
        self.files_per_load = files_per_load
        self._gathered = self._claimed("gathering")
        shorter_path, longer_path = sorted(
            [f"{self.root}/", f"{self.archive}/"], key=len
        )
        if longer_path.startswith(shorter_path):
            raise ValueError(
                "the landing folder and the archive must not hold one another"
            )

    def claims(self) -> Iterator[str]:
        """Claim the currently pending files one load at a time, yielding each load's label.

        Claims interrupted by a crash are replayed first, with the same label and files. Files are
        staged and then labeled in a single rename, so a crash cannot split them across two loads.
        """
        yield from self._files.names(f"{self.root}/{_LOADING_DIR}", "landed-")
        for entries in chain(self._portions(), [[]]):
            for entry in entries:
                # If a path was staged before a crash and has landed again, defer the new copy.
                with suppress(FileExistsError):
                    self._files.move(
                        f"{self.root}/{entry}", f"{self._gathered}/{entry}"
                    )
            if self._files.exists(self._gathered):
                label = new_label()
                self._files.move(self._gathered, self._claimed(label))
                yield label

    def read(self, label: str) -> DataFrame:
        """Read a claim's records. ``path`` is the file's eventual location within the archive."""
        df = read_landed(self.spark, self._claimed(label), self.file_format)
        return df.withColumn("path", substring_index("path", f"/{_LOADING_DIR}/", -1))

    def finish(self, label: str) -> None:
        """Archive all of a claim's files in a single rename."""
        self._files.move(self._claimed(label), f"{self.archive}/{label}")

    def _claimed(self, label: str) -> str:
        return f"{self.root}/{_LOADING_DIR}/{label}"

    def _portions(self) -> Iterator[list[str]]:
        """Yield the paths to move for each load, in cycle order.

        Cycle directories move whole to avoid leaving empty ones behind. Files move individually
        only if the cycle is partially staged or the poller may still be writing to it (it is the
        latest cycle or contains a hidden file).
        """
        cycles = [
            name
            for name in self._files.names(self.root)
            if not HIDDEN_PATH_PATTERN.search(name)
        ]
        cycles.sort(key=cycle_order)
        entries, n_files = [], 0
        for cycle in cycles:
            absolute_paths = sorted(self._files.files_under(f"{self.root}/{cycle}"))
            paths = [path.removeprefix(f"{self.root}/") for path in absolute_paths]
            paths = [path for path in paths if not path.endswith(_SUCCESS_MARKER)]
            visible_paths = [
                path for path in paths if not HIDDEN_PATH_PATTERN.search(path)
            ]
            is_partly_staged = self._files.exists(f"{self._gathered}/{cycle}")
            entries += (
                visible_paths
                if cycle == cycles[-1] or visible_paths != paths or is_partly_staged
                else [cycle]
            )
            n_files += len(visible_paths)
            if self.files_per_load and n_files >= self.files_per_load:
                yield entries
                entries, n_files = [], 0
        if n_files:
            yield entries


def new_label() -> str:
    """Generate a unique, chronologically sortable label without checking the archive."""
    return f"landed-{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:6]}"


def cycle_order(name: str) -> tuple[int, str]:
    """Return a numeric sort key that orders ``cycle_no=9`` before ``cycle_no=10``."""
    match = re.search(r"=(-?\d+)$", name)
    return int(match[1]) if match else 0, name
