"""File operations using the Hadoop FileSystem API, portable to any file system Spark can read."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import closing
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def names(self, directory: str, prefix: str = "") -> list[str]:
        """List sorted entry names starting with ``prefix``; empty if the directory is missing."""
        if not self.exists(directory):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        )
        return sorted(name for name in names if name.startswith(prefix))

    def files_under(self, path: str) -> Iterator[str]:
        """Recursively yield the absolute paths of all files, including hidden files."""
        for status in self._fs.listStatus(self._path(path)):
            entry_path = status.getPath().toString()
            yield from (
                self.files_under(entry_path) if status.isDirectory() else [entry_path]
            )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def size(self, directory: str) -> int:
        return self._fs.getContentSummary(self._path(directory)).getLength()

    def lines(self, path: str) -> list[str]:
        with closing(self._fs.open(self._path(path))) as stream:
            return stream.readAllBytes().decode().splitlines()

    def write_lines(self, path: str, lines: Iterable[str]) -> None:
        """Write a small text file, failing if it already exists."""
        with closing(self._fs.create(self._path(path), False)) as stream:
            stream.write("\n".join(lines).encode())

    def make_folder(self, directory: str) -> None:
        self._fs.mkdirs(self._path(directory))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        target_path = self._path(target)
        if self._fs.exists(target_path):
            raise FileExistsError(target)
        self._fs.mkdirs(target_path.getParent())
        if not self._fs.rename(self._path(source), target_path):
            raise OSError(f"could not move {source} to {target}")


def resolve_arrow_path(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path, since Python workers cannot use the Hadoop API."""
    uri = quote(qualified_path, safe="/:@").replace("s3a://", "s3://", 1)
    return fs.FileSystem.from_uri(uri)
