"""Read outlet lists from CSV files in nested directories or from a table of file contents."""

from __future__ import annotations

import posixpath
import urllib.parse
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_remove,
    col,
    from_csv,
    lit,
    nullif,
    posexplode,
    regexp_extract_all,
    replace,
    split,
    when,
)

from newsdesk.functions.text import percent_decode
from newsdesk.schemas import OUTLETS
from newsdesk.session import new_work_folder_path
from newsdesk.sources.files import FileSystem, resolve_arrow_path

# Spark skips files with these prefixes, and decompresses or skips files with these suffixes.
_HIDDEN_PREFIXES = ("_", ".")
_SPECIAL_SUFFIXES = (
    ".gz",
    ".gzip",
    ".bz2",
    ".deflate",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
    "_",
)
_ESCAPE_MARKER = "+"


def read_outlet_lists(
    spark: SparkSession,
    paths: Sequence[str],
    quote: str = "'",
    columns: Sequence[str] = tuple(OUTLETS.columns),
) -> DataFrame:
    """Read every file with ``.csv`` in its name under ``paths`` as ``path`` plus ``columns``.

    The first line of each file is a header. Fields are read by position and are not trimmed. Empty
    or missing fields and non-integer ``outlet_id`` values become null. Files that Spark skips
    because a path component starts with ``_`` or ``.`` are read directly on the executors.
    """
    files = _scan_files(spark, paths)
    if hidden_paths := [
        path for root in paths for path in _find_hidden_csv_files(spark, root)
    ]:
        hidden_df = spark.createDataFrame(pa.table({"path": hidden_paths}))
        files = files.union(hidden_df.mapInArrow(_read_file_contents, files.schema))
    return _parse_csv_files(files, quote, columns)


def read_packed_outlet_lists(
    files: DataFrame, quote: str = "'", columns: Sequence[str] = tuple(OUTLETS.columns)
) -> DataFrame:
    """Read outlet lists from a table of ``path, content`` rows, preserving the original paths.

    The executors stage the files in the shared directory, where Spark reads them. Names that Spark
    would skip, or that would allow path traversal, are escaped on disk.
    """
    spark = files.sparkSession
    staging_dir = new_work_folder_path(spark, "outlet-lists")
    fs = FileSystem(spark, staging_dir)
    fs.make_folder(staging_dir)
    files.select("path", "content").foreachPartition(
        partial(_unpack_files, fs.qualified(staging_dir))
    )
    escaped_path = split("path", f"/{posixpath.basename(staging_dir)}/", 2)[1]
    outlets = _parse_csv_files(_scan_files(spark, [staging_dir]), quote, columns)
    return outlets.withColumn(
        "path", percent_decode(replace(escaped_path, lit(_ESCAPE_MARKER)))
    )


def _scan_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read whole files as ``path, content`` rows, since multiline CSV is not splittable anyway."""
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.csv*")
    path = percent_decode(col("_metadata.file_path"))
    return (
        reader.text(list(paths), wholetext=True)
        .select(path, "value")
        .toDF("path", "content")
    )


def _parse_csv_files(files: DataFrame, quote: str, columns: Sequence[str]) -> DataFrame:
    """Parse CSV content, splitting records first as Spark allows one line ending style per file."""
    quote_re = rf"\x{{{ord(quote):x}}}"
    field_re = rf"(?:{quote_re}(?:[^{quote_re}]++|{quote_re}{quote_re})*+{quote_re}?+)?+(?:[^,\r\n]++|\r(?!\n))*+"
    records = regexp_extract_all(
        "content", lit(rf"({field_re}(?:,{field_re})*+)\r?\n?"), 1
    )
    schema = ", ".join(f"{name} string" for name in OUTLETS.columns)
    parsed = (
        files.select("path", posexplode(array_remove(records, "")))
        .filter("pos > 0")
        .select(
            "path",
            from_csv("col", schema, {"quote": quote, "escape": quote}).alias("row"),
        )
    )
    fields = {name: nullif(col("row")[name], lit("")) for name in OUTLETS.columns}
    raw_id = fields["outlet_id"]
    fields["outlet_id"] = when(raw_id.rlike(r"\A[+-]?\d+\z"), raw_id.try_cast("bigint"))
    return parsed.select("path", *[fields[name].alias(name) for name in columns])


def _find_hidden_csv_files(spark: SparkSession, root: str) -> Iterator[str]:
    fs = FileSystem(spark, root)
    for path in fs.files_under(root):
        *parent_dirs, name = path.removeprefix(f"{fs.qualified(root)}/").split("/")
        relative_parts = [name] if path == fs.qualified(root) else [*parent_dirs, name]
        if ".csv" in name and any(map(_is_hidden, relative_parts)):
            yield path


def _is_hidden(name: str) -> bool:
    """Return whether Spark treats ``name`` as hidden. Partition directories are exempt."""
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


def _read_file_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch["path"].to_pylist():
            fs, fs_path = resolve_arrow_path(path)
            with fs.open_input_stream(fs_path) as stream:
                content = stream.read().decode(errors="replace")
            yield pa.record_batch({"path": [path], "content": [content]})


def _unpack_files(folder: str, files: Iterable[Row]) -> None:
    fs, root = resolve_arrow_path(folder)
    for path, content in files:
        target = posixpath.join(root, *map(_escape_name, path.split("/")))
        fs.create_dir(posixpath.dirname(target))
        with fs.open_output_stream(target, compression=None) as stream:
            stream.write(content.encode())


def _escape_name(name: str) -> str:
    escaped = urllib.parse.quote(name, safe=" ")
    if (
        not name
        or name.startswith(_HIDDEN_PREFIXES)
        or name.lower().endswith(_SPECIAL_SUFFIXES)
    ):
        return f"{_ESCAPE_MARKER}{escaped}{_ESCAPE_MARKER}"
    return escaped
