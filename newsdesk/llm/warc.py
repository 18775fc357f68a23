"""Write pages to WARC 1.1 archives and read archives of any size in parallel.

Each record is a separate gzip member. A read task is assigned a byte range, finds the first member
that starts in it (see :mod:`newsdesk.llm.gzip_members`) and reads every member that starts before
the range ends. Archives are therefore splittable across any number of tasks without an index.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    nullif,
    octet_length,
    sequence,
    sha2,
)
from pyspark.sql.pandas.types import from_arrow_schema

from newsdesk.llm.gzip_members import GzipMembers
from newsdesk.llm.task_files import (
    Batches,
    create_unique_file,
    open_file,
    read_manifest,
    write_files,
)
from newsdesk.operators.lookup import Lookup
from newsdesk.session import task_count

ARCHIVE_BYTES = 1 << 30
SPLIT_BYTES = 16 * 1024 * 1024
MIN_REVISIT_BYTES = 100

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "n_bytes": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)

_MANIFEST_SCHEMA = "name string, length long"
_BATCH_BYTES = 4 * 1024 * 1024
_BLANK_LINE = b"\r\n\r\n"
_VERSION_PREFIX = b"WARC/1."


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per ``page_id, url, html`` row, dated ``captured_at`` (default: now).

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id becomes a response record and the rest become revisit records that refer to it. Ids
    are stored in the ``Page-ID`` and ``Refers-To-Page`` headers.

    Null html becomes an empty payload and a null url becomes ``about:blank``. Rows that share the
    smallest id are all responses. A page with a null id can be a revisit, but not the target of
    one. Other columns are ignored, and empty input produces a manifest with no archives.
    """
    captured_at_utc = (captured_at or datetime.now(timezone.utc)).astimezone(
        timezone.utc
    )
    date = captured_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Batches, output_dir: str) -> Batches:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for first_row in rows:
            name, stream = create_unique_file(output_dir, ".warc.gz")
            with stream:
                length = stream.write(_build_warcinfo_record(name, date))
                for page in chain([first_row], rows):
                    length += stream.write(_page_record(page, date))
                    if length >= archive_bytes:
                        break
            yield pa.RecordBatch.from_pylist([{"name": name, "length": length}])

    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    digest = sha2(payload, 256).alias("digest")
    hashed_pages = pages.select(col("page_id").cast("long"), "url", payload, digest)
    originals = Lookup.of(
        hashed_pages.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), count("*").alias("n_pages"))
        .where("n_pages > 1")
        .drop("n_pages")
    )
    records = originals.join_to(hashed_pages, ["digest"], "left")
    records = records.withColumn("original", nullif("original", "page_id"))
    write_files(records, folder, write_partition, _MANIFEST_SCHEMA)


def list_committed_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``path, length`` for each archive that :func:`write_archives` committed to a folder."""
    return read_manifest(spark, folder, _MANIFEST_SCHEMA).select("path", "length")


def find_archives(spark: SparkSession, root: str) -> DataFrame:
    """Return ``path, length`` for all ``.warc.gz`` files under ``root``, e.g. raw crawler output."""
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.warc.gz")
    return reader.format("binaryFile").load(root).select("path", "length")


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read every record in the listed archives exactly once, regardless of ``split_bytes``.

    Returns the ``RECORD_SCHEMA`` columns followed by ``page_id`` and ``refers_to``. Keys in
    ``headers`` are lowercase. A revisit record has a null ``payload`` and reports the size and
    digest it declares for the original payload. A corrupt byte range produces a ``damaged`` row
    that spans it, and records outside that range are unaffected. A task buffers one record at a
    time while parsing, regardless of the size of the gzip member.
    """

    def read_splits(batches: Batches) -> Batches:
        records, n_bytes = [], 0
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            for record in _read_split_records(
                split["path"], split["start"], split["start"] + split_bytes
            ):
                records.append(record)
                n_bytes += record["n_bytes"] + len(record.get("payload", b""))
                if n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
                    records, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)

    split_starts = explode(sequence(lit(0), col("length") - 1, lit(split_bytes)))
    return (
        archives.where("length > 0")
        .select("path", split_starts.alias("start"))
        .repartitionByRange(task_count(archives.sparkSession), "path", "start")
        .mapInArrow(read_splits, from_arrow_schema(RECORD_SCHEMA))
        .withColumn("page_id", col("headers")["page-id"].try_cast("long"))
        .withColumn("refers_to", col("headers")["refers-to-page"].try_cast("long"))
    )


def _page_record(page: dict[str, Any], date: str) -> bytes:
    is_revisit = page["original"] is not None
    payload = page["payload"]
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(date, page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or NO_URL, safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(date, page["original"], page["digest"])
        headers["Refers-To-Page"] = page["original"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    return _build_record(
        headers,
        _serialize_headers("HTTP/1.1 200 OK", http_headers)
        + (b"" if is_revisit else payload),
    )


def _build_warcinfo_record(name: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date, name),
        "WARC-Date": date,
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    return _build_record(
        headers, b"software: newsdesk\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_record(headers: dict[str, Any], block: bytes) -> bytes:
    header_bytes = _serialize_headers(
        "WARC/1.1", {**headers, "Content-Length": len(block)}
    )
    return gzip.compress(header_bytes + block + _BLANK_LINE, compresslevel=6, mtime=0)


def _serialize_headers(start_line: str, headers: dict[str, Any]) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _record_id(*parts: object) -> str:
    """Derive a deterministic id from ``parts``, so a revisit can refer to another task's record.

    Falls back to a random id if any part is None.
    """
    record_uuid = (
        uuid.uuid4() if None in parts else uuid.uuid5(uuid.NAMESPACE_URL, repr(parts))
    )
    return f"<{record_uuid.urn}>"


def _read_split_records(path: str, start: int, end: int) -> Iterator[dict[str, Any]]:
    with open_file(path) as source:
        for offset, end_offset, content in GzipMembers(
            source, _VERSION_PREFIX
        ).owned_by(start, end):
            for record in _parse_records(content):
                yield {
                    "path": path,
                    "offset": offset,
                    "n_bytes": end_offset - offset,
                    **record,
                }


def _parse_records(content: Iterable[bytes]) -> Iterator[dict[str, Any]]:
    """Parse the records in a gzip member, buffering one record at a time.

    A member contains a single record unless several were compressed together.
    """
    buffer = bytearray()
    required_bytes = 0
    parsed_any = False
    for chunk in content:
        buffer += chunk
        while len(buffer) >= required_bytes and _BLANK_LINE in buffer:
            headers, block_offset = _parse_headers(buffer)
            length = (
                _parse_content_length(headers)
                if buffer.startswith(_VERSION_PREFIX)
                else None
            )
            if (
                required_bytes := block_offset + (length or 0) + len(_BLANK_LINE)
            ) > len(buffer):
                break
            if length is None or not buffer.startswith(
                _BLANK_LINE, block_offset + length
            ):
                yield {"record_type": "damaged"}
                return
            yield _extract_record_fields(
                headers, bytes(buffer[block_offset : block_offset + length])
            )
            del buffer[:required_bytes]
            required_bytes, parsed_any = 0, True
    if buffer or not parsed_any:
        yield {"record_type": "damaged"}


def _extract_record_fields(headers: dict[str, str], block: bytes) -> dict[str, Any]:
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload_offset = _parse_headers(block) if is_http else ({}, 0)
    record = {
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri"),
        "headers": headers,
    }
    if record["record_type"] == "revisit":
        digest = re.fullmatch(
            "sha256:([0-9a-f]{64})", headers.get("warc-payload-digest", "")
        )
        size = _parse_content_length(http_headers)
        return {**record, "payload_bytes": size, "payload_digest": digest and digest[1]}
    payload = block[payload_offset:]
    digest = hashlib.sha256(payload).hexdigest()
    return {
        **record,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def _parse_headers(content: bytes) -> tuple[dict[str, str], int]:
    """Return the headers between the start line and the first blank line, and the body offset."""
    end = content.find(_BLANK_LINE)
    if end < 0:
        return {}, 0
    unfolded = re.sub(r"\r\n[ \t]+", " ", content[:end].decode(errors="replace"))
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in fields}, end + len(
        _BLANK_LINE
    )


def _parse_content_length(headers: dict[str, str]) -> int | None:
    raw_length = headers.get("content-length", "")
    return int(raw_length) if re.fullmatch("[0-9]{1,18}", raw_length) else None
