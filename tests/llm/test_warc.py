import gzip
import hashlib
import random
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from pyspark import TaskContext

from newsdesk.llm import warc
from newsdesk.llm.gzip_members import MAGIC, GzipMembers
from newsdesk.operators.lookup import BROADCAST_LIMIT_SETTING
from tests.llm.corpus import collect_row_counts, generate_text, add_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"


def make_gzip_member(block, level=6):
    header = (
        f"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length:\r\n {len(block)}\r\n\r\n"
    )
    return gzip.compress(header.encode() + block + b"\r\n\r\n", level)


def read_in_splits(archive, split_bytes):
    members = GzipMembers(pa.BufferReader(archive), b"WARC/1.")
    starts = range(0, len(archive), split_bytes)
    split_members = (
        member
        for start in starts
        for member in members.owned_by(start, start + split_bytes)
    )
    return [
        (offset, stop, b"".join(content)) for offset, stop, content in split_members
    ]


def flip_byte(data, offset):
    """Corrupt the data by inverting the byte at ``offset``."""
    return data[:offset] + bytes([data[offset] ^ 0xFF]) + data[offset:][1:]


@pytest.fixture(scope="module")
def members():
    """Synthetic records, some with gzip magic bytes, gzip files or whole archives as payloads."""
    rng = random.Random(3)
    plain = [make_gzip_member(rng.randbytes(rng.randrange(6000))) for _ in range(90)]
    decoy_payloads = [
        MAGIC * 50,
        gzip.compress(b"no record"),
        b"".join(plain[:3]),
        b"".join(plain[:60]),
    ]
    uncompressed = [make_gzip_member(payload, level=0) for payload in decoy_payloads]
    return [*plain[:40], *uncompressed, *plain[40:], uncompressed[2]]


@pytest.mark.parametrize("split", [997, 20_000, 70_000, 10**9])
def test_reads_each_member_once_and_skips_nested_members(members, split):
    actual = read_in_splits(b"".join(members), split)
    assert [content for _, _, content in actual] == [*map(gzip.decompress, members)]


def test_split_can_start_at_any_byte_offset():
    members = [make_gzip_member(bytes([n]) * n) for n in range(4)]
    assert len(read_in_splits(b"".join(members), 1)) == len(members)


@pytest.mark.parametrize("split", [997, 70_000, 10**9])
def test_reports_corrupt_members_and_continues_reading(members, split):
    # Corrupt two members: remove bytes from the middle of one and truncate the last.
    corrupted = [
        *members[:10],
        members[10][:30] + members[10][60:],
        *members[11:],
        members[0][:-9],
    ]
    actual = read_in_splits(b"".join(corrupted), split)
    assert [stop - offset for offset, stop, _ in actual] == [*map(len, corrupted)]
    assert [n for n, (_, _, content) in enumerate(actual) if not content] == [
        10,
        len(members),
    ]


@pytest.mark.parametrize("split", [997, 70_000, 10**9])
@pytest.mark.parametrize("damaged", [[100, 200], [300], [0, 2, 397], range(1, 398, 2)])
@pytest.mark.parametrize("at", [0, 50, -6])
def test_reads_all_valid_records_between_nearby_corrupt_members(split, damaged, at):
    valid = [make_gzip_member(generate_text(n, 60).encode()) for n in range(400)]
    corrupted = [
        flip_byte(data, at) if n in damaged else data for n, data in enumerate(valid)
    ]
    actual = read_in_splits(b"".join(corrupted)[:-20], split)
    expected = [
        b"" if n in [*damaged, 399] else gzip.decompress(valid[n]) for n in range(400)
    ]
    assert [content for _, _, content in actual] == expected


@pytest.mark.parametrize("n_nested", [3, 39])
@pytest.mark.parametrize("at", [0, 40, 5000, -6])
def test_skips_archive_nested_in_corrupt_record(members, n_nested, at):
    outer = make_gzip_member(b"".join(members[:n_nested]), level=0)
    corrupted = [members[1], flip_byte(outer, at), members[2], outer[:-900]]
    actual = read_in_splits(b"".join(corrupted), 20_000)
    assert [stop - offset for offset, stop, _ in actual] == [*map(len, corrupted)]


def test_reads_records_after_truncated_stored_block(members):
    corrupted = [
        make_gzip_member(bytes(9000), level=0)[:500],
        *members[:8],
        members[8][:-9],
    ]
    actual = read_in_splits(b"".join(corrupted), 10**9)
    assert [stop - offset for offset, stop, _ in actual] == [*map(len, corrupted)]


def test_multi_record_member_is_not_fully_loaded_into_memory(tmp_path):
    record = gzip.decompress(make_gzip_member(random.Random(1).randbytes(50_000)))
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(record * 800 + b"rest", 0))
    tracemalloc.start()
    records = warc._read_split_records(f"file:{tmp_path}/whole.warc.gz", 0, 1)
    type_counts = Counter(row["record_type"] for row in records)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert type_counts == {"resource": 800, "damaged": 1} and peak < 200 * len(record)


@pytest.mark.parametrize("broadcast_limit", ["1000000", "-1"])
def test_pages_round_trip_with_revisit_records_for_duplicates(
    spark, tmp_path, configure, broadcast_limit
):
    configure({BROADCAST_LIMIT_SETTING: broadcast_limit})
    common = generate_text("common", 50)
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    texts = [common if n % 3 == 0 else generate_text(n, 40) for n in range(60)]
    texts += [
        at_threshold,
        at_threshold,
        below_threshold,
        below_threshold,
        None,
        "",
        generate_text("long", 40_000),
    ]
    texts += ["\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"]
    rows = [(500 - n, f"https://example.org/{n}", text) for n, text in enumerate(texts)]
    rows += [
        rows[57],
        rows[0],
        (None, None, common),
        (7, "http://é.example/a b\r\nX: y", "odd"),
    ]
    pages = add_conflicting_columns(spark.createDataFrame(rows, PAGE_SCHEMA))
    warc.write_archives(pages, str(tmp_path), archive_bytes=3000)
    records = warc.read_archives(
        warc.list_committed_archives(spark, str(tmp_path)), split_bytes=700
    )

    expected = Counter()
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = min(
            other_id
            for other_id, _, text in rows
            if text == html and other_id is not None
        )
        is_revisit = len(payload) >= 100 and page_id != canonical_id
        record_fields = (
            ("revisit", canonical_id, None)
            if is_revisit
            else ("response", None, payload)
        )
        expected[
            page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record_fields
        ] += 1
    records = records.filter("record_type != 'warcinfo'")
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    ]
    assert collect_row_counts(records, *columns) == expected

    headers = {row.page_id: row.headers for row in records.collect()}
    assert headers[500]["warc-refers-to"] == headers[443]["warc-record-id"]
    assert headers[7]["warc-target-uri"] == "http://%C3%A9.example/a%20b%0D%0AX:%20y"


def test_task_retry_does_not_duplicate_records(spark, tmp_path, monkeypatch):
    original_page_record = warc._page_record

    def fail_first_attempt(page, date):
        if page["page_id"] == 40 and TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")
        return original_page_record(page, date)

    monkeypatch.setattr(warc, "_page_record", fail_first_attempt)
    pages = spark.range(60, numPartitions=2).selectExpr(
        "id page_id", "'u' url", "hex(id) html"
    )
    warc.write_archives(pages, str(tmp_path), archive_bytes=2000)
    archives = warc.list_committed_archives(spark, str(tmp_path))
    assert len(list(tmp_path.glob("*.warc.gz"))) > archives.count()
    records = warc.read_archives(archives).dropna(subset="page_id")
    assert collect_row_counts(records, "page_id") == collect_row_counts(
        pages, "page_id"
    )


def test_reads_crawler_output_without_manifest(spark, tmp_path, members):
    (tmp_path / "day").mkdir()
    (tmp_path / "day" / "split.warc.gz").write_bytes(b"".join(members) + b"cut off")
    concatenated = b"".join(map(gzip.decompress, members[:5]))
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(concatenated))
    records = warc.read_archives(
        warc.find_archives(spark, str(tmp_path)), split_bytes=9000
    )
    assert collect_row_counts(records, "record_type") == {
        ("resource",): len(members) + 5,
        ("damaged",): 1,
    }


def test_empty_input_produces_no_archive(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path))
    assert not warc.read_archives(
        warc.list_committed_archives(spark, str(tmp_path))
    ).count()
