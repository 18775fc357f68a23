"""Locate the members of a concatenated gzip file, starting from any byte offset."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

MAGIC = b"\x1f\x8b\x08"

# Deflate writes incompressible data verbatim, in stored blocks of at most this many bytes. Each
# block is preceded by its length and the complement of that length (LEN and NLEN, 16 bits each).
_STORED_BLOCK_BYTES = 65_535
_STORED_HEADER_BYTES = 4
_TRAILER_BYTES = 8
_READ_BYTES = 1024 * 1024
_FEED_BYTES = 8 * 1024
# Members that decompress to more than this are validated first, then streamed in a second pass.
_MAX_BUFFERED_BYTES = 4 * 1024 * 1024
_GZIP_FORMAT = zlib.MAX_WBITS | 16


class GzipMembers:
    """Splittable reader for a gzip file in which each member's content starts with ``prefix``.

    A member is *valid* if its content starts with ``prefix`` and its checksum matches. A payload
    may itself be such a gzip file, so reading only starts at a *trusted* member: one that begins a
    chain of valid members reaching EOF or spanning more than the maximum stored block size. A
    nested file cannot satisfy this, because the enclosing block headers interrupt its chain.

    From there, every valid member is read. After corrupt data, reading resumes at the next valid
    member, unless it is nested in a stored block of the corrupt member.
    """

    def __init__(self, source: pa.NativeFile, prefix: bytes) -> None:
        self._source = source
        self._prefix = prefix
        self._size = source.size()
        self._window, self._window_start = b"", 0

    def owned_by(
        self, start: int, end: int
    ) -> Iterator[tuple[int, int, Iterable[bytes]]]:
        """Yield ``offset, stop, content`` for each member that belongs to a byte range.

        Reading runs from this range's first trusted member up to that of the next range, so
        adjacent ranges cover each byte exactly once. Content is returned in chunks of bounded size.
        A corrupt region has empty content and extends to the next readable member.
        """
        trusted_offsets = filter(self._is_trusted, self._candidates(start, end))
        offset = next(trusted_offsets, self._size) if start else 0
        while offset < self._size and (offset < end or not self._is_trusted(offset)):
            stop, content = self._member_at(offset) or (self._end_of_damage(offset), [])
            yield offset, stop, content
            offset = stop

    def _candidates(self, offset: int, end: int) -> Iterator[int]:
        """Yield each position in ``[offset, end)`` where the gzip magic bytes start."""
        while offset < min(end, self._size):
            magic_index = self._bytes_at(offset, _FEED_BYTES + len(MAGIC) - 1).find(
                MAGIC
            )
            if 0 <= magic_index < end - offset:
                yield offset + magic_index
            offset += magic_index + 1 if magic_index >= 0 else _FEED_BYTES

    def _is_trusted(self, start: int) -> bool:
        offset = start
        while offset < self._size and offset - start <= _STORED_BLOCK_BYTES:
            if not (member := self._member_at(offset)):
                return False
            offset, _ = member
        return True

    def _end_of_damage(self, corrupt_start: int) -> int:
        for offset in self._candidates(corrupt_start + 1, self._size):
            if self._member_at(offset) and (
                not self._is_nested(offset, corrupt_start) or self._is_trusted(offset)
            ):
                return offset
        return self._size

    def _is_nested(self, offset: int, corrupt_start: int) -> bool:
        """Return whether the member at ``offset`` is in a stored block after ``corrupt_start``.

        Arbitrary bytes can resemble a block header, so the data must decompress either up to the
        block's end or onward from it. A truncated block is rejected when its declared end falls
        inside a valid member.
        """
        scan_start = max(
            corrupt_start, offset - _STORED_BLOCK_BYTES - _STORED_HEADER_BYTES
        )
        data = np.frombuffer(
            self._bytes_at(scan_start, offset - scan_start), np.uint8
        ).astype(np.int64)
        lengths = data[:-1] | data[1:] << 8
        header_offsets = np.flatnonzero(
            lengths[:-2] + lengths[2:] == _STORED_BLOCK_BYTES
        )
        block_ends = (
            scan_start + header_offsets + _STORED_HEADER_BYTES + lengths[header_offsets]
        )
        for block_end in block_ends[block_ends > offset].tolist():
            if self._decodes_up_to(corrupt_start, block_end) or self._decodes_on_from(
                block_end
            ):
                members = filter(
                    None, map(self._member_at, self._candidates(offset, block_end))
                )
                if all(stop <= block_end for stop, _ in members):
                    return True
        return False

    def _decodes_up_to(self, start: int, end: int) -> bool:
        try:
            for _ in self._inflate(start, end):
                pass
        except (EOFError, zlib.error) as exc:
            return isinstance(exc, EOFError)
        return False

    def _decodes_on_from(self, offset: int) -> bool:
        """Return whether a gzip trailer or further deflate blocks start at ``offset``."""

        def is_trailer(start: int) -> bool:
            stop = start + _TRAILER_BYTES
            return stop == self._size or any(self._candidates(stop, stop + 1))

        decompressor = zlib.decompressobj(
            -zlib.MAX_WBITS, zdict=bytes(1 << zlib.MAX_WBITS)
        )
        lookahead = self._bytes_at(min(offset, self._size), _FEED_BYTES)
        try:
            decompressor.decompress(lookahead)
        except zlib.error:
            return is_trailer(offset)
        n_read = len(lookahead) - len(decompressor.unused_data)
        return (
            is_trailer(offset) or n_read == _FEED_BYTES or is_trailer(offset + n_read)
        )

    def _member_at(self, start: int) -> tuple[int, Iterable[bytes]] | None:
        """Return the end offset and content of the member at ``start``, or None if invalid."""
        buffer = bytearray()
        try:
            for chunk, stop in self._inflate(start, self._size):
                if len(buffer) <= _MAX_BUFFERED_BYTES:
                    buffer += chunk
                if not self._prefix.startswith(buffer[: len(self._prefix)]):
                    return None
        except (EOFError, zlib.error):
            return None
        if len(buffer) > _MAX_BUFFERED_BYTES:
            return stop, (chunk for chunk, _ in self._inflate(start, self._size))
        return (stop, [buffer]) if buffer.startswith(self._prefix) else None

    def _inflate(self, offset: int, end: int) -> Iterator[tuple[bytes, int]]:
        """Yield each decompressed chunk of a member with the file offset reached so far."""
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        while not decompressor.eof:
            if not (
                compressed := self._bytes_at(offset, min(_FEED_BYTES, end - offset))
            ):
                raise EOFError
            chunk = decompressor.decompress(compressed)
            offset += len(compressed) - len(decompressor.unused_data)
            yield chunk, offset

    def _bytes_at(self, offset: int, count: int) -> bytes:
        stop = min(offset + count, self._size)
        if offset < self._window_start or stop > self._window_start + len(self._window):
            self._window, self._window_start = (
                self._source.read_at(_READ_BYTES, offset),
                offset,
            )
        return self._window[offset - self._window_start : stop - self._window_start]
