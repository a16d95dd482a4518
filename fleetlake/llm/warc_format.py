"""Encode WARC 1.1 records as gzip members, and read them from any byte offset of an archive."""

import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_BLANK_LINE = b"\r\n\r\n"
_VERSION_PREFIX = b"WARC/1."
_READ_BYTES = 1 << 14
_BUFFER_BYTES = 1 << 20

# Maximum size in bytes of a stored (uncompressed) deflate block.
_MAX_STORED_BLOCK = 65_535


class CorruptArchiveError(ValueError):
    """Raised when there is no valid record at an offset where one is expected."""


class WarcRecord(NamedTuple):
    """A record with its start and end offsets in the archive. Field names are lowercase."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes


def serialize_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, omitting fields whose value is ``None``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def parse_header(message: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC or HTTP header and return its fields and the remaining bytes."""
    header, _, body = message.partition(_BLANK_LINE)
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    field_parts = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in field_parts}, body


def build_gzip_member(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one record and compress it as a standalone gzip member."""
    header = serialize_header("WARC/1.1", {**fields, "Content-Length": len(block)})
    return zlib.compress(header + block + _BLANK_LINE, level=4, wbits=_GZIP_WBITS)


class WarcArchive:
    """Reader for an open ``.warc.gz`` file with one gzip member per record."""

    def __init__(self, file: pa.NativeFile, name: str):
        self._file = file
        self._name = name
        self._size = file.size()
        self._buffer, self._buffer_at = b"", 0

    def records(self, start: int, end: int) -> Iterator[WarcRecord]:
        """Yield the records that start in the byte range, even if they extend past its end.

        The reader of the next range would silently skip corrupt data at its start, so the offset
        where it should resume is validated here.
        """
        position = (
            next(filter(self._starts_records, self._magic_in(start, end)), None)
            if start
            else 0
        )
        if position is None:
            return
        while position < min(end, self._size):
            record = self._record_at(position)
            yield record
            position = record.end
        self._follow(position)

    def _starts_records(self, offset: int) -> bool:
        try:
            self._follow(offset)
        except CorruptArchiveError:
            return False
        return True

    def _follow(self, offset: int) -> None:
        """Validate consecutive records from ``offset``, far enough to rule out a false positive.

        A payload may itself be an archive, which deflate stores verbatim. Its nested records look
        valid, but their sequence breaks at the end of the stored block.
        """
        position = offset
        while position < self._size and position - offset <= _MAX_STORED_BLOCK:
            position = self._record_at(position).end

    def _magic_in(self, start: int, end: int) -> Iterator[int]:
        for window_start in range(start, end, _READ_BYTES):
            window = self._read(
                window_start, min(_READ_BYTES, end - window_start) + len(GZIP_MAGIC) - 1
            )
            index = -1
            while (index := window.find(GZIP_MAGIC, index + 1)) >= 0:
                yield window_start + index

    def _record_at(self, offset: int) -> WarcRecord:
        corrupt_error = CorruptArchiveError(
            f"No intact WARC record at byte {offset} of {self._name}"
        )
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        position = offset
        while not decompressor.eof:
            compressed = self._read(position, _READ_BYTES)
            position += len(compressed)
            try:
                content += decompressor.decompress(compressed)
            except zlib.error as error:
                raise corrupt_error from error
            if not compressed or not _VERSION_PREFIX.startswith(
                content[: len(_VERSION_PREFIX)]
            ):
                raise corrupt_error
        fields, body = parse_header(bytes(content))
        length = fields.get("content-length", "")
        is_complete = length.isdecimal() and body[int(length) :] == _BLANK_LINE
        if not is_complete or "warc-type" not in fields:
            raise corrupt_error
        return WarcRecord(
            offset,
            position - len(decompressor.unused_data),
            fields,
            body[: int(length)],
        )

    def _read(self, offset: int, length: int) -> bytes:
        end = min(offset + length, self._size)
        if offset < self._buffer_at or end > self._buffer_at + len(self._buffer):
            self._buffer, self._buffer_at = (
                self._file.read_at(_BUFFER_BYTES, offset),
                offset,
            )
        return self._buffer[offset - self._buffer_at : end - self._buffer_at]
