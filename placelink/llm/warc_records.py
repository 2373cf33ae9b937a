"""Read and write individual WARC records (ISO 28500), uncompressed or with one gzip member per record.

A record's headers are parsed first, and its content block is read lazily. In an uncompressed file, skipping a block
is a seek. A gzip member that declares its length in the ``sl`` extra field, as those written by this module do, is
skipped without being decompressed.
"""

from __future__ import annotations

import gzip
import io
import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

_GZIP_MAGIC = b"\x1f\x8b"

# A gzip header whose only extra field holds the member's compressed and uncompressed lengths.
_SIZED_HEADER = "<4s6x6sII"
_SIZED_HEADER_BYTES = struct.calcsize(_SIZED_HEADER)
_DEFLATED_WITH_EXTRA = _GZIP_MAGIC + b"\x08\x04"
_LENGTHS_FIELD = b"\x0c\x00sl\x08\x00"

_MAX_LINE_BYTES = 1 << 24
_INFLATE_CHUNK_BYTES = 1024
_CONTROL_CHARACTER = re.compile(r"[\x00-\x1f\x7f]")


class Block:
    """A record's content block. Unread bytes are skipped when the next record is requested."""

    def __init__(self, stream: BinaryIO, length: int) -> None:
        self._stream = stream
        self.unread = length

    def readline(self, limit: int) -> bytes:
        """Read the next line, up to ``limit`` bytes."""
        line = self._stream.readline(min(limit, self.unread))
        self.unread -= len(line)
        return line

    def read(self) -> bytes:
        """Read the rest of the block."""
        data = self._stream.read(self.unread)
        if len(data) < self.unread:
            raise EOFError("a record is cut short")
        self.unread = 0
        return data


class _GzipMember(io.RawIOBase):
    """A gzip member of known length, decompressed lazily as it is read."""

    def __init__(self, file: BinaryIO, length: int) -> None:
        self._file, self._unread = file, length
        self._inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail
            if not compressed:
                compressed = self._file.read(min(self._unread, len(buffer)))
                self._unread -= len(compressed)
            if decompressed := self._inflater.decompress(compressed, len(buffer)):
                buffer[: len(decompressed)] = decompressed
                return len(decompressed)
            if not compressed:
                raise EOFError("a record is cut short")
        return 0


def read_records(file: io.BufferedReader) -> Iterator[tuple[dict[str, str], Block]]:
    """Yield the headers (keyed by lowercase name) and content block of each record in a seekable file."""
    file_size = file.seek(0, io.SEEK_END)
    is_compressed = _read_bytes_at(file, 0, 2) == _GZIP_MAGIC
    offset = 0
    while length := _read_member_length(file, offset, file_size):
        file.seek(offset)
        if record := _next_record(
            io.BufferedReader(_GzipMember(file, length), _INFLATE_CHUNK_BYTES)
        ):
            yield record
        offset += length

    file.seek(offset)
    stream = gzip.GzipFile(fileobj=file, mode="rb") if is_compressed else file
    while record := _next_record(stream):
        yield record
        if unread := record[1].unread:
            stream.seek(unread - 1, io.SEEK_CUR)
            if not stream.read(1):
                raise EOFError("a record is cut short")


def read_head(stream: BinaryIO | Block) -> tuple[str, dict[str, str]]:
    """Parse the first non-empty line and the headers after it, joining folded lines and repeated headers."""
    raw_lines = iter(lambda: stream.readline(_MAX_LINE_BYTES), b"")
    lines = (line.decode(errors="replace").rstrip("\r\n") for line in raw_lines)
    start_line = next(filter(None, lines), "")
    headers = {}
    name = None
    for line in iter(lambda: next(lines, ""), ""):
        if line[0] in " \t" and name in headers:
            headers[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            value = value.strip(" \t")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return start_line, headers


def format_head(start_line: str, headers: Mapping[str, object]) -> bytes:
    """Serialize a start line and headers; the inverse of ``read_head``.

    Null headers are omitted, and control characters are percent-encoded.
    """
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
        "",
        "",
    ]
    return "\r\n".join(
        _CONTROL_CHARACTER.sub(lambda match: quote(match[0]), line) for line in lines
    ).encode()


def format_record(
    headers: Mapping[str, object], block: bytes, compression_level: int | None
) -> bytes:
    """Serialize a record as its own gzip member, or uncompressed if ``compression_level`` is None."""
    record = (
        format_head("WARC/1.1", {**headers, "Content-Length": len(block)})
        + block
        + b"\r\n\r\n"
    )
    if compression_level is None:
        return record
    compressed = zlib.compress(record, compression_level, -zlib.MAX_WBITS)
    compressed += struct.pack("<II", zlib.crc32(record), len(record))
    length = _SIZED_HEADER_BYTES + len(compressed)
    return (
        struct.pack(
            _SIZED_HEADER, _DEFLATED_WITH_EXTRA, _LENGTHS_FIELD, length, len(record)
        )
        + compressed
    )


def _next_record(stream: BinaryIO) -> tuple[dict[str, str], Block] | None:
    version, headers = read_head(stream)
    if not version:
        return None
    if (
        not version.startswith("WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise ValueError(f"no WARC record starts at {version[:40]!r}")
    return headers, Block(stream, int(headers["content-length"]))


def _read_member_length(file: BinaryIO, offset: int, file_size: int) -> int | None:
    """Return the declared length of the gzip member at ``offset`` if it ends at another member or EOF, else None."""
    header = _read_bytes_at(file, offset, _SIZED_HEADER_BYTES).ljust(
        _SIZED_HEADER_BYTES
    )
    prefix, extra_field, length, _ = struct.unpack(_SIZED_HEADER, header)
    if (prefix, extra_field) != (
        _DEFLATED_WITH_EXTRA,
        _LENGTHS_FIELD,
    ) or offset + length > file_size:
        return None
    return (
        length
        if _read_bytes_at(file, offset + length, 2) in (_GZIP_MAGIC, b"")
        else None
    )


def _read_bytes_at(file: BinaryIO, offset: int, count: int) -> bytes:
    file.seek(offset)
    return file.read(count)
