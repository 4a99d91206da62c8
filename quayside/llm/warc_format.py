"""Serialize individual WARC (ISO 28500) records, and parse them at a given file offset."""

from __future__ import annotations

import re
import zlib
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs

# Magic bytes at the start of a plain-text record and of a per-record gzip member.
PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"

_HEADER_TERMINATOR = b"\r\n\r\n"
_FIELD_LINE = rb"(?:[\w-]+:|[ \t])[^\r\n]*\r\n"
_HEADER = re.compile(rb"WARC/1\.\d\r\n((?:%s){1,256})\r\n" % _FIELD_LINE)
_PARTIAL_HEADER = re.compile(rb"WARC/1\.\d\r\n(?:%s){0,256}[^\r\n]*\r?" % _FIELD_LINE)
_MAX_HEADER_BYTES = 2**22
_FIRST_READ_BYTES = 4096
_GZIP_WBITS = 31
_GZIP_LEVEL = 3


class Record(NamedTuple):
    """A parsed record: header fields keyed by lowercase name, content block if requested, and next record offset."""

    fields: dict[str, str]
    block: bytes | None
    successor: int


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and path."""
    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(), re.sub(r"^file:/*", "/", uri)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def build_record(
    fields: Mapping[str, str | None], block: bytes, compress: bool
) -> bytes:
    """Serialize a WARC record, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    record = header.encode() + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR
    if not compress:
        return record
    compressor = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


def parse_fields(lines: bytes) -> dict[str, str]:
    """Parse ``Name: value`` header lines, including folded lines, into a dict keyed by lowercase name."""
    unfolded = re.sub(r"\r\n[ \t]+", " ", lines.decode(errors="replace"))
    parts = (line.partition(":") for line in unfolded.split("\r\n"))
    return {name.lower(): value.strip(" \t") for name, colon, value in parts if colon}


def split_http(block: bytes) -> tuple[dict[str, str], bytes]:
    """Split an HTTP message into its header fields and payload."""
    header, _, payload = block.partition(_HEADER_TERMINATOR)
    return parse_fields(header.partition(b"\r\n")[2]), payload


def _parse_header(data: bytes) -> tuple[dict[str, str], int, int] | None:
    """Return (fields, block start, block end), or None if ``data`` does not start with a valid record header."""
    match = _HEADER.match(data)
    fields = parse_fields(match[1]) if match else {}
    if not re.fullmatch("[0-9]{1,15}", fields.get("content-length", "")):
        return None
    return fields, match.end(), match.end() + int(fields["content-length"])


class FileRange:
    """A byte range of a file, buffered in one read. Records that extend past the buffer are read from the file."""

    def __init__(self, file: pa.NativeFile, start: int, length: int) -> None:
        self._file = file
        self._start = start
        self._length = length
        self.file_size = file.size()
        self._data = file.read_at(length + _FIRST_READ_BYTES, start)

    def _read(self, offset: int, length: int) -> bytes:
        length = min(length, self.file_size - offset)
        buffer_offset = offset - self._start
        if length <= 0:
            return b""
        is_buffered = buffer_offset + length <= len(self._data)
        return (
            self._data[buffer_offset : buffer_offset + length]
            if is_buffered
            else self._file.read_at(length, offset)
        )

    def magic_offsets(self) -> list[int]:
        """Return the sorted offsets in this range where magic bytes mark a possible record start."""
        matches_by_magic = (
            re.finditer(re.escape(magic), self._data)
            for magic in (PLAIN_MAGIC, GZIP_MAGIC)
        )
        return sorted(
            self._start + match.start()
            for matches in matches_by_magic
            for match in matches
            if match.start() < self._length
        )

    def record_at(self, offset: int, *, with_block: bool) -> Record | None:
        """Parse the record at ``offset``, or return None if no well-formed record starts there."""
        is_compressed = self._read(offset, len(GZIP_MAGIC)) == GZIP_MAGIC
        return (
            self._member_at(offset)
            if is_compressed
            else self._plain_at(offset, with_block)
        )

    def _plain_at(self, offset: int, with_block: bool) -> Record | None:
        prefix = self._read(offset, _FIRST_READ_BYTES)
        if _HEADER_TERMINATOR not in prefix and _PARTIAL_HEADER.fullmatch(prefix):
            prefix = self._read(offset, _MAX_HEADER_BYTES)
        if not (header := _parse_header(prefix)):
            return None
        fields, start, end = header
        if self._read(offset + end, len(_HEADER_TERMINATOR)) != _HEADER_TERMINATOR:
            return None
        block = self._read(offset + start, end - start) if with_block else None
        return Record(fields, block, offset + end + len(_HEADER_TERMINATOR))

    def _member_at(self, offset: int) -> Record | None:
        """Parse the gzip member at ``offset``, stopping early once it is known not to hold exactly one record."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        data = bytearray()
        read_offset = offset
        header = None
        while not decompressor.eof:
            compressed = (
                b""
                if decompressor.unconsumed_tail
                else self._read(
                    read_offset, max(_FIRST_READ_BYTES, read_offset - offset)
                )
            )
            read_offset += len(compressed)
            try:
                decompressed = decompressor.decompress(
                    decompressor.unconsumed_tail + compressed, _MAX_HEADER_BYTES
                )
            except zlib.error:
                return None
            data += decompressed
            header = header or _parse_header(bytes(data))
            if not (compressed or decompressed or decompressor.eof) or len(
                data
            ) > _MAX_HEADER_BYTES + (header[2] if header else 0):
                return None
        if not header or data[header[2] :] != _HEADER_TERMINATOR:
            return None
        fields, start, end = header
        return Record(
            fields, bytes(data[start:end]), read_offset - len(decompressor.unused_data)
        )
