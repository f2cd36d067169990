"""WARC record serialization and parsing, and filesystem access from Spark tasks."""

import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

from pyarrow.fs import FileSystem

_GZIP_WBITS_OFFSET = 16
_MAX_LINE_BYTES = 2**20


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path to a PyArrow filesystem and a path within it."""
    return FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe=":/@")
    )


def gzip_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record as a separate gzip member, so readers can start at any record."""
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    record = b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        header.encode(),
        len(block),
        block,
    )
    # For short records, initializing full-size zlib tables costs more than the compression itself.
    window_bits = min(max(len(record).bit_length(), 9), zlib.MAX_WBITS)
    compressor = zlib.compressobj(
        1, wbits=_GZIP_WBITS_OFFSET + window_bits, memLevel=window_bits - 7
    )
    return compressor.compress(record) + compressor.flush()


def parse_records(stream: BinaryIO) -> Iterator[tuple[list[tuple[str, str]], bytes]]:
    """Yield each record's header fields (with lowercased names) and content block."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {line[:40]!r}")
        fields = _parse_header_fields(stream)
        content_length = dict(fields).get("content-length", "")
        if not content_length.isdecimal():
            raise ValueError("a record has no valid Content-Length")
        block = stream.read(int(content_length))
        if len(block) < int(content_length):
            raise ValueError("the last record is cut short")
        yield fields, block


def _parse_header_fields(stream: BinaryIO) -> list[tuple[str, str]]:
    fields: list[tuple[str, str]] = []
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and fields:
            name, partial_value = fields.pop()
            fields.append((name, f"{partial_value} {line.strip()}".strip()))
        else:
            name, _, value = line.partition(":")
            fields.append((name.lower(), value.strip()))
    return fields
