"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping

_LINE_END = b"\r\n"
_GZIP_MAGIC = b"\x1f\x8b"

# Maximum size of a single value in a Spark row.
_MAX_BLOCK_BYTES = (1 << 31) - 1

_HEADER_END = re.compile(rb"\r?\n\r?\n")
_STATUS = re.compile(rb"HTTP/[\d.]+ +(\d{3})")
_CHUNKED = re.compile(
    rb"^transfer-encoding:.*\bchunked[ \t\r]*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")
_CHUNK_END = re.compile(rb"\r?\n")


def build_chunked_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Build an HTTP response for an HTML payload using chunked transfer encoding."""
    parts = [
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n"
    ]
    for start in range(0, len(payload), chunk_bytes):
        chunk = payload[start : start + chunk_bytes]
        parts += [b"%x" % len(chunk), chunk]
    return _LINE_END.join([*parts, b"0", _LINE_END])


def parse_http_response(block: bytes) -> tuple[int, bytes]:
    """Return an HTTP response's status code and dechunked body. Raises ValueError if it is malformed."""
    status_match = _STATUS.match(block)
    header_end = _HEADER_END.search(block)
    if not status_match or not header_end:
        raise ValueError("not an HTTP response")
    if not _CHUNKED.search(block, 0, header_end.start()):
        return int(status_match[1]), block[header_end.end() :]

    chunks, delimiter_match = [], header_end
    while delimiter_match and (
        size_match := _CHUNK_SIZE.match(block, delimiter_match.end())
    ):
        end = size_match.end() + int(size_match[1], 16)
        if end == size_match.end():
            return int(status_match[1]), b"".join(chunks)
        chunks.append(block[size_match.end() : end])
        delimiter_match = _CHUNK_END.match(block, end)
    raise ValueError("broken chunk framing")


def compress_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a standalone gzip member, omitting fields that are None."""
    header = "".join(
        [f"{name}: {value}\r\n" for name, value in fields.items() if value is not None]
    )
    record = b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        header.encode(),
        len(block),
        block,
    )
    return zlib.compress(record, level=1, wbits=16 + zlib.MAX_WBITS)


def parse_records(chunks: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields (keyed by lowercase name) and block of each record in a plain or gzipped archive.

    `chunks` is consumed lazily and may split the archive at any byte. Raises ValueError on corrupt
    data, including an archive that ends without the two line endings that terminate a record.
    """
    stream = io.BufferedReader(_ConcatenatedStream(chunks))
    expected_newlines = 0
    fields = None
    if not stream.peek():
        return
    if stream.peek().startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline():
            if line.isspace():
                expected_newlines = expected_newlines - 1 if line.endswith(b"\n") else 1
                continue
            if not line.startswith(b"WARC/"):
                if fields is None:
                    break
                raise ValueError("no record where one should start")
            fields, name = {}, None
            while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
                if name and line[0] in " \t":
                    fields[name] += " " + line.strip()
                else:
                    name, _, value = line.partition(":")
                    fields[name := name.lower()] = value.strip(" \t")
            content_length = int(fields.get("content-length", "-1"))
            if not 0 <= content_length <= _MAX_BLOCK_BYTES:
                raise ValueError("a record has no usable length")
            block, expected_newlines = stream.read(content_length), 2
            if len(block) != content_length:
                raise ValueError("a record is cut short")
            yield fields, block
    except EOFError:
        expected_newlines = 2
    except (gzip.BadGzipFile, zlib.error) as error:
        raise ValueError(str(error)) from error
    if fields is None:
        raise ValueError("no record can be read")
    if expected_newlines > 0:
        raise ValueError("it breaks off after a record")


class _ConcatenatedStream(io.RawIOBase):
    """A readable stream backed by an iterable of byte chunks."""

    def __init__(self, chunks: Iterable[bytes]):
        self._pieces = filter(None, chunks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        remaining = self._rest or memoryview(next(self._pieces, b""))
        size = min(len(buffer), len(remaining))
        buffer[:size], self._rest = remaining[:size], remaining[size:]
        return size
