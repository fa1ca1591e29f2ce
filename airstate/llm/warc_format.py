"""Serialize and parse WARC 1.1 records (ISO 28500) and their HTTP messages (RFC 9112)."""

import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

_MAX_LINE_BYTES = 1 << 20
_PART_BYTES = 1 << 16
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")
_LINE_END_PATTERN = re.compile(rb"\r?\n")
_STATUS_PATTERN = re.compile(rb"HTTP/\S+ +(\d{3})")
_CHUNKED_PATTERN = re.compile(rb"transfer-encoding:.*\bchunked\s*$", re.IGNORECASE)


class FormatError(ValueError):
    """Raised for malformed WARC or HTTP data. The message is a short error code."""


def serialize_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize a record as a standalone gzip member, omitting fields whose value is None."""
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    header = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n"
    return zlib.compress(header.encode() + block + b"\r\n\r\n", level=1, wbits=31)


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(fields, block)`` per record in an uncompressed stream, lowercasing field names."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise FormatError("not_a_record")
        fields, name = {}, ""
        while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
            if line[0] in " \t":
                fields[name] = f"{fields.get(name, '')} {line.strip()}"
            else:
                name, _, value = line.partition(":")
                name = name.lower()
                fields[name] = value.strip(" \t")
        length = fields.get("content-length", "")
        if not length.isdecimal() or len(length) > 10 or int(length) >= 1 << 31:
            raise FormatError("bad_length")
        block = stream.read(int(length))
        if len(block) < int(length):
            raise FormatError("truncated")
        yield fields, block


def build_http_response(payload: bytes | None, chunk_bytes: int) -> bytes:
    """Build a chunked HTTP response, omitting the body if ``payload`` is None."""
    header = (
        b"HTTP/1.1 200 OK\r\n"
        b"Content-Type: text/html; charset=utf-8\r\n"
        b"Transfer-Encoding: chunked\r\n\r\n"
    )
    if payload is None:
        return header
    chunks = (
        payload[offset : offset + chunk_bytes]
        for offset in range(0, len(payload), chunk_bytes)
    )
    return b"".join(
        [
            header,
            *(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks),
            b"0\r\n\r\n",
        ]
    )


class _BlockReader(io.RawIOBase):
    def __init__(self, blocks: Iterable[bytes]):
        self._blocks = filter(None, blocks)
        self._current = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        if size := self._current.readinto(buffer):
            return size
        self._current = io.BytesIO(next(self._blocks, b""))
        return self._current.readinto(buffer)


def joined(blocks: Iterable[bytes]) -> io.BufferedReader:
    """Concatenate blocks into a stream that holds one block in memory at a time."""
    return io.BufferedReader(_BlockReader(blocks))


def parse_http_message(
    message: io.BufferedReader,
) -> tuple[int | None, Iterator[bytes]]:
    """Return the status code (None for a request) and the dechunked body in bounded-size parts."""
    status_match = _STATUS_PATTERN.match(message.readline(_MAX_LINE_BYTES))
    is_chunked = False
    while line := message.readline(_MAX_LINE_BYTES).rstrip(b"\r\n"):
        is_chunked |= bool(_CHUNKED_PATTERN.match(line))
    raw_parts = iter(lambda: message.read1(_PART_BYTES), b"")
    return status_match and int(status_match[1]), (
        dechunk(message) if is_chunked and message.peek() else raw_parts
    )


def dechunk(body: BinaryIO) -> Iterator[bytes]:
    """Decode a chunked body into bounded-size parts, ignoring chunk extensions and trailers."""
    while size_match := _CHUNK_SIZE_PATTERN.fullmatch(body.readline(_MAX_LINE_BYTES)):
        if not (remaining := int(size_match[1], 16)):
            return
        while part := body.read(min(remaining, _PART_BYTES)):
            remaining -= len(part)
            yield part
        if not _LINE_END_PATTERN.fullmatch(body.readline(2)):
            break
    raise FormatError("bad_chunking")
