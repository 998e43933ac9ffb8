"""Streaming reader and writer for WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator, Mapping
from itertools import count
from typing import BinaryIO, NamedTuple

_NEWLINE = b"\r\n"
_GZIP_MEMBER = zlib.MAX_WBITS | 16
_MAX_HEADER_BYTES = 1 << 20


class Chunk(NamedTuple):
    """A chunk table row: part of a record's payload, with the running byte count and digest."""

    record_id: str | None
    chunk_no: int
    is_last: bool
    headers: Mapping[str, str]
    http_head: bytes
    data: bytes
    bytes_so_far: int = 0
    sha1_so_far: str | None = None
    damage: str | None = None


def write_record(chunks: Iterable[Chunk], archive: BinaryIO, level: int) -> None:
    """Write one record as a single gzip member, without consuming chunks past its last one."""
    compressor = zlib.compressobj(level, wbits=_GZIP_MEMBER)
    for chunk_no, chunk in enumerate(chunks):
        if chunk_no == 0:
            record_id = chunk.record_id
            headers = dict(chunk.headers)
            remaining = int(headers["Content-Length"]) - len(chunk.http_head)
            archive.write(
                compressor.compress(_serialize_headers(headers) + chunk.http_head)
            )
        if (chunk.record_id, chunk.chunk_no) != (record_id, chunk_no):
            break
        archive.write(compressor.compress(chunk.data))
        remaining -= len(chunk.data)
        if chunk.is_last and not remaining:
            archive.write(compressor.compress(2 * _NEWLINE) + compressor.flush())
            return
    raise ValueError(f"the chunks of {record_id} are incomplete or out of order")


def read_records(archive: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield each record's chunks from an uncompressed stream. Raise ValueError if malformed."""
    while version := archive.readline(_MAX_HEADER_BYTES):
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError("a record does not start with the WARC version")
        headers = _parse_headers(_read_head(archive, _MAX_HEADER_BYTES))
        if not headers.get("Content-Length", "").isdecimal():
            raise ValueError("a record has no valid Content-Length")
        remaining = int(headers["Content-Length"])
        http_head = b""
        if headers.get("Content-Type", "").startswith("application/http"):
            http_head = _read_head(archive, min(remaining, _MAX_HEADER_BYTES))
            remaining -= len(http_head)
        yield from _read_payload(archive, headers, http_head, remaining, chunk_bytes)


def _read_payload(
    archive: BinaryIO,
    headers: dict[str, str],
    http_head: bytes,
    size: int,
    chunk_bytes: int,
) -> Iterator[Chunk]:
    record_id = headers.get("WARC-Record-ID")
    digest = hashlib.sha1()
    bytes_read = 0
    for chunk_no in count():
        read_size = min(chunk_bytes, size - bytes_read)
        data = archive.read(read_size)
        digest.update(data)
        bytes_read += len(data)
        error = None
        if len(data) < read_size:
            error = "the record is cut off"
        elif bytes_read == size and not _digest_matches(headers, digest.digest()):
            error = "the payload does not match its digest"
        is_last = bytes_read == size or error is not None
        state = bytes_read, digest.hexdigest(), error
        yield Chunk(record_id, chunk_no, is_last, headers, http_head, data, *state)
        if is_last:
            return


def _digest_matches(headers: Mapping[str, str], sha1: bytes) -> bool:
    """Verify the payload digest. Revisit records and records without a SHA-1 always pass."""
    algorithm, _, declared = (
        headers.get("WARC-Payload-Digest", "").lower().partition(":")
    )
    if algorithm != "sha1" or headers.get("WARC-Type") == "revisit":
        return True
    return declared == sha1.hex() or declared == base64.b32encode(sha1).decode().lower()


def _serialize_headers(headers: Mapping[str, str | None]) -> bytes:
    fields = (
        f"{name}: {line}"
        for name, value in headers.items()
        if value is not None
        for line in value.replace("\r", " ").split("\n")
    )
    return "\r\n".join(["WARC/1.1", *fields, "", ""]).encode()


def _read_head(archive: BinaryIO, limit: int) -> bytes:
    """Read up to and including the first blank line, consuming at most ``limit`` bytes."""
    lines = []
    while line := archive.readline(limit):
        lines.append(line)
        limit -= len(line)
        if line in (_NEWLINE, b"\n"):
            break
    return b"".join(lines)


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse headers, canonicalizing known names and joining repeated fields with newlines."""
    unfolded = (
        raw_headers.replace(_NEWLINE, b"\n")
        .replace(b"\n ", b" ")
        .replace(b"\n\t", b" ")
    )
    headers = {}
    for line in unfolded.decode(errors="replace").split("\n"):
        name, colon, value = line.partition(":")
        if colon:
            name = _CANONICAL_HEADER_NAMES.get(name.lower(), name)
            value = value.strip(" \t")
            headers[name] = f"{headers[name]}\n{value}" if name in headers else value
    return headers


_CANONICAL_HEADER_NAMES = {
    name.lower(): name
    for name in (
        "Content-Length",
        "Content-Type",
        "WARC-Date",
        "WARC-Payload-Digest",
        "WARC-Record-ID",
        "WARC-Refers-To",
        "WARC-Target-URI",
        "WARC-Type",
    )
}
