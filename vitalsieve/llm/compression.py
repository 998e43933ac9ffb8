"""Decompress streams that are embedded in other data and may be truncated or corrupt."""

import bz2
import lzma
import re
import struct
import zlib
from typing import Any

import zstandard

# Magic bytes of gzip, zlib, bzip2, xz and zstd streams, and the header of a deflated zip entry,
# decoded as Latin-1.
STREAM_HEADER_PATTERN = re.compile(
    "\x1f\x8b\x08|x[\x01\x5e\x9c\xda]|BZh[1-9]1AY&SY|\xfd7zXZ\x00|[(]\xb5/\xfd"
    "|PK\x03\x04.{4}\x08\x00.{20}",
    re.DOTALL,
)

# A zip entry's header ends with the lengths of the file name and extra field that precede the data.
_ZIP_HEADER_FORMAT = "<26xHH"
_WINDOW_BYTES = 128 << 20
# zstd accepts no output limit, but this many input bytes decompress to about 2 MiB at most.
_STEP_BYTES = 64
# Data that matches a stream header by chance nearly always fails within this many bytes.
_FALSE_POSITIVE_BYTES = 24


def decompress_stream(data: memoryview, max_bytes: int) -> tuple[bytes, int]:
    """Decompress up to ``max_bytes`` of output from the stream at the start of ``data``.

    Returns the content and the stream's compressed length. A truncated or corrupt stream (e.g. one
    with a bad checksum) returns everything decoded before the error. If decompression stops without
    an error before the end of the stream, the stream is assumed to span all of ``data``.
    """
    content, length, is_corrupt = _decompress_incrementally(
        data, max_bytes, bytewise_from=len(data)
    )
    if is_corrupt:
        # A failing chunk loses all of its output, so retry it one byte at a time.
        content, length, _ = _decompress_incrementally(
            data, max_bytes, bytewise_from=length - _STEP_BYTES
        )
    return (
        (b"", 0) if is_corrupt and length < _FALSE_POSITIVE_BYTES else (content, length)
    )


def _decompress_incrementally(
    data: memoryview, max_bytes: int, bytewise_from: int
) -> tuple[bytes, int, bool]:
    decompressor, position = _open(data)
    content = bytearray()
    while position < len(data) and len(content) < max_bytes:
        chunk = data[
            position : position + (_STEP_BYTES if position < bytewise_from else 1)
        ]
        position += len(chunk)
        try:
            if isinstance(decompressor, bz2.BZ2Decompressor):
                content += decompressor.decompress(chunk, max_bytes - len(content))
            else:
                content += decompressor.decompress(chunk)[: max_bytes - len(content)]
        except (zlib.error, lzma.LZMAError, zstandard.ZstdError, OSError):
            return bytes(content), position, True
        if decompressor.eof:
            return bytes(content), position - len(decompressor.unused_data), False
    return bytes(content), len(data), False


def _open(data: memoryview) -> tuple[Any, int]:
    """Return a decompressor for the stream and the offset where its input starts."""
    match bytes(data[:2]):
        case b"BZ":
            return bz2.BZ2Decompressor(), 0
        case b"\xfd7":
            return lzma.LZMADecompressor(memlimit=_WINDOW_BYTES), 0
        case b"(\xb5":
            return (
                zstandard.ZstdDecompressor(
                    max_window_size=_WINDOW_BYTES
                ).decompressobj(),
                0,
            )
        case b"PK":
            start = struct.calcsize(_ZIP_HEADER_FORMAT) + sum(
                struct.unpack_from(_ZIP_HEADER_FORMAT, data)
            )
            return zlib.decompressobj(-zlib.MAX_WBITS), start
    return zlib.decompressobj(zlib.MAX_WBITS | 32), 0
