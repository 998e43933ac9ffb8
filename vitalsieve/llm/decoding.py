"""Decode nested encodings in a text layer by layer, tracking offsets into the original text."""

import binascii
import hashlib
import html
import re
import unicodedata
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

from vitalsieve.llm.compression import STREAM_HEADER_PATTERN, decompress_stream

Span = tuple[int, int]

_PERCENT_ESCAPE_PATTERN = re.compile("%[0-9A-Fa-f]{2}")
# Character forms to normalise: string escapes, HTML character references, and invisible or
# full-width characters, either literal or as raw UTF-8 bytes. NUL is included because it pads ASCII
# in UTF-16.
_INVISIBLE_CHARS = "\x00\u00ad\u200b\u200c\u200d\u2060\ufeff"
_UNICODE_START_PATTERN = re.compile(f"[\\\\&\xe2\xef{_INVISIBLE_CHARS}\uff01-\uff5e]")
_UNICODE_PATTERN = re.compile(
    r"\\(?:u[0-9A-Fa-f]{4}|u\{[0-9A-Fa-f]{1,5}\}|U000[0-9A-Fa-f]{5}|x[0-9A-Fa-f]{2}|[nrt/\\\"'])"
    r"|&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[A-Za-z]{2,8});"
    f"|[\xe2\xef][\x80-\xbf]{{2}}|[{_INVISIBLE_CHARS}\uff01-\uff5e]"
)
_CONTROL_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}

# Standard or URL-safe base64, optionally line-wrapped as in MIME messages and PEM files.
_BASE64_PATTERN = re.compile(
    r"[\w+/-]{20,}(?:(?<=[\w+/-]{60})\r?\n[\w+/-]+)*={0,2}", re.ASCII
)
_TO_STANDARD_BASE64 = str.maketrans("-_", "+/", "\r\n=")
_LINE_BREAK_PATTERN = re.compile("[\r\n]")

# Ordinary long words are valid base64 too, but their decoded bytes lack a printable run this long.
_PRINTABLE_RUN_PATTERN = re.compile("(?:[ -~]\x00?|[\xe2\xef][\x80-\xbf]{2}){12}")


class Layer(NamedTuple):
    """The original text, or content decoded from part of its ``parent``; bytes are read as Latin-1.

    ``to_parent`` maps a span of ``text`` to the span of the parent that encodes it. ``text`` is
    None if the layer was too large to decode.
    """

    text: str | None
    encoding: str = ""
    parent: "Layer | None" = None
    to_parent: Callable[[int, int], Span] | None = None

    def locate(self, start: int, end: int) -> tuple[Span, list[str]]:
        """Return the corresponding span in the original text and its encodings, outermost first."""
        layer, encodings = self, []
        while layer.parent:
            start, end = layer.to_parent(start, end)
            encodings.append(layer.encoding)
            layer = layer.parent
        return (start, end), encodings[::-1]


def decode_layers(text: str, budget: int) -> Iterator[Layer]:
    """Yield ``text`` and every layer that can be decoded from it, in breadth-first order.

    Layers are deduplicated by source span and content. This breaks cycles and merges paths that
    decode independent encodings in a different order. Layers that exceed the total ``budget`` of
    characters are yielded without their text.
    """
    worklist, visited = deque([Layer(text)]), set()
    while worklist:
        layer = worklist.popleft()
        yield layer
        for child in _decode_child_layers(layer, lambda: budget):
            size = len(child.text)
            digest = hashlib.blake2b(child.text.encode(errors="surrogatepass")).digest()
            dedup_key = child.locate(0, size)[0], digest
            if not size or dedup_key in visited:
                continue
            visited.add(dedup_key)
            if size > budget:
                yield Layer(
                    None,
                    child.encoding,
                    layer,
                    partial(_map_to_full_span, child.to_parent(0, size)),
                )
            else:
                worklist.append(child)
            budget = max(budget - size, 0)


def _decode_child_layers(
    layer: Layer, get_budget: Callable[[], int]
) -> Iterator[Layer]:
    yield from _unescape_lines(
        layer, "url", _PERCENT_ESCAPE_PATTERN, lambda escape: chr(int(escape[1:], 16))
    )
    if _UNICODE_START_PATTERN.search(layer.text):
        yield from _unescape_lines(
            layer, "unicode", _UNICODE_PATTERN, _normalise_character
        )
    yield from _decode_base64_runs(layer)
    if layer.parent:
        yield from _decompress_embedded_streams(layer, get_budget)


def _unescape_lines(
    layer: Layer, encoding: str, pattern: re.Pattern, decode: Callable[[str], str]
) -> Iterator[Layer]:
    """Yield a layer for each line with escape sequences, decoding one level of escaping."""
    text, line_end = layer.text, 0
    while first_match := pattern.search(text, line_end):
        position = line_start = text.rfind("\n", 0, first_match.start()) + 1
        line_end = text.find("\n", first_match.end()) % (len(text) + 1)
        # Decoded and encoded offsets map one-to-one between consecutive anchors.
        parts = []
        decoded_at = [0]
        encoded_at = [position]
        for escape in pattern.finditer(text, position, line_end):
            parts.append(text[position : escape.start()] + decode(escape[0]))
            position = escape.end()
            decoded_at.append(decoded_at[-1] + len(parts[-1]))
            encoded_at.append(position)
        decoded = "".join(parts) + text[position:line_end]
        if decoded != text[line_start:line_end]:
            yield Layer(
                decoded,
                encoding,
                layer,
                partial(_map_span_by_anchors, decoded_at, encoded_at),
            )


def _normalise_character(spelling: str) -> str:
    if spelling[0] == "&":
        return html.unescape(spelling)
    if spelling[0] == "\\":
        digits = spelling[2:].strip("{}")
        return (
            chr(int(digits, 16))
            if digits
            else _CONTROL_ESCAPES.get(spelling[1], spelling[1])
        )
    if len(spelling) > 1:
        return spelling.encode("latin-1").decode()
    return (
        "" if spelling in _INVISIBLE_CHARS else unicodedata.normalize("NFKC", spelling)
    )


def _decode_base64_runs(layer: Layer) -> Iterator[Layer]:
    """Decode each base64 run at all four alignments, since it may directly follow other letters."""
    for run in _BASE64_PATTERN.finditer(layer.text):
        digits = run[0].translate(_TO_STANDARD_BASE64)
        for shift in range(4):
            # Drop a single trailing digit, which cannot encode a full byte.
            aligned = digits[shift : len(digits) - ((len(digits) - shift) % 4 == 1)]
            decoded = binascii.a2b_base64(aligned + "==").decode("latin-1")
            if _PRINTABLE_RUN_PATTERN.search(decoded) or STREAM_HEADER_PATTERN.search(
                decoded
            ):
                line_starts = [
                    0,
                    *(
                        line_break.end()
                        for line_break in _LINE_BREAK_PATTERN.finditer(run[0])
                    ),
                ]
                digit_at = [
                    offset - n_breaks - shift
                    for n_breaks, offset in enumerate(line_starts)
                ]
                encoded_at = [run.start() + offset for offset in line_starts]
                yield Layer(
                    decoded,
                    "base64",
                    layer,
                    partial(_map_base64_span, digit_at, encoded_at),
                )


def _decompress_embedded_streams(
    layer: Layer, get_budget: Callable[[], int]
) -> Iterator[Layer]:
    """Decompress each stream, even if truncated or corrupt, to at most one byte over the budget."""
    data = memoryview(layer.text.encode("latin-1", errors="replace"))
    for header in STREAM_HEADER_PATTERN.finditer(layer.text):
        content, length = decompress_stream(data[header.start() :], get_budget() + 1)
        stream_span = header.start(), header.start() + length
        yield Layer(
            content.decode("latin-1"),
            "compressed",
            layer,
            partial(_map_to_full_span, stream_span),
        )


def _map_span_by_anchors(
    decoded_at: list[int], encoded_at: list[int], start: int, end: int
) -> Span:
    first = bisect_right(decoded_at, start) - 1
    last = bisect_right(decoded_at, end) - 1
    return (
        start - decoded_at[first] + encoded_at[first],
        end - decoded_at[last] + encoded_at[last],
    )


def _map_base64_span(
    digit_at: list[int], encoded_at: list[int], start: int, end: int
) -> Span:
    return _map_span_by_anchors(
        digit_at, encoded_at, 4 * start // 3, (4 * end + 2) // 3
    )


def _map_to_full_span(span: Span, _start: int, _end: int) -> Span:
    return span
