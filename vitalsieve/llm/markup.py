"""Single-pass HTML tokenizer.

As in a browser, an unterminated tag or comment extends to the end of the page. The standard
library's parser rescans the input after each one, which takes minutes on some malformed pages.
"""

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

_MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))"
    r"""|<(/?)([A-Za-z][^\s/>]*+)((?:=\s*+"[^"]*+"?|=\s*+'[^']*+'?|[^>=]++|=)*+)>?"""
    r"|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
# Raw text elements: "<" is treated as plain text until the matching end tag.
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}[\s/>]|\Z", re.IGNORECASE)
    for name in ("script", "style", "textarea", "title")
}
# These references are outside the Unicode range, and int() rejects strings with thousands of digits.
_OVERLONG_REFERENCE_PATTERN = re.compile(r"&#[0-9]{100,};?")


class Tag(NamedTuple):
    """An HTML start or end tag. ``attributes`` is ``None`` for end tags."""

    name: str
    attributes: dict[str, str] | None


def tokenize_html(html: str) -> Iterator[Tag | str]:
    """Yield a page's tags and the decoded text between them, skipping comments and raw text."""
    position = 0
    while match := _MARKUP_PATTERN.search(html, position):
        if match.start() > position:
            yield _decode_entities(html[position : match.start()])
        position, (is_end_tag, name, raw_attrs) = match.end(), match.groups()
        if not name:
            continue
        name = name.lower()
        if not is_end_tag:
            attr_matches = _ATTRIBUTE_PATTERN.findall(raw_attrs) if raw_attrs else ()
            yield Tag(
                name, {key.lower(): "".join(values) for key, *values in attr_matches}
            )
        if is_end_tag or raw_attrs == "/" or raw_attrs.endswith((" /", '"/', "'/")):
            yield Tag(name, None)
        elif name in _RAW_TEXT_END_PATTERNS:
            position = _RAW_TEXT_END_PATTERNS[name].search(html, position).start()
    yield _decode_entities(html[position:])


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_REFERENCE_PATTERN.sub("�", text)) if "&" in text else text
