"""Parse a web page's visible text into a tree and extract features for node classification."""

import re
from collections import Counter
from dataclasses import dataclass, field

from vitalsieve.llm.markup import tokenize_html

TEXT = "#text"
LABEL_ATTRIBUTE = "data-label"

# HTML element categories: void elements, elements whose content is ignored, and inline elements.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "iframe noscript script select style svg template textarea title".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i ins kbd label mark nobr q s samp "
    "small span strike strong sub sup time tt u var".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# These tags are optional in HTML, so they all map to the root node.
_DOCUMENT_TAGS = frozenset("html head body".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in tags, roles, classes and ids that commonly identify page sections.
_COMMENT_WORDS = frozenset("comment comments discussion replies reply".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs button "
    "complementary consent contentinfo cookie cookies copyright dialog foot footer form gdpr "
    "hidden login masthead menu modal nav navbar navigation newsletter notice pager pagination "
    "popup promo recommended related search share sharing side sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_MAIN_WORDS = frozenset("content main".split())
_HEADER_WORDS = frozenset("head header top".split())
# A class such as "has-sidebar" or "tag-social" describes the page, not the element.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True)
class Node:
    """An element or text node. Text nodes with the same ``block`` id form one text block.

    ``zone`` holds the innermost enclosing landmarks. Counts are aggregated over the node's subtree.
    """

    tag: str
    parent: int
    depth: int
    zone: tuple[str, ...] = ()
    label: str | None = None
    names: tuple[str, ...] = ()
    landmark: str | None = None
    block: int = 0
    pieces: list[str] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    headlines: int = 0


def parse_page(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, root first. Never fails on malformed input."""
    builder = _TreeBuilder()
    for token in tokenize_html(html):
        if isinstance(token, str):
            builder.add_text(token)
        elif token.attributes is None:
            builder.end(token.name)
        else:
            builder.start(*token)
    nodes = builder.nodes
    for node in reversed(nodes[1:]):
        parent = nodes[node.parent]
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.headlines += node.headlines
    return nodes


def extract_node_features(nodes: list[Node]) -> list[list[str]]:
    """Return each node's features: its zone, name tokens and zone-specific structural features."""
    non_link_chars = max(nodes[0].chars - nodes[0].link_chars, 1)
    features = []
    headline_position = "before" if nodes[0].headlines else "without"
    has_article = any(node.landmark in ("article", "main") for node in nodes)
    headline_parents = {
        node.parent for node in nodes if node.tag == "h1" and node.headlines
    }
    for node_idx, node in enumerate(nodes):
        zone = node.zone[-1] if node.zone else "outside" if has_article else "page"
        node_features = [f"zone={'>'.join(node.zone)}", f"{zone}:tag={node.tag}"]
        if node.tag != TEXT:
            share_bucket = -(-4 * (node.chars - node.link_chars) // non_link_chars)
            node_features += [
                f"landmark={node.landmark},{node.headlines > 0}",
                f"{zone}:length={min(node.chars.bit_length() // 2, 6)}",
                f"{zone}:links={3 * node.link_chars // max(node.chars, 1)}",
                f"{zone}:share={share_bucket}",
                f"{zone}:headline={'holds' if node.headlines else headline_position}",
                f"{zone}:titled={node_idx in headline_parents},{node.parent in headline_parents}",
                f"{zone}:parent={nodes[node.parent].tag},{nodes[node.parent].headlines > 0}",
                *(f"name={name}" for name in node.names),
            ]
        if node.tag == "h1" and node.headlines:
            headline_position = "after"
        features.append(
            node_features
            if node.chars and not _is_redundant_wrapper(node, nodes)
            else []
        )
    return features


def _is_redundant_wrapper(node: Node, nodes: list[Node]) -> bool:
    """Return whether a node repeats its parent's tag, names and text, and so adds no signal."""
    parent = nodes[node.parent]
    matches_parent = (node.tag, node.names, node.chars) == (
        parent.tag,
        parent.names,
        parent.chars,
    )
    return matches_parent and node is not parent


class _TreeBuilder:
    """Builds a tree with a node for each block element and each inline boilerplate element."""

    def __init__(self) -> None:
        self.nodes = [Node("body", 0, 0)]
        self._open = [("body", 0)]
        self._open_tags = Counter()
        self._block = self._muted = 0

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _DOCUMENT_TAGS:
            self.nodes[0].label = attributes.get(LABEL_ATTRIBUTE, self.nodes[0].label)
            return
        if tag in _VOID_TAGS:
            self._block += tag == "hr"
            if tag == "br":
                self.add_text(" ")
            return
        is_block = (
            not self._muted and tag not in _INLINE_TAGS and tag not in _IGNORED_TAGS
        )
        if is_block:
            self._block += 1
            while (
                open_tag := self._innermost_block()
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.end(open_tag)

        node_idx = self._open[-1][1]
        # Skip heading ids, which repeat the text, and syntax highlighting classes in code.
        in_code = self._open_tags["pre"] or self._open_tags["code"]
        names = (
            _extract_name_tokens(attributes)
            if attributes and tag not in _HEADING_TAGS and not in_code
            else ()
        )
        landmark = _classify_landmark(tag, names)
        if is_block or landmark in ("comments", "furniture"):
            parent = self.nodes[node_idx]
            zone = _resolve_zone(parent.zone, landmark)
            label = attributes.get(LABEL_ATTRIBUTE, parent.label)
            node = Node(tag, node_idx, parent.depth + 1, zone, label, names, landmark)
            # A heading in the page header or menu is the site name, not a headline.
            is_site_name = parent.landmark is not None and zone[-1:] == ("furniture",)
            node.headlines = int(tag == "h1" and not is_site_name)
            node_idx = len(self.nodes)
            self.nodes.append(node)
        self._open.append((tag, node_idx))
        self._open_tags[tag] += 1
        self._muted += tag in _IGNORED_TAGS

    def end(self, tag: str) -> None:
        if tag in _HEADING_TAGS and self._innermost_block() in _HEADING_TAGS:
            tag = self._innermost_block()
        while self._open_tags[tag]:
            current_tag = self._open[-1][0]
            # An unmatched inline end tag must not close its enclosing block.
            if tag in _INLINE_TAGS and current_tag not in _INLINE_TAGS:
                return
            self._open.pop()
            self._open_tags[current_tag] -= 1
            self._block += not self._muted and current_tag not in _INLINE_TAGS
            self._muted -= current_tag in _IGNORED_TAGS
            if current_tag == tag:
                return

    def add_text(self, data: str) -> None:
        if self._muted:
            return
        parent_idx = self._open[-1][1]
        node = self.nodes[-1]
        char_count = len(data.strip())
        continues_block = node.tag == TEXT and node.block == self._block
        if not char_count and not continues_block:
            return
        if not continues_block or node.parent != parent_idx:
            parent = self.nodes[parent_idx]
            node = Node(
                TEXT,
                parent_idx,
                parent.depth + 1,
                parent.zone,
                parent.label,
                block=self._block,
            )
            self.nodes.append(node)
        node.pieces.append(data)
        node.chars += char_count
        node.link_chars += char_count if self._open_tags["a"] else 0

    def _innermost_block(self) -> str:
        return self.nodes[self._open[-1][1]].tag


def _extract_name_tokens(attributes: dict[str, str]) -> tuple[str, ...]:
    raw_names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    tokens = [
        word.lower() for word in _NAME_WORD.findall(_MODIFIER_CLASS.sub("", raw_names))
    ]
    if "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style", "")):
        tokens.append("hidden")
    return tuple(dict.fromkeys(tokens))


def _classify_landmark(tag: str, names: tuple[str, ...]) -> str | None:
    for landmark, keywords in (
        ("comments", _COMMENT_WORDS),
        ("furniture", _BOILERPLATE_WORDS),
        ("article", _ARTICLE_WORDS),
        ("header", _HEADER_WORDS),
        ("main", _MAIN_WORDS),
    ):
        if not keywords.isdisjoint((tag, *names)):
            return landmark
    return None


def _resolve_zone(
    parent_zone: tuple[str, ...], landmark: str | None
) -> tuple[str, ...]:
    """Return the innermost landmark, prefixed with ``"furniture"`` if nested in boilerplate."""
    if "comments" in (*parent_zone, landmark):
        # Ignore landmarks inside comments, which often reuse the same names as articles.
        return "comments", "furniture"
    if landmark == "header":
        # An article header contains the title, while a page header is boilerplate.
        landmark = None if parent_zone else "furniture"
    if landmark is None or (landmark == "main" and parent_zone[-1:] == ("article",)):
        return parent_zone
    if "furniture" in parent_zone and landmark != "furniture":
        return "furniture", landmark
    return (landmark,)
