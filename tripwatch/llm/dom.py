"""Parse possibly malformed HTML into a tree of visible elements and their text."""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

# HTML tag categories.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption hr li p pre summary".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    "article aside blockquote body center details dialog div dl fieldset figure footer form header"
    " hgroup main menu nav ol section table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noframes noscript object script select style svg template"
    " textarea title video".split()
)
# Start tag -> (open tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python's int() rejects thousands of digits, and eight already exceed the Unicode range.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


class Element:
    """A DOM node with fields for its subtree's counts and text densities."""

    chars = link_chars = tags = link_tags = 0
    density = density_sum = 0.0
    furniture = holds_title = False

    def __init__(self, tag: str, attributes: dict, parent: Element | None) -> None:
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.content: list[Element | str] = []
        self.children: list[Element] = []
        self.hidden = bool(
            (parent and parent.hidden)
            or tag in _INVISIBLE_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )


def parse_elements(html: str) -> list[Element]:
    """Return visible elements in document order, starting with a body even if the page has none."""
    builder = _TreeBuilder()
    builder.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html))
    builder.close()
    return builder.elements


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("body", {}, None)]
        self._open = self.elements.copy()
        self._depths: dict[str, list[int]] = defaultdict(lambda: [0])

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS:
            self._close(("p",), ("button", "noscript", "object", "template"))
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        parent = self._open[-1]
        element = Element(tag, dict(attrs), parent)
        if not element.hidden:
            parent.content.append(element)
            parent.children.append(element)
            self.elements.append(element)
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        self._close((tag,), ())

    def handle_data(self, data: str) -> None:
        self._open[-1].content.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def _close(self, tags: tuple[str, ...], boundary_tags: tuple[str, ...]) -> None:
        depth = max(self._depths[tag][-1] for tag in tags)
        if depth and all(
            self._depths[boundary][-1] < depth for boundary in boundary_tags
        ):
            while len(self._open) > depth:
                self._depths[self._open.pop().tag].pop()
