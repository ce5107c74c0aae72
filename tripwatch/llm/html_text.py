"""Extract the main text of web pages by composite text density (Sun, Song and Liao, 2011).

Main content has many characters per tag and little link text. Each element gets a text density and
the sum of its children's densities. The element with the largest sum is the main content node. The
minimum density on its path to the body is the threshold for including additional content.

Density cannot distinguish an article from the prose of a comment or notice, so anything the markup
identifies as boilerplate counts as link text and is never extracted.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame

from tripwatch.llm.documents import annotate, to_utf8_bytes
from tripwatch.llm.dom import (
    BLOCK_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Element,
    parse_elements,
)

# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar"
    " navigation newsletter notice pagination popup promo related replies reply share sidebar"
    " social sponsor sponsored subscribe".split()
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# These names describe an element's features or topic rather than its role.
_PROPERTY_NAME_PATTERN = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S+")
_WHITESPACE_PATTERN = re.compile(r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]")
# Lists, blockquotes and table rows can be part of an article but never its container.
_CONTAINER_TAGS = (
    BLOCK_TAGS
    - PARAGRAPH_TAGS
    - frozenset("blockquote dl ol table tbody tr ul".split())
)
# Minimum fraction of the largest density sum required to include an additional subtree.
_MIN_SHARE = 0.25


def extract_main_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """Add each page's main ``text`` and its length in code points, ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by a blank line. Null, empty and boilerplate-only pages produce empty text. Tags may be unclosed,
    unmatched or nested to any depth. Ties in density sum resolve to the first element.
    """

    def extract(html: bytes) -> tuple[str, int]:
        text = parse_main_text(html.decode("utf-8-sig", errors="replace"))
        return text, len(text)

    return annotate(
        pages, to_utf8_bytes(column), "text string, n_chars long", lambda: extract
    )


def parse_main_text(html: str) -> str:
    elements = parse_elements(html)
    _add_subtree_counts(elements)
    _mark_boilerplate(elements)
    _add_densities(elements)
    blocks = (
        _WHITESPACE_PATTERN.sub(" ", block)
        for block in _iter_text_blocks(elements[0], _select_content_subtrees(elements))
    )
    return "\n\n".join(block.strip(" ") for block in blocks if block.strip())


def _add_subtree_counts(elements: list[Element]) -> None:
    for element in reversed(elements):
        element.chars += sum(
            len(node.strip()) for node in element.content if isinstance(node, str)
        )
        if parent := element.parent:
            parent.chars += element.chars
            parent.tags += element.tags + 1
            parent.holds_title |= element.holds_title or element.tag in ("h1", "main")


def _mark_boilerplate(elements: list[Element]) -> None:
    in_article, in_code = set(), set()
    for element in elements[1:]:
        is_article = element.tag in ("article", "main")
        if is_article or element.parent in in_article:
            in_article.add(element)
        if element.tag in ("code", "pre") or element.parent in in_code:
            in_code.add(element)
        words = set() if element in in_code else _extract_name_words(element)
        # A header inside an article contains its title, so it is not boilerplate.
        header = None if element in in_article else "header"
        has_boilerplate_tag = element.tag in _BOILERPLATE_TAGS or element.tag == header
        has_boilerplate_hint = (
            element.tag == "form" or words & _BOILERPLATE_WORDS or header in words
        )
        # A form around the whole page, or a class such as "sidebar-left", is only a layout wrapper.
        is_wrapper = (
            is_article or element.holds_title
        ) and 2 * element.chars > elements[0].chars
        element.furniture = (
            element.parent.furniture
            or has_boilerplate_tag
            or bool(has_boilerplate_hint and not is_wrapper)
        )


def _extract_name_words(element: Element) -> set[str]:
    names = " ".join(filter(None, map(element.attributes.get, ("class", "id", "role"))))
    return set(
        map(
            str.lower, _NAME_WORD_PATTERN.findall(_PROPERTY_NAME_PATTERN.sub("", names))
        )
    )


def _add_densities(elements: list[Element]) -> None:
    for element in reversed(elements[1:]):
        is_link = element.tag == "a" and "href" in element.attributes
        if is_link or element.furniture:
            element.link_chars, element.link_tags = element.chars, element.tags
        element.parent.link_chars += element.link_chars
        element.parent.link_tags += element.link_tags + (is_link or element.furniture)

    page_link_ratio = max(elements[0].link_chars, 1) / max(elements[0].chars, 1)
    for element in elements:
        if chars := element.chars:
            link_chars = element.link_chars
            tags = max(element.tags, 1)
            inverse_link_ratio = (
                chars / max(link_chars, 1) * tags / max(element.link_tags, 1)
            )
            base = math.log(
                chars / max(chars - link_chars, 1) * link_chars
                + page_link_ratio * chars
                + math.e
            )
            # Clamp the base: near 1 the logarithm diverges, so a short text would outscore an article.
            element.density = chars / tags * math.log(inverse_link_ratio, max(base, 2))
            if element.parent:
                element.parent.density_sum += element.density


def _select_content_subtrees(elements: list[Element]) -> set[Element]:
    """Select the subtrees that make up the main content."""
    candidates = [element for element in elements if not element.furniture]
    best_in_subtree = {}
    for element in reversed(candidates):
        best_descendants = (
            best_in_subtree[child]
            for child in element.children
            if child in best_in_subtree
        )
        best_in_subtree[element] = max(
            [element, *best_descendants], key=lambda node: node.density_sum
        )
    best = ancestor = best_in_subtree[elements[0]]
    path = {best}
    while ancestor := ancestor.parent:
        path.add(ancestor)
    threshold = min(element.density for element in path)

    # Map each element to its enclosing article, falling back to its nearest container.
    containers = {None: elements[0]}
    dense_nodes = {None}
    for element in candidates:
        parent_container = containers[element.parent]
        containers[element] = (
            element
            if element.tag in _CONTAINER_TAGS and parent_container.tag != "article"
            else parent_container
        )
        if element.parent in dense_nodes and element.density >= threshold:
            dense_nodes.add(element)
    local_maxima = {best_in_subtree[element] for element in dense_nodes - {None}}
    selected = {
        containers[node]
        for node in local_maxima
        if node.density_sum >= _MIN_SHARE * best.density_sum
    }
    selected = selected - path | {containers[best]}
    if containers[best].tag == "article":
        selected = {element for element in selected if element.tag == "article"}
    else:
        parents = {element.parent for element in selected}
        selected |= {
            node
            for node in dense_nodes - {None}
            if node.tag == "p" and node.parent in parents
        }
        selected |= _find_sibling_sections(containers[best], elements[0])
    return selected | _find_preceding_headings(candidates, selected)


def _find_sibling_sections(main_node: Element, body: Element) -> set[Element]:
    """Find sibling prose sections with the same class as the main section, regardless of length.

    Sections directly under the body are skipped because they divide the page, not an article.
    """
    if main_node.tag != "section" or main_node.parent is body or main_node.holds_title:
        return set()
    return {
        sibling
        for sibling in main_node.parent.children
        if sibling.tag == "section"
        and sibling.attributes.get("class") == main_node.attributes.get("class")
        and 2 * sibling.link_chars < sibling.chars
    }


def _find_preceding_headings(
    elements: list[Element], selected: set[Element]
) -> set[Element]:
    """Find headings immediately before selected subtrees that have no title of their own."""
    sibling_pairs = (
        pair for element in elements for pair in pairwise(element.children)
    )
    preceding = (
        previous
        for previous, node in sibling_pairs
        if node in selected and not node.holds_title
    )
    return {element for element in preceding if element.tag in HEADING_TAGS}


def _iter_text_blocks(body: Element, selected: set[Element]) -> Iterator[str]:
    """Yield the raw text of each block in the selected subtrees, in document order."""
    fragments, stack = [], [(body, False)]
    while stack:
        node, in_selection = stack.pop()
        if isinstance(node, str):
            fragments.append(node if in_selection else "")
            continue
        if node is None or node.tag in BLOCK_TAGS:
            yield "".join(fragments)
            fragments = []
        if node is None or node.furniture or (in_selection and _is_link_list(node)):
            continue
        if node.tag in BLOCK_TAGS:
            stack.append((None, False))
        content = [" "] if node.tag == "br" else reversed(node.content)
        stack += [(child, in_selection or node in selected) for child in content]


def _is_link_list(element: Element) -> bool:
    """Detect a menu with no boilerplate markup by its link density."""
    if element.tag not in BLOCK_TAGS or element.tag in PARAGRAPH_TAGS:
        return False
    entries = [
        child for child in element.children if child.link_chars and not child.furniture
    ]
    non_link_chars = element.chars - element.link_chars
    return len(entries) >= 3 and 10 * non_link_chars < sum(
        entry.link_chars for entry in entries
    )
