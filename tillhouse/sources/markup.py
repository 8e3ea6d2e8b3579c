"""Flatten HTML into text nodes and elements, the only page parsing step that requires a stack.

This module runs inside Python workers and imports nothing from the rest of the package.
"""

import re
from collections import defaultdict
from functools import cache
from html import unescape
from itertools import zip_longest

import pyarrow as pa

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements are stored in document order. An element's descendants are the next ``descendants``
# elements, and its text is the ``piece_count`` text nodes starting at index ``first_piece``.
ELEMENT_TYPE = pa.struct(
    [(name, pa.string()) for name in ("tag", "css_class", "title", "product", "store")]
    + [
        (name, pa.int32())
        for name in ("position", "descendants", "first_piece", "piece_count")
    ]
)
DOCUMENT_TYPE = pa.struct(
    [("pieces", pa.list_(pa.string())), ("elements", pa.list_(ELEMENT_TYPE))]
)

_MARKUP = re.compile(
    r"""
      <!--.*?(?:-->|\Z)
    | <(?:[!?]|/[^a-z>])[^>]*+>?
    | </(?P<closed>[a-z][^\s/>]*+)[^>]*+>?
    | <(?P<opened>(?P<code>script|style)(?![^\s/>]) | [a-z][^\s/>]*+)
      (?P<attributes>(?:[^>=/]++ | /(?!>) | =\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+)
      (?:(?P<empty>/>) | >(?(code).*?(?=</(?P=code)[\s/>]|\Z)) | \Z)
    """,
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""", re.ASCII
)
_EXTRACTED_ATTRIBUTES = ("class", "title", "data-product", "data-store")

# Pages are many times larger as Python objects, so process them in chunks to limit memory use.
_CHUNK_PAGES = 64


def flatten(html: str) -> tuple[list[str], list[tuple]]:
    """Parse a page into its trimmed, non-empty text nodes and its elements.

    Comments, declarations, scripts and styles produce no text. An unclosed element extends until
    an ancestor closes or the page ends. Unmatched end tags are ignored.
    """
    text_nodes, elements, open_elements = [], [], []
    open_counts = defaultdict(int)
    # Cache parsed start tags, since listing pages repeat the same few many times.
    parse_start_tag = cache(_parse_start_tag)

    def close_innermost() -> str:
        tag, position, text_start = open_elements.pop()
        descendant_count = len(elements) - position - 1
        elements[position] += (
            position,
            descendant_count,
            text_start,
            len(text_nodes) - text_start,
        )
        open_counts[tag] -= 1
        return tag

    # split() returns each text segment followed by the capture groups of the next markup match.
    tokens = iter(_MARKUP.split(html))
    for text, end_tag, start_tag, _, attributes, self_closing in zip_longest(
        *[tokens] * (_MARKUP.groups + 1)
    ):
        if text_node := (_safe_unescape(text) if "&" in text else text).strip():
            text_nodes.append(text_node)
        if start_tag:
            element = parse_start_tag(start_tag, attributes)
            tag = element[0]
            open_elements.append((tag, len(elements), len(text_nodes)))
            open_counts[tag] += 1
            elements.append(element)
            if self_closing or tag in VOID_TAGS:
                close_innermost()
        elif end_tag and open_counts[tag := end_tag.lower()]:
            while close_innermost() != tag:
                pass
    while open_elements:
        close_innermost()
    return text_nodes, elements


def flatten_all(pages: pa.Array) -> pa.Array:
    """Apply ``flatten`` to a batch of pages, treating null pages as empty."""
    chunks = (
        pages.slice(start, _CHUNK_PAGES)
        for start in range(0, len(pages) or 1, _CHUNK_PAGES)
    )
    return pa.concat_arrays(
        pa.array([flatten(html or "") for html in chunk.to_pylist()], DOCUMENT_TYPE)
        for chunk in chunks
    )


def _parse_start_tag(name: str, attributes: str) -> tuple[str | None, ...]:
    attr_map = {
        key.lower(): "".join(value) for key, *value in _ATTRIBUTE.findall(attributes)
    }
    return name.lower(), *(
        _safe_unescape(attr_map[k]) if k in attr_map else None
        for k in _EXTRACTED_ATTRIBUTES
    )


def _safe_unescape(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # A numeric entity with thousands of digits exceeds Python's int() conversion limit.
        return text
