"""A lenient HTML tree builder that handles the implied start and end tags of the HTML standard."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# The content of these elements is parsed as text up to the end tag, even if it contains markup.
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset(["td", "th"])
TABLE_SECTION_TAGS = frozenset(["tbody", "tfoot", "thead"])
TABLE_PARTS = CELL_TAGS | TABLE_SECTION_TAGS | {"caption", "colgroup", "tr"}
BLOCKS = (HEADING_TAGS | LIST_TAGS).union(
    """address article aside blockquote center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li main nav p pre section summary table
    xmp""".split()
)
# As in browsers, elements beyond this depth are flattened into siblings. Their text is preserved.
MAX_DEPTH = 128

_HEAD_CONTENT = frozenset(
    "base link meta noframes noscript script style template title".split()
)
_TABLE_SCOPE_BOUNDARIES = frozenset(["table", "template"])
_SCOPE_BOUNDARIES = (
    CELL_TAGS | _TABLE_SCOPE_BOUNDARIES | {"button", "caption", "object"}
)
_INLINE_SCOPE_BOUNDARIES = _SCOPE_BOUNDARIES | BLOCKS
# Maps a start tag to (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _INLINE_SCOPE_BOUNDARIES),
    "li": ({"li"}, _SCOPE_BOUNDARIES | LIST_TAGS),
    "option": ({"option"}, {"select"}),
    **dict.fromkeys(["dd", "dt"], ({"dd", "dt"}, _SCOPE_BOUNDARIES | {"dl"})),
    **dict.fromkeys(["rp", "rt"], ({"rp", "rt"}, {"ruby"})),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, _INLINE_SCOPE_BOUNDARIES)),
    **dict.fromkeys(TABLE_PARTS, (TABLE_PARTS, _TABLE_SCOPE_BOUNDARIES)),
    "tr": (TABLE_PARTS - TABLE_SECTION_TAGS, _TABLE_SCOPE_BOUNDARIES),
    **dict.fromkeys(
        CELL_TAGS, (TABLE_PARTS - TABLE_SECTION_TAGS - {"tr"}, _TABLE_SCOPE_BOUNDARIES)
    ),
}

# Unterminated tags, quotes and comments match to the end of the input to prevent backtracking.
_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"?|=\s*'[^']*'?|=)*)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


class Element:
    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag = tag
        self.children: list[Element | str] = []
        matches = reversed(_ATTRIBUTE.findall(attributes)) if attributes else ()
        self.attributes = {name.lower(): "".join(value) for name, *value in matches}


def build_tree(html: str) -> Element:
    """Parse HTML into an element tree. Accepts any string and runs in linear time."""
    stack = [Element("root")]
    for is_end_tag, tag, content in _tokenize(html):
        if stack[-1].tag == "head" and (
            tag not in _HEAD_CONTENT if tag else content.strip()
        ):
            stack.pop()
        if not tag:
            stack[-1].children.append(decode(content))
        elif not is_end_tag or tag == "br":
            _open_element(stack, tag, content)
        elif tag in TABLE_PARTS or tag in _TABLE_SCOPE_BOUNDARIES:
            _close_element(stack, (tag,), _TABLE_SCOPE_BOUNDARIES)
        elif tag not in ("body", "html"):
            _close_element(
                stack,
                (tag,),
                (
                    _SCOPE_BOUNDARIES
                    if tag in _INLINE_SCOPE_BOUNDARIES or "-" in tag
                    else _INLINE_SCOPE_BOUNDARIES
                ),
            )
    return stack[0]


def decode(text: str) -> str:
    """Unescape the HTML character references in ``text``."""
    return (
        unescape(_OVERLONG_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


def _tokenize(html: str) -> Iterator[tuple[bool, str, str]]:
    """Yield ``(is_end_tag, tag, attributes)`` for tags and ``(False, "", text)`` for text."""
    pos = 0
    while match := _MARKUP.search(html, pos):
        if match.start() > pos:
            yield False, "", html[pos : match.start()]
        (slash, tag, attributes), pos = match.groups(), match.end()
        if tag:
            tag = tag.lower()
            yield bool(slash), tag, attributes
            if tag in RAW_TEXT_TAGS and not slash and not attributes.endswith("/"):
                start = pos
                pos = _RAW_TEXT_END[tag].search(html, pos).start()
                yield False, "", html[start:pos]
    if pos < len(html):
        yield False, "", html[pos:]


def _open_element(stack: list[Element], tag: str, attributes: str) -> None:
    if tag in BLOCKS:
        _close_element(stack, ("p",), _SCOPE_BOUNDARIES)
    if tag in _IMPLIED_END_TAGS:
        while _close_element(stack, *_IMPLIED_END_TAGS[tag]):
            pass
    if tag in CELL_TAGS and (
        stack[-1].tag == "table" or stack[-1].tag in TABLE_SECTION_TAGS
    ):
        _open_element(stack, "tr", "")
    del stack[MAX_DEPTH:]
    element = Element(tag, attributes)
    stack[-1].children.append(element)
    if tag not in VOID_TAGS and (
        tag in _INLINE_SCOPE_BOUNDARIES or not attributes.endswith("/")
    ):
        stack.append(element)


def _close_element(stack: list[Element], tags, scope_boundaries) -> bool:
    """Close the innermost open element in ``tags``, unless a scope boundary is reached first."""
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag in tags:
            del stack[depth:]
            return True
        if stack[depth].tag in scope_boundaries:
            break
    return False
