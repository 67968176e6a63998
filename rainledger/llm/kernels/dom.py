"""A lenient HTML parser that produces a flat list of elements and a list of text fragments.

It runs in linear time and accepts any input. As in a browser, an unclosed tag, comment or script
extends to the end of the page.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

# HTML tags grouped by layout and parsing behaviour.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption li p pre summary".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    """article aside blockquote center details dialog div dl fieldset figure footer form header hgroup hr
    main menu nav ol section table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset("iframe script style textarea title".split())
NON_CONTENT_TAGS = RAW_TEXT_TAGS | frozenset(
    "audio button canvas noscript object select svg template video".split()
)

# Maps a start tag to the open tags it implicitly closes, and the scope boundary tags that stop the search.
IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ("table",)),
}

# Each alternative always succeeds once its prefix matches, so backtracking never rescans the input.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !-- (?:-?>|.*?(?:--!?>|\Z))
           | (/?) ([a-zA-Z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+) >?
           | [!?/] [^>]*+ >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])|\Z", re.IGNORECASE | re.ASCII)
    for tag in RAW_TEXT_TAGS
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Used to truncate numeric character references. Eight digits already exceed the maximum code point,
# and int() rejects strings with thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Element:
    """An HTML element whose subtree spans indices ``number`` to ``end`` (exclusive), with text from ``first_piece``.

    ``is_story`` marks a single complete article. ``is_article`` is also true for a main content area.
    """

    def __init__(
        self,
        index: int,
        parent: int,
        first_piece: int,
        tag: str,
        attributes: dict[str, str],
    ):
        self.number = index
        self.end = index + 1
        self.parent = parent
        self.first_piece = first_piece
        self.tag = tag
        self.style_class, self.id, self.role = (
            attributes.get(name, "") for name in ("class", "id", "role")
        )
        self.first_class = self.style_class.strip().partition(" ")[0]
        self.unseen = (
            tag in NON_CONTENT_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        )
        self.is_story = "article" in (tag, self.role)
        self.is_article = self.is_story or "main" in (tag, self.role)

    def is_like(self, other: Element) -> bool:
        """Check whether both elements have the same tag and the same first CSS class."""
        return (self.tag, self.first_class) == (other.tag, other.first_class)


class Page:
    """A parsed page. ``elements[0]`` is the body; ``pieces`` holds (element index, text), with None between blocks."""

    def __init__(self, source: str):
        self.elements = [Element(0, -1, 0, "body", {})]
        self.pieces: list[tuple[int, str] | None] = []
        self._open = self.elements[:]
        self._depths: dict[str, list[int]] = defaultdict(lambda: [0])
        self._block_depths = [0]
        self._ending: set[int] = set()
        self._read(source)
        self._close_from(1)
        self.elements[0].end = len(self.elements)

    def children(self, element: Element) -> Iterator[Element]:
        idx = element.number + 1
        while idx < element.end:
            yield self.elements[idx]
            idx = self.elements[idx].end

    def path_to_body(self, element: Element) -> list[Element]:
        path = [element]
        while path[-1].number:
            path.append(self.elements[path[-1].parent])
        return path

    def totals(self, values: list[int]) -> list[int]:
        """Sum ``values`` over each element's subtree."""
        totals = list(values)
        for element in self.elements[:0:-1]:
            totals[element.parent] += totals[element.number]
        return totals

    def inherited(self, own_flags: list[bool]) -> list[bool]:
        """Propagate each element's flag to all of its descendants."""
        flags = list(own_flags)
        for element in self.elements[1:]:
            flags[element.number] |= flags[element.parent]
        return flags

    def _read(self, source: str) -> None:
        pos = 0
        while markup := _MARKUP_PATTERN.search(source, pos):
            self._add_text(source[pos : markup.start()])
            closing_slash, tag, raw_attrs = markup.groups("")
            pos, tag = markup.end(), tag.lower()
            if tag and not closing_slash:
                self._start(tag, raw_attrs)
            if (
                closing_slash
                or raw_attrs == "/"
                or raw_attrs.endswith((" /", '"/', "'/"))
            ):
                self._end(tag)
            elif tag in RAW_TEXT_TAGS:
                pos = _RAW_TEXT_END_PATTERNS[tag].search(source, pos).start()
        self._add_text(source[pos:])

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth or self._open[-1].number in self._ending:
            element = self._open.pop()
            element.end = len(self.elements)
            self._depths[element.tag].pop()
            if element.tag in BLOCK_TAGS:
                self._block_depths.pop()
                self.pieces.append(None)

    def _close_nearest(
        self, tags: tuple[str, ...], boundary_tags: tuple[str, ...] = ()
    ) -> None:
        depth = max(self._depths[tag][-1] for tag in tags)
        if depth and all(self._depths[tag][-1] < depth for tag in boundary_tags):
            self._close_from(depth)

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS and self._depths["p"][-1]:
            self._close_nearest(("p",), ("button", "noscript", "object", "template"))
        if tag in IMPLIED_END_TAGS:
            self._close_nearest(*IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS or tag == "br":
            self.pieces.append(None)
        if tag not in VOID_TAGS:
            attributes = {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
            }
            element = Element(
                len(self.elements),
                self._open[-1].number,
                len(self.pieces),
                tag,
                attributes,
            )
            element.unseen |= self._open[-1].unseen
            self.elements.append(element)
            self._depths[tag].append(len(self._open))
            if tag in BLOCK_TAGS:
                self._block_depths.append(len(self._open))
            self._open.append(element)

    def _end(self, tag: str) -> None:
        depth = self._depths[tag][-1]
        if (
            tag not in BLOCK_TAGS
            and tag not in NON_CONTENT_TAGS
            and 0 < depth < self._block_depths[-1]
        ):
            # An inline end tag must not close an open block, so defer it until the nested blocks have closed.
            self._ending.add(self._open[depth].number)
        else:
            self._close_nearest(tuple(HEADING_TAGS) if tag in HEADING_TAGS else (tag,))

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1].unseen:
            decoded = (
                html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self.pieces.append((self._open[-1].number, decoded))
