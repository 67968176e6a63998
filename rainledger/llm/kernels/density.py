"""Main text extraction using composite text density (Sun, Song and Liao, 2011)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa

from rainledger.llm.kernels.batches import rows_to_batches, batches_to_rows
from rainledger.llm.kernels.dom import (
    BLOCK_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Element,
    Page,
)
from rainledger.llm.kernels.furniture import LABEL_CHARS, PageLayout, words_of

# Density sum multiplier for containers inside an article element or alongside the page's headline.
ARTICLE_BONUS = 8.0

# Density multiplier for text inside an element whose name hints at boilerplate.
HINT_DISCOUNT = 1 / 8

# CSS classes treated as equivalent to the article tag.
ARTICLE_CLASSES = frozenset("article entry post story".split())

# Containers that are only a fragment of the surrounding text, and tags that make up a table.
TEXT_TAGS = frozenset("blockquote dd dl figure li ol ul".split())
TABLE_TAGS = frozenset("table tbody td tfoot th thead tr".split())

_SENTENCE_TERMINATORS = tuple(".!?…。")


def composite_density(
    chars: int, tags: int, link_chars: int, links: int, page_link_ratio: float
) -> float:
    """Compute a subtree's characters per tag, scaled by how rare its links are relative to the whole page."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    clamped_link_chars = max(link_chars, 1)
    base = math.log(
        chars / max(chars - link_chars, 1) * clamped_link_chars
        + page_link_ratio * chars
        + math.e
    )
    return (
        chars / tags * math.log(chars / clamped_link_chars * tags / max(links, 1), base)
    )


class PageDensity(PageLayout):
    """A page layout with the text density and density sum of every element.

    Definite boilerplate counts as link text. Text with only a boilerplate hint is down-weighted in density sums.
    """

    def __init__(self, source: str):
        super().__init__(page := Page(source))
        is_link = [element.tag == "a" for element in page.elements]
        text_stats = zip(self.own_chars, self.in_link, self.furniture)
        own_link_chars = [
            chars if in_link or is_boilerplate else 0
            for chars, in_link, is_boilerplate in text_stats
        ]
        self.link_chars = page.totals(own_link_chars)
        self.links = page.totals(is_link)
        self.marks_within = page.totals(self.marked)
        link_ratio = self.link_chars[0] / max(self.chars[0], 1)
        self.density = [
            composite_density(
                chars,
                element.end - element.number - 1,
                link_chars,
                links - own_link,
                link_ratio,
            )
            for element, chars, link_chars, links, own_link in zip(
                page.elements, self.chars, self.link_chars, self.links, is_link
            )
        ]
        self.favoured = self._favoured()
        self.discounts = discounts = self._discounts()
        weighted_chars = page.totals(
            [chars * discount for chars, discount in zip(self.own_chars, discounts)]
        )
        # Treat an element's direct text as an additional child.
        self.sums = [
            composite_density(chars - link_chars, 1, 0, 0, link_ratio) * discount
            for chars, link_chars, discount in zip(
                self.own_chars, own_link_chars, discounts
            )
        ]
        for element in page.elements[1:]:
            if self.chars[idx := element.number] and not self.furniture[idx]:
                self.sums[element.parent] += (
                    self.density[idx] * weighted_chars[idx] / self.chars[idx]
                )

    def densest(self) -> Element:
        """Return the container with the highest density sum after the article bonus. Ties go to the first."""
        containers = (
            node
            for node in self.page.elements
            if node.tag in BLOCK_TAGS and node.tag not in PARAGRAPH_TAGS
        )
        return max(
            [self.page.elements[0], *containers],
            key=lambda node: self.sums[node.number]
            * (ARTICLE_BONUS if self.favoured[node.number] else 1),
        )

    def content(self) -> list[bool]:
        """Return a flag per element indicating whether its direct text is part of the main text.

        The threshold is the minimum density on the path from the densest container to the body. It is used
        to include siblings that continue the article, and to drop nested link lists and likely boilerplate.
        """
        elements = self.page.elements
        path = self.page.path_to_body(self.densest())
        threshold = min(self.density[element.number] for element in path)
        content_root = self._whole(path)
        ignored_hints = self._harmless_hints(path, content_root)
        roots = {content_root.number}
        if content_root.number and not content_root.is_story:
            siblings = self.page.children(elements[content_root.parent])
            roots.update(
                node.number
                for node in siblings
                if self._continues(node, content_root, threshold)
            )

        keep = [False] * len(elements)
        in_header = [False] * len(elements)
        keep[0] = content_root.number == 0
        for element in elements[1:]:
            idx = element.number
            is_flagged = self.marked[idx] or (
                bool(self.hints[idx]) and ignored_hints.isdisjoint(self.hints[idx])
            )
            if in_header[element.parent]:
                if self.is_header[idx] or not is_flagged:
                    keep[idx] = self._leads_in(element)
                    in_header[idx] = not keep[idx]
            elif idx in roots or keep[element.parent]:
                if is_flagged and self.is_header[idx]:
                    in_header[idx] = element.parent > 0
                elif is_flagged:
                    keep[idx] = self._is_running_text(element, threshold)
                else:
                    keep[idx] = idx in roots or not self._is_link_list(
                        element, threshold
                    )
        return keep

    def _favoured(self) -> list[bool]:
        """Flag the elements inside an article element, or inside a container with a headline and other text."""
        favoured = list(self.in_article)
        for element in self.page.elements:
            if (
                element.tag == "h1"
                and element.parent
                and not self.furniture[element.number]
            ):
                favoured[element.parent] |= (
                    self.running[element.parent] > self.running[element.number]
                )
        return self.page.inherited(favoured)

    def _discounts(self) -> list[float]:
        """Return the weight of each element's direct text. Hinted text gets zero if the article is elsewhere."""
        hinted = self.page.inherited(
            [
                bool(hints) and not has_article
                for hints, has_article in zip(self.hints, self.holds_article)
            ]
        )
        return [
            (
                HINT_DISCOUNT * (is_favoured or not self.holds_article[0])
                if is_hinted
                else 1
            )
            for is_hinted, is_favoured in zip(hinted, self.favoured)
        ]

    def _harmless_hints(self, path: list[Element], content_root: Element) -> set[str]:
        """Return the boilerplate hints found on the main text itself, which are false positives on this page.

        These are the hints on ``path`` and, if all non-heading text is hinted, those enclosing the longest text.
        """
        elements = self.page.elements
        ignored_hints = set().union(*(self.hints[node.number] for node in path))
        hinted = self.page.inherited(
            [bool(hints) and ignored_hints.isdisjoint(hints) for hints in self.hints]
        )
        excluded = self.page.inherited(
            [node.tag in HEADING_TAGS or self.marked[node.number] for node in elements]
        )
        text_indices = [
            i
            for i in range(content_root.number, content_root.end)
            if self.own_chars[i] and not (excluded[i] or self.in_link[i])
        ]
        text_indices = [i for i in text_indices if self.discounts[i]]
        if text_indices and all(hinted[i] for i in text_indices):
            longest = elements[max(text_indices, key=self.own_chars.__getitem__)]
            ignored_hints.update(
                *(self.hints[node.number] for node in self.page.path_to_body(longest))
            )
        return ignored_hints

    def _leads_in(self, element: Element) -> bool:
        """Check whether an element in the article header is a heading or lead, rather than a byline or date."""
        if element.tag == "p":
            return self.chars[element.number] > LABEL_CHARS or self.wording[
                element.number
            ].endswith(_SENTENCE_TERMINATORS)
        return (
            element.tag in HEADING_TAGS or self.own_chars[element.number] > LABEL_CHARS
        )

    def _is_link_list(self, element: Element, threshold: float) -> bool:
        idx = element.number
        is_list = (
            element.tag in ("div", "ol", "section", "table", "ul")
            and self.links[idx] > 1
        )
        return (
            is_list
            and self.density[idx] < threshold
            and 3 * self.link_chars[idx] > 2 * self.chars[idx]
        )

    def _is_running_text(self, element: Element, threshold: float) -> bool:
        """Check whether a block belongs to the article despite a boilerplate hint.

        The block must be plain prose. It is kept if the hint is just an anchor name (a section's id or its
        heading's words), or if the article continues after it and its discounted density sum meets the threshold.
        """
        idx = element.number
        parent = self.page.elements[element.parent]
        parts = self.parts(element)
        if self.marks_within[idx] or 3 * self.link_chars[idx] >= self.chars[idx]:
            return False
        heading_words = (
            words_of(self.wording[parts[0].number])
            if parts and parts[0].tag in HEADING_TAGS
            else None
        )
        anchor = element.id if element.tag == "section" else None
        if all(
            hint == anchor or words_of(hint) == heading_words
            for hint in self.hints[idx]
        ):
            return True
        has_text_after = (
            self.running_through(parent) - self.running_through(element) > LABEL_CHARS
        )
        return (
            has_text_after
            and len(parts) > 1
            and HINT_DISCOUNT * self.sums[idx] >= threshold
        )

    def _continues(
        self, sibling: Element, content_root: Element, threshold: float
    ) -> bool:
        """Check whether a sibling is a heading, a dense paragraph, a similar block or body text of the main area."""
        if 2 * self.link_chars[sibling.number] > self.chars[sibling.number]:
            return False
        if self.headline and sibling.number <= self.headline.number < min(
            sibling.end, content_root.number
        ):
            return True
        if self.page.elements[sibling.parent].is_article and (
            sibling.tag in PARAGRAPH_TAGS or sibling.tag in TEXT_TAGS
        ):
            return True
        density = self.density[sibling.number]
        if sibling.is_like(content_root):
            markup_matches = (
                sibling.style_class == content_root.style_class != ""
                or sibling.tag == "section"
            )
            markup_matches |= not self.hints[sibling.number].isdisjoint(
                self.hints[content_root.number]
            )
            return markup_matches or (
                2 * density >= threshold
                and 2 * self.sums[sibling.number] >= self.sums[content_root.number]
            )
        if sibling.tag in HEADING_TAGS:
            return sibling.number < content_root.number
        return (
            sibling.tag in PARAGRAPH_TAGS
            and sibling.parent > 0
            and density >= threshold
        )

    def _whole(self, path: list[Element]) -> Element:
        """Return the enclosing article, or else the outermost wrapper of the nearest non-fragment container."""
        h1_counts = self.page.totals([node.tag == "h1" for node in self.page.elements])
        for node in path:
            if node.is_story or (
                h1_counts[node.number]
                and ARTICLE_CLASSES.intersection(node.style_class.split())
            ):
                return node
        container = next(node for node in path if node.tag not in TEXT_TAGS)
        outer = next(
            node
            for node in path
            if node.tag not in TEXT_TAGS and node.tag not in TABLE_TAGS
        )
        # A table next to the headline and a paragraph is a data table. Any other is a layout table.
        child_tags = {node.tag for node in self.page.children(outer)}
        container = (
            outer
            if outer.number
            and {"h1", "p"} <= child_tags
            and not h1_counts[container.number]
            else container
        )
        return next(
            node
            for node in reversed(path)
            if self.chars[node.number] == self.chars[container.number]
        )


def extract_page_text(source: str) -> str:
    page_density = PageDensity(source)
    keep = page_density.content()
    runs = (
        fragments
        for is_text, fragments in groupby(page_density.page.pieces, key=bool)
        if is_text
    )
    blocks = (
        " ".join("".join(text for idx, text in run if keep[idx]).split())
        for run in runs
    )
    return "\n".join(filter(None, blocks))


def extract_texts(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Replace the last column, which holds each page's HTML bytes, with the extracted main text."""
    pages = batches_to_rows(batches)
    return rows_to_batches(
        (
            (*rest, extract_page_text(html.decode(errors="replace")))
            for *rest, html in pages
        ),
        schema,
    )
