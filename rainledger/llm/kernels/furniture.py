"""Detect the boilerplate around a page's article from its tags, attributes and DOM structure."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate, chain, takewhile

from rainledger.llm.kernels.dom import (
    BLOCK_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Element,
    Page,
)

# Tags, and words in a class, id or role, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr header masthead menu modal
    nav navbar navigation newsletter notice notices pagination popup promo related replies reply share sharing
    sidebar social sponsor sponsored subscribe toolbar widget""".split()
)

# Maximum length of a label (a name, date or button) and minimum length of body text, in characters.
LABEL_CHARS, RUNNING_CHARS = 60, 100

# Class, id and role are unreliable on inline elements, headings and table rows. <ins> is included because ads use it.
_BOILERPLATE_CANDIDATE_TAGS = BLOCK_TAGS - HEADING_TAGS - {"th", "thead", "tr"} | {
    "ins"
}
_POST_TAGS = frozenset("article blockquote div dl li".split())

# A class such as "tag-social" or "has-sidebar" describes a topic or a state, not the element's purpose.
_QUALIFIER_PATTERN = re.compile(r"(?:category|has|no|tag|topic|with|without)[-_]")

# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(?:\d+ |reader |user )?(?:comments?|kommentare?|commentaires?|comentarios?)(?: ?\(\d+\))?:?"
    r"|\d+ (?:responses?|repl(?:y|ies))|leave a (?:comment|reply)"
)


def words_of(name: str) -> list[str]:
    return [word.lower() for word in re.findall("[A-Z]*[a-z]*", name) if word]


def _find_boilerplate_markers(element: Element) -> tuple[set[str], set[str]]:
    """Return an element's definite boilerplate markers (such as the words of "cookie-banner") and its
    hints: names that mix boilerplate words with other words, such as "related-work" and "ad-slot".
    """
    markers = {element.tag} & (BOILERPLATE_TAGS | {"form"})
    hints = set()
    if element.tag in _BOILERPLATE_CANDIDATE_TAGS:
        for name in f"{element.style_class} {element.id} {element.role}".split():
            words = set(words_of(name))
            if words <= BOILERPLATE_WORDS:
                markers |= words
            elif words & BOILERPLATE_WORDS and not _QUALIFIER_PATTERN.match(name):
                hints.add(name)
    return markers, hints


class PageLayout:
    """A page's ``headline``, its definite boilerplate (``furniture``) and its possible boilerplate (``hints``)."""

    def __init__(self, page: Page):
        self.page, elements = page, page.elements
        self.own_chars = [0] * len(elements)
        for index, text in filter(None, page.pieces):
            self.own_chars[index] += len(text.strip())
        self.chars = page.totals(self.own_chars)
        self.in_link = page.inherited([el.tag == "a" for el in elements])
        self.in_article = page.inherited([el.is_article for el in elements])
        self.holds_article = page.totals([el.is_article for el in elements])
        markers, self.hints = zip(*map(_find_boilerplate_markers, elements))
        self.is_header = [
            words.union(*map(words_of, hints)) & (BOILERPLATE_WORDS | BOILERPLATE_TAGS)
            == {"header"}
            for words, hints in zip(markers, self.hints)
        ]
        self.wording = self._wording()
        self.marked = self._without_wrappers(list(map(bool, markers)))
        self.furniture = page.inherited(self.marked)
        titles = (el for el in elements if el.tag in ("h1", "h2"))
        titles = [
            el
            for el in titles
            if self.in_article[el.number] or not self.furniture[el.number]
        ]
        self.headline = min(
            titles,
            key=lambda el: (not self.in_article[el.number], el.tag),
            default=None,
        )

        is_content = [
            not (in_link or is_boilerplate)
            for in_link, is_boilerplate in zip(self.in_link, self.furniture)
        ]
        self.running = page.totals(
            [chars * include for chars, include in zip(self.own_chars, is_content)]
        )
        lengths = (
            len(piece[1].strip()) * is_content[piece[0]] if piece else 0
            for piece in page.pieces
        )
        self._running_before = list(accumulate(lengths, initial=0))
        for element in chain(
            self._announced_comments(), self._threads(), self._appendage()
        ):
            self.marked[element.number] = True
        self.furniture = page.inherited(self.marked)

    def running_before(self, element: Element) -> int:
        """Return the number of characters before an element, excluding links and boilerplate."""
        return self._running_before[element.first_piece]

    def running_through(self, element: Element) -> int:
        return self.running_before(element) + self.running[element.number]

    def parts(self, element: Element) -> list[Element]:
        """Return the children that contain text."""
        return [
            child for child in self.page.children(element) if self.chars[child.number]
        ]

    def _unwrapped(self, element: Element) -> list[Element]:
        """Return the children that contain text, descending through single-child wrappers."""
        children = self.parts(element)
        while (
            len(children) == 1
            and self.chars[children[0].number] == self.chars[element.number]
        ):
            children = self.parts(children[0])
        return children

    def _wording(self) -> dict[int, str]:
        """Return the text of each heading and paragraph, keyed by element number."""
        paragraph_of = [0] * len(self.chars)
        fragments = defaultdict(list)
        for el in self.page.elements[1:]:
            paragraph_of[el.number] = (
                el.number if el.tag in PARAGRAPH_TAGS else paragraph_of[el.parent]
            )
        for index, text in filter(None, self.page.pieces):
            fragments[paragraph_of[index]].append(text)
        return defaultdict(
            str, {index: "".join(texts).strip() for index, texts in fragments.items()}
        )

    def _without_wrappers(self, marked: list[bool]) -> list[bool]:
        """Unmark a form or class that wraps most of the text, if every article and h1 is inside a marked element."""
        elements = self.page.elements
        in_marked = self.page.inherited(marked)
        anchors = [el for el in elements if el.is_article or el.tag == "h1"]
        if anchors and all(in_marked[anchor.number] for anchor in anchors):
            largest = max(
                anchors,
                key=lambda anchor: (anchor.is_article, self.chars[anchor.number]),
            )
            for element in self.page.path_to_body(largest):
                if (
                    element.tag not in BOILERPLATE_TAGS
                    and 2 * self.chars[element.number] > self.chars[0]
                ):
                    marked[element.number] = False
        return marked

    def _announced_comments(self) -> Iterator[Element]:
        """Yield a comments heading and its following siblings, if it starts its container's last section."""
        last_sections = defaultdict(list)
        for heading in (el for el in self.page.elements if el.tag in HEADING_TAGS):
            outer_headings = [
                el for el in last_sections[heading.parent] if el.tag < heading.tag
            ]
            last_sections[heading.parent] = [*outer_headings, heading]
        for parent, headings in last_sections.items():
            for heading in headings:
                title = " ".join(self.wording[heading.number].lower().split())
                if heading.tag != "h1" and _COMMENTS_HEADING_PATTERN.fullmatch(title):
                    yield from (
                        el
                        for el in self.parts(self.page.elements[parent])
                        if el.end > heading.number
                    )

    def _is_signed(self, post: Element) -> bool:
        """Return whether a block is a standalone story or starts with a byline-like label, such as a name."""
        label, *rest = self._unwrapped(post) or [post]
        is_separate_line = bool(rest) and (
            label.tag in BLOCK_TAGS or rest[0].tag in BLOCK_TAGS
        )
        is_inline = label.tag not in BLOCK_TAGS and post.tag != "li"
        is_label = self.chars[label.number] <= LABEL_CHARS and self.running_before(
            label
        ) == self.running_before(post)
        return post.is_story or (is_label and (is_separate_line or is_inline))

    def _threads(self) -> Iterator[Element]:
        """Yield comment threads and their headings: similar blocks that follow the article and end their container.

        Most of the blocks must have a byline, or else the container must hold only the blocks and a heading.
        """
        if not self.headline:
            return
        headline_end = self.running_through(self.headline)
        is_prose = [
            not n
            for n in self.page.totals(
                [el.tag in ("h2", "h3", "pre") for el in self.page.elements]
            )
        ]
        for container in self.page.elements:
            children = [
                el for el in self.page.children(container) if self.running[el.number]
            ]
            posts = list(
                takewhile(
                    lambda el: el.tag in _POST_TAGS and el.is_like(children[-1]),
                    reversed(children),
                )
            )
            if len(posts) < 2:
                continue
            heading = [
                el for el in children[: -len(posts)][-1:] if el.tag in HEADING_TAGS
            ]
            fills_container = len(heading) + len(posts) == len(children)
            if 2 * sum(map(self._is_signed, posts)) > len(posts):
                is_thread = bool(heading) or fills_container
            else:
                is_thread = (
                    bool(heading)
                    and fills_container
                    and len(posts) > 2
                    and posts[0].tag == "div"
                )
            is_thread &= all(
                post.is_story or is_prose[post.number] for post in posts
            ) and self._is_last(container)
            if (
                is_thread
                and self.running_before([*posts, *heading][-1]) - headline_end
                >= RUNNING_CHARS
            ):
                yield from (*posts, *(heading or self._heading_of(container)))

    def _is_last(self, element: Element) -> bool:
        """Return whether no article text follows: the element is top-level, holds the headline or ends its parent."""
        if element.parent <= 0 or element.number < self.headline.number:
            return True
        return (
            self.running_through(self.page.elements[element.parent])
            - self.running_through(element)
            <= LABEL_CHARS
        )

    def _heading_of(self, element: Element) -> list[Element]:
        """Return the previous sibling in a list if it is a heading, or an empty list otherwise."""
        previous = self.page.elements[element.number - 1]
        while previous.parent > element.parent:
            previous = self.page.elements[previous.parent]
        return (
            [previous]
            if previous.tag in HEADING_TAGS and previous.parent == element.parent
            else []
        )

    def _appendage(self) -> Iterator[Element]:
        """Yield longer, titled blocks that follow a complete article (a story, or a headline with 2+ paragraphs)."""
        elements = self.page.elements
        path = self.page.path_to_body(self.headline) if self.headline else []
        paragraph_counts = self.page.totals(
            [el.tag == "p" and self.running[el.number] > 0 for el in elements]
        )
        stories = (
            el for el in path if el.is_story and self.running[el.number] > RUNNING_CHARS
        )
        fallbacks = (
            el
            for el in path
            if paragraph_counts[el.number] > 1
            and self.running[el.number] > 2 * RUNNING_CHARS
        )
        article = next(chain(stories, fallbacks), elements[0])
        siblings = self.parts(elements[article.parent]) if article.number else []
        following = (
            el
            for el in siblings
            if el.number > article.number and self.running[el.number]
        )
        titled = [
            (el, parts)
            for el in following
            if (parts := self._unwrapped(el)) and parts[0].tag in HEADING_TAGS
        ]
        for block, (title, *rest) in (
            titled if len(titled) == 1 or article.is_story else ()
        ):
            is_continuation = block.is_like(article) and (
                block.style_class or block.tag != "div"
            )
            has_one_title = title.tag > self.headline.tag and all(
                el.tag != title.tag for el in rest
            )
            if (
                has_one_title
                and not is_continuation
                and self.running[block.number] > self.running[article.number]
            ):
                yield block
