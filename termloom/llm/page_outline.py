"""Parse a possibly malformed HTML page into text blocks and their scored containers.

Time and memory are linear in page size, regardless of nesting depth.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property, reduce
from html.parser import HTMLParser

import xxhash

from termloom.llm.furniture import (
    BoilerplateLevel,
    resolve_semantic_tag,
    is_plainly_furniture,
    mentions_article,
    names_header,
    classify_boilerplate,
)

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
LISTS = {"dl", "ol", "ul"}

# Elements that may contain the article, followed by the other elements that start a new text block.
CONTAINERS = {"article", "center", "div", "form", "main", "section", "td"}
_BLOCKS = CONTAINERS | HEADINGS | LISTS
_BLOCKS |= set(
    """address aside blockquote caption dd details dialog dt fieldset figcaption figure footer
    header hgroup legend li menu nav p pre summary table tbody tfoot th thead tr""".split()
)
_PARAGRAPHS = {"blockquote", "dd", "dt", "li", "p", "pre"}
_CONTROLS = {"button", "input", "select", "textarea"}
# Void elements, and document-level elements that are implied even when their tags are omitted.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_DOCUMENT_TAGS = {"html", "head", "body"}
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_WEIGHTS = {
    BoilerplateLevel.CONTENT: 1,
    BoilerplateLevel.DOUBTFUL: 0.5,
    BoilerplateLevel.REGION: 0.05,
}
_SENTENCE_CHARACTERS = 60
_DIGITS = re.compile(r"\d+")
# English headings of comment threads, reply forms and teasers for other articles.
_BOILERPLATE_HEADING = re.compile(
    r"(?i)(?:\d+ |reader )?comments(?: \(\d+\))?|\d+ (?:comment|replies|responses?)"
    r"|leave a (?:comment|reply)|related (?:articles|posts|stories)"
)
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")


class Element:
    """An HTML element spanning the page's text blocks in the range ``[start, end)``.

    ``score`` is its non-link text length, halved for each intervening container. ``weight`` scales
    the score by its own and its ancestors' boilerplate levels. ``dropped`` marks definite boilerplate.
    """

    def __init__(
        self, tag: str, attributes: dict[str, str], parent: "Element | None", start: int
    ):
        if attributes:
            tag = resolve_semantic_tag(tag, attributes, bool(parent.article))
        # A footer inside a blockquote is an attribution.
        if tag == "footer" and parent.tag == "blockquote":
            tag = "figcaption"
        self.tag = tag
        self.parent = parent
        self.start = start
        self.end = start
        self.article = None
        self.weight = 1
        self.exact_key = 0
        self.general_key = 0
        self.score = self.characters = self.linked = self.loosely_linked = 0
        self.paragraphs = self.controls = self.replies = self.own_prose = 0
        self.names = f"{attributes.get('class', '')} {attributes.get('id', '')}".strip()
        self._spelling = (
            attributes.get("class", "").split() or attributes.get("id", "").split()
        )
        self.block = self if parent is None or tag in _BLOCKS else parent.block
        self.in_link = "href" in attributes
        self.in_code = tag in ("pre", "code")
        self.in_article = tag in ("article", "main", "section") or mentions_article(
            self.names
        )
        self.central = tag in ("main", "h1")
        self.links = int(tag == "a")
        self.outward_links = int("//" in attributes.get("href", ""))
        if parent:
            self.in_link |= parent.in_link
            self.in_code |= parent.in_code
            self.in_article |= parent.in_article
            self.article = self if tag == "article" else parent.article
        # Classes like "comment" in highlighted code or "notice" in a sentence do not imply boilerplate.
        in_sentence = self.block is not self and self.block.tag in _PARAGRAPHS
        is_text = self.in_code or in_sentence and not is_plainly_furniture(self.names)
        names = "" if is_text else self.names
        self.standing = classify_boilerplate(tag, attributes, names, self.in_article)
        if (
            attributes.get("href") == "/"
            and self.block.tag == "h1"
            and not self.in_article
        ):
            self.standing = BoilerplateLevel.FURNITURE
        self.dropped = self.standing >= (
            BoilerplateLevel.FURNITURE if tag in _BLOCKS else BoilerplateLevel.REGION
        )

    def step(self) -> str:
        """Return the element's path segment (tag and classes), e.g. ``div.col-8``."""
        if not self._spelling:
            return self.tag
        return ".".join([self.tag, *sorted(self._spelling)]).replace("/", "-")

    def lineage(self) -> Iterator["Element"]:
        """Yield this block element and its block ancestors, up to the body."""
        element = self
        while element:
            yield element
            element = element.parent and element.parent.block

    def path(self) -> str:
        """Return the path from the body to this element, e.g. ``/div.col-8/article.post``."""
        return "".join(f"/{el.step()}" for el in list(self.lineage())[-2::-1])

    def holds(self, other: "Element") -> bool:
        """Return whether this element's block range contains that of ``other``."""
        return self.start <= other.start and other.end <= self.end


def generalize_path(path: str) -> str:
    """Replace numbers in ``path`` with ``#``, since they vary between pages of the same site."""
    return _DIGITS.sub("#", path)


def hash_path(path: str) -> int:
    """Return the hash used as the ``exact_key`` or ``general_key`` of an element at ``path``."""
    return reduce(_extend_path_hash, path.split("/")[1:], 0)


def _extend_path_hash(key: int, step: str) -> int:
    return xxhash.xxh3_64_intdigest(step.encode(), key)


class PageOutline(HTMLParser):
    """A page's text ``blocks``, plus its ``elements`` and ``containers`` excluding definite boilerplate.

    All are in document order, and the body is the first element and container.
    """

    def __init__(self, html: str):
        super().__init__()
        body = Element("body", {}, None, 0)
        self.blocks: list[tuple[Element, str]] = []
        self._all, self._open = [body], [body]
        self._open_tags = ["body"]
        self._times_open = defaultdict(int)
        self._pending: list[str] = []
        self._pending_linked = 0
        self.feed(_OVERLONG_CHAR_REFERENCE.sub("�", html))
        self.close()
        self._end_block()
        for element in self._open:
            element.end = len(self.blocks)
        self._sum_up()
        self.elements = [body, *self._hand_down()]
        self.containers = [body, *(el for el in self.elements if el.tag in CONTAINERS)]

    def best_container(self) -> Element:
        """Return the highest-scoring container or its enclosing article. Article scores are doubled.

        An article with the page's first headline and text of its own takes precedence.
        """
        headline = next(
            (el for el in self.elements if el.tag == "h1" and el.characters), None
        )
        if (
            headline
            and headline.weight == 1
            and headline.article
            and headline.article.own_prose
        ):
            return headline.article
        best = max(
            self.containers,
            key=lambda el: el.score * el.weight * (1 + (el is el.article)),
        )
        return best.article or best

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS or tag in ("br", "hr"):
            self._end_block()
        if tag in _CONTROLS:
            self._open[-1].controls += 1
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            return
        if tag in _BLOCKS:
            while (
                open_tag := self._open[-1].block.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        # Only nesting matters inside boilerplate, so reuse the dropped element for its descendants.
        if not (element := self._open[-1]).dropped:
            attributes = {name: value or "" for name, value in attrs}
            element = Element(tag, attributes, element, len(self.blocks))
            self._all.append(element)
        self._open.append(element)
        self._open_tags.append(tag)
        self._times_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self._end_block()
        target_depth = self._times_open[tag] - 1
        while self._times_open[tag] > target_depth >= 0:
            self._open.pop().end = len(self.blocks)
            self._times_open[self._open_tags.pop()] -= 1

    def handle_data(self, data: str) -> None:
        if not self._open[-1].dropped:
            self._pending.append(data)
            self._pending_linked += (
                len("".join(data.split())) if self._open[-1].in_link else 0
            )

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![...>`` as a comment, as browsers do. Some ``HTMLParser`` versions raise on it."""
        return self.parse_bogus_comment(i, report)

    def updatepos(self, i: int, j: int) -> int:
        """Skip line number tracking, which is unused and takes a significant share of parse time."""
        return j

    def _end_block(self) -> None:
        if not self._pending:
            return
        if text := " ".join("".join(self._pending).split()):
            element = self._open[-1].block
            self.blocks.append((element, text))
            n_chars = len(text) - text.count(" ")
            is_paragraph = element.tag in _PARAGRAPHS
            element.characters += n_chars
            element.linked += self._pending_linked
            if not (is_paragraph or element.article and element.tag in ("td", "th")):
                element.loosely_linked += self._pending_linked
            element.paragraphs += is_paragraph and n_chars > self._pending_linked
            element.score += n_chars - self._pending_linked
            if element.article and element.tag not in HEADINGS:
                element.article.own_prose += n_chars
        self._pending, self._pending_linked = [], 0

    def _sum_up(self) -> None:
        """Aggregate element statistics bottom-up and decide which elements are boilerplate."""
        half_page_chars = sum(element.characters for element in self._all) / 2
        for element in self._all[:0:-1]:
            parent = element.parent
            if element.standing is not BoilerplateLevel.CONTENT:
                self._reconsider(
                    element, is_most_of_page=element.characters > half_page_chars
                )
            elif element.tag in HEADINGS and self._announces_extra(element):
                element.dropped = True
                if parent.tag in ("div", "section") and parent.start == element.start:
                    parent.standing = BoilerplateLevel.EXTRA
            element.dropped |= _is_boilerplate_by_content(element)
            parent.central |= element.central
            parent.characters += element.characters
            parent.controls += element.controls
            parent.replies += element.replies + (
                element.dropped and element.tag == "article"
            )
            if not element.dropped:
                parent.paragraphs += element.paragraphs
            if not element.dropped and element.standing < BoilerplateLevel.REGION:
                parent.links += element.links
                parent.outward_links += element.outward_links
                parent.linked += element.linked
                parent.loosely_linked += element.loosely_linked
                score_factor = _WEIGHTS[element.standing] / (
                    2 if element.tag in CONTAINERS else 1
                )
                parent.score += element.score * score_factor

    def _reconsider(self, element: Element, is_most_of_page: bool) -> None:
        """Reclassify false positives: wrappers can have any name, and sections are often named by topic."""
        has_main_content = (
            element.central or element.tag == "form" and element.paragraphs > 1
        )
        is_wrapper = is_most_of_page and has_main_content and element.tag != "header"
        if is_wrapper or element.central and self._is_title_block(element):
            element.standing = BoilerplateLevel.CONTENT
        elif element.tag == "section" and element.characters:
            owner, text = self.blocks[element.start]
            name_matches_heading = (
                owner.tag in HEADINGS
                and text.lower().replace(" ", "-") == element.names
            )
            if name_matches_heading and not is_plainly_furniture(element.names):
                element.standing = BoilerplateLevel.DOUBTFUL

    def _is_title_block(self, element: Element) -> bool:
        """Return whether ``element`` is a header containing the headline rather than the site name.

        Such a header directly precedes the text and is inside the article or after the site header.
        """
        if not _is_header(element) or element.links or element.controls:
            return False
        if not (paragraph := self._paragraph_after(element)):
            return False
        has_sibling_text = (
            paragraph.parent is element.parent and element.parent.tag != "body"
        )
        return (
            element.in_article
            or has_sibling_text
            or self._first_header.end <= element.start
        )

    def _announces_extra(self, heading: Element) -> bool:
        """Detect a boilerplate heading such as "Comments", unless a sibling paragraph follows it."""
        if heading.tag == "h1" or heading.end != heading.start + 1:
            return False
        paragraph = self._paragraph_after(heading)
        has_sibling_text = paragraph and paragraph.parent is heading.parent
        return not has_sibling_text and bool(
            _BOILERPLATE_HEADING.fullmatch(self.blocks[heading.start][1])
        )

    def _paragraph_after(self, element: Element) -> Element | None:
        following = self.blocks[element.end : element.end + 1]
        return next((owner for owner, _ in following if owner.tag == "p"), None)

    @cached_property
    def _first_header(self) -> Element:
        return next(filter(_is_header, self._all))

    def _hand_down(self) -> Iterator[Element]:
        for element in self._all[1:]:
            element.dropped |= element.parent.dropped
            if element is element.block and not element.dropped:
                parent_block = element.parent.block
                step = element.step()
                element.weight = min(parent_block.weight, _WEIGHTS[element.standing])
                element.exact_key = _extend_path_hash(parent_block.exact_key, step)
                element.general_key = _extend_path_hash(
                    parent_block.general_key, generalize_path(step)
                )
                yield element


def _is_header(element: Element) -> bool:
    return element.tag == "header" or names_header(element.names)


def _is_boilerplate_by_content(element: Element) -> bool:
    if element.links > 2 and element.loosely_linked > 0.8 * element.characters:
        return True
    # Treat a nested article as a comment if the outer article has text of its own.
    if (
        element.tag == "article"
        and (outer_article := element.parent.article)
        and outer_article.own_prose
    ):
        if not (element.central and element.characters > outer_article.own_prose):
            return True
    has_prose = element.paragraphs or element.score >= _SENTENCE_CHARACTERS
    if (
        element.replies
        and element.tag == "section"
        and not (has_prose or element.central)
    ):
        return True
    if element.standing is BoilerplateLevel.DOUBTFUL:
        is_widget = element.controls or element.linked > element.characters / 2
        return (
            not (has_prose or element.tag == "section")
            or is_widget
            and element.paragraphs < 2
        )
    if element.standing is BoilerplateLevel.REGION:
        return element.paragraphs < 2
    return element.standing is BoilerplateLevel.EXTRA
