"""Extract a page's article, starting from its main content container."""

import heapq
import zlib
from collections.abc import Collection
from itertools import accumulate

import xxhash

from termloom.llm.furniture import BoilerplateLevel, names_article
from termloom.llm.page_outline import CONTAINERS, HEADINGS, LISTS, Element, PageOutline

# Subheadings and table cells can repeat across articles without being boilerplate.
_RECURRING_TAGS = HEADINGS | {"caption", "dd", "dt", "li", "td", "th", "thead", "tr"}
_SKETCH_WORDS = 8


class Article:
    """The text blocks of ``container`` and its siblings from the headline on, excluding boilerplate.

    ``boilerplate_hashes`` holds the hashes from :meth:`marks` that repeat across the host's articles.
    """

    def __init__(
        self,
        page: PageOutline,
        container: Element,
        boilerplate_hashes: Collection[int] = (),
    ):
        self._page, self._digests_before = page, []
        article_root = next(
            (el for el in container.lineage() if _is_article(el)), container
        )
        self._spine = set(container.lineage())
        self._inside = self._extent(container.article or article_root)
        first_block = self._inside.find(1)
        self._kept = set()
        for element in page.elements:
            if element in self._spine or (
                element.parent.block in self._kept
                and element.standing < BoilerplateLevel.REGION
                and not _is_menu(
                    element,
                    leads=element.start <= first_block,
                    bare=not container.parent,
                )
                and not (
                    boilerplate_hashes and self._mark(element) in boilerplate_hashes
                )
            ):
                self._kept.add(element)

    @property
    def text(self) -> str:
        """The article text, with one block per line in document order."""
        blocks = zip(self._page.blocks, self._inside)
        return "\n".join(
            text
            for (owner, text), in_article in blocks
            if in_article and owner in self._kept
        )

    def marks(self) -> list[int]:
        """Return a hash of the path and text of each candidate boilerplate element."""
        elements = (el for el in self._kept - self._spine if el.start < el.end)
        return sorted(
            {
                self._mark(el)
                for el in elements
                if self._inside[el.start] and _is_boilerplate_candidate(el)
            }
        )

    def sketch(self) -> int:
        """Return a bottom-k fingerprint of the article's words, usually unchanged by minor edits."""
        min_hashes = heapq.nsmallest(
            _SKETCH_WORDS, map(zlib.crc32, set(self.text.encode().split()))
        )
        return xxhash.xxh3_64_intdigest(repr(min_hashes).encode()) >> 1

    def _extent(self, root: Element) -> bytearray:
        """Return a mask indicating which of the page's blocks are within the article."""
        spans = [(root.start, root.end), *self._from_headline(root)]
        # An article that is interrupted, e.g. by an advert, continues in a container with the same path.
        # Containers without a class are indistinguishable, so a matching path is not evidence for them.
        if root.names or root.tag == "section":
            matching_containers = (
                el for el in self._page.containers if el.exact_key == root.exact_key
            )
            spans += ((el.start, el.end) for el in matching_containers)
        mask = bytearray(len(self._page.blocks))
        for start, end in spans:
            mask[start:end] = b"\1" * (end - start)
        return mask

    def _from_headline(self, root: Element) -> list[tuple[int, int]]:
        """Return the block span of an article whose headline is outside ``root``."""
        if not root.parent or root.start == root.end:
            return []
        parent_block = root.parent.block
        is_article = _is_article(root)
        headings = (el for el in self._page.elements if el.tag in ("h1", "h2"))
        headings = [
            el for el in headings if el.start < el.end and el.weight >= root.weight
        ]
        if parent_block.tag == "main" and not is_article:
            return [(parent_block.start, parent_block.end)]
        inner_headings = filter(root.holds, headings)
        if any(
            el.tag == "h1" or is_article and el.start == root.start
            for el in inner_headings
        ):
            return []

        preceding_headings = [el for el in headings if el.end <= root.start]
        titles = [el for el in preceding_headings if el.tag == "h1" and not el.article][
            -1:
        ]
        for headline in (
            titles
            + [el for el in preceding_headings if el.parent.block is parent_block][:1]
        ):
            common_ancestor = next(
                el for el in parent_block.lineage() if el.holds(headline)
            )
            # A heading outside the page's layout wrappers is the site name.
            if common_ancestor.weight > root.weight:
                continue
            if common_ancestor.parent:
                extends_past_root = not is_article and (
                    common_ancestor is parent_block or common_ancestor.tag == "main"
                )
                return [
                    (
                        headline.start,
                        common_ancestor.end if extends_past_root else root.end,
                    )
                ]
            if common_ancestor is parent_block:
                return [(headline.start, root.end)]
        return []

    def _mark(self, element: Element) -> int:
        if not self._digests_before:
            digests = (
                xxhash.xxh3_64_intdigest(text.encode()) for _, text in self._page.blocks
            )
            self._digests_before = list(accumulate(digests, initial=0))
        text_hash = (
            self._digests_before[element.end] - self._digests_before[element.start]
        )
        return (element.general_key + text_hash) % (1 << 63)


def _is_article(element: Element) -> bool:
    return element.tag == "article" or names_article(element.names)


def _is_menu(element: Element, leads: bool, bare: bool) -> bool:
    """Detect a link list that starts the text, or has only internal links on an unstructured page."""
    is_link_list = element.tag in LISTS and element.links > 2
    is_navigation = leads or bare and not element.outward_links
    return is_link_list and is_navigation and element.linked > 0.8 * element.characters


def _is_boilerplate_candidate(element: Element) -> bool:
    if element.tag in _RECURRING_TAGS:
        return element.tag == "h1" and not element.in_article
    return bool(element.names) or element.tag in CONTAINERS | LISTS
