"""Extract the main text of web pages using composite text density (Sun, Song and Liao 2011).

Articles have many characters per tag and little link text. Each element is scored by its link-adjusted text density,
and the container with the largest sum of child densities is selected as the main container. The minimum density on its
path to the body is the threshold for including other parts of the article. Elements identified as boilerplate by tag,
role, class or id count as link text and are excluded from the output.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from coverloom.llm.dom import BLOCKS, CONTAINERS, HEADINGS, Element, parse

# A list or container inside the article is treated as a menu if its fraction of link text exceeds this threshold.
MENU_LINK_DENSITY = 0.6
# Score multiplier for a container that is marked up as main content, or nested in an element that is.
CONTENT_MARKUP_BOOST = 10
# Score multiplier for a container of paragraphs with an article-like class, id or role, or with an h1 child.
TITLE_BOOST = 3
# Score multiplier for a feed (e.g. comments or teasers), where nearly all text is in children of one tag and class.
FEED_PENALTY = 0.1

_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea "
    "title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs "
    "comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog discussion disqus "
    "foot footer gdpr login masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup "
    "promo recommended related replies reply respond responses search share sharing side sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)
_ARTICLE_WORDS = frozenset("article content entry post story".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as "has-sidebar" or "tag-cookies" do not identify an element's purpose.
_MODIFIER_CLASS = re.compile(r"(?<![A-Za-z])(?:category|has|no|tag|with)[-_]\S*")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_GROUP_TAGS = CONTAINERS | {"ul", "ol", "dl", "table"}
_ENTRY_TAGS = frozenset({"article", "div", "li"})


@dataclass
class _SubtreeStats:
    """Aggregate statistics for an element's subtree."""

    chars: int = 0
    link_chars: int = 0
    furniture_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0
    has_title: bool = False
    is_marked: bool = False
    is_dropped: bool = False
    is_feed: bool = False
    preference: float = 1.0
    best: Element | None = None


def composite_density(
    chars: int, link_chars: int, tags: int, link_tags: int, page_link_ratio: float
) -> float:
    """Compute characters per tag, penalised for link text and link tags. Zero denominators are treated as one."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    base = math.log(
        chars / max(chars - link_chars, 1) * link_chars
        + page_link_ratio * chars
        + math.e
    )
    return (
        chars
        / tags
        * math.log(chars / max(link_chars, 1) * tags / max(link_tags, 1), base)
    )


def _is_hidden(element: Element) -> bool:
    style = element.attributes.get("style") or ""
    return (
        element.tag in _NON_TEXT_TAGS
        or "hidden" in element.attributes
        or bool(_INVISIBLE_STYLE.search(style))
    )


def _has_content_markup(element: Element) -> bool:
    get_attr = element.attributes.get
    return (
        element.tag in ("article", "main")
        or get_attr("role") == "main"
        or get_attr("itemprop") == "articleBody"
    )


def _name_words(element: Element) -> set[str]:
    if not element.attributes:
        return set()
    names = _MODIFIER_CLASS.sub(
        "",
        " ".join(
            element.attributes.get(attr) or "" for attr in ("class", "id", "role")
        ),
    )
    return {word.lower() for word in _NAME_WORD.findall(names)}


def _children(element: Element) -> list[Element]:
    return [node for node in element.content if not isinstance(node, str)]


def _path_to_body(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


class _Page:
    """A parsed page with per-element scores. All traversals are iterative, so nesting depth is not limited."""

    def __init__(self, html: str):
        self._body, *descendants = parse(html)
        self._tally = {self._body: _SubtreeStats()}
        for element in descendants:
            if (parent_stats := self._tally.get(element.parent)) and not _is_hidden(
                element
            ):
                self._tally[element] = _SubtreeStats(
                    is_marked=parent_stats.is_marked or _has_content_markup(element)
                )
        self._count_text()
        self._count_links()
        self._score()

    def _upwards(self) -> Iterator[tuple[Element, _SubtreeStats, _SubtreeStats]]:
        """Yield ``(element, stats, parent_stats)`` bottom-up, children before their parents."""
        for element, stats in reversed(self._tally.items()):
            yield element, stats, self._tally.get(element.parent) or _SubtreeStats()

    def _count_text(self) -> None:
        for element, stats, parent_stats in self._upwards():
            stats.chars += sum(
                len(node.strip()) for node in element.content if isinstance(node, str)
            )
            parent_stats.chars += stats.chars
            parent_stats.tags += stats.tags + 1
            parent_stats.has_title |= stats.has_title or element.tag in ("h1", "main")

    def _wraps_the_article(self, element: Element, stats: _SubtreeStats) -> bool:
        """Check whether an element wraps the article regardless of its name, e.g. a form around the whole page."""
        ratio = stats.chars / max(self._tally[self._body].chars, 1)
        if stats.has_title:
            return element.tag in ("article", "main") or (
                ratio > 0.5 and element.tag not in ("header", "nav")
            )
        return (
            ratio > 0.95
            and element.tag in ("div", "form")
            and any(c.tag in CONTAINERS for c in _children(element))
        )

    def _is_furniture(self, element: Element, stats: _SubtreeStats) -> bool:
        if element.tag in HEADINGS or self._wraps_the_article(element, stats):
            return False
        # Treat a nested article as a comment on the enclosing article.
        if element.tag == "article" and any(
            ancestor.tag == "article" for ancestor in _path_to_body(element.parent)
        ):
            return True
        words = _name_words(element)
        if words & _BOILERPLATE_WORDS or element.tag in _BOILERPLATE_TAGS:
            return True
        return "header" in (element.tag, *words) and not (
            stats.is_marked or words & _ARTICLE_WORDS
        )

    def _count_links(self) -> None:
        for element, stats, parent_stats in self._upwards():
            stats.is_dropped = self._is_furniture(element, stats)
            is_link = stats.is_dropped or (
                element.tag == "a" and "href" in element.attributes
            )
            if is_link:
                stats.link_chars = stats.chars
            parent_stats.furniture_chars += (
                stats.chars if stats.is_dropped else stats.furniture_chars
            )
            parent_stats.link_chars += stats.link_chars
            parent_stats.link_tags += stats.link_tags + is_link

    def _merit(self, element: Element | None) -> float:
        stats = self._tally.get(element)
        return stats.density_sum * stats.preference if stats else -1.0

    @staticmethod
    def _preference(container: Element, stats: _SubtreeStats) -> float:
        child_tags = {child.tag for child in _children(container)}
        is_titled = "p" in child_tags and (
            "h1" in child_tags or _name_words(container) & _ARTICLE_WORDS
        )
        factors = (
            (stats.is_marked, CONTENT_MARKUP_BOOST),
            (is_titled, TITLE_BOOST),
            (stats.is_feed, FEED_PENALTY),
        )
        return math.prod(factor for applies, factor in factors if applies)

    def _is_feed(self, element: Element, stats: _SubtreeStats) -> bool:
        """Detect a feed. Unlike plain wrapped paragraphs, feed entries have a byline or link alongside their text."""
        entries = [
            child
            for child in _children(element)
            if child.tag in _ENTRY_TAGS and child in self._tally
        ]
        entry_types = {(entry.tag, entry.attributes.get("class")) for entry in entries}
        entry_chars = sum(
            entry_stats.chars
            for entry_stats in map(self._tally.get, entries)
            if entry_stats.tags > 1
        )
        return (
            len(entries) > 1
            and len(entry_types) == 1
            and not stats.has_title
            and entry_chars > 0.9 * stats.chars
        )

    def _score(self) -> None:
        """Compute each element's density, its sum of child densities, and the top-scoring container in its subtree."""
        body_stats = self._tally[self._body]
        link_ratio = max(body_stats.link_chars, 1) / max(body_stats.chars, 1)
        for element, stats, parent_stats in self._upwards():
            stats.density = composite_density(
                stats.chars, stats.link_chars, stats.tags, stats.link_tags, link_ratio
            )
            if stats.is_dropped:
                continue
            stats.is_feed = element.tag in _GROUP_TAGS and self._is_feed(element, stats)
            if element.tag in CONTAINERS:
                text_lengths = (
                    len(node.strip())
                    for node in element.content
                    if isinstance(node, str)
                )
                stats.density_sum += sum(
                    composite_density(chars, 0, 0, 0, link_ratio)
                    for chars in text_lengths
                )
                stats.preference = self._preference(element, stats)
                stats.best = max(stats.best, element, key=self._merit)
            parent_stats.density_sum += stats.density
            if stats.best:
                parent_stats.best = max(stats.best, parent_stats.best, key=self._merit)

    def _article(self) -> list[Element]:
        """Return the ``article`` enclosing the main container, or else the container, its title and related parts."""
        main_container = self._tally[self._body].best
        path = list(_path_to_body(main_container))
        if articles := [element for element in path if element.tag == "article"]:
            return articles[:1]

        threshold = min(self._tally[element].density for element in path)
        parts = {main_container}
        for current, parent in zip(path, path[1:]):
            if _has_content_markup(current) or (
                self._tally[current].has_title and current.tag != "section"
            ):
                break
            siblings = _children(parent)
            has_heading = parent is not self._body and any(
                sibling.tag == "h1" for sibling in siblings
            )
            for sibling in siblings:
                stats = self._tally.get(sibling)
                if sibling is current or not stats or stats.is_dropped or stats.is_feed:
                    continue
                if self._continues(sibling, current, has_heading):
                    parts.add(sibling)
                    continue
                parts.update(self._dense_parts(sibling, threshold))
                if stats.has_title and not stats.link_chars:
                    parts.update(
                        child for child in _children(sibling) if child.tag == "h1"
                    )
        return [
            part
            for part in self._tally
            if part in parts and parts.isdisjoint(_path_to_body(part.parent))
        ]

    def _dense_parts(self, sibling: Element, threshold: float) -> Iterator[Element]:
        """Descend while density meets the threshold, yielding each element's best container, or a block with none."""
        parts, stack = set(), [sibling]
        while stack:
            element = stack.pop()
            stats = self._tally.get(element)
            if (
                not stats
                or stats.is_dropped
                or stats.is_feed
                or stats.density < threshold
            ):
                continue
            part = stats.best or (element if element.tag in BLOCKS else None)
            if part:
                parts.add(part)
            if part is not element:
                stack += _children(element)
        for part in parts:
            path = takewhile(
                lambda ancestor: ancestor is not sibling, _path_to_body(part)
            )
            if not any(self._tally[ancestor].is_feed for ancestor in path):
                yield part

    @staticmethod
    def _continues(sibling: Element, part: Element, has_heading: bool) -> bool:
        """Check whether an article part's sibling is its title, body text, or another part of the same type."""
        if sibling.tag not in CONTAINERS:
            return sibling.tag == "h1" or (
                sibling.tag in BLOCKS and part.parent.tag in ("div", "main", "section")
            )
        class_name = part.attributes.get("class")
        is_same_type = (
            sibling.tag == part.tag and sibling.attributes.get("class") == class_name
        )
        return is_same_type and (
            has_heading
            or part.tag == "section"
            or bool(_name_words(part) & _ARTICLE_WORDS)
        )

    def _is_shown(self, element: Element) -> bool:
        stats = self._tally.get(element)
        if not stats or stats.is_dropped:
            return False
        link_chars = stats.link_chars - stats.furniture_chars
        chars = stats.chars - stats.furniture_chars
        return (
            element.tag not in _GROUP_TAGS
            or stats.has_title
            or link_chars <= MENU_LINK_DENSITY * chars
        )

    def text(self) -> str:
        blocks, stack = [[]], self._article()[::-1]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                blocks[-1].append(node)
            elif node is None:
                blocks.append([])
            else:
                separator = [None] * (node.tag in BLOCKS)
                stack += [
                    *separator,
                    *reversed(node.content if self._is_shown(node) else ()),
                    *separator,
                ]
        return "\n".join(
            filter(None, (" ".join("".join(block).split()) for block in blocks))
        )


def extract_page_text(html: str | None) -> str:
    """Return the article's blocks in document order, one per line, with entities decoded and whitespace collapsed."""
    return _Page(html or "").text()


def _extract_page_texts(pages: pa.Array) -> pa.Array:
    return pa.array([extract_page_text(html.as_py()) for html in pages], pa.string())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the main text extracted from each page's full ``html``. No shuffle is required.

    The text is empty if the HTML is null, empty or only boilerplate. Malformed markup is parsed on a best-effort basis.
    Score ties go to the inner or earlier container. Duplicate rows are preserved and other columns pass through, but
    an existing ``text`` column is overwritten. Empty input returns no rows.
    """
    return pages.withColumn("text", arrow_udf(_extract_page_texts, "string")("html"))
