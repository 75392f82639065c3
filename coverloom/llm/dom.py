"""Lenient HTML parser that builds an element tree using the standard library's tokenizer."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset(
    "article aside body center div footer form header main nav section td".split()
)
BLOCKS = (
    CONTAINERS
    | HEADINGS
    | frozenset(
        "address blockquote br caption dd details dialog dl dt fieldset figcaption figure hgroup hr legend li menu ol p "
        "pre summary table tbody tfoot th thead tr ul".split()
    )
)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# These tags are often missing, duplicated or misplaced, so a single synthetic root replaces them.
_DOCUMENT_TAGS = frozenset({"html", "head", "body"})
# Maps a start tag to the open tags it implicitly closes and the ancestor tags that limit the search scope.
_IMPLIED_END_TAGS = {
    "a": ({"a"}, BLOCKS),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "option": ({"option"}, {"select"}),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
}
# Long numeric character references can hit Python's int conversion limit. Eight digits already exceed any code point.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, repr=False)
class Element:
    tag: str
    attributes: dict[str, str | None]
    parent: Element | None
    content: list[Element | str] = field(default_factory=list)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self._current = Element("body", {}, None)
        self._open = Counter()
        self.elements = [self._current]

    def _close(self, tags, scope_tags=()) -> bool:
        """Close the innermost open element matching ``tags``, along with its open descendants."""
        if not any(self._open[tag] for tag in tags):
            return False
        element = self._current
        while element.tag not in tags:
            if element.tag in scope_tags:
                return False
            element = element.parent
        while self._current is not element.parent:
            self._open[self._current.tag] -= 1
            self._current = self._current.parent
        return True

    def handle_starttag(self, tag, attrs):
        if tag in _DOCUMENT_TAGS:
            return
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if self._open["p"] and tag in BLOCKS and tag != "br":
            self._close(("p",), ("button", "noscript", "object", "template"))
        element = Element(tag, dict(attrs), self._current)
        self._current.content.append(element)
        self.elements.append(element)
        if tag not in _VOID_TAGS:
            self._current = element
            self._open[tag] += 1

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            if not self._close(HEADINGS if tag in HEADINGS else (tag,)) and tag == "p":
                self.handle_starttag("br", ())
        else:
            self._close((tag,), CONTAINERS)

    def handle_data(self, data):
        self._current.content.append(data)

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i, report)


def parse(html: str) -> list[Element]:
    """Parse HTML and return its elements in document order, root first. Character references are decoded."""
    builder = _TreeBuilder()
    builder.feed(_LONG_REFERENCE.sub(r"&#\1", html.removeprefix("\ufeff")))
    builder.close()
    return builder.elements
