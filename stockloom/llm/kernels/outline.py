"""Parse a web page into text blocks and candidate containers for its main content.

Parsing is single-pass and non-recursive. Malformed markup is repaired roughly as browsers do.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate, groupby

from xxhash import xxh3_64_intdigest

# HTML tag categories.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = set("article center div main section td".split())
_BOILERPLATE_TAGS = set(
    """aside audio button canvas dialog footer header menu nav object select svg template
    video""".split()
)
_TEXT_BLOCK_TAGS = set(
    """address blockquote caption dd details dl dt fieldset figcaption figure form h1 h2 h3 h4 h5 h6
    hr legend li ol p pre summary table tbody tfoot th thead tr ul""".split()
)
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _TEXT_BLOCK_TAGS
    | {"aside", "dialog", "footer", "header", "menu", "nav"}
)
_GROUPING_TAGS = (_CONTAINER_TAGS - {"article", "main"}) | {"ol", "ul"}
_UNSTACKED_TAGS = _VOID_TAGS | {"body", "head", "html"}
_TOPIC_NAMED_TAGS = set("a h1 h2 h3 h4 h5 h6".split())
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in a class, id or role that indicate boilerplate.
_BOILERPLATE_KEYWORDS = set(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr header
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related reply
    replies respond share sharing sidebar social sponsor sponsored subscribe toolbar
    widget""".split()
)

# Modifier classes describe a specific page or its state, not the element's role in the layout.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?:author|category|format|has|is|no|status|tag|with)[-_]"
)

# An unclosed construct matches to the end of the page, so no input is scanned twice.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:-->|\Z))
        | (script|style|title|textarea|noscript|iframe)(?=[\s/>]) .*? (?:</\1(?=[\s/>])[^>]*+>?|\Z)
        | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+) >?
        | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_SERIAL_NUMBER_PATTERN = re.compile(r"\d{3,}")
_DECIMAL_REFERENCE_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# A group is a menu if it has at least this many links and at most one separator character per link.
_MIN_MENU_LINKS = 3

# Fraction of a container's score propagated to its parent, unless the parent is an <article>.
_SCORE_PROPAGATION_FACTOR = 0.8

# Score multipliers for semantic content tags and for the document root ("").
_TAG_WEIGHTS = {"article": 2.0, "main": 1.2, "": 0.5}


@dataclass(slots=True)
class _Element:
    """A parsed HTML element that spans the text fragments in ``[first, stop)``."""

    tag: str
    parent: _Element | None
    first: int
    stop: int = 0
    path: int = 0
    is_furniture: bool = False
    is_suspect: bool = False
    holds_main: bool = False
    holds_title: bool = False
    links: int = 0
    plain_children: int = 0
    worth: float = 0.0
    score: float = 0.0

    def is_unwanted(self, text_length: int, page_text_length: int) -> bool:
        """Return whether this is boilerplate. Suspected boilerplate that wraps the article is kept."""
        if self.is_furniture or self.links >= max(_MIN_MENU_LINKS, text_length):
            return True
        is_wrapper = self.holds_main or (
            self.holds_title and 2 * text_length > page_text_length
        )
        return self.is_suspect and not is_wrapper


class PageOutline:
    """A page's containers and text, with boilerplate such as menus and ads removed.

    A container's *path* is a hash of the tags and classes from the root down to that container.
    Page-specific parts are excluded, so the same position in a template always has the same path.
    """

    def __init__(self, page_html: str) -> None:
        self._pieces: list[str | None] = []
        self._worths: list[int] = []
        self._open = [_Element("", None, 0)]
        self._open_tags = Counter()
        self._containers = self._open[:]
        self._doubtful: list[_Element] = []
        self._read(page_html)
        self._blank_furniture()

    def best_path(self) -> int | None:
        """Return the path of the highest-scoring container, or None if there is no body text."""
        best = self._best()
        return best.path if best.score else None

    def text(self, preferred_paths: list[int]) -> str:
        """Return the text blocks under the first matching path, separated by blank lines.

        If no path matches, the page has a different template and falls back to its best container.
        """
        matches = (
            [c for c in self._containers if c.path == path] for path in preferred_paths
        )
        return self._text_of(next(filter(None, matches), None) or [self._best()])

    def _read(self, page_html: str) -> None:
        leading_text, *tokens = _MARKUP_PATTERN.split(page_html)
        self._add_text(leading_text.lstrip("\N{BYTE ORDER MARK}"))
        for slash, tag, attributes, text in zip(
            *(tokens[i::5] for i in range(1, 5)), strict=True
        ):
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        while self._open:
            self._close()

    def _add_text(self, text: str | None) -> None:
        """Append a fragment, or None to end a block. Link text is mostly navigation and scores 0."""
        self._pieces.append(text)
        self._worths.append(
            len(text.strip()) if text and not self._open_tags["a"] else 0
        )

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end("p")
            while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
        elif tag == "a":
            self._end("a")
        elif tag == "br":
            self._add_text(" ")
        if tag not in _UNSTACKED_TAGS and not (
            tag == "svg" and attributes.endswith("/")
        ):
            self._open_element(tag, attributes)

    def _open_element(self, tag: str, attributes: str) -> None:
        element = _Element(
            tag, self._enclosing_container(), len(self._pieces), links=tag == "a"
        )
        use_attributes = (
            attributes and tag not in _TOPIC_NAMED_TAGS and not self._open_tags["pre"]
        )
        names, is_hidden = (
            _parse_attributes(attributes) if use_attributes else ([], False)
        )
        element.is_furniture = is_hidden or tag in _BOILERPLATE_TAGS
        element.is_suspect = tag == "form" or _has_boilerplate_name(names)
        element.holds_main, element.holds_title = tag == "main", tag == "h1"
        if element.is_furniture or element.is_suspect or tag in _GROUPING_TAGS:
            self._doubtful.append(element)
        if tag in _CONTAINER_TAGS:
            element.path = _hash_container_path(element, names)
            self._containers.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _enclosing_container(self) -> _Element:
        current = self._open[-1]
        return (
            current
            if current.parent is None or current.tag in _CONTAINER_TAGS
            else current.parent
        )

    def _end(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close().tag != tag:
                pass
        if tag in _BLOCK_TAGS and self._pieces[-1] is not None:
            self._add_text(None)

    def _close(self) -> _Element:
        element = self._open.pop()
        element.stop = len(self._pieces)
        self._open_tags[element.tag] -= 1
        if self._open:
            self._open[-1].links += element.links
            self._open[-1].holds_main |= element.holds_main
            self._open[-1].holds_title |= element.holds_title
        return element

    def _blank_furniture(self) -> None:
        prefix_sums = self._running_worth()
        cleared_until = 0
        for element in self._doubtful:
            if element.is_unwanted(
                prefix_sums[element.stop] - prefix_sums[element.first], prefix_sums[-1]
            ):
                for i in range(max(cleared_until, element.first), element.stop):
                    self._pieces[i], self._worths[i] = self._pieces[i] and "", 0
                cleared_until = max(cleared_until, element.stop)

    def _running_worth(self) -> list[int]:
        return list(accumulate(self._worths, initial=0))

    def _best(self) -> _Element:
        """Return the top-scoring container. Ties go to the outermost, so articles keep their title."""
        prefix_sums = self._running_worth()
        for container in self._containers:
            container.score = container.worth = (
                prefix_sums[container.stop] - prefix_sums[container.first]
            )
        for child in reversed(self._containers[1:]):
            propagated = (
                child.worth
                if child.parent.tag == "article"
                else _SCORE_PROPAGATION_FACTOR * child.score
            )
            child.parent.score += propagated - child.worth
        return max(self._containers, key=lambda c: c.score * _TAG_WEIGHTS.get(c.tag, 1))

    def _text_of(self, containers: list[_Element]) -> str:
        blocks = []
        for container in containers:
            fragments = self._pieces[container.first : container.stop]
            for is_text, group in groupby(
                fragments, lambda fragment: fragment is not None
            ):
                if is_text:
                    blocks.append(" ".join("".join(map(_unescape_html, group)).split()))
        return "\n\n".join(filter(None, blocks))


def _unescape_html(text: str) -> str:
    """Decode HTML character references, truncating decimal ones to eight digits.

    Eight digits are already outside the Unicode range, and Python raises on thousands of digits.
    """
    return (
        html.unescape(_DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", text))
        if "&" in text
        else text
    )


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return an element's class, id and role names, without modifiers, and whether it is hidden."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(values.get(key, "") for key in ("class", "id", "role")).split()
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    return [
        name for name in names if not _MODIFIER_CLASS_PATTERN.match(name)
    ], is_hidden


def _has_boilerplate_name(names: list[str]) -> bool:
    words = (
        word.lower() for name in names for word in _NAME_WORD_PATTERN.findall(name)
    )
    return bool(names) and not _BOILERPLATE_KEYWORDS.isdisjoint(words)


def _hash_container_path(container: _Element, names: list[str]) -> int:
    """Hash a container's path. An unnamed ``div`` or ``td`` uses its index among such siblings."""
    segment = sorted({_SERIAL_NUMBER_PATTERN.sub("#", name) for name in names})
    if not names and container.tag in ("div", "td"):
        container.parent.plain_children += 1
        segment = [str(container.parent.plain_children)]
    return (
        xxh3_64_intdigest(
            " ".join([container.tag, *segment]).encode(), container.parent.path
        )
        >> 1
    )
