"""Single-pass, event-based parsing of HTML into the lines of text a browser would display.

No DOM tree is built. Each line only references its chain of enclosing elements.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags, grouped by how they affect text flow.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea "
    "title video".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside center dialog div footer form header main menu nav section td".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles, and class or id words that indicate boilerplate around the main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies copyright disclaimer foot footer gdpr header login masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended "
    "related replies reply share sharing side sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
# Exempt because a heading's id repeats its text, and body classes describe the whole page layout.
_NON_BOILERPLATE_TAGS = HEADING_TAGS | {"html", "body"}
# A class such as "has-sidebar" describes an element's context, not the element itself.
_DESCRIPTIVE_PREFIXES = frozenset("category has no tag with without".split())
_READABLE_NAME_PATTERN = r"(?:[A-Za-z][a-z]+(?:[A-Z][a-z]+)*|[A-Z]+)\d{0,2}"


@dataclass(eq=False)
class Element:
    """An HTML element, with its text statistics and content classification flags.

    ``looks_like_furniture`` marks likely boilerplate, and ``holds_lead`` marks elements that
    contain the page's top-level heading or main content.
    """

    tag: str
    classes: str
    parent: "Element | None"
    looks_like_furniture: bool = False
    is_unseen: bool = False
    in_link: bool = False
    landmark: str | None = None
    holds_lead: bool = False
    characters: int = 0
    link_characters: int = 0
    lines: int = 0

    @property
    def is_page(self) -> bool:
        """Whether this is the root, ``html`` or ``body`` element."""
        return self.parent is None or self.tag in ("html", "body")

    @property
    def is_box(self) -> bool:
        """Whether this is a layout element, such as ``div`` or ``section``."""
        return self.tag in _CONTAINER_TAGS

    @property
    def is_container(self) -> bool:
        """Whether this element groups paragraphs. A nested one-line ``div`` is a paragraph."""
        if self.is_page or self.landmark:
            return True
        return self.is_box and (self.lines > 1 or self.parent.is_page)


@dataclass(eq=False)
class Line:
    """A text block, with its link character count and the start tag count since the last line."""

    text: str
    link_characters: int
    tags: int
    element: Element


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Parse a page into lines and elements, both in document order. Any string is accepted."""
    parser = _LineParser()
    # Browsers treat a marked section as a comment, while the standard parser may reject it.
    parser.feed(html.replace("<![", "<!?["))
    parser.close()
    for element in reversed(parser.elements[1:]):
        element.parent.characters += element.characters
        element.parent.link_characters += element.link_characters
        element.parent.lines += element.lines
        element.parent.holds_lead |= element.holds_lead
    return parser.lines, parser.elements


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.elements = [Element("", "", None)]
        self._open = self.elements[0]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._holder: Element | None = None
        self._link_characters = self._tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if _breaks_line(tag):
            self._end_line()
            while tag not in _VOID_TAGS and self._open.tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close_element()
        self._tags += 1
        if tag not in _VOID_TAGS:
            self._open = self._element(
                tag, {name: value or "" for name, value in attrs}
            )
            self._open_tags[tag] += 1
            self.elements.append(self._open)

    def handle_endtag(self, tag: str) -> None:
        if _breaks_line(tag):
            self._end_line()
        target_depth = max(self._open_tags[tag] - 1, 0)
        while self._open_tags[tag] > target_depth:
            self._close_element()

    def handle_data(self, data: str) -> None:
        if self._open.is_unseen:
            return
        self._pieces.append(data)
        if self._holder is None and not data.isspace():
            self._holder = self._open
        if self._open.in_link:
            self._link_characters += len(data.strip())

    def close(self) -> None:
        super().close()
        self._open = self.elements[0]
        self._end_line()

    def _element(self, tag: str, attributes: dict[str, str]) -> Element:
        parent, role = self._open, attributes.get("role")
        boilerplate_hints = {tag} & _BOILERPLATE_TAGS | set(
            _extract_attribute_words(attributes)
        ) & _BOILERPLATE_WORDS
        if self._open_tags["article"]:
            boilerplate_hints.discard("header")
        is_boilerplate = tag not in _NON_BOILERPLATE_TAGS and bool(
            boilerplate_hints or role in _BOILERPLATE_ROLES
        )
        is_ignored = (
            tag in _IGNORED_TAGS
            or _is_hidden(attributes)
            or (is_boilerplate and tag in _INLINE_TAGS)
        )
        return Element(
            tag,
            attributes.get("class", ""),
            parent,
            looks_like_furniture=is_boilerplate,
            is_unseen=parent.is_unseen or is_ignored,
            in_link=parent.in_link or (tag == "a" and "href" in attributes),
            landmark=next(
                (kind for kind in (tag, role) if kind in ("article", "main")), None
            ),
            holds_lead=tag in ("h1", "main") or role == "main",
        )

    def _close_element(self) -> None:
        self._open_tags[self._open.tag] -= 1
        self._open = self._open.parent

    def _end_line(self) -> None:
        if self._open.is_unseen:
            return
        text = " ".join("".join(self._pieces).split())
        if text:
            self.lines.append(
                Line(text, self._link_characters, self._tags, self._holder)
            )
            self._holder.characters += len(text)
            self._holder.link_characters += self._link_characters
            self._holder.lines += 1
            self._tags = 0
        self._pieces, self._holder, self._link_characters = [], None, 0


def _breaks_line(tag: str) -> bool:
    return tag not in _INLINE_TAGS and tag not in _IGNORED_TAGS


def _extract_attribute_words(attributes: dict[str, str]) -> Iterator[str]:
    """Yield words from classes and ids like ``cookieNotice`` or ``ad-2``, skipping generated ones."""
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        readable = " ".join(
            p
            for p in re.split(r"[\W_]", name)
            if re.fullmatch(_READABLE_NAME_PATTERN, p)
        )
        words = [word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", readable)]
        if words and words[0] not in _DESCRIPTIVE_PREFIXES:
            yield from words


def _is_hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style", "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )
