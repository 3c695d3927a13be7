"""Tokenize an HTML page into block elements and text runs for template detection."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Matches a comment, a non-rendered element, a declaration, or a tag (slash, name, attributes).
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|[!?][^>]*>?"
    r"""|(/?)([a-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?)""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_PATTERN = re.compile(r"\shidden(?:=|/?$)|display\s*:\s*none", re.IGNORECASE)

# HTML tags grouped by layout type.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CONTAINER_TAGS = set("article body center div form html main section table td".split())
_PROSE_TAGS = set("h1 h2 h3 h4 h5 h6 p".split())
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _PROSE_TAGS
    | set(
        "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer "
        "header hgroup li menu nav ol pre summary tbody tfoot th thead tr ul".split()
    )
)
# Open elements that each start tag implicitly closes, in addition to `p`.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tag names and words in class, id and role attributes that indicate boilerplate.
_PAGE_HEADER_NAMES = set("banner header masthead".split())
_BOILERPLATE_NAMES = set(
    "ad ads advert advertisement adverts aside breadcrumb breadcrumbs button comment comments "
    "complementary consent contentinfo cookie cookies dialog footer form menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply select share "
    "sidebar social sponsor sponsored subscribe svg".split()
)

# Containers nested deeper than this keep their text, but cannot be a page's main region.
_MAX_REGION_DEPTH = 48


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element.

    Attributes:
        role: Hash of the host and DOM path: tags, names, and position among unnamed siblings with
            the same tag.
        regions: Roles of the enclosing containers, outermost first, stopping at an `article`.
        furniture: Whether the element or an ancestor is flagged as boilerplate.
    """

    tag: str
    role: int
    parent: Element | None = None
    regions: tuple[int, ...] = ()
    in_article: bool = False
    in_link: bool = False
    furniture: bool = False
    page_head: bool = False
    twins: dict[str, int] = field(default_factory=dict)


class Text(NamedTuple):
    """The text between two block tags, with entities decoded and whitespace collapsed."""

    role: int
    parent: Element
    text: str
    only_links: bool


def _hash_role(label: str, parent_role: int) -> int:
    return xxh3_64_intdigest(label.encode(), parent_role) >> 1


def _create_element(tag: str, attributes: str, parent: Element) -> Element:
    attribute_values = " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes))
    names = [word.lower() for word in _NAME_WORD_PATTERN.findall(attribute_values)]
    element = Element(tag, parent.role, parent, parent.regions)
    element.in_article = parent.in_article or tag == "article"
    element.in_link = parent.in_link or tag == "a"
    if tag not in ("html", "body"):
        element.page_head = not parent.in_article and not _PAGE_HEADER_NAMES.isdisjoint(
            (tag, *names)
        )
        element.furniture = (
            element.page_head
            or not _BOILERPLATE_NAMES.isdisjoint((tag, *names))
            or (tag == "article" and parent.in_article)
            or (parent.furniture and parent.tag not in _BLOCK_TAGS)
            or _HIDDEN_PATTERN.search(attributes) is not None
        )
    if tag in _BLOCK_TAGS:
        label = " ".join([tag, *names]) if tag not in ("html", "body") else tag
        if label in ("div", "table", "td"):
            parent.twins[tag] = parent.twins.get(tag, 0) + 1
            label = f"{tag} {parent.twins[tag]}"
        element.role = _hash_role(label, parent.role)
    if (
        tag in _CONTAINER_TAGS
        and not parent.in_article
        and len(parent.regions) < _MAX_REGION_DEPTH
    ):
        element.regions += (element.role,)
    return element


class _PageParser:
    """Tracks open elements and collects tokens, tolerating malformed HTML as a browser would."""

    def __init__(self, host: str) -> None:
        self.tokens: list[Element | Text] = []
        self.open = [Element("html", _hash_role(host, 0))]
        self.open_blocks = self.open[:]
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.only_links = True

    def add_text(self, fragment: str) -> None:
        current = self.open[-1]
        if not current.furniture or current.tag in _BLOCK_TAGS:
            self.pieces.append(fragment := unescape(fragment))
            self.only_links &= current.in_link or not any(map(str.isalnum, fragment))

    def end_text(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            parent = self.open_blocks[-1]
            only_links = self.only_links and any(map(str.isalnum, text))
            self.tokens.append(
                Text(_hash_role(f" {text}", parent.role), parent, text, only_links)
            )
        self.pieces, self.only_links = [], True

    def start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or (
            attributes.endswith(('"/', "'/", " /")) and tag not in _BLOCK_TAGS
        ):
            self.pieces.append(" " * (tag in ("br", "hr")))
            return
        if tag in _BLOCK_TAGS:
            self.end_text()
            while (
                open_tag := self.open_blocks[-1].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.end(open_tag)
        element = _create_element(tag, attributes, self.open[-1])
        self.open.append(element)
        self.open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            element.parent = self.open_blocks[-1]
            self.open_blocks.append(element)
            self.tokens.append(element)

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_text()
        while self.open_tags[tag] and (
            tag in _BLOCK_TAGS or self.open[-1].tag not in _BLOCK_TAGS
        ):
            closed = self.open.pop()
            self.open_tags[closed.tag] -= 1
            if closed.tag in _BLOCK_TAGS:
                self.open_blocks.pop()
            if closed.tag == tag:
                return


def _propagate_boilerplate_flags(elements: list[Element]) -> None:
    """Unflag `h1` and `main` wrappers (e.g. `has-sidebar`), then propagate flags to descendants."""
    wrappers = set()
    for element in reversed(elements):
        if element.tag in ("h1", "main") or element in wrappers:
            element.furniture = element.page_head or element.tag in (
                "aside",
                "footer",
                "nav",
            )
            wrappers.add(element.parent)
    for element in elements:
        element.furniture |= element.parent.furniture


def tokenize(html: str | None, host: str | None) -> list[Element | Text]:
    """Return a page's block elements and text runs in document order.

    Accepts any string, and treats None as an empty page.
    """
    parser = _PageParser(host or "")
    parts = _MARKUP_PATTERN.split(html or "")
    parser.add_text(parts[0])
    for closing, tag, attributes, text in zip(
        *(parts[offset::5] for offset in range(2, 6))
    ):
        if closing:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_text()
    _propagate_boilerplate_flags(
        [token for token in parser.tokens if isinstance(token, Element)]
    )
    return parser.tokens
