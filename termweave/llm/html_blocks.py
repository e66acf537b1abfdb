"""Parse HTML into blocks of visible text, each labelled with the page zone its markup implies."""

from __future__ import annotations

import re
from collections import Counter
from enum import IntEnum
from html import unescape
from typing import NamedTuple

# HTML elements, grouped by how they render as text.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    """a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q ruby s
    samp small span strike strong sub sup time tt u var wbr""".split()
)
_HIDDEN_TAGS = set(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Tags, ARIA roles and class/id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = set("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = set(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation
    search""".split()
)
_BOILERPLATE_KEYWORDS = set(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies footer masthead menu nav navbar navigation newsletter notice pagination popup
    promo related replies share sidebar social sponsor sponsored subscribe""".split()
)
# Keywords showing that a class names the overall layout or topic: "has-sidebar", "tag-cookies".
_LAYOUT_KEYWORDS = set("category has no tag with without".split())

# Matches a comment, tag or declaration. Unterminated markup extends to the end of the page, so a
# match never fails. The standard library parser retries in that case, which takes quadratic time.
_MARKUP = re.compile(
    r"""<(?: !(?=--) .*? (?:-->|\Z)
           | (?P<closes>/?) (?P<tag>[A-Za-z][^\s/>]*)
             (?P<attributes> (?: [^>=]+ | =\s*(?:"[^"]*"?|'[^']*'?)? )* ) (?:>|\Z)
           | [!?/] [^>]* (?:>|\Z) )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"?|'[^']*'?|\S*))?""")
# End tag patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_END = {
    tag: re.compile(rf"(?i)</{tag}\b")
    for tag in ("script", "style", "textarea", "title")
}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED_NAME = re.compile(r"[0-9][A-Za-z]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects integer strings with thousands of digits. Eight already exceed the Unicode range.
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Zone(IntEnum):
    """The page region a block belongs to, according to its markup."""

    UNSEEN = 0
    ASIDE = 1
    FORM = 2
    UNMARKED = 3
    MAIN = 4
    ARTICLE = 5


class Block(NamedTuple):
    """A paragraph, heading, cell or similar block. ``is_link`` is set if it is mostly link text."""

    text: str
    tag: str
    zone: int
    is_link: bool


def page_blocks(html: str) -> list[Block]:
    """Return the non-empty text blocks in document order, parsing malformed HTML best-effort.

    Character references are decoded, and runs of Unicode whitespace or line breaks collapse to a
    single space. Scripts, styles, controls and hidden elements are skipped.
    """
    parser = _BlockParser()
    pos = int(html.startswith("\ufeff"))
    while markup := _MARKUP.search(html, pos):
        parser.text(html[pos : markup.start()])
        tag = (markup["tag"] or "").lower()
        pos = markup.end()
        if markup["closes"]:
            parser.end_tag(tag)
        elif tag:
            parser.start_tag(tag, markup["attributes"])
            if tag not in _INLINE_TAGS and _is_self_closing(markup["attributes"]):
                parser.end_tag(tag)
            elif tag in _RAW_TEXT_END:
                end_match = _RAW_TEXT_END[tag].search(html, pos)
                pos = end_match.start() if end_match else len(html)
    parser.text(html[pos:])
    parser.end_block()
    return parser.blocks


class _OpenElement(NamedTuple):
    tag: str
    zone: Zone
    block_depth: int


class _BlockParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._open = [_OpenElement("", Zone.UNMARKED, 0)]
        self._n_open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._n_linked = 0

    def start_tag(self, tag: str, attributes: str) -> None:
        is_block = _is_block(tag)
        if is_block and not self._in_unseen_element():
            self.end_block()
            while self._block.tag == "p" or tag in _IMPLICITLY_CLOSED_BY.get(
                self._block.tag, ()
            ):
                self._close(self._block.tag)
        if tag == "br":
            self.text(" ")
        if tag not in _VOID_TAGS:
            _, parent_zone, depth = self._open[-1]
            pairs = _ATTRIBUTE.findall(attributes)
            zone = _classify_zone(
                tag,
                {name.lower(): value.strip("'\"") for name, value in pairs},
                parent_zone,
            )
            self._open.append(
                _OpenElement(tag, zone, len(self._open) if is_block else depth)
            )
            self._n_open[tag] += 1

    def end_tag(self, tag: str) -> None:
        if (
            _is_block(tag)
            and (self._n_open[tag] or tag == "p")
            and not self._in_unseen_element()
        ):
            self.end_block()
        if self._n_open[tag]:
            self._close(tag)

    def text(self, data: str) -> None:
        if data and self._open[-1].zone != Zone.UNSEEN:
            data = (
                unescape(_OVERLONG_REFERENCE.sub(r"&#\1", data))
                if "&" in data
                else data
            )
            self._parts.append(data)
            self._n_linked += len(data.strip()) if self._n_open["a"] else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            is_link = 2 * self._n_linked > len(text)
            self.blocks.append(
                Block(text, self._block.tag, int(self._block.zone), is_link)
            )
        self._parts, self._n_linked = [], 0

    @property
    def _block(self) -> _OpenElement:
        return self._open[self._open[-1].block_depth]

    def _in_unseen_element(self) -> bool:
        return self._open[-1].zone == Zone.UNSEEN and any(
            self._n_open[tag] for tag in _HIDDEN_TAGS
        )

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            if self._open[-1] is self._block and self._block.zone != Zone.UNSEEN:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1


def _is_self_closing(attributes: str) -> bool:
    """Check for a trailing slash outside any attribute value, unlike ``<form action=/search/>``."""
    return attributes.endswith("/") and all(
        attribute.end() < len(attributes)
        for attribute in _ATTRIBUTE.finditer(attributes)
    )


def _is_block(tag: str) -> bool:
    return tag not in _INLINE_TAGS and tag not in _HIDDEN_TAGS


def _classify_zone(tag: str, attributes: dict[str, str], parent_zone: Zone) -> Zone:
    """Return the zone of an element nested in ``parent_zone``."""
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
        attributes.get("style", "")
    )
    if tag in ("html", "body"):
        return parent_zone
    if parent_zone == Zone.UNSEEN or tag in _HIDDEN_TAGS or is_hidden:
        return Zone.UNSEEN
    if tag in _INLINE_TAGS:
        return parent_zone
    role = attributes.get("role", "").lower()
    if "main" in (tag, role):
        return max(parent_zone, Zone.MAIN)
    if (
        parent_zone == Zone.ASIDE
        or tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
    ):
        return Zone.ASIDE
    if "article" in (tag, role) and parent_zone != Zone.ARTICLE:
        return (
            Zone.ASIDE
            if "comment" in attributes.get("class", "").split()
            else Zone.ARTICLE
        )
    words = _extract_class_and_id_words(tag, attributes)
    if (
        words & _BOILERPLATE_KEYWORDS
        or parent_zone < Zone.MAIN
        and (tag == "header" or "header" in words)
    ):
        return Zone.ASIDE
    # Unlike other boilerplate elements, a form may wrap the whole page, including the article.
    return Zone.FORM if tag == "form" else parent_zone


def _extract_class_and_id_words(tag: str, attributes: dict[str, str]) -> set[str]:
    """Return the words in an element's classes and id. Skip heading ids, which repeat the text."""
    is_heading = len(tag) == 2 and tag[1].isdigit()
    names = f"{attributes.get('class', '')} {'' if is_heading else attributes.get('id', '')}"
    keywords = set()
    for name in names.split():
        words = {word.lower() for word in _NAME_WORD.findall(name)}
        if not words & _LAYOUT_KEYWORDS and not _GENERATED_NAME.search(name):
            keywords |= words
    return keywords
