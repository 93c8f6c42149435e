"""Parse HTML into one line per text block using the standard library's HTML parser."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level elements: text blocks, and containers that define the page structure.
_TEXT_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure hgroup hr legend li ol p pre "
    "summary table tbody td tfoot th thead tr ul".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside body center dialog div fieldset footer form header html main menu nav "
    "section".split()
)
_BLOCK_TAGS = _TEXT_BLOCK_TAGS | _CONTAINER_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not part of the page's readable text.
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "a": {"a"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, ARIA roles and class or id keywords that mark boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "commentlist comments consent cookie cookies copyright disclaimer footer gdpr header masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo related "
    "replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "widget".split()
)
# A class with one of these prefixes is a modifier, not a boilerplate marker, e.g. "has-sidebar".
_MODIFIER_WORDS = frozenset("category has no tag with without".split())
# The same applies to an article class with one of these suffixes, e.g. "comments-open".
_STATE_WORDS = frozenset("allowed closed disabled enabled off on open".split())
# These keywords distinguish an article header from the site header, e.g. "post-header".
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Python's int() rejects thousands of digits. Eight digits already exceed the maximum code point.
_OVERLONG_CHAR_REF = re.compile(r"&#(?=[0-9]{20})0*([0-9]{1,8})[0-9]*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class DomContext(NamedTuple):
    """The position of a text node in the DOM. Containers, cells and articles are numbered from 1.

    ``furniture`` counts the enclosing boilerplate elements, ``forms`` counts those that are forms,
    and ``wrapper`` identifies the outermost one.
    """

    tag: str = ""
    block: str = ""
    division: int = 0
    cell: int = 0
    article: int = 0
    in_main: bool = False
    furniture: int = 0
    forms: int = 0
    wrapper: int = 0
    in_link: bool = False
    unread: bool = False


class Line(NamedTuple):
    """A block's text, non-link character count, tag count since the previous line, and context."""

    text: str
    plain: int
    tags: int
    place: DomContext


def parse_html_lines(html: str) -> list[Line]:
    """Return a page's non-empty text blocks in document order, tolerating malformed markup."""
    parser = _LineParser()
    parser.feed(_OVERLONG_CHAR_REF.sub(r"&#\1", html))
    parser.close()
    return parser.lines


class _LineParser(HTMLParser):
    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea", "title")

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self._open = [DomContext()]
        self._open_tags: Counter[str] = Counter()
        self._texts: list[tuple[str, DomContext]] = []
        self._tags = 0
        self._divisions = 0

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS:
            self._end_line()
            if self._open[-1].block == "p":
                self._close("p")
        if tags_to_close := _IMPLIED_END_TAGS.get(tag):
            while (
                name := self._open[-1].tag if tag == "a" else self._open[-1].block
            ) in tags_to_close:
                self._close(name)
        self._tags += 1
        if tag == "br":
            self.handle_data(" ")
        elif tag not in _VOID_TAGS:
            self._open.append(self._enter(tag, attrs))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag):
        if tag in _BLOCK_TAGS:
            self._end_line()
        self._tags += 1
        if self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data):
        if not self._open[-1].unread:
            self._texts.append((data, self._open[-1]))

    def parse_marked_section(self, i, report=1):
        """Parse ``<![...>`` as a comment, as browsers do; the base class fails on most of them."""
        return self.parse_bogus_comment(i, report)

    def updatepos(self, i, j):
        """Skip line number tracking, which is not needed."""
        return j

    def close(self):
        # Unparsed input that starts like a tag is truncated markup, so discard it.
        if re.match(r"<[A-Za-z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_line()

    def _enter(self, tag: str, attrs: list[tuple[str, str | None]]) -> DomContext:
        parent = self._open[-1]
        attr_map = {name: value or "" for name, value in attrs}
        role = attr_map.get("role", "").lower()
        self._divisions += tag in _CONTAINER_TAGS or tag == "td"
        container_id = self._divisions if tag in _CONTAINER_TAGS else parent.division
        if parent.block == "td" and (tag == "p" or tag in HEADING_TAGS):
            # A table cell containing paragraphs is a layout container, not a data cell.
            container_id = parent.cell
        is_main = tag == "main" or role == "main"
        is_article = tag == "article" or attr_map.get("itemprop") == "articleBody"
        hidden = (
            "hidden" in attr_map
            or "style" in attr_map
            and _HIDDEN_STYLE.search(attr_map["style"])
        )
        return DomContext(
            tag,
            tag if tag in _BLOCK_TAGS else parent.block,
            container_id,
            self._divisions if tag == "td" else parent.cell,
            parent.article or (self._divisions if is_article else 0),
            parent.in_main or is_main,
            (
                0
                if is_main
                else parent.furniture + _is_boilerplate(tag, role, attr_map, parent)
            ),
            0 if is_main else parent.forms + (tag == "form"),
            parent.wrapper if parent.furniture else self._divisions,
            parent.in_link or tag == "a" and "href" in attr_map,
            parent.unread
            or tag in _SKIPPED_TAGS
            or bool(hidden)
            and tag not in ("html", "body"),
        )

    def _close(self, tag: str) -> None:
        while True:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag in _BLOCK_TAGS:
                self._end_line()
            if closed_tag == tag:
                return

    def _end_line(self) -> None:
        fragments, self._texts = self._texts, []
        contexts = [ctx for data, ctx in fragments if data and not data.isspace()]
        if not contexts:
            return
        # Exclude inline boilerplate, such as a share button, from the block's text.
        block_ctx = min(contexts, key=lambda ctx: ctx.furniture)
        fragments = [
            (data, ctx)
            for data, ctx in fragments
            if ctx.furniture <= block_ctx.furniture
        ]
        text = " ".join("".join(data for data, _ in fragments).split())
        link_chars = sum(len(data.strip()) for data, ctx in fragments if ctx.in_link)
        self.lines.append(
            Line(text, max(len(text) - link_chars, 0), self._tags, block_ctx)
        )
        self._tags = 0


def _is_boilerplate(
    tag: str, role: str, attr_map: dict[str, str], parent: DomContext
) -> bool:
    if tag in ("html", "body"):
        return False
    markers = {tag} & _BOILERPLATE_TAGS | {role} & _BOILERPLATE_ROLES
    for words in _tokenize_element_names(tag, attr_map):
        is_state = tag == "article" and words[-1] in _STATE_WORDS
        if _MODIFIER_WORDS.isdisjoint(words[:-1]) and not is_state:
            markers |= _BOILERPLATE_WORDS.intersection(words)
        if not _ARTICLE_WORDS.isdisjoint(words):
            markers.discard("header")
    # A header within the content holds its title; a nested article is treated as a comment.
    if parent.article or parent.in_main:
        markers.discard("header")
    return bool(markers or parent.article and tag == "article")


def _tokenize_element_names(tag: str, attr_map: dict[str, str]) -> Iterator[list[str]]:
    """Yield the lowercase words of each class, itemprop, id and ARIA label of an element."""
    names = f"{attr_map.get('class', '')} {attr_map.get('itemprop', '')}".split()
    # Skip heading and paragraph ids: they are anchors, usually generated from the element's text.
    if tag not in HEADING_TAGS and tag != "p":
        names += attr_map.get("id", "").split()
    # Skip multi-word labels: they are titles, which may legitimately mention adverts or cookies.
    if (
        tag in _CONTAINER_TAGS
        and len(label := attr_map.get("aria-label", "").split()) == 1
    ):
        names += label
    for name in names:
        if words := [word.lower() for word in _NAME_WORD.findall(name)]:
            yield words
