"""Parse HTML into visible text blocks and classify them using the markup."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable
from functools import cache
from html import unescape
from itertools import accumulate
from typing import NamedTuple

# HTML tags by category: void (no content), inline, never rendered as text, and boilerplate around
# the main content.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
_INVISIBLE_TAGS = set(
    "audio canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
_BOILERPLATE_TAGS = set("aside button dialog footer form header menu nav".split())
# Keywords in a class, id or role attribute that commonly indicate boilerplate.
_BOILERPLATE_NAMES = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu nav "
    "navbar navigation newsletter notice pagination popup promo related replies reply share "
    "sidebar social sponsor sponsored subscribe widget".split()
)
# Boilerplate elements that may contain a heading but never wrap the whole page.
_LAYOUT_NAMES = set("aside banner footer header masthead nav".split())
# A class with one of these words describes a layout or a topic, as in has-sidebar.
_NAME_MODIFIERS = set("category has no tag with without".split())
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Matches a comment, tag or declaration. Unterminated markup consumes the rest of the page, as in a
# browser, which avoids repeatedly rescanning malformed HTML.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
        | (/?) ([A-Za-z][^\s/>]*) ((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*'|[^\s>]*))*) (?:>|\Z)
        | [!?/][^>]*(?:>|\Z) )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_LONG_CHARREF_PATTERN = re.compile("&#([0-9]{9,})")
# End-tag patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}

_PAGE, _MAIN, _ARTICLE = range(3)


class Page(NamedTuple):
    """Text ``blocks`` in document order, with ``allowed`` flagging the main-text candidates.

    ``nearness`` is the number of ancestor elements each block shares with the title. ``marked`` is
    true if the markup explicitly identifies an article or main section.
    """

    blocks: list[str]
    allowed: list[bool]
    nearness: list[int]
    marked: bool


def parse_page(html: str) -> Page:
    """Parse any HTML in linear time, decoding character references and collapsing whitespace."""
    return parse_pages([html])[0]


def parse_pages(pages: Iterable[str]) -> list[Page]:
    """Parse a batch of pages, caching element scopes so that shared tags are processed once."""
    cached_enter = cache(_enter)
    return [_parse_html(html, _BlockParser(cached_enter)) for html in pages]


def _parse_html(html: str, parser: _BlockParser) -> Page:
    parser.read(html)
    zone = parser.innermost
    is_candidate = [_is_main_text_candidate(block, zone) for block in parser.blocks]
    if zone == _PAGE and not any(is_candidate):
        # The whole page may be wrapped in a form or an element named like content-sidebar-wrap.
        headings = (block.scope for block in parser.blocks if block.scope.heading)
        if title := next(
            (scope for scope in headings if not scope.furniture & _LAYOUT_NAMES), None
        ):
            zone = title.zone
            is_candidate = [
                _is_main_text_candidate(block, zone, title.furniture)
                for block in parser.blocks
            ]
    texts = [block.text for block in parser.blocks]
    return Page(
        texts,
        is_candidate,
        _compute_title_proximity(parser.blocks, is_candidate),
        zone > _PAGE,
    )


class _ElementScope(NamedTuple):
    """An open element and the state its text inherits. ``depth`` is constant within an article."""

    tag: str = ""
    depth: int = 0
    zone: int = _PAGE
    furniture: frozenset[str] = frozenset()
    unseen: bool = False
    link: bool = False
    heading: bool = False


class _Block(NamedTuple):
    """A text block and its enclosing scope.

    ``has_prose`` is true if the block has non-link text. ``shared_depth`` is the depth of its
    lowest common ancestor with the previous block.
    """

    text: str
    scope: _ElementScope
    has_prose: bool
    shared_depth: int


class _BlockParser:
    def __init__(self, enter_scope: Callable[..., _ElementScope]) -> None:
        self._enter = enter_scope
        self.blocks: list[_Block] = []
        self.innermost = _PAGE
        self._scopes = [_ElementScope()]
        self._open = Counter()
        self._pieces = []
        self._has_prose = False
        self._shared_depth = 0

    def read(self, html: str) -> None:
        """Parse a complete page into ``blocks``."""
        pos = 0
        while match := _MARKUP_PATTERN.search(html, pos):
            if match.start() > pos:
                self._text(html[pos : match.start()])
            pos = match.end()
            slash, name, attributes = match.groups()
            if not name:
                continue
            tag = name.lower()
            if not slash:
                self._start_tag(tag, attributes)
            if slash or (
                attributes.endswith("/")
                and _ATTRIBUTE_PATTERN.sub(" ", attributes)[-1] == "/"
            ):
                self._end_tag(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, pos)
                pos = end_match.start() if end_match else len(html)
        self._text(html[pos:])
        while self._scopes[-1].unseen:
            self._scopes.pop()
        self.end_block()

    def _start_tag(self, tag: str, attributes: str) -> None:
        if _is_block_tag(tag):
            self.end_block()
            # Implied end tags: a block closes an open <p>; a list item or cell closes its sibling.
            if tag not in ("br", "button") and not self._scopes[-1].unseen:
                self._close("p")
            if tag in ("dd", "dt", "li", "td", "th") and self._scopes[-1].tag == tag:
                self._close(tag)
        if tag in _VOID_TAGS:
            return
        outer = self._scopes[-1]
        scope = self._enter(outer, tag, attributes)
        if scope.furniture != outer.furniture:
            self.end_block()
        if not scope.furniture and not scope.unseen:
            self.innermost = max(self.innermost, scope.zone)
        self._scopes.append(scope)
        self._open[tag] += 1

    def _end_tag(self, tag: str) -> None:
        if _is_block_tag(tag):
            self.end_block()
        self._close(tag)

    def _text(self, written: str) -> None:
        scope = self._scopes[-1]
        if not scope.unseen:
            decoded = (
                unescape(_LONG_CHARREF_PATTERN.sub(_truncate_charref, written))
                if "&" in written
                else written
            )
            self._pieces.append(decoded)
            self._has_prose |= not scope.link and any(map(str.isalnum, decoded))

    def end_block(self) -> None:
        """Flush the text buffered since the last block boundary."""
        scope = self._scopes[-1]
        if self._pieces and not scope.unseen:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    _Block(text, scope, self._has_prose, self._shared_depth)
                )
                self._shared_depth = scope.depth
            self._pieces, self._has_prose = [], False

    def _close(self, tag: str) -> None:
        while self._open[tag]:
            if self._scopes[-1].furniture != self._scopes[
                -2
            ].furniture or _is_block_tag(tag):
                self.end_block()
            closed_tag = self._scopes.pop().tag
            self._open[closed_tag] -= 1
            self._shared_depth = min(self._shared_depth, self._scopes[-1].depth)
            if closed_tag == tag:
                break


def _is_block_tag(tag: str) -> bool:
    return tag not in _INLINE_TAGS and tag not in _INVISIBLE_TAGS


def _truncate_charref(reference: re.Match) -> str:
    """Truncate a numeric character reference to stay within Python's integer parsing limit.

    Eight significant digits are kept, so an out-of-range code point remains out of range.
    """
    return "&#" + (reference[1].lstrip("0")[:8] or "0")


def _enter(outer: _ElementScope, tag: str, written: str) -> _ElementScope:
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(written)
    }
    zone = outer.zone
    boilerplate_names = outer.furniture
    if tag == "main" or attributes.get("role") == "main":
        zone = max(zone, _MAIN)
        boilerplate_names = frozenset()
    elif tag in _BOILERPLATE_TAGS:
        boilerplate_names |= {tag}
    elif attributes and tag not in ("html", "body"):
        boilerplate_names |= _find_boilerplate_names(attributes)
    if tag == "article" or attributes.get("itemprop") == "articleBody":
        zone = _ARTICLE
    if tag == "h1" and zone > _PAGE:
        # An article's title is main content, even inside a header.
        boilerplate_names -= {"header"}
    hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style") or ""
    )
    is_invisible = outer.unseen or tag in _INVISIBLE_TAGS or bool(hidden)
    in_link = outer.link or tag == "a"
    in_heading = outer.heading or tag == "h1"
    depth = outer.depth + (outer.zone != _ARTICLE)
    return _ElementScope(
        tag, depth, zone, boilerplate_names, is_invisible, in_link, in_heading
    )


def _is_main_text_candidate(
    block: _Block, zone: int, ignored_names: frozenset[str] = frozenset()
) -> bool:
    scope = block.scope
    if scope.furniture - ignored_names:
        return False
    if zone == _PAGE:
        return block.has_prose or scope.heading
    return scope.zone == zone or (scope.heading and scope.zone > _PAGE)


def _compute_title_proximity(
    blocks: list[_Block], is_candidate: list[bool]
) -> list[int]:
    heading_indices = [
        i for i, block in enumerate(blocks) if is_candidate[i] and block.scope.heading
    ]
    # A link-only heading is the site name rather than the article title.
    title_idx = next((i for i in heading_indices if blocks[i].has_prose), None)
    if title_idx is None:
        return [0] * len(blocks)
    depths = [block.shared_depth for block in blocks]
    title_depth = blocks[title_idx].scope.depth
    before_title = list(accumulate(depths[title_idx:0:-1], min))
    return [
        *reversed(before_title),
        *accumulate(depths[title_idx + 1 :], min, initial=title_depth),
    ]


def _find_boilerplate_names(attributes: dict[str, str]) -> set[str]:
    matches = set()
    for name in " ".join(
        attributes.get(key) or "" for key in ("class", "id", "role")
    ).split():
        words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
        if _NAME_MODIFIERS.isdisjoint(words):
            matches.update(_BOILERPLATE_NAMES.intersection(words))
    return matches
