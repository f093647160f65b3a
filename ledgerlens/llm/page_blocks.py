"""Web pages as sequences of text blocks with the tags around them."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

#: Elements that stand inside a line of text and do not end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s "
    "samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without content, and those whose content is not text.
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style template noscript textarea title svg math iframe object".split())
#: Of these, HTML reads the content as text up to the end tag, or else to the end of the page.
TO_PAGE_END = frozenset("script style textarea title iframe".split())
#: A new element of the first kind ends an open one of the second.
IMPLIED_END = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
    "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
}
#: Elements that an implied end does not reach through.
SCOPE = frozenset("ul ol dl table article section div body select".split())

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?\]\]>|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|=)*+)>", re.DOTALL)
_RAW_ENDS = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in RAW}
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_PARTS = re.compile(r"[a-z]+")


@dataclass
class PageBlock:
    """Text of a block, the tags from the page's body to it, and names of classes, ids and roles."""

    text: str
    path: tuple[str, ...]
    names: tuple[str, ...]
    link_chars: int


def page_blocks(page: str | None) -> list[PageBlock]:
    """All blocks of visible text of a page in order, with character references decoded.

    Unclosed and wrongly nested elements end with the element around them.
    """
    page = page or ""
    found: list[PageBlock] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    pieces: list[str] = []
    links = 0

    def close() -> None:
        nonlocal links
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            open_blocks = [e for e in stack if e[0] not in INLINE]
            found.append(PageBlock(text, tuple(e[0] for e in open_blocks),
                                   tuple(n for e in stack for n in e[1]), links))
        pieces.clear()
        links = 0

    def add(text: str) -> None:
        nonlocal links
        pieces.append(text)
        if any(e[0] == "a" for e in stack):
            links += len(text)

    at = 0
    while m := _MARKUP.search(page, at):
        if m.start() > at:
            add(page[at:m.start()])
        at = m.end()
        if m[2] is None:
            continue
        tag = m[2].lower()
        if m[1]:
            if tag in [e[0] for e in stack]:
                if tag not in INLINE:
                    close()
                while stack.pop()[0] != tag:
                    pass
            continue
        if tag in RAW:
            if not m[3].endswith("/"):
                end = _RAW_ENDS[tag].search(page, at)
                at = end.end() if end else len(page) if tag in TO_PAGE_END else at
            continue
        if tag == "br":
            pieces.append(" ")
        if tag not in INLINE:
            close()
            _end_implied(stack, tag)
        if tag not in VOID and not m[3].endswith("/"):
            names = tuple(p for v in _NAMES.findall(m[3]) for p in _PARTS.findall("".join(v).lower()))
            stack.append((tag, names))
    if at < len(page):
        add(page[at:])
    close()
    return found


def _end_implied(stack: list[tuple[str, tuple[str, ...]]], tag: str) -> None:
    """End an open paragraph, and open items that the new block element cannot be inside of."""
    for ends in ({"p"}, IMPLIED_END.get(tag, ())):
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] in ends:
                del stack[i:]
                break
            if stack[i][0] in SCOPE:
                break
