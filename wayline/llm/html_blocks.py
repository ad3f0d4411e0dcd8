"""Leaf blocks of raw web pages: runs of text between the borders of block elements."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

# Elements whose content is no text of the page.
_HIDDEN = "script|style|title|textarea|iframe|template|noscript|svg|math|select|object"
_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    |<({_HIDDEN})(?=[\s/>]).*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][^\s/>]*)((?:[^>"'=]|=\s*"[^"]*"|=\s*'[^']*'|[="'])*+)>
    |<[!?/][^>]*>""", re.S | re.I | re.X)
_CUT_OFF = re.compile(r"<[a-zA-Z/!?]")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")

# Elements that don't end a line of text.
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                    "strike strong sub sup time tt u var wbr".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track".split())
_CLOSE_THEMSELVES = frozenset("p li dt dd tr td th option".split())


@dataclass(slots=True)
class Block:
    """A run of text with its elements from the outermost on, each as its tag and the words of its class, id and role,
    and the share of its characters that are links."""
    text: str
    path: tuple[tuple[str, ...], ...]
    linked: float


def leaf_blocks(page: str | None) -> list[Block]:
    """The blocks of a page in order, with character references decoded and white space turned into single spaces.

    Comments, scripts, styles and the like are left out, unclosed ones to the
    end of the page, and so is a tag that the end of the page cuts off.
    """
    page = page or ""
    tail = _CUT_OFF.search(page, page.rfind(">") + 1)
    page = page[:tail.start()] if tail else page
    out: list[Block] = []
    open_: list[str] = []
    paths: list[tuple[tuple[str, ...], ...]] = [()]
    there: Counter[str] = Counter()
    pieces: list[str] = []
    links = linked = at = 0

    def close_block() -> None:
        nonlocal linked
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            if text:
                out.append(Block(text, paths[-1], min(1.0, linked / len(text))))
            pieces.clear()
        linked = 0

    def leave(tag: str) -> None:
        while open_:
            last = open_.pop()
            paths.pop()
            there[last] -= 1
            if last == tag:
                break

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            pieces.append(page[at:token.start()])
            if links:
                linked += token.start() - at
        at = token.end()
        if not token[3]:
            continue
        tag, closing = token[3].lower(), token[2]
        if tag in _INLINE:
            if tag == "a":
                links = not closing
            continue
        close_block()
        links = 0
        if tag in _EMPTY:
            continue
        if closing:
            if there[tag]:
                leave(tag)
            continue
        if tag in _CLOSE_THEMSELVES and open_ and open_[-1] == tag:
            leave(tag)
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(token[4])).lower() if token[4] else ""
        open_.append(tag)
        paths.append((*paths[-1], (tag, *_WORD.findall(names))) if len(paths) < 64 else paths[-1])  # deeper elements tell no more
        there[tag] += 1
    pieces.append(page[at:])
    close_block()
    return out
