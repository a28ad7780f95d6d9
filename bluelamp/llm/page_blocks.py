"""Split an HTML page into its leaf blocks, each with features of its ancestors and its text."""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

#: Elements that lie inside a line of text and don't end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp"
    " small span strike strong sub sup time tt u var wbr"
    " math maction menclose merror mfrac mi mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup"
    " mtable mtd mtext mtr munder munderover semantics".split()
)
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content isn't shown as text. A head isn't one: it may lack its end, and all that can stand in it is unseen.
UNSEEN = frozenset(
    "script style template noscript svg annotation annotation-xml title select button textarea iframe object video audio canvas".split()
)
#: Unseen elements that, left open, end where another one of their kind or a block element starts.
SHORT = frozenset("select button object video audio canvas".split())
#: Elements that end an open paragraph or an open sibling of their own kind.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

#: Words in class, id and role attributes, by what they say about an element.
ATTRIBUTE_WORDS = {
    "content": "article articlebody content post entry story main text body blog prose markdown",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs toc tabs pagination pager topbar skip",
    "header": "header masthead head logo branding hero",
    "footer": "footer foot copyright colophon legal imprint",
    "side": "sidebar side aside rail widget related recommended recommendations popular trending more teaser tags",
    "notice": "notice cookie cookies consent gdpr banner alert popup modal overlay newsletter subscribe paywall message",
    "advert": "ad ads advert adverts advertisement advertising promo promotion sponsor sponsored adsense affiliate",
    "comment": "comment comments commentlist reply replies respond discussion disqus thread",
    "form": "form login signin signup search searchbox contact register",
    "share": "share sharing social follow buttons toolbar byline",
}
_KIND_OF_WORD = {word: kind for kind, words in ATTRIBUTE_WORDS.items() for word in words.split()}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>"']++|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>"""
    r"""|<(?P<end2>/?)(?P<tag2>[a-zA-Z][^\s/>]*)[^>]*(?:>|\Z)""",
    re.DOTALL,
)
_BLOCK = r"p|div|h[1-6]|ul|ol|dl|table|article|section|main|header|footer|aside|nav|form|blockquote|pre|figure|hr|body"
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_MAY_HIDE = re.compile(r"hidden|display", re.IGNORECASE)
_DISPLAY = re.compile(r"(?:^|;)\s*display\s*:\s*([a-z-]+)", re.IGNORECASE)


class Block(NamedTuple):
    """One leaf block: its text with single spaces, and the names of its features."""

    text: str
    features: tuple[str, ...]


class _Open(NamedTuple):
    tag: str
    features: frozenset[str]
    nearest: str
    hidden: bool


@lru_cache
def _end_of(tag: str) -> re.Pattern:
    """An element's end tag or, for a short one, the start of another."""
    return re.compile(rf"</{re.escape(tag)}\s*>" + (rf"|<{tag}\b" if tag in SHORT else ""), re.IGNORECASE)


@lru_cache
def _block_start() -> re.Pattern:
    return re.compile(rf"<(?:{_BLOCK})\b", re.IGNORECASE)


def _after_unseen(page: str, tag: str, at: int) -> int:
    """Where the page goes on after an unseen element that starts before ``at``."""
    end = _end_of(tag).search(page, at)
    if end and end[0].startswith("</"):
        return end.end()
    if tag not in SHORT:
        return len(page)
    block = _block_start().search(page, at, end.start() if end else len(page))
    return block.start() if block else end.start() if end else len(page)


@lru_cache(maxsize=1 << 14)
def _kinds(attributes: str) -> tuple[str, ...]:
    """What the names in an element's attributes say about it."""
    names = " ".join("".join(found) for found in _NAMED.findall(attributes))
    words = re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", names).lower())
    return tuple(dict.fromkeys(_KIND_OF_WORD[word] for word in words if word in _KIND_OF_WORD))


def _hides(attributes: str) -> bool:
    """Whether an element isn't shown: it has the attribute ``hidden``, or its style ends up with ``display: none``."""
    if not _MAY_HIDE.search(attributes):
        return False
    values = {name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)}
    display = _DISPLAY.findall(html.unescape(values.get("style", "")))
    return "hidden" in values or [value.lower() for value in display[-1:]] == ["none"]


def _opened(tag: str, attributes: str, parent: _Open) -> _Open:
    kinds = _kinds(attributes) if tag != "body" and "=" in attributes else ()
    features = parent.features | {f"in {tag}", *(f"in {kind}" for kind in kinds)}
    nearest = kinds[-1] if kinds else tag if tag in _SECTIONS else parent.nearest
    return _Open(tag, features, nearest, parent.hidden or _hides(attributes))


_SECTIONS = frozenset("article main nav header footer aside form section figure table".split())


def _text_features(text: str, linked: int) -> list[str]:
    words = text.count(" ") + 1
    share = linked / len(text)
    found = [f"words {min(words.bit_length(), 7)}", f"links {0 if not share else 1 if share < 0.5 else 2}"]
    if text[-1] in ".!?:;\"'”»…":
        found.append("ends a sentence")
    if "©" in text or "(c)" in text.lower():
        found.append("copyright sign")
    return found


def blocks(page: str) -> list[Block]:
    """The visible leaf blocks of a page in their order."""
    stack = [_Open("", frozenset(), "page", False)]
    standing: Counter[str] = Counter()
    found: list[Block] = []
    pieces: list[str] = []
    linked = depth = at = 0

    def finish() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split()) if pieces else ""
        if text and not stack[-1].hidden:
            top = stack[-1]
            own = (f"tag {top.tag}", f"nearest {top.nearest}", *_text_features(text, linked))
            found.append(Block(text, (*sorted(top.features), *own)))
        pieces.clear()
        linked = 0

    while markup := _MARKUP.search(page, at):
        if markup.start() > at:
            pieces.append(page[at : markup.start()])
            linked += len(pieces[-1]) if depth else 0
        at = markup.end()
        tag = (markup["tag"] or markup["tag2"] or "").lower()
        if not tag:
            continue
        closing, attributes = markup["end"] or markup["end2"], markup["attributes"] or ""
        if tag in INLINE:
            if tag == "a":
                depth = 0 if closing else 1
            elif tag == "br":
                pieces.append(" ")
            continue
        if tag in UNSEEN and not closing:
            if not attributes.endswith("/"):
                at = _after_unseen(page, tag, at)
            continue
        finish()
        if tag in VOID or tag in UNSEEN or tag == "head":
            continue
        if closing:
            while standing[tag]:
                last = stack.pop().tag
                standing[last] -= 1
                if last == tag:
                    break
            continue
        if stack[-1].tag == "p" or stack[-1].tag in SIBLINGS.get(tag, ()):
            standing[stack.pop().tag] -= 1
        stack.append(_opened(tag, attributes, stack[-1]))
        standing[tag] += 1
    pieces.append(page[at:])
    finish()
    return found
