"""Labelled pages for training the main-text model, made up from common page layouts.

Every part of a page is written together with its label, so the labels are exact. Layouts vary in the
elements and names they use, in which parts they have, and in where these stand.
"""

from __future__ import annotations

import random

_SYLLABLES = "an be co da el fi gu ha in jo ka lu me no or pa qui re sa tu un vo wi ya zo".split()

#: Boilerplate parts: name, ways to open and close them, and what they hold.
_PARTS = {
    "menu": (("<nav>", "</nav>"), ('<div class="menu">', "</div>"), ('<ul id="navigation">', "</ul>"), ('<div class="breadcrumbs">', "</div>")),
    "header": (("<header>", "</header>"), ('<div id="masthead">', "</div>"), ('<div class="site-header">', "</div>")),
    "footer": (("<footer>", "</footer>"), ('<div id="footer">', "</div>"), ('<div class="legal copyright">', "</div>")),
    "side": (("<aside>", "</aside>"), ('<div class="sidebar">', "</div>"), ('<section class="related">', "</section>"), ('<div class="widget popular">', "</div>")),
    "notice": (('<div class="cookie-notice">', "</div>"), ('<div id="consent" role="dialog">', "</div>"), ('<div class="newsletter">', "</div>"), ('<section class="alert">', "</section>")),
    "advert": (('<div class="ad">', "</div>"), ('<div class="sponsored">', "</div>"), ('<aside class="advert">', "</aside>"), ('<p class="promo">', "</p>")),
    "comment": (('<section id="comments">', "</section>"), ('<div class="comment-list">', "</div>"), ('<ol class="replies">', "</ol>"), ('<article class="comment">', "</article>")),
    "form": (("<form>", "</form>"), ('<form class="login" action="/in">', "</form>"), ('<form id="search">', "</form>")),
    "share": (('<div class="share">', "</div>"), ('<ul class="social">', "</ul>")),
}
_BEFORE, _INSIDE, _AFTER = ("notice", "header", "menu", "advert", "form"), ("advert", "share", "form", "notice", "side"), ("comment", "side", "advert", "form", "footer", "notice", "menu")
_BODIES = (
    ("<article>", "</article>"),
    ("<main>", "</main>"),
    ("<main><article>", "</article></main>"),
    ('<div class="content">', "</div>"),
    ('<div id="main"><div class="post-body">', "</div></div>"),
    ('<div class="with-sidebar"><div class="entry">', "</div></div>"),
    ("<div>", "</div>"),
    ("<section>", "</section>"),
)


def labelled_page(rng: random.Random) -> tuple[str, list[bool]]:
    """A page and, for each of its leaf blocks, whether it belongs to the main text."""
    labels: list[bool] = []

    def words(low: int, high: int) -> str:
        return " ".join("".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(low, high)))

    def block(text: str, main: bool, tag: str) -> str:
        labels.append(main)
        return f"<{tag}>{text}</{tag}>" if tag else text

    def sentence(low: int, high: int) -> str:
        return words(low, high).capitalize() + rng.choice(("", ".", ".", "."))

    def part(kind: str) -> str:
        start, end = rng.choice(_PARTS[kind])
        if kind in ("menu", "share"):
            inner = "".join(block(f'<a href="/">{words(1, 3)}</a>', False, "li") for _ in range(rng.randint(2, 7)))
        elif kind == "footer" and rng.random() < 0.6:
            inner = block(f"&copy; {words(1, 4)} &middot; {sentence(2, 9)}", False, "")
        elif kind == "comment" or rng.random() < 0.4 and not start.startswith("<p"):
            inner = "".join(block(sentence(1, 40), False, rng.choice(("p", "div", "li", "h3"))) for _ in range(rng.randint(1, 5)))
        else:
            inner = block(sentence(1, 25), False, "")
        return start + inner + end

    def some(kinds: tuple[str, ...], chance: float) -> str:
        return "".join(part(kind) for kind in kinds if rng.random() < chance)

    page = some(_BEFORE, 0.5)
    start, end = rng.choice(_BODIES)
    page += start + (block(words(1, 12).capitalize(), True, "h1") if rng.random() < 0.9 else "")
    for _ in range(rng.randint(1, 14)):
        tag = rng.choices(("p", "h2", "li", "blockquote", "td", "pre"), (20, 2, 2, 1, 1, 1))[0]
        text = sentence(1, 8) if rng.random() < 0.3 else " ".join(sentence(3, 20) for _ in range(rng.randint(1, 6)))
        page += block(f'{text} <a href="/">{words(1, 2)}</a>' if rng.random() < 0.1 else text, True, tag)
        page += some(_INSIDE, 0.03)
    return f"<html><body>{page}{end}{some(_AFTER, 0.5)}</body></html>", labels


def labelled_pages(count: int, seed: int) -> list[tuple[str, list[bool]]]:
    rng = random.Random(seed)
    return [labelled_page(rng) for _ in range(count)]
