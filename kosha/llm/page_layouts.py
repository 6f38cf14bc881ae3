"""Other layouts for known articles, so that a classifier meets more kinds of page than the sample has."""

from __future__ import annotations

import html
import random

from kosha.llm.page_nodes import AROUND, WITHIN

PARAGRAPHS = ("p", "p", "p", "p", "div", "li", "blockquote", "pre", "td")


def _element(tag: str, name: str, inside: str) -> str:
    return f'<{tag} class="{name}">{inside}</{tag}>' if name else f"<{tag}>{inside}</{tag}>"


def _surrounding(draw: random.Random, texts: list[str], named: bool) -> str:
    """A block beside an article: links, a short line or whole paragraphs, the last only if named."""
    words = " ".join(draw.choices(texts, k=2)).split()
    start = draw.randrange(len(words))
    kind = draw.randrange(3 if named else 2)
    if kind == 0:
        inside = _element("ul", "", "".join(f'<li><a href="/">{html.escape(" ".join(words[i : i + 3]))}</a></li>' for i in range(min(len(words), draw.randint(2, 12)))))
    elif kind == 1:
        inside = html.escape(" ".join(words[start : start + draw.randint(1, 20)]))
    else:
        inside = "".join(_element("p", "", html.escape(text)) for text in draw.choices(texts, k=draw.randint(1, 4)))
    if not named:
        return _element(draw.choice(("div", "section", "td")), "", inside)
    tag, word = draw.choice(("nav", "header", "footer", "aside", "form", "div", "div", "div", "section")), draw.choice(sorted(AROUND))
    return _element(tag, word if tag in ("div", "section") or draw.random() < 0.3 else "", inside)


def arranged_page(draw: random.Random, article: list[str], others: list[str]) -> str:
    """A page with the paragraphs of ``article``, marked, named or unnamed, among blocks of other texts."""
    marked = draw.choice(("article", "main", "", ""))
    parts = [_element("h1" if not i and draw.random() < 0.5 else draw.choice(PARAGRAPHS), "", html.escape(text)) for i, text in enumerate(article)]
    for _ in range(draw.choice((0, 0, 1, 2))):
        parts.insert(draw.randint(0, len(parts)), _surrounding(draw, others, True))
    for _ in range(draw.randrange(3)):
        start = draw.randrange(len(parts))
        parts[start:] = [_element("div", "", "".join(parts[start:]))]
    body = _element(marked or "div", "" if draw.random() < 0.5 else draw.choice(sorted(WITHIN)), "".join(parts))
    before, after = ("".join(_surrounding(draw, others, draw.random() < 0.7 or bool(marked and draw.random() < 0.5)) for _ in range(draw.randrange(4))) for _ in range(2))
    if marked and draw.random() < 0.3:
        before += _element("div", "", _element("p", "", html.escape(draw.choice(others))))
    page = before + body + after
    for _ in range(draw.randrange(3)):
        page = _element("div", "", page)
    return f"<html><body>{page}</body></html>"
