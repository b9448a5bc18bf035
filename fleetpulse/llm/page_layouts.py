"""Made-up page layouts on which the text extractor learns.

Web pages come without marks that say which part is the article. The extractor
therefore learns on layouts composed here: an article in one of many usual
containers, surrounded by (and interrupted by) the usual furniture. The words are
random; only structure, names and proportions carry over to real pages.
"""

from __future__ import annotations

import random

MAIN = "\N{PILCROW SIGN}"      # starts every block that belongs to the article

_FURNITURE = {
    "nav": ["nav", "div menu", "div navbar", "ul nav", "div breadcrumb", "div pagination"],
    "side": ["aside", "div sidebar", "div widget", "div related", "div share", "section recommended"],
    "note": ["div cookie-notice", "div consent", "div alert", "section notice", "div popup"],
    "ad": ["div ad", "div advert", "aside sponsored", "div promo", "div ads", "section advertisement"],
    "form": ["form", "div newsletter", "div search", "form login", "div subscribe"],
    "talk": ["section comments", "div comment-list", "ol comments", "div replies", "div discussion"],
    "foot": ["footer", "div footer", "footer site-footer"],
    "head": ["header", "div header", "div masthead", "header top"],
}
_CONTAINERS = ["article", "article post", "main", "div content", "div article-body", "div entry-content", "section story",
               "div", "div post", "section"]


def _words(rng: random.Random, low: int, high: int) -> str:
    words = ["".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(1, 9))) for _ in range(rng.randint(low, high))]
    return " ".join(w + rng.choice([".", ","]) if rng.random() < 0.12 else w for w in words)


def _element(kind: str, inside: str) -> str:
    tag, _, names = kind.partition(" ")
    return f'<{tag} class="{names}">{inside}</{tag}>' if names else f"<{tag}>{inside}</{tag}>"


def _furniture(rng: random.Random, role: str) -> str:
    if role in ("nav", "side") and rng.random() < 0.8:
        inside = "<ul>" + "".join(f'<li><a href="/x">{_words(rng, 1, 4)}</a></li>' for _ in range(rng.randint(2, 12))) + "</ul>"
    elif role == "talk":
        inside = "".join(_element(rng.choice(["div comment", "li", "div reply"]), f"<p>{_words(rng, 3, 90)}</p>")
                         for _ in range(rng.randint(1, 8)))
    elif role == "form":
        inside = f"<p>{_words(rng, 2, 15)}</p><label>{_words(rng, 1, 3)}</label><input name=q>"
    else:
        inside = _words(rng, 2, 45) if rng.random() < 0.6 else f"<p>{_words(rng, 2, 45)}</p>"
    return _element(rng.choice(_FURNITURE[role]), inside)


def _article(rng: random.Random) -> str:
    blocks = [f"<h1>{MAIN}{_words(rng, 2, 12)}</h1>"] if rng.random() < 0.85 else []
    for _ in range(rng.choice([1, 2, 4, 8, 16])):
        kind = rng.random()
        if kind < 0.78:
            blocks.append(f"<p>{MAIN}{_words(rng, 1, rng.choice([5, 40, 150]))}" + ("</p>" if rng.random() < 0.9 else ""))
        elif kind < 0.86:
            blocks.append(f"<h2>{MAIN}{_words(rng, 1, 8)}</h2>")
        elif kind < 0.92:
            blocks.append("<ul>" + "".join(f"<li>{MAIN}{_words(rng, 1, 25)}</li>" for _ in range(rng.randint(2, 6))) + "</ul>")
        elif kind < 0.96:
            blocks.append(f"<blockquote>{MAIN}{_words(rng, 5, 50)}</blockquote>")
        else:
            blocks.append(_furniture(rng, rng.choice(["ad", "side", "form", "note"])))
    if rng.random() < 0.15:
        blocks.append(_furniture(rng, "talk"))
    return _element(rng.choice(_CONTAINERS), "".join(blocks))


def layout(seed: int) -> str:
    """One page; blocks of the article start with ``MAIN``."""
    rng = random.Random(seed)
    before = [_furniture(rng, r) for r in ("note", "head", "nav", "ad", "side", "form") if rng.random() < 0.45]
    after = [_furniture(rng, r) for r in ("talk", "side", "ad", "nav", "form", "note", "foot") if rng.random() < 0.45]
    inside = "".join([*before, _article(rng), *after])
    for _ in range(rng.choice([0, 0, 1, 2])):
        inside = _element(rng.choice(["div", "div container", "div page", "div row"]), inside)
    return f"<html><head><title>x</title></head><body>{inside}</body></html>"
