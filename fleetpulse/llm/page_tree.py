"""A web page as a tree of block elements, with the features that tell text from furniture."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np

# Quotes only mean something where a value starts; a value whose quote never closes ends at white space or ">".
_ATTRIBUTES = re.compile(r"""((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""")
_MARKUP = re.compile(r"<(?:(!--)|[!?]|(/?)([a-zA-Z][^\s/>]*+)|/)")
# The content of these elements is no markup: nothing but their own closing tag ends them.
_VERBATIM = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in "script style textarea title noscript iframe".split()}
# Python refuses to read longer numbers.
_ENDLESS_REFERENCE = re.compile(r"&#[0-9]{4000,};?")
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")
_SPACE = re.compile(r"\s+")

# Elements whose content is never text of the page. The head is not among them: its end may be left out,
# and all text in it is in elements that are.
SILENT = frozenset("script style noscript template title iframe svg select textarea button object canvas".split())
# Elements that start a block of their own; all others belong to the block around them.
BLOCKS = frozenset("""html body article main section div nav header footer aside form fieldset p h1 h2 h3 h4 h5 h6 ul ol li
    dl dt dd table thead tbody tfoot tr td th caption blockquote pre figure figcaption details summary address hr""".split())
# An open element of the first kind ends when one of the second starts.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"},
         "td": {"td", "th", "tr", "tbody"}, "th": {"td", "th", "tr", "tbody"}}

GROUPS = ["article", "main", "section", "div", "nav", "header", "footer", "aside", "form", "p", "h1 h2 h3 h4 h5 h6",
          "ul ol dl", "li dt dd", "table tbody thead tfoot tr td th caption", "blockquote pre figure figcaption"]
# Words in class, id and role that authors use for the text itself, and for what surrounds it.
TEXT_NAMES = frozenset("article content post entry main story text body prose page document".split())
OTHER_NAMES = {name: i for i, names in enumerate([
    "nav menu navbar breadcrumb breadcrumbs pagination pager toc tabs", "sidebar aside rail widget", "footer bottom colophon",
    "header masthead top banner logo", "ad ads advert advertisement sponsor sponsored promo promotion adsense",
    "comment comments reply replies respond discussion disqus", "cookie cookies consent notice alert warning gdpr modal popup overlay",
    "share social related recommended more tags meta author byline", "form search login signup subscribe newsletter"])
    for name in names.split()}
_GROUP = {tag: i for i, tags in enumerate(GROUPS) for tag in tags.split()}
_N_OTHER = max(OTHER_NAMES.values()) + 1
FEATURES = len(GROUPS) + 2 * (1 + _N_OTHER) + 5 + 11


def tokens(source: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """Start, end, whether it closes, name and attributes of every tag; comments and the like have no name.

    An element whose content is no markup is one token without a name. What never
    ends reaches to the end of the page. The page is read once, however broken it is.
    """
    at, size, whole_tags = 0, len(source), True
    while found := _MARKUP.search(source, at):
        start, at = found.span()
        tag, closing, attributes = (found[3] or "").lower(), bool(found[2]), ""
        if not tag:
            end = "-->" if found[1] else ">"
            last = source.find(end, at)
            at = size if last < 0 else last + len(end)
        else:
            inside = _ATTRIBUTES.match(source, at) if whole_tags else None
            if inside:
                attributes, at = inside[1], inside.end()
            else:
                # Quoted values hide every later end of a tag, so from here on quotes mean nothing.
                whole_tags, end = False, source.find(">", at)
                if end < 0:
                    tag, at = "", size
                else:
                    attributes, at = source[at:end], end + 1
            if tag in _VERBATIM and not closing and not attributes.endswith("/"):
                last = _VERBATIM[tag].search(source, at)
                tag, at = "", source.find(">", last.end()) + 1 or size if last else size
        yield start, at, closing, tag, attributes


class Page:
    """``parents[i] < i`` for all nodes but the root; ``runs`` holds (node, text) in page order."""

    def __init__(self, source: str) -> None:
        self.parents, self.tags, self.attributes = [0], ["html"], [""]
        self.runs: list[tuple[int, str]] = []
        self.linked = [0]
        stack, parts, links, at, silent = [0], [], 0, 0, None
        open_ = Counter()       # elements on the stack, by tag

        def end_run() -> None:
            text = _SPACE.sub(" ", html.unescape(_ENDLESS_REFERENCE.sub("\ufffd", "".join(parts)))).strip()
            if text:
                self.runs.append((stack[-1], text))
            parts.clear()

        def leave() -> str:
            tag = self.tags[stack.pop()]
            open_[tag] -= 1
            return tag

        for start, end, closing, tag, attributes in tokens(source):
            if silent:
                if closing and tag == silent:
                    silent, at = None, end
                continue
            text = source[at:start]
            parts.append(text)
            if links:
                self.linked[stack[-1]] += len(text)
            at = end
            if not tag:
                continue
            if tag in SILENT:
                silent = None if closing or attributes.endswith("/") else tag
            elif tag == "a":
                links = 0 if closing else 1
            elif tag == "br":
                parts.append(" ")
            elif tag in BLOCKS:
                end_run()
                if closing:
                    while open_[tag] and leave() != tag:
                        pass
                    continue
                if tag == "html":
                    continue
                if self.tags[stack[-1]] in ("p", "h1", "h2", "h3", "h4", "h5", "h6"):
                    leave()
                while len(stack) > 1 and tag in _ENDS.get(self.tags[stack[-1]], ()):
                    leave()
                if tag != "hr":
                    self.parents.append(stack[-1])
                    self.tags.append(tag)
                    self.attributes.append(attributes)
                    self.linked.append(0)
                    stack.append(len(self.tags) - 1)
                    open_[tag] += 1
        if not silent:
            parts.append(source[at:])
        end_run()

    def features(self) -> np.ndarray:
        """Tag, names, depth, text density of the subtree, and how the node compares with its siblings."""
        n = len(self.tags)
        parent = self.parents
        x = np.zeros((n, FEATURES), dtype=np.float32)
        own, runs, marks = [0] * n, [0] * n, [0] * n
        for node, text in self.runs:
            own[node] += len(text)
            runs[node] += 1
            marks[node] += text.count(".") + text.count(",")
        size, pieces, links, points, nodes = own[:], runs[:], self.linked[:], marks, [1] * n
        kids, depth = [0] * n, [0] * n
        first_text, seen = [0] * n, 0
        names_at = len(GROUPS)
        above_at = names_at + 1 + _N_OTHER
        for i in range(n):
            if self.tags[i] in _GROUP:
                x[i, _GROUP[self.tags[i]]] = 1
            if "=" in self.attributes[i]:
                for found in _NAMES.findall(self.attributes[i]):
                    for word in _WORD.findall("".join(found)):
                        word = word.lower()
                        if word in TEXT_NAMES:
                            x[i, names_at] += 1
                        elif word in OTHER_NAMES:
                            x[i, names_at + 1 + OTHER_NAMES[word]] += 1
            first_text[i] = seen
            seen += own[i]
            if i:
                p = parent[i]
                kids[p] += 1
                depth[i] = depth[p] + 1
                x[i, above_at:above_at + 1 + _N_OTHER] = x[p, above_at:above_at + 1 + _N_OTHER] \
                    + x[p, names_at:names_at + 1 + _N_OTHER]
                furniture = above_at + 1 + _N_OTHER
                x[i, furniture:furniture + 5] = x[p, furniture:furniture + 5]
                for k, tags in enumerate((("nav",), ("header", "footer"), ("aside",), ("form",), ("article", "main"))):
                    x[i, furniture + k] += self.tags[p] in tags
        for i in range(n - 1, 0, -1):
            p = parent[i]
            for total in (size, pieces, links, points, nodes):
                total[p] += total[i]
        whole = max(size[0], 1)
        size, pieces, links, points, nodes, kids, depth, own, parent = map(
            lambda v: np.array(v, dtype=np.float32), (size, pieces, links, points, nodes, kids, depth, own, parent))
        up = parent.astype(np.int64)
        x[:, -11:] = np.stack([
            np.log1p(size), size / whole, np.log1p(size / np.maximum(pieces, 1)), np.minimum(links / np.maximum(size, 1), 1),
            points * 100 / np.maximum(size, 1), np.log1p(nodes), depth, size / np.maximum(size[up], 1), np.log1p(kids[up]),
            np.array(first_text, dtype=np.float32) / whole, np.log1p(own)], axis=1)
        return x

    def text(self, chosen: np.ndarray) -> str:
        """The text of the chosen nodes, one block a line."""
        return "\n".join(text for node, text in self.runs if chosen[node])


def consistent_choice(parents: list[int], odds: np.ndarray) -> np.ndarray:
    """The likeliest set of nodes in which no node is chosen without its parent.

    ``odds`` are log-odds per node. A branch is worth its own odds plus those of the
    branches below it that are worth taking; it is taken if that is positive.
    """
    worth = odds.tolist()
    for i in range(len(worth) - 1, 0, -1):
        if worth[i] > 0:
            worth[parents[i]] += worth[i]
    chosen = np.zeros(len(worth), dtype=bool)
    chosen[0] = worth[0] > 0
    for i in range(1, len(worth)):
        chosen[i] = worth[i] > 0 and chosen[parents[i]]
    return chosen
