"""The article text of web pages, found with a graphical model on the page's tree.

Every block element is article text or not. What an element looks like (its tag,
names, length and links) speaks for one or the other, and how much so depends on
whether its parent is article text, since a paragraph in a list of comments resembles
one in the article. Messages passed up and down the tree combine this into the exact
probability of each element, and the text of the likely ones is kept.
"""

from __future__ import annotations

import functools
import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riverbed.llm.labelled_pages import labelled_pages
from riverbed.llm.tokens import text_chunks

# A comment, a declaration, or a tag with its attributes. A tag ends before the next
# one begins, unless that stands in quotes that are closed soon; a quote that is never
# closed counts as an ordinary character. So no piece of a page is read again and again.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^<>]*>|<(/?)([a-zA-Z][^\s/<>]*)((?>[^<>"']+|"[^"<]*"|'[^'<]*'|"[^"]{0,1000}"|'[^']{0,1000}'|["'])*+)>""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Elements inside a line of text; all others begin a new block.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike
    strong sub sup time tt u var wbr""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is never shown as text, and those that may contain no tags.
HIDDEN = frozenset("head script style template noscript textarea select option button iframe object svg title".split())
RAW = frozenset("script style textarea title iframe".split())
# What an element's start tag closes if it is open.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
SCOPES = frozenset("ul ol dl table html body div article section aside nav main".split())
CLOSES_PARAGRAPH = frozenset("""address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav
    ol p pre section table ul""".split())


@dataclass
class Page:
    """Block elements in page order (parents first) and pieces of text with their element."""

    parent: list[int] = field(default_factory=lambda: [-1])
    tag: list[str] = field(default_factory=lambda: ["page"])
    attributes: list[str] = field(default_factory=lambda: [""])
    words: list[int] = field(default_factory=lambda: [0])
    linked: list[int] = field(default_factory=lambda: [0])
    text: list[tuple[int, str]] = field(default_factory=list)


def parse(source: str) -> Page:
    page, stack, pieces, opened = Page(), [("page", 0)], [], Counter()
    at, hidden, links = 0, 0, 0

    def close(index: int) -> None:
        nonlocal hidden, links
        for tag, _ in stack[index:]:
            opened[tag] -= 1
            hidden -= tag in HIDDEN
            links -= tag == "a"
        del stack[index:]

    def end_block() -> None:
        block = " ".join(html.unescape("".join(pieces)).split())
        if block:
            page.text.append((stack[-1][1], block))
        pieces.clear()

    def add(text: str) -> None:
        if text and not hidden:
            pieces.append(text)
            node, n = stack[-1][1], len(text.split())
            page.words[node] += n
            page.linked[node] += n if links else 0

    while True:
        found = MARKUP.search(source, at)
        add(source[at:found.start() if found else len(source)])
        if not found:
            break
        at = found.end()
        ends, tag, attributes = found.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            pieces.append(" ")
            continue
        if tag not in INLINE:
            end_block()
        if ends:
            if opened[tag]:
                index = next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag)
                if any(stack[i][0] not in INLINE for i in range(index, len(stack))):
                    end_block()
                close(index)
            continue
        closed = CLOSES.get(tag, ("p",) if tag in CLOSES_PARAGRAPH else ())
        for i in range(len(stack) - 1, 0, -1) if any(opened[t] for t in closed) else ():
            if stack[i][0] in closed:
                close(i)
                break
            if stack[i][0] in SCOPES:
                break
        if tag == "body" and opened["head"]:  # also where </head> is missing
            close(next(i for i, (name, _) in enumerate(stack) if name == "head"))
        if tag in VOID:
            continue
        node = stack[-1][1]
        if tag not in INLINE and not hidden and tag not in HIDDEN:
            node = len(page.parent)
            for values, value in ((page.parent, stack[-1][1]), (page.tag, tag), (page.attributes, attributes), (page.words, 0), (page.linked, 0)):
                values.append(value)
        stack.append((tag, node))
        opened[tag] += 1
        hidden += tag in HIDDEN
        links += tag == "a"
        if tag in RAW:
            close_tag = re.compile(f"</{re.escape(tag)}", re.I).search(source, at)
            at = close_tag.start() if close_tag else len(source)
    end_block()
    return page


def signs(page: Page, node: int) -> list[str]:
    """What can be seen of an element, as names that have weights."""
    words = page.words[node]
    size = 0 if not words else 1 + (words > 3) + (words > 15)
    found = ["element", f"<{page.tag[node]}>", f"in <{page.tag[page.parent[node]]}>", f"words {size}", f"links {words and round(2 * page.linked[node] / words)}"]
    if page.attributes[node]:
        for match in NAMES.findall(page.attributes[node]):
            found += {f".{name}" for name in re.split(r"[^a-z]+", "".join(match).lower()) if name}
    return found


@dataclass
class PageModel:
    """Per sign, what it adds to the log odds of an element being article text, where its parent isn't and where it is."""

    weights: dict[str, tuple[float, float]]

    def leaning(self, page: Page, node: int) -> tuple[float, float]:
        known = [self.weights[s] for s in signs(page, node) if s in self.weights]
        return sum(w[0] for w in known), sum(w[1] for w in known)

    def marginals(self, page: Page) -> list[float]:
        """Probability of each element to be article text, by one pass up the tree and one down. The page itself is not."""
        nodes = range(1, len(page.parent))
        outside, inside = [1.0] * len(page.parent), [1.0] * len(page.parent)
        # below: what all beneath an element says for article text, as odds; sent: what
        # the element and all beneath it say for its parent.
        below, sent = [1.0] * len(page.parent), [1.0] * len(page.parent)
        for i in reversed(nodes):
            outside[i], inside[i] = (math.exp(max(-30.0, min(30.0, w))) for w in self.leaning(page, i))
            sent[i] = (1 + inside[i] * below[i]) / (1 + outside[i] * below[i])
            parent = page.parent[i]
            below[parent] = min(1e100, max(1e-100, below[parent] * sent[i]))
        odds = [0.0] * len(page.parent)
        for i in nodes:
            above = odds[page.parent[i]] / sent[i]
            odds[i] = min(1e100, max(1e-100, below[i] * (outside[i] + above * inside[i]) / (1 + above)))
        return [o / (1 + o) for o in odds]

    def extract(self, source: str) -> str:
        page = parse(source)
        likely = self.marginals(page)
        return " ".join(text for node, text in page.text if likely[node] >= 0.5)


def labels_of(page: Page) -> list[int]:
    """1 for elements marked ``main`` and what they hold, 0 for those marked ``other`` and all else."""
    label = [0] * len(page.parent)
    for i in range(1, len(label)):
        marks = page.attributes[i].split()
        label[i] = 1 if "main" in marks else 0 if "other" in marks else label[page.parent[i]]
    return label


@functools.lru_cache(1)
def train(steps: int = 300, penalty: float = 1e-4) -> PageModel:
    """Fit all weights together on the example pages, so that the probabilities match their labels.

    The gradient of the likelihood is how often a sign occurs on article text, less
    what the messages make of it. All pages are handled at once, level by level.
    """
    pages = [parse(source) for source in labelled_pages()]
    first = np.cumsum([0, *(len(p.parent) for p in pages)])
    parent = np.concatenate([np.array(p.parent) + at for p, at in zip(pages, first)])
    parent[first[:-1]] = first[:-1]
    label = np.concatenate([labels_of(p) for p in pages])
    depth = np.zeros(len(parent), int)
    for i in range(len(parent)):
        depth[i] = depth[parent[i]] + 1 if parent[i] != i else 0
    levels = [np.flatnonzero(depth == d) for d in range(1, depth.max() + 1)]
    found = [(at + i, s) for p, at in zip(pages, first) for i in range(1, len(p.parent)) for s in signs(p, i)]
    names = {name: k for k, name in enumerate(dict.fromkeys(s for _, s in found))}
    node, sign = np.array([i for i, _ in found]), np.array([names[s] for _, s in found])
    inner = depth > 0
    seen = np.stack([inner & (label == 1) & (label[parent] == a) for a in (0, 1)])

    def likely(weights: np.ndarray) -> np.ndarray:
        """Per element, the probability that it is article text and its parent isn't, or is."""
        lean = np.stack([np.bincount(node, w[sign], len(parent)) for w in weights])
        below, sent, odds, both = np.zeros(len(parent)), np.zeros(len(parent)), np.full(len(parent), -50.0), np.zeros((2, len(parent)))
        for at in reversed(levels):
            sent[at] = np.logaddexp(0, lean[1, at] + below[at]) - np.logaddexp(0, lean[0, at] + below[at])
            below += np.bincount(parent[at], sent[at], len(parent))
        for at in levels:
            above = odds[parent[at]] - sent[at]
            text = np.stack([lean[0, at] + below[at], above + lean[1, at] + below[at]])
            odds[at] = np.logaddexp(*text) - np.logaddexp(0, above)
            both[:, at] = np.exp(text - np.logaddexp(np.logaddexp(*text), np.logaddexp(0, above)))
        return both

    weights, speed, size = np.zeros((2, len(names))), np.zeros((2, len(names))), np.zeros((2, len(names)))
    for step in range(1, steps + 1):  # Adam
        missing = seen - likely(weights)
        gradient = np.stack([np.bincount(sign, m[node], len(names)) for m in missing]) / len(pages) - penalty * weights
        speed, size = 0.9 * speed + 0.1 * gradient, 0.99 * size + 0.01 * gradient ** 2
        weights += 0.1 * (speed / (1 - 0.9 ** step)) / (np.sqrt(size / (1 - 0.99 ** step)) + 1e-8)
    return PageModel({name: (float(weights[0, k]), float(weights[1, k])) for name, k in names.items()})


def with_article_text(pages: DataFrame, model: PageModel | None = None, column: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with its ``html`` column replaced by the article's text.

    Character references are decoded, white space inside a block becomes one
    space and blocks are joined by one. A null, empty or textless page gives an
    empty text; repeated rows are each returned; an empty table gives an empty result; other
    columns stay, but one already named as ``text`` says is replaced.
    """
    model = model or train()
    kept = [f for f in pages.schema.fields if f.name not in (column, text)]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + [f"`{text}` string"])

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, column):
            found = [model.extract(source or "") for source in chunk[column].to_pylist()]
            yield pa.RecordBatch.from_arrays([*(chunk[f.name] for f in kept), pa.array(found, pa.string())], names=[*(f.name for f in kept), text])

    return pages.mapInArrow(extracted, schema)
