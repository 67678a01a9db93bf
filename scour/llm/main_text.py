"""Extract the main text of web pages by minimum-cut labelling.

A page is cut into blocks of text. A classifier gives each block a cost for being
called content and one for being called boilerplate; these become the capacities
of its edges to the two terminals of a flow network. Blocks that follow each
other, or that are children of one element, are joined by edges whose capacity
falls with their distance in the document tree. The maximum flow through the
network gives the cheapest labelling of all blocks together.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|title|textarea|select|svg|iframe|object|button)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][\w:-]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/a-z][^>]*>|(?P<text>[^<]+|<)",
    re.S | re.I,
)
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_CONTENT = frozenset("article main content entry post story articlebody mainbody".split())
_BOILERPLATE = frozenset(
    "nav navigation navbar menu breadcrumb breadcrumbs footer sidebar aside ad ads advert adverts advertisement banner promo sponsor "
    "sponsored cookie cookies consent notice alert popup modal overlay newsletter subscribe signup login share sharing social comment comments "
    "disqus replies related recommended pagination pager widget toolbar search form complementary contentinfo dialog".split()
)
_HINTS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_LEGAL = re.compile(r"©|\ball rights reserved\b|\bcookies?\b", re.I)
#: Of these, what readers write: it may well be longer than the article.
_READERS = frozenset("comment comments disqus replies".split())
#: Words from which on a block without an end mark still counts as prose.
_LONG = 15
#: Start of the classifier's weights: constant, share of text in links, log of words, ends as a sentence does, legal words, heading.
WEIGHTS = (-1.5, -4.0, 0.7, 0.7, -2.0, 1.0)
#: What markup adds to a block's score: it says what its parts are for.
_MARKED_CONTENT, _MARKED_BOILERPLATE = 3.0, -8.0
_SMOOTHNESS = 0.8


@dataclass
class Block:
    text: str
    path: tuple[int, ...]
    content: bool
    boilerplate: bool
    features: tuple[float, ...]


@dataclass
class Purpose:
    """What an element says that it holds."""

    content: bool = False
    boilerplate: bool = False
    readers: bool = False


def _purpose(tag: str, attributes: str) -> Purpose:
    words = [re.split(r"[\s_-]+", "".join(m).lower()) for m in _HINTS.findall(attributes)]
    if tag in ("html", "body"):
        return Purpose()
    hints = {w for group in words for before, w in zip(["", *group], group) if before not in ("has", "with", "no")}
    if tag in ("article", "main"):
        boilerplate = any(w[0] in _BOILERPLATE for w in words)
    else:
        boilerplate = tag in ("nav", "footer", "aside", "form", "menu", "dialog", "head") or not hints.isdisjoint(_BOILERPLATE)
    return Purpose(tag in ("article", "main") or not hints.isdisjoint(_CONTENT), boilerplate, boilerplate and not hints.isdisjoint(_READERS))


def _judge(found: list[Block], purposes: dict[int, Purpose]) -> None:
    """Mark each block by the purposes of the elements around it.

    An element that holds most of the page's prose isn't taken for boilerplate if it
    also claims to be content or no other part of the page does: pages stand in one
    large form, or have the class of a layout with a sidebar. What readers write is
    only taken for the article if there is no other prose."""
    prose = [len(b.text.split()) if b.features[1] < 0.5 and (b.features[3] or b.text.count(" ") >= _LONG) else 0 for b in found]
    inside: Counter = Counter()
    for block, words in zip(found, prose):
        inside.update(dict.fromkeys(block.path, words))
    total = sum(prose)
    claimed = any(
        b.features[1] < 0.5 and any(purposes[n].content for n in b.path) and not any(purposes[n].boilerplate for n in b.path) for b in found
    )

    def believed(n: int) -> bool:
        if purposes[n].readers:
            return inside[n] < total
        return purposes[n].boilerplate and (2 * inside[n] <= total or claimed and not purposes[n].content)

    boilerplate = {n for n in purposes if believed(n)}
    for block in found:
        block.boilerplate = not boilerplate.isdisjoint(block.path)
        block.content = any(purposes[n].content and n not in boilerplate for n in block.path)


def blocks(page: str) -> list[Block]:
    """The page's blocks of text in order, without scripts, styles, comments in the markup and form fields."""
    stack = [("", 0, False)]  # tag, number, in content
    purposes = {0: Purpose()}
    found: list[Block] = []
    pieces: list[str] = []
    linked = link = count = 0

    def end_block() -> None:
        nonlocal pieces, linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            features = (
                1.0, min(1.0, linked / len(text)), math.log1p(text.count(" ") + 1), float(text[-1] in ".!?:;\"'”»…"),
                float(bool(_LEGAL.search(text))), float(any(tag in ("h1", "h2", "h3") for tag, *_ in stack)),
            )
            found.append(Block(text, tuple(n for _, n, _ in stack), False, False, features))
        pieces, linked = [], 0

    for m in _TOKEN.finditer(page):
        if text := m["text"]:
            pieces.append(text)
            linked += len(text) if link else 0
            continue
        tag = (m["tag"] or "").lower()
        if tag == "a":
            link = not m["close"]
        elif tag in ("br", "hr", "img", "input", "wbr"):
            pieces.append("" if tag == "wbr" else " ")
        if tag not in _BLOCKS:
            continue
        end_block()
        link = 0
        if m["close"]:
            at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), None)
            del stack[at or len(stack) :]
            continue
        if stack[-1][0] == "p" or stack[-1][0] == tag in ("li", "dt", "dd", "tr", "td", "th"):
            stack.pop()
        count += 1
        purposes[count] = purpose = _purpose(tag, m["attributes"])
        in_content = stack[-1][2]
        purpose.boilerplate |= tag == "header" and not in_content
        stack.append((tag, count, in_content or purpose.content and not purpose.boilerplate))
    end_block()
    _judge(found, purposes)
    return found


def _neighbours(found: list[Block]) -> Iterator[tuple[int, int, float]]:
    """Pairs of blocks that should rather have one label, with the cost of giving them two."""
    last_child: dict[int, int] = {}
    for i, block in enumerate(found):
        near = {i - 1} if i else set()
        if len(block.path) > 1 and block.path[-2] in last_child:
            near.add(last_child[block.path[-2]])
        for j in near:
            other = found[j].path
            shared = next((n for n, (a, b) in enumerate(zip(block.path, other)) if a != b), min(len(block.path), len(other)))
            yield j, i, _SMOOTHNESS / max(1, len(block.path) + len(other) - 2 * shared)
        if len(block.path) > 1:
            last_child[block.path[-2]] = i


def minimum_cut(gains: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Labels of least total cost: a node pays its gain's size when its label goes
    against the gain's sign, an edge its capacity when its ends differ."""
    room: list[dict[int, float]] = [{} for _ in gains]
    for a, b, c in edges:
        room[a][b] = room[a].get(b, 0.0) + c
        room[b][a] = room[b].get(a, 0.0) + c
    left = list(gains)  # above 0: flow that the source can still send, below: that the sink can take
    cut_off = [False] * len(gains)
    for start, gain in enumerate(gains):
        while gain > 1e-9 and left[start] > 1e-9 and not cut_off[start]:
            came_from, queue, end = {start: start}, deque([start]), None
            while queue and end is None:
                a = queue.popleft()
                for b, c in room[a].items():
                    if c > 1e-9 and b not in came_from and not cut_off[b]:
                        came_from[b] = a
                        if left[b] < -1e-9:
                            end = b
                            break
                        queue.append(b)
            if end is None:
                # No flow will ever leave these nodes again, so no later search enters them.
                for a in came_from:
                    cut_off[a] = True
                break
            path = [end]
            while path[-1] != start:
                path.append(came_from[path[-1]])
            steps = list(zip(path[1:], path))
            flow = min(left[start], -left[end], *[room[a][b] for a, b in steps])
            left[start] -= flow
            left[end] += flow
            for a, b in steps:
                room[a][b] -= flow
                room[b][a] += flow
    return cut_off


def main_text(page: str | None, weights: tuple[float, ...] = WEIGHTS) -> str:
    """Text of the page's content blocks, one a line; empty for a page without any."""
    found = blocks(page or "")
    # The two costs are -log of a logistic classifier's probabilities; their difference is its score.
    gains = [
        sum(w * x for w, x in zip(weights, b.features)) + _MARKED_CONTENT * b.content + _MARKED_BOILERPLATE * b.boilerplate for b in found
    ]
    labels = minimum_cut(gains, list(_neighbours(found)))
    return "\n".join(b.text for b, content in zip(found, labels) if content)


def fit_weights(pages: DataFrame, html_col: str = "html", max_pages: int = 2_000) -> tuple[float, ...]:
    """Fit the classifier to blocks whose markup tells their purpose, from about ``max_pages`` pages.

    Pages are chosen by a hash of their markup. The fit starts from ``WEIGHTS`` and
    stays near them; without blocks of both kinds it returns them unchanged.
    """

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            rows = [(b.content, *b.features) for page in batch["html"] for b in blocks(page) if b.content != b.boilerplate]
            totals = pd.DataFrame(rows, columns=["content", *[f"x{i}" for i in range(len(WEIGHTS))]]).round(1)
            yield totals.groupby(list(totals.columns)).size().reset_index(name="n")

    page = F.col(f"`{html_col}`")
    share = F.lit(int(1_000_000 * min(1.0, max_pages / max(1, pages.count()))))
    chosen = pages.where(page.isNotNull()).select(page.alias("html")).where(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < share)
    columns = ", ".join(f"x{i} double" for i in range(len(WEIGHTS)))
    data = chosen.mapInPandas(examples, f"content boolean, {columns}, n long").toPandas()
    y, x, n = data["content"].to_numpy(dtype=float), data.iloc[:, 1:-1].to_numpy(dtype=float), data["n"].to_numpy(dtype=float)
    w = start = np.array(WEIGHTS)
    if not 0 < (y * n).sum() < n.sum():
        return WEIGHTS
    for _ in range(300):
        p = 1 / (1 + np.exp(-x @ w))
        w = w + 0.5 * (x.T @ (n * (y - p)) / n.sum() - 0.02 * (w - start))
    return tuple(float(v) for v in w)


def main_text_column(page: Column, weights: tuple[float, ...]) -> Column:
    @F.pandas_udf("string")
    def of(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in pages:
            yield pd.Series([main_text(p, weights) for p in batch], dtype=object)

    return of(page)
