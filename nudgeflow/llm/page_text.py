"""Extract a page's main text by a minimum cut between content and boilerplate.

A page becomes a row of text blocks. Logistic regression on a block's place,
names, links and length, trained on small labelled pages, gives the cost of
calling it content or boilerplate. Neighbouring blocks, and blocks with one
parent, pay for being labelled differently. The cheapest labelling of all blocks
together is a minimum cut, found by maximum flow.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nudgeflow.llm.page_examples import EXAMPLES
from nudgeflow.llm.storage import table

#: Cost of different labels for neighbours in the page, and for neighbours below one parent.
ADJACENT_COST = 0.25
SIBLING_COST = 0.25

#: Elements whose content is never text of the page. Those of ``RAW`` hold no
#: markup and run to the end of the page when they are not closed.
RAW = "script|style|title|textarea"
HIDDEN = "template|svg|iframe|select|canvas|audio|video|annotation|annotation-xml"
#: Parts of formulas, set apart by blanks.
FORMULA = set(
    "mi mn mo ms mtext mrow mfrac msqrt mroot mstyle merror mpadded mphantom mspace msub msup msubsup munder mover "
    "munderover mmultiscripts mprescripts mtable mtr mtd menclose".split()
)
#: Elements that don't end a block.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr input math semantics noscript object".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: A start tag of these ends an open element of the same name.
SELF_CLOSING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}

#: The rest of a self-closed tag; a slash that ends an unquoted value belongs to the value.
CLOSED = r"(?:\s*+[^\s\"'>/=]++(?:\s*+=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s\"'>]++))?+)*+\s*+/>"
TOKENS = re.compile(
    rf"<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:{RAW}|{HIDDEN})(?=[\s/]){CLOSED}|<({RAW})(?=[\s/>])[^>]*>.*?(?:</\1(?=[\s/>])[^>]*>|\Z)"
    rf"|<(/?)({HIDDEN})(?=[\s/>])[^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>"
    r"|<[!?/][^>]*>|([^<]+|<)",
    re.S | re.I,
)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

#: What class, id and role names say about an element, by kind.
HINTS = {
    "advert": r"\b(ads?|advert\w*|sponsor\w*|promo\w*|banner)\b",
    "menu": r"\b(menu|nav\w*|breadcrumbs?|top|toolbar|pagination|tabs)\b",
    "frame": r"\b(header|masthead|footer|copyright|legal|sidebar|widget|aside|complementary|contentinfo)\b",
    "notice": r"\b(cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|signup|login|gdpr|disclaimer)\b",
    "readers": r"\b(comments?|replies|reply|respond|disqus|discussion|reviews?)\b",
    "more": r"\b(related|recommended|share|social|tags|trending|popular|more)\b",
    "content": r"\b(article|content|post|entry|story|main|body|text)\b",
}
HINTS = {kind: re.compile(pattern) for kind, pattern in HINTS.items()}
PLACES = {"nav": "menu", "header": "frame", "footer": "frame", "aside": "frame", "form": "notice", "button": "notice",
          "dialog": "notice", "article": "content", "main": "content"}
KINDS = [*HINTS, "heading", "paragraph", "links", "length", "sentence", "one"]


@dataclass
class Block:
    text: str
    parent: int  #: number of the element around it
    features: list[float]
    main: bool  #: marked as article text, in labelled pages


def _kinds(tag: str, attributes: str, around: frozenset) -> frozenset:
    kinds = set(around)
    if tag in PLACES and not (tag == "header" and "content" in around):
        kinds.add(PLACES[tag])
    if attributes:
        names = " ".join(a or b or c for a, b, c in NAMES.findall(attributes)).lower().replace("-", " ").replace("_", " ")
        kinds.update(kind for kind, pattern in HINTS.items() if pattern.search(names))
        if "data-main" in attributes:
            kinds.add("marked")
        if "data-skip" in attributes:
            kinds.add("unmarked")
    return frozenset(kinds)


def _visible(page: str) -> Iterator[tuple[str, str, str, str]]:
    """The page's tags and texts outside hidden elements: ``(ending, tag, attributes, text)``.

    A hidden element that is never closed hides nothing.
    """
    tokens = [found.groups() for found in TOKENS.finditer(page)]
    opened: dict[str, list[int]] = defaultdict(list)
    ends: dict[int, int] = {}
    for i, (_, ending, hidden, *_) in enumerate(tokens):
        if hidden and not ending:
            opened[hidden.lower()].append(i)
        elif hidden and opened[hidden.lower()]:
            ends[opened[hidden.lower()].pop()] = i
    shown_from = 0
    for i, (_, _, hidden, *token) in enumerate(tokens):
        if i >= shown_from:
            if hidden:
                shown_from = ends.get(i, i) + 1
            else:
                yield tuple(token)


def page_blocks(page: str) -> list[Block]:
    """The page's text blocks in order; markup may be broken or cut off."""
    stack = [("", 0, frozenset())]
    blocks: list[Block] = []
    parts: list[str] = []
    linked = [0]
    in_link, elements = False, 0
    open_tags: Counter[str] = Counter()

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            tag, number, kinds = stack[-1]
            size = len(text)
            blocks.append(
                Block(
                    text,
                    stack[-2][1] if len(stack) > 1 else number,
                    [float(kind in kinds) for kind in HINTS]
                    + [
                        float(tag[:1] == "h" and tag[1:].isdigit()),
                        float(tag == "p"),
                        min(1.0, linked[0] / size),
                        min(1.0, size / 200),
                        float(text[-1] in ".!?"),
                        1.0,
                    ],
                    "marked" in kinds and "unmarked" not in kinds,
                )
            )
        parts.clear()
        linked[0] = 0

    for ending, tag, attributes, text in _visible(page):
        if text:
            parts.append(text)
            if in_link:
                linked[0] += len(text.strip())
        elif tag:
            tag = tag.lower()
            if tag == "a":
                in_link = not ending
            if tag in INLINE or tag in FORMULA:
                if tag == "br" or (tag in FORMULA and not ending):
                    parts.append(" ")
                continue
            close()
            if open_tags[tag] and (ending or (tag in SELF_CLOSING and stack[-1][0] == tag)):
                closed = None
                while closed != tag:
                    closed = stack.pop()[0]
                    open_tags[closed] -= 1
            if not ending and tag not in VOID:
                elements += 1
                open_tags[tag] += 1
                stack.append((tag, elements, _kinds(tag, attributes, stack[-1][2])))
    close()
    return blocks


def train_block_weights(pages: list[str] = EXAMPLES) -> np.ndarray:
    """Logistic regression on the blocks of labelled pages."""
    blocks = [block for page in pages for block in page_blocks(page)]
    x = np.array([block.features for block in blocks])
    y = np.array([block.main for block in blocks], float)
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(len(weights))
        weights -= np.linalg.solve(curve, x.T @ (p - y) + 0.05 * weights)
    return weights


def cheapest_labels(gains: list[float], edges: dict[int, dict[int, float]]) -> list[bool]:
    """The labelling with the least cost: a minimum cut.

    ``gains[i]`` is what calling node ``i`` true saves over calling it false;
    ``edges[i][j]`` is the cost of different labels, given both ways. Nodes that
    their neighbours cannot outweigh are settled first. Each other gain is then
    led to the losses nearest to it, along augmenting paths. Where it reaches none,
    no later path can cross the nodes it does reach, so these are settled too and
    no part of a long page is searched again and again.
    """
    rest = list(gains)
    room = {i: dict(near) for i, near in edges.items()}
    waiting = deque(range(len(rest)))
    settled = [False] * len(rest)
    while waiting:
        i = waiting.popleft()
        near = room.get(i, {})
        if settled[i] or abs(rest[i]) < sum(near.values()):
            continue
        settled[i] = True
        for j, cost in near.items():
            rest[j] += cost if rest[i] > 0 else -cost
            del room[j][i]
            waiting.append(j)
        near.clear()
    labels = [done and gain > 0 for done, gain in zip(settled, rest)]
    for source in range(len(rest)):
        while not settled[source] and rest[source] > 1e-12:
            came, queue, end = {source: source}, deque([source]), None
            while queue and end is None:
                i = queue.popleft()
                for j, free in room.get(i, {}).items():
                    if free > 1e-12 and j not in came and not settled[j]:
                        came[j] = i
                        if rest[j] < -1e-12:
                            end = j
                            break
                        queue.append(j)
            if end is None:
                for i in came:
                    settled[i] = labels[i] = True
                break
            path = [end]
            while path[-1] != source:
                path.append(came[path[-1]])
            flow = min([rest[source], -rest[end]] + [room[a][b] for b, a in zip(path, path[1:])])
            rest[source] -= flow
            rest[end] += flow
            for b, a in zip(path, path[1:]):
                room[a][b] -= flow
                room[b][a] += flow
    return labels


def main_text(page: str | None, weights: np.ndarray) -> str:
    blocks = page_blocks(page or "")
    if not blocks:
        return ""
    gains = (np.array([block.features for block in blocks]) @ weights).tolist()
    edges: dict[int, dict[int, float]] = defaultdict(lambda: defaultdict(float))
    last_below: dict[int, int] = {}
    for i, block in enumerate(blocks):
        near = [(i - 1, ADJACENT_COST)] if i else []
        if block.parent in last_below:
            near.append((last_below[block.parent], SIBLING_COST))
        for j, cost in near:
            edges[i][j] += cost
            edges[j][i] += cost
        last_below[block.parent] = i
    return " ".join(block.text for block, keep in zip(blocks, cheapest_labels(gains, edges)) if keep)


def extract_text(spark, page: Column, weights: np.ndarray) -> Column:
    """The main text of each page; empty for null, for empty pages and where nothing is content."""
    return F.pandas_udf(lambda pages: pd.Series([main_text(page, weights) for page in pages], dtype=object), "string")(page)


def page_texts(spark, folder: str) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` of every page."""
    pages = table(spark, folder, "pages")
    found = pages.select("page_id", "url", extract_text(spark, F.col("html"), train_block_weights()).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
