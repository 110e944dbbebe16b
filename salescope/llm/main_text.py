"""The main text of web pages, by a minimum cut between content and boilerplate.

A page becomes a list of text blocks. Each block is tied to the terminals
"content" and "boilerplate" with capacities from a classifier's log-odds, and
to the blocks next to it, in page order and under the same parent element,
with capacities that make a change of label dear. The minimum cut is the best
labelling; content blocks are kept in page order.

The log-odds have two parts. Elements that say what they hold (``article``,
``nav``) weigh ``MARKED``, and names that do (``class="comments"``) ``NAMED``.
The block's shape (length, share of links, ending) weighs up to ``SHAPED``, learnt from the
blocks of about ``SAMPLE`` pages whose mark-up does say it. What elements say
outweighs shape and neighbours together; names only hint, and shape outweighs them.

Null and empty pages, and pages without content, have an empty text.
"""

from __future__ import annotations

import html
import math
import re
from collections import deque
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.common import text_or_empty

SAMPLE = 5_000
# Log-odds of a block whose elements say what it is; capacities between neighbours in the page, and in one parent.
MARKED = 8.0
NAMED = 3.0
SHAPED = 4.0
NEXT = 0.5
SIBLING = 1.0

INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()) | frozenset(
    "math maction menclose mfenced mfrac mi mmultiscripts mn mo mover mpadded mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Left out with all they hold, without an end to the text around them.
UNREAD = "script|style|template|noscript|iframe|object|svg|annotation-xml|annotation|title|textarea|select|button"
CONTENT = frozenset("article main".split())
BOILERPLATE = frozenset("nav footer header aside menu dialog".split())
# Elements that hold the page or its article, whatever their names say of their layout.
UNNAMED = frozenset("html body main article".split())
# Whole names of classes, ids and roles.
CONTENT_NAMES = re.compile(r"(?:article|main|content|post|entry|story)(?:[-_]?(?:body|text|content|main))?", re.I)
BOILERPLATE_NAMES = re.compile(
    r"(?:(?:site|page|main|global|top|bottom|left|right|primary|secondary)[-_])?"
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|copyright|disqus|footer|header|login|masthead|menu|modal|nav\w*"
    r"|newsletter|notice|pagination|pager|popup|promo\w*|related|repl(?:y|ies)|search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)"
    r"(?:[-_](?:area|articles|banner|bar|box|buttons?|consent|form|icons|items?|links?|list|menu|message|notice|popup|posts|section|share|unit|\d+))?", re.I)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<({UNREAD})\b(?:"[^"]*"|'[^']*'|[^>"'])*+>.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+|[^>]*)(?:>|\Z)""", re.I | re.S)


# Log-odds by mark: boilerplate by element, by name and as part of a form, unknown, content by name and by element.
WEIGHTS = {-3: -MARKED, -2: -NAMED, -1: -MARKED, 0: 0.0, 1: NAMED, 2: MARKED}


class Block(NamedTuple):
    text: str
    mark: int  # a key of WEIGHTS
    parent: int
    linked: int  # characters within links


def _mark(name: str, attributes: str, outer: int) -> int:
    """What an element says about its text. Nothing within boilerplate is content, but an article may stand in a form."""
    if name == "header" and outer == 2:  # an article's own header holds its headline
        return 2
    if name in BOILERPLATE or outer == -3:
        return -3
    if name == "main":
        return 2
    if name == "form":
        return min(outer, -1)
    names = " ".join(filter(None, (x for m in ATTRIBUTE.findall(attributes) for x in m))).split() if attributes and name not in UNNAMED else ()
    content, boilerplate = any(map(CONTENT_NAMES.fullmatch, names)), any(map(BOILERPLATE_NAMES.fullmatch, names))
    if outer == -2 or boilerplate and not content:
        return -2
    if name in CONTENT:
        return 2
    return max(outer, 1) if content and not boilerplate else outer


def blocks(page: str) -> list[Block]:
    """The text blocks of ``page`` in order: text between elements that are not inline."""
    out: list[Block] = []
    stack: list[tuple[str, int, int]] = [("", 0, 0)]  # name, mark, number
    parts: list[str] = []
    at = link_from = linked = number = 0
    in_link = False

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            out.append(Block(text, stack[-1][1], stack[-2][2] if len(stack) > 1 else 0, linked))
        parts.clear()
        linked = 0

    for found in MARKUP.finditer(page):
        parts.append(page[at : found.start()])
        if in_link:
            linked += found.start() - at
        at = found.end()
        name = (found[3] or "").lower()
        if name == "a":
            in_link = not found[2]
        if name in INLINE or not name:
            if name == "br":
                parts.append(" ")
            continue
        close()
        if name in VOID:
            continue
        if found[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
            if depth:
                del stack[depth:]
        else:
            if stack[-1][0] == "p" or stack[-1][0] == name == "li":  # these end where the next begins
                stack.pop()
            number += 1
            stack.append((name, _mark(name, found[4], stack[-1][1]), number))
    parts.append(page[at:])
    close()
    # A form that holds most of a page without an article is the page's frame and says nothing of its text.
    if all(block.mark < 1 for block in out) and 2 * sum(len(b.text) for b in out if b.mark == -1) > sum(len(b.text) for b in out):
        out = [block._replace(mark=0) if block.mark == -1 else block for block in out]
    return out


def shape(block: Block) -> list[str]:
    """What a block looks like, as names of features."""
    length = len(block.text)
    return [f"words {min(block.text.count(' ') + 1, 200).bit_length()}", f"links {min(4 * block.linked // length, 4)}",
            f"ends {block.text[-1] in '.!?…:;”"'}"]


def cut(odds: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """The labelling of least cost: ``abs(odds)`` for each node against its sign, and each edge between unlike nodes.

    Nodes that their neighbours together cannot sway are settled first, which
    leaves little of most pages; maximum flow labels the rest.
    """
    odds = list(odds)
    near: list[dict[int, float]] = [{} for _ in odds]
    for i, j, weight in edges:
        near[i][j] = near[j][i] = near[i].get(j, 0.0) + weight
    label: list[bool | None] = [None] * len(odds)
    waiting = deque(range(len(odds)))
    while waiting:
        i = waiting.popleft()
        if label[i] is None and abs(odds[i]) >= sum(near[i].values()):
            label[i] = odds[i] > 0
            for j, weight in near[i].items():
                odds[j] += weight if label[i] else -weight
                del near[j][i]
                waiting.append(j)
    rest = [i for i, x in enumerate(label) if x is None]
    if rest:
        for i, side in zip(rest, _source_side(rest, odds, near), strict=True):
            label[i] = side
    return label


def _source_side(nodes: list[int], odds: list[float], near: list[dict[int, float]]) -> list[bool]:
    """Which nodes stay with the source after maximum flow, by shortest augmenting paths in phases."""
    source, sink = -1, -2
    room: dict[int, dict[int, float]] = {i: dict(near[i]) for i in nodes} | {source: {}, sink: {}}
    for i in nodes:
        a, b = (source, i) if odds[i] > 0 else (i, sink)
        room[a][b], room[b][a] = abs(odds[i]), room[b].get(a, 0.0)
    while True:
        level, queue = {source: 0}, deque([source])
        while queue:
            i = queue.popleft()
            for j, left in room[i].items():
                if left > 1e-9 and j not in level:
                    level[j] = level[i] + 1
                    queue.append(j)
        if sink not in level:
            return [i in level for i in nodes]
        ways = {i: iter(list(room[i])) for i in level}
        path = [source]
        while path:
            i = path[-1]
            if i == sink:
                flow = min(room[a][b] for a, b in zip(path, path[1:]))
                for a, b in zip(path, path[1:]):
                    room[a][b] -= flow
                    room[b][a] += flow
                path = [source]
                ways[source] = iter(list(room[source]))
                continue
            step = next((j for j in ways[i] if room[i][j] > 1e-9 and level.get(j) == level[i] + 1), None)
            if step is None:
                path.pop()
            else:
                path.append(step)


def main_text(page: str, weights: dict[str, float]) -> str:
    """The content blocks of ``page``, joined by line feeds."""
    found = blocks(page)
    odds = [WEIGHTS[b.mark] + min(max(sum(weights.get(x, 0.0) for x in shape(b)), -SHAPED), SHAPED) for b in found]
    edges = [(i, i + 1, NEXT) for i in range(len(found) - 1)]
    last: dict[int, int] = {}
    for i, block in enumerate(found):
        if block.parent in last:
            edges.append((last[block.parent], i, SIBLING))
        last[block.parent] = i
    return "\n".join(b.text for b, content in zip(found, cut(odds, edges), strict=True) if content)


def learn_shapes(pages: DataFrame, sample: int = SAMPLE) -> dict[str, float]:
    """The log-odds of each shape in content against boilerplate, from about ``sample`` of ``pages`` (page_id, html)."""
    @F.arrow_udf("array<struct<shape: string, content: boolean>>")
    def marked(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("shape", pa.string()), ("content", pa.bool_())]))
        return pa.array([[{"shape": x, "content": b.mark > 0} for b in blocks(page) if b.mark for x in shape(b)] for page in texts.to_pylist()], kind)

    share = min(1.0, sample / max(pages.count(), 1))
    drawn = pages.where(F.pmod(F.xxhash64("page_id"), F.lit(1_000_000)) < int(1_000_000 * share))
    counts = {(r["shape"], r["content"]): r["count"] for r in drawn.select(F.explode(marked(text_or_empty("html"))).alias("x")).groupBy(
        "x.shape", "x.content").count().collect()}  # a few rows for each shape
    total = {side: sum(n for (_, s), n in counts.items() if s == side) for side in (True, False)}
    return {x: math.log((counts.get((x, True), 0) + 1) / (total[True] + 1)) - math.log((counts.get((x, False), 0) + 1) / (total[False] + 1))
            for x in {x for x, _ in counts}}


def extract(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """page_id, url and text (the main text) of each row of ``pages`` (page_id, url, html)."""
    @F.arrow_udf("string")
    def text_of(texts: pa.Array) -> pa.Array:
        return pa.array([main_text(page, weights) for page in texts.to_pylist()], pa.string())

    return pages.where("page_id is not null").select("page_id", "url", text_of.asNondeterministic()(text_or_empty("html")).alias("text"))
