"""Main text of web pages by minimum-cut labelling.

A page is cut into blocks of text.  A small classifier says what it costs to call each block content or boilerplate,
from the elements around it and from its links and words; these costs are the capacities to the two terminals.  Edges
between neighbouring blocks, and between blocks of the same parent, cost when the two get different labels.  The
minimum cut, found by maximum flow, is the cheapest labelling of the whole page.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Comments and declarations, elements whose content is no markup or never shown, and tags.  ``<script/>`` is an empty element.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(script|style|noscript|template|textarea|iframe|title)(?=[\s/>])(?:[^>\"']|\"[^\"]*\"|'[^']*')*(?<!/)>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
#: Elements that stand inside a line of text, among them those of formulas and drawings.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr object param script style noscript template textarea iframe title".split())
INLINE |= set("math semantics annotation mrow mi mn mo ms mtext mspace mfrac msqrt mroot mstyle merror mpadded mphantom menclose msub msup msubsup munder mover munderover mmultiscripts mprescripts none mtable mtr mtd".split())
INLINE |= set("svg g defs symbol use path rect circle ellipse line polyline polygon text tspan textpath image marker pattern mask clippath filter lineargradient radialgradient stop desc animate".split())
#: Elements of ``INLINE`` whose text is apart from that before it.
APART = {"br", "mtd", "text", "annotation"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: What an element says about the text inside it: positive for content, negative for boilerplate.
ELEMENTS = {"article": 6, "main": 5, "nav": -20, "footer": -20, "aside": -20, "header": -8, "menu": -20, "dialog": -20, "head": -20}
#: Controls of a form, which are boilerplate up to their closing tag, or without one up to the next element.
CONTROLS = {"button", "select", "option", "optgroup"}
BOILERPLATE = re.compile(
    r"(?:^|[\s_-])(?:nav|navbar|navigation|menu|header|masthead|footer|sidebar|aside|ads?|advert\w*|sponsor\w*|banner|promo\w*|cookies?|consent|notice|popup|modal|overlay|"
    r"comments?|commentlist|disqus|replies|respond|share|sharing|social|related|recommend\w*|newsletter|subscribe|breadcrumbs?|pagination|pager|login|signup|search|toolbar|widget|copyright|legal)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Parts of a page whose text can be longer than its article.
LONG_PARTS = re.compile(r"(?:^|[\s_-])(?:comments?|commentlist|disqus|replies|respond|related|cookies?|consent)(?:$|[\s_-])", re.IGNORECASE)
#: Names that tell a topic or what a layout has or lacks, not what the element is: ``category-social``, ``no-sidebar``.
ASIDES = re.compile(r"(?<![^\s_-])(?:category|tag|no|has|with|without)[_-]\S*|\S+[_-](?:open|closed|enabled|disabled)(?!\S)", re.IGNORECASE)
HEADER = re.compile("header", re.IGNORECASE)
CONTENT = re.compile(r"(?:^|[\s_-])(?:article|content|main|post|entry|story|body|text)(?:$|[\s_-])", re.IGNORECASE)
NAMES = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
#: Capacities up to this count as used up.
LEAST = 1e-9
HIDDEN = re.compile(r"\shidden(?:[\s=>]|$)|display\s*:\s*none", re.IGNORECASE)


def weight(tag: str, attributes: str) -> tuple[int, int, bool]:
    """What an opening tag says about the text inside it: for sure, unless it wraps the page's text, and if a part so named may be long."""
    said = ELEMENTS.get(tag, 0)
    unless_wrapper = -20 if tag == "form" or tag in CONTROLS else 0  # some sites put the whole page into one form
    if not attributes or tag in ("html", "body"):
        return said, unless_wrapper, False
    if HIDDEN.search(attributes):
        return said - 20, unless_wrapper, False
    names = ASIDES.sub("", " ".join("".join(found) for found in NAMES.findall(attributes)))
    if BOILERPLATE.search(names):
        long = LONG_PARTS.search(names) is not None
        return said, unless_wrapper - (3 if tag in ("article", "main") and not long else 20), long
    return said + 3 * (said >= 0 and CONTENT.search(names) is not None), unless_wrapper, False


class Elements:
    """The elements of a page in order of their opening tags; the first is the page itself."""

    def __init__(self):
        self.above, self.sure, self.unless_wrapper, self.long, self.story = [0], [0], [0], [False], [False]
        self.unclosed: set[int] = set()  # controls

    def add(self, above: int, tag: str, attributes: str) -> int:
        """Note an element inside the element ``above`` and return its number."""
        if tag == "header" and self.story[above]:  # holds the article's own heading
            sure, unless_wrapper, long = weight("div", HEADER.sub("", attributes))
        else:
            sure, unless_wrapper, long = weight(tag, attributes)
        self.above.append(above)
        self.sure.append(self.sure[above] + sure)
        self.unless_wrapper.append(unless_wrapper)
        self.long.append(long)
        self.story.append(self.story[above] or tag in ("article", "main"))
        if tag in CONTROLS:
            self.unclosed.add(len(self.above) - 1)
        return len(self.above) - 1

    def weights(self, texts: list[tuple[int, int]]) -> list[int]:
        """What all elements around it say about the text of each element, given the element and length of each text.

        A name like ``sidebar-left`` on an element that holds most of the page's text tells of the layout, so it doesn't
        count there.  Text in ``article`` and ``main`` is what matters, if there is any.  Comments and notices may be
        longer than the article, so they only pass if they hold all of it.
        """
        if any(self.unless_wrapper):
            told = [(k, n) for k, n in texts if self.sure[k] >= 0]
            told = [(k, n) for k, n in told if self.story[k]] or told
            held = [0] * len(self.above)
            for k, n in told:
                held[k] += n
            for k in range(len(held) - 1, 0, -1):
                held[self.above[k]] += held[k]
        total, own_weight = [0] * len(self.above), [0] * len(self.above)
        for k in range(1, len(total)):
            own = self.unless_wrapper[k]
            if own and k not in self.unclosed and (held[k] == held[0] > 0 if self.long[k] else 2 * held[k] > held[0]):
                own = 0
            above = self.above[k]
            total[k] = total[above] + own - (own_weight[above] if above in self.unclosed else 0)
            own_weight[k] = own
        return [sure + own for sure, own in zip(self.sure, total, strict=True)]


def blocks_of(html: str) -> list[tuple[str, int, int, int, int]]:
    """The text blocks of a page in order: text, weight of the elements around it, characters in links, parent, depth."""
    found, open_, parts, linked, in_link, elements = [], [("", 0)], [], 0, 0, Elements()

    def close() -> None:
        nonlocal parts, linked
        text = " ".join(unescape("".join(parts)).split()) if parts else ""
        if text:
            tag, element = open_[-1]
            if tag in CONTROLS and element < len(elements.above) - 1:  # behind an element in the control
                element = elements.add(element, "", "")
            inner = open_[-1] if open_[-1][0] != "p" or len(open_) == 1 else open_[-2]  # paragraphs of one parent are siblings
            found.append((text, element, min(linked, len(text)), inner[1], len(open_)))
        parts, linked = [], 0

    at = 0
    for match in MARKUP.finditer(html):
        if match.start() > at:
            text = html[at : match.start()]
            parts.append(text)
            linked += len(text) * (in_link > 0)
        at = match.end()
        tag = (match[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = 0 if match[2] else 1
            elif tag in APART:
                parts.append(" ")
            continue
        close()
        in_link = 0
        if match[2]:
            k = next((k for k in range(len(open_) - 1, 0, -1) if open_[k][0] == tag), 0)
            if k:
                elements.unclosed.discard(open_[k][1])
                del open_[k:]
        else:
            if open_[-1][0] == "p" and tag not in CONTROLS or open_[-1][0] == tag and tag in ("li", "option"):
                open_.pop()
            if tag not in VOID and not match[4].endswith("/"):
                open_.append((tag, elements.add(open_[-1][1], tag, match[4])))
    parts.append(html[at:])
    close()
    weights = elements.weights([(element, len(text)) for text, element, _, _, _ in found])
    return [(text, weights[element], *rest) for text, element, *rest in found]


def content_costs(blocks: list[tuple[str, int, int, int, int]]) -> list[float]:
    """How much dearer each block is as boilerplate than as content; negative where boilerplate is cheaper."""
    costs = []
    for text, around, linked, _, _ in blocks:
        own = 1.0 if len(text) >= 80 else 0.0 if len(text) >= 25 else -0.5
        own += 0.5 * (text[-1] in ".!?…\"'»”:")
        own -= 4.0 * (linked / len(text)) ** 2
        costs.append(max(-8.0, min(8.0, own + around)))
    return costs


def minimum_cut(costs: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which blocks the cheapest labelling calls content.

    A positive cost is the capacity from the source, a negative one that to the sink.  Flow is sent in phases: each one
    measures how far every block is from the source and fills all paths that lead away from it.  Once the sink is out
    of reach, what the source still reaches is content.
    """
    room: list[dict[int, float]] = [{} for _ in costs]
    for a, b, capacity in edges:
        room[a][b] = room[a].get(b, 0.0) + capacity
        room[b][a] = room[b].get(a, 0.0) + capacity
    left = list(costs)
    while True:
        sources = [k for k, cost in enumerate(left) if cost > LEAST]
        far, queue, reached = dict.fromkeys(sources, 0), deque(sources), False
        while queue:
            k = queue.popleft()
            for other, capacity in room[k].items():
                if capacity > LEAST and other not in far:
                    far[other] = far[k] + 1
                    reached = reached or left[other] < -LEAST
                    queue.append(other)
        if not reached:
            return [k in far for k in range(len(costs))]
        ahead = {k: [other for other in room[k] if far.get(other) == distance + 1] for k, distance in far.items()}
        for source in sources:
            send(source, left, room, ahead)


def send(source: int, left: list[float], room: list[dict[int, float]], ahead: dict[int, list[int]]) -> None:
    """Send what a block has left along the ways ``ahead``, which lose those that are full or lead nowhere."""
    path = [source]
    while path and left[source] > LEAST:
        k = path[-1]
        if left[k] < -LEAST:
            steps = list(zip(path, path[1:], strict=False))
            flow = min(left[source], -left[k], *(room[a][b] for a, b in steps))
            left[source] -= flow
            left[k] += flow
            for a, b in steps:
                room[a][b] -= flow
                room[b][a] += flow
            del path[next((n for n, (a, b) in enumerate(steps) if room[a][b] <= LEAST), len(steps)) + 1 :]
        elif ahead[k] and room[k][ahead[k][-1]] > LEAST:
            path.append(ahead[k][-1])
        elif ahead[k]:
            ahead[k].pop()
        else:
            path.pop()
            if path:
                ahead[path[-1]].pop()


def main_text(html: str) -> str:
    """The content blocks of a page in order, one to a line."""
    blocks = blocks_of(html)
    edges, last = [], {}
    for k, (_, _, _, parent, depth) in enumerate(blocks):
        if k:
            edges.append((k - 1, k, 1.0 / (1 + abs(depth - blocks[k - 1][4]))))
        if parent in last:
            edges.append((last[parent], k, 1.0))
        last[parent] = k
    return "\n".join(block[0] for block, keep in zip(blocks, minimum_cut(content_costs(blocks), edges), strict=True) if keep)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Extract the main text of every whole page.

    Returns one row per row of ``pages``: the id, the url, ``text`` and ``n_chars`` (code points).  Character references
    are decoded and white space in a block becomes one space.  A null or empty page, and one without content, gives ''.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html or "") for html in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["id", "url", "text"])

    kind = pages.schema[id_col].dataType.simpleString()
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).alias("html"))
    out = rows.mapInArrow(extract, f"id {kind}, url string, text string")
    return out.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("long").alias("n_chars"))
