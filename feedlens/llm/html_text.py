"""Main text of web pages by minimum cut.

A page is a row of text blocks. Each block has a cost for being called content and one for
being called boilerplate, from its surroundings in the document tree, its links and its length.
Blocks that are neighbours, or children of one element, are tied by smoothness edges. The
minimum cut between the two labels is the cheapest consistent labelling of the page.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements whose text is never shown or is part of a control.
HIDDEN = frozenset("head script style noscript template iframe object svg math canvas audio video select option textarea button datalist".split())
#: Elements that run on within a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that an opening tag of the same kind ends.
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Block elements that end an open paragraph.
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol pre section table ul".split())

#: Parts of pages that are not the article.
BOILERPLATE_ELEMENTS = frozenset("nav aside footer form menu dialog fieldset".split())
BOILERPLATE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert form menu menubar".split())
CONTENT_ELEMENTS = frozenset(["article", "main"])
#: Words in class and id attributes that name such parts.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disclaimer discussion disqus "
    "footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices notification overlay pager pagination paywall popup promo promoted promotion "
    "recommended related replies reply respond share sharing sidebar signup skip social sponsor sponsored subscribe subscription teaser toolbar topbar widget widgets".split()
)
CONTENT_NAMES = frozenset("article articlebody body content entry maintext post story text".split())
#: First words of names that tell what an element holds or lacks, not what it is.
STATES = frozenset("has no with without".split())

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(?:script|style)\b.*?(?:</(?:script|style)\s*>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)(?:>|\Z)|<[!?][^>]*>?", re.S | re.I)
ATTRIBUTE = re.compile(r"([^\s/>=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Costs are in units of how surely a block belongs to its side.
PLACE, LINKS, LENGTH = 6.0, 4.0, 1.0
SAME_PARENT, NEIGHBOUR = 1.5, 0.5
#: Place of an element of which only a part of a name is on the list: boilerplate, but for an article inside.
PARTLY = -3


def _place(tag: str, attributes: str, above: int) -> tuple[int, bool]:
    """What an element says about its text, and whether a part of one of its names is on the list.

    1 is article, -1 boilerplate, -2 not shown, `PARTLY` boilerplate by such a part, 0 nothing new.
    """
    if tag in HIDDEN:
        return -2, False
    given: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(attributes):
        given.setdefault(name.lower(), "".join(values))
    if "hidden" in given or given.get("aria-hidden") == "true":
        return -2, False
    if given.get("role", "").lower() in BOILERPLATE_ROLES:
        return -1, False
    split = [[part.lower() for part in NAME_PARTS.findall(name)] for kind, value in given.items() if kind in ("class", "id", "role") for name in value.split()]
    names = [parts for parts in split if parts and parts[0] not in STATES]
    listed = [parts for parts in names if not BOILERPLATE_NAMES.isdisjoint(parts)]
    named, partly = any(BOILERPLATE_NAMES.issuperset(parts) for parts in listed), bool(listed)
    if tag in BOILERPLATE_ELEMENTS or tag == "header" and above != 1:
        return -1, False
    if tag in CONTENT_ELEMENTS:
        # An article inside a list of comments or teasers is part of that list.
        return -1 if above == -1 or named else 1, partly
    if names and tag not in ("html", "body"):
        if named or names[0][0] == "header" and above != 1:
            return -1, False
        if partly and (above < 0 or not any(CONTENT_NAMES.issuperset(parts) for parts in names)):
            return -1 if above == -1 else PARTLY, True
        if above >= 0 and any(not CONTENT_NAMES.isdisjoint(parts) for parts in names):
            return 1, partly
    return 0, False


class Block:
    """Text between two block boundaries, with where it stands and how much of it is links.

    `doubts` counts the elements around it of which a part of a name is on the list.
    """

    __slots__ = ("doubts", "linked", "parent", "place", "text")

    def __init__(self, text: str, linked: int, place: int, parent: int, doubts: int):
        self.text, self.linked, self.place, self.parent, self.doubts = text, linked, place, parent, doubts


def blocks(page: str) -> list[Block]:
    """The shown text blocks of a page in order; tolerates unclosed and misplaced tags."""
    found: list[Block] = []
    stack: list[tuple[str, int, int, int]] = [("", 0, 0, 0)]  # tag, place, number of the element, doubts
    pieces: list[str] = []
    linked = elements = links = at = 0

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            parent = next((e for e in reversed(stack) if e[0] not in INLINE and e[0] not in ("p", "li")), stack[0])
            found.append(Block(text, linked, -1 if stack[-1][1] == PARTLY else stack[-1][1], parent[2], stack[-1][3]))
        pieces.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw and stack[-1][1] != -2:
            text = unescape(raw) if "&" in raw else raw
            pieces.append(text)
            linked += len(text) if links else 0

    for match in TOKEN.finditer(page):
        add(page[at : match.start()])
        at = match.end()
        if match[2] is None:
            continue
        tag = match[2].lower()
        if tag not in INLINE:
            close()
        elif tag == "br":
            pieces.append(" ")
        if match[1]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), 0)
            if depth and (tag not in INLINE or all(e[0] in INLINE for e in stack[depth:])):
                del stack[depth:]
                links = sum(e[0] == "a" for e in stack)
        elif tag not in VOID:
            ends = SELF_CLOSING.get(tag) or ({"p"} if tag in ENDS_PARAGRAPH else ())
            if ends:
                for k in range(len(stack) - 1, 0, -1):
                    if stack[k][0] in ends:
                        del stack[k:]
                        links = sum(e[0] == "a" for e in stack)
                        break
                    if stack[k][0] not in INLINE and stack[k][0] not in ends:
                        break
            above, doubts = stack[-1][1], stack[-1][3]
            place, partly = (above, False) if above == -2 else _place(tag, match[3], above)
            elements += 1
            stack.append((tag, place or above, elements, doubts + partly))
            links += tag == "a"
    add(page[at:])
    close()
    return found


def minimum_cut(surplus: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source in a minimum cut.

    `surplus` is each node's capacity from the source less that to the sink; `edges` are
    undirected capacities. Flow is pushed along shortest augmenting paths. Nodes from which no
    sink can be reached any more are settled and never searched again.
    """
    left: list[dict[int, float]] = [{} for _ in surplus]
    for i, j, weight in edges:
        left[i][j] = left[i].get(j, 0.0) + weight
        left[j][i] = left[j].get(i, 0.0) + weight
    rest, settled = list(surplus), [False] * len(surplus)
    for source in range(len(rest)):
        while rest[source] > 1e-9 and not settled[source]:
            came, queue, sink = {source: source}, deque([source]), -1
            while queue and sink < 0:
                i = queue.popleft()
                for j, capacity in left[i].items():
                    if capacity > 1e-9 and j not in came and not settled[j]:
                        came[j] = i
                        if rest[j] < -1e-9:
                            sink = j
                            break
                        queue.append(j)
            if sink < 0:
                for i in came:
                    settled[i] = True
                break
            flow, j = min(rest[source], -rest[sink]), sink
            while j != source:
                flow, j = min(flow, left[came[j]][j]), came[j]
            rest[source] -= flow
            rest[sink] += flow
            j = sink
            while j != source:
                left[came[j]][j] -= flow
                left[j][came[j]] += flow
                j = came[j]
    return settled


def main_text(page: str | None) -> str:
    """The article of a page: its blocks joined by one space; empty for a null or empty page."""
    row = blocks(page or "")
    # Articles under more doubtful names than most of the article text are teasers or the like.
    sizes: Counter[int] = Counter()
    for block in row:
        sizes[block.doubts] += len(block.text) if block.place == 1 else 0
    usual = max(sizes, key=lambda doubts: (sizes[doubts], -doubts), default=0)
    for block in row:
        if block.place == 1 and block.doubts > usual:
            block.place = -1
    surplus, edges, latest = [], [], {}
    for k, block in enumerate(row):
        share, length = block.linked / len(block.text), len(block.text)
        size = LENGTH if length >= 80 or block.place == 1 else -LENGTH * (80 - length) / 80
        surplus.append(PLACE * block.place + size - (LINKS * share if length < 400 and block.place != 1 else 0))
        if k:
            edges.append((k - 1, k, NEIGHBOUR))
        if block.parent in latest:
            edges.append((latest[block.parent], k, SAME_PARENT))
        latest[block.parent] = k
    return " ".join(block.text for block, kept in zip(row, minimum_cut(surplus, edges), strict=True) if kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every page in `pages`, which has page_id, url and html.

    Returns (page_id, url, text), one row for each input row; the text is empty where a page
    is null or has no article.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                text = pa.array([main_text(page.as_py()) for page in part.column(2)], pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), text], ["page_id", "url", "text"])

    return pages.selectExpr("cast(page_id as long) page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")
