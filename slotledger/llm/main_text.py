"""Extract the main text of web pages with paths that the pages of a host agree on.

Every container of a page is scored by the text it holds directly in its blocks. Its path of
tags and classes, with digits removed, gets the score as a vote. Votes are summed per host in
Spark, and each page is read again from the container on its host's winning path. So one odd
page follows the others of its site. A page without that path uses its own best container.
Running text that stands beside the container, such as a headline or a second section, belongs
to the article as well.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotledger.llm.staging import broadcast_below, staged

# A quoted value ends before a space or the tag's end, and holds markup only from its start on. Where
# quotes do not match, the tag ends at the next ">".
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|iframe|svg|textarea|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:\"(?:[^\"<]*|\s*<[^\"]*)\"(?=[\s/>])"
    r"|'(?:[^'<]*|\s*<[^']*)'(?=[\s/>])|[^>\"'])*+|[^>]*)>", re.S | re.I)
_NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK = frozenset("address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer "
                   "form header hr html li main nav ol p pre section table tbody td tfoot th thead tr ul "
                   "summary".split()) | _HEADINGS
_CONTAINER = frozenset("article body div main section td".split())
_ARTICLE = frozenset({"article", "main"})
#: Elements that never belong to the article.
_NEVER = frozenset("head nav footer aside button dialog menu label legend".split())
#: Words in class, id or role that say an element is beside the article, and those of reader comments.
_BESIDE = re.compile(
    r"(?:^|[\s_]|(?<!with)(?<!has)(?<!no)-)(?:ad|ads|advert\w*|banner|breadcrumbs?|complementary|contentinfo|cookies?|footer|"
    r"masthead|menu|modal|nav\w*|newsletter|notice|pager|pagination|popup|promo\w*|related|share|sharing|"
    r"sidebar|skip|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
_COMMENTS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies|respond)(?:$|[\s_-])", re.I)
_CLOSED_BY_BLOCK = frozenset({"p"})
_SAME = {"li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"},
         "option": {"option"}}


@dataclass
class Node:
    """A container, or an element beside the article: its place among nodes and the blocks it holds."""

    parent: int
    tag: str
    path: str
    beside: bool
    start: int
    end: int = -1
    central: bool = False


@dataclass
class Page:
    """A page's nodes, outermost first, and its blocks in order: (node, text, characters in links, heading)."""

    nodes: list[Node] = field(default_factory=list)
    blocks: list[tuple[int, str, int, bool]] = field(default_factory=list)


def read_page(page: str) -> Page:
    """Blocks and containers of a page, without menus, footers, forms, adverts and the like.

    White space inside a block is one space. An element named as if beside the article still
    belongs to it if it holds the page's headline or main part, or all text that there is.
    """
    found = Page([Node(-1, "", "", False, 0)])
    nodes, blocks = found.nodes, found.blocks
    stack: list[tuple[str, int, bool]] = []  # tag, its node or that around it, skipped from here on
    opened: Counter[str] = Counter()
    text, links, heading, at = [], 0, False, 0

    def flush() -> None:
        nonlocal links, heading
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            blocks.append((stack[-1][1] if stack else 0, joined, links, heading))
        text.clear()
        links, heading = 0, False

    def close(depth: int, block: bool = True) -> None:
        if block:
            flush()
        for tag, node, _ in stack[depth:]:
            opened[tag] -= 1
            nodes[node].end = len(blocks)
        del stack[depth:]

    def add(piece: str) -> None:
        nonlocal links
        if piece and not (stack and stack[-1][2]):
            text.append(piece)
            links += len(piece) if opened["a"] else 0

    for token in _TOKEN.finditer(page):
        add(page[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if token[2]:
            if not opened[tag]:
                continue
            depth = next(i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag or tag not in _BLOCK and stack[i][0] in _BLOCK)
            if stack[depth][0] == tag:
                heading |= tag in _HEADINGS
                close(depth, tag in _BLOCK)
            continue
        if tag in _VOID:
            if tag == "br":
                add(" ")
            elif tag == "hr":
                flush()
            continue
        if tag in _BLOCK:
            flush()
            ends = _SAME.get(tag, set()) | _CLOSED_BY_BLOCK
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] in ends:
                    close(i)
                    break
                if stack[i][0] in _BLOCK:
                    break
        names = " ".join(a or b or c for _, a, b, c in _NAMED.findall(token[4])) if token[4] else ""
        inside, parent = opened["article"] or opened["main"], stack[-1][1] if stack else 0
        comments = tag not in ("html", "body", "main") and bool(names) and bool(_COMMENTS.search(names))
        skip = bool(stack and stack[-1][2]) or comments or tag in _NEVER or (tag == "header" and not inside)
        beside = tag == "form" or (tag not in ("html", "body", "main", "article") and bool(names) and bool(_BESIDE.search(names)))
        node = parent
        if tag in _CONTAINER or beside:
            # A checksum stands for the path above, so that paths of deep pages stay short.
            above = f"{zlib.crc32(nodes[parent].path.encode()):08x}" if nodes[parent].path else ""
            path = f"{above}/{tag}" + "".join("." + re.sub(r"\d+", "", n) for n in sorted(names.split())[:3])
            node = len(nodes)
            nodes.append(Node(parent, tag, path, beside, len(blocks)))
        if tag in ("h1", "main") and not skip:
            up = node
            while up >= 0 and not nodes[up].central:
                nodes[up].central = True
                up = nodes[up].parent
        opened[tag] += 1
        stack.append((tag, node, skip))
    add(page[at:])
    close(0)
    flush()
    nodes[0].end = len(blocks)
    return _without_besides(found)


def _without_besides(page: Page) -> Page:
    """The page without blocks of elements beside the article."""
    def kept() -> list[bool]:
        out = []
        for n in page.nodes:
            out.append((n.parent < 0 or out[n.parent]) and (n.central or not n.beside))
        return out

    keep = kept()
    if page.blocks and not any(keep[b[0]] for b in page.blocks):
        upto = [0, *accumulate(len(text) - 2 * links for _, text, links, _ in page.blocks)]
        up = max((i for i, n in enumerate(page.nodes) if n.beside), key=lambda i: (upto[page.nodes[i].end] - upto[page.nodes[i].start], i))
        while up >= 0:
            page.nodes[up].central = True
            up = page.nodes[up].parent
        keep = kept()
    before = [0, *accumulate(keep[b[0]] for b in page.blocks)]
    for n in page.nodes:
        n.start, n.end = before[n.start], before[n.end]
    page.blocks = [b for b in page.blocks if keep[b[0]]]
    return page


def container_scores(page: Page) -> dict[str, float]:
    """Share of the page's running text per container path.

    A block counts in full for its own container and less for each one further out, so an
    outer container wins only if it gathers much more. Text in links counts against it.
    """
    held = [0.0] * len(page.nodes)
    for node, text, links, _ in page.blocks:
        held[node] += len(text) - 2.0 * links
    scores: dict[str, float] = {}
    for i in range(len(page.nodes) - 1, 0, -1):
        n = page.nodes[i]
        held[n.parent] += 0.8 * held[i]
        if held[i]:
            scores[n.path] = scores.get(n.path, 0.0) + held[i] * (1.5 if n.tag in _ARTICLE else 1.0)
    total = sum(abs(s) for s in scores.values()) or 1.0
    return {p: s / total for p, s in scores.items()}


def _running(text: str, links: int, heading: bool) -> bool:
    """Whether a block reads like part of an article, and not like a label or a list of links."""
    return 2 * links < len(text) and (heading or len(text) >= 80 or text[-1] in ".!?:\u2026\"\u201d") and text[0] != "\u00a9"


def text_under(page: Page, path: str | None) -> str:
    """The article around a container path, one line per block; the page's own best if it lacks the path."""
    held = [n for n in page.nodes if n.path and n.path == path and n.end > n.start]
    if not held:
        scores = container_scores(page)
        path = max(scores, key=lambda p: (scores[p], p)) if scores else None
        held = [n for n in page.nodes if n.path and n.path == path and n.end > n.start]
    if not held:
        return "\n".join(b[1] for b in page.blocks)
    # Of several containers on the path, those without running text are small print.
    runs = [0, *accumulate(len(b[1]) if _running(*b[1:]) else 0 for b in page.blocks)]
    held = [n for n in held if runs[n.end] > runs[n.start]] or held
    taken = [False] * len(page.blocks)
    end = 0
    for n in held:
        for i in range(max(n.start, end), n.end):
            taken[i] = True
        end = max(end, n.end)
    # Go outwards while what is added is running text. An article or main part is whole.
    size = [0, *accumulate(0 if t else len(b[1]) for t, b in zip(taken, page.blocks, strict=True))]
    runs = [0, *accumulate(len(b[1]) if not t and _running(*b[1:]) else 0 for t, b in zip(taken, page.blocks, strict=True))]
    outer, widest = held[0], None
    while outer.tag not in _ARTICLE and outer.parent > 0:
        outer = page.nodes[outer.parent]
        added = size[outer.end] - size[outer.start]
        if added and runs[outer.end] - runs[outer.start] < 0.8 * added:
            break
        widest = outer
    if widest:
        taken[widest.start:widest.end] = [True] * (widest.end - widest.start)
    return "\n".join(b[1] for t, b in zip(taken, page.blocks, strict=True) if t)


def main_texts(pages: DataFrame) -> DataFrame:
    """The main text of every page, one row per input row.

    ``pages`` needs page_id, url and html; other columns are ignored. Returns page_id, url,
    text (empty if there is none), n_chars (its code points) and path (the host's container).
    Null html counts as empty. Pages without a readable host share one vote. Character
    references are decoded. An empty table gives an empty result.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    sited = pages.select(F.col("page_id").cast("long"), "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes: dict[tuple[str, str], float] = {}
            for site, page in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for path, score in container_scores(read_page(page)).items():
                    votes[site, path] = votes.get((site, path), 0.0) + score
            # Whole numbers add up alike in any order, so reruns agree.
            yield pa.RecordBatch.from_arrays([pa.array([s for s, _ in votes], pa.string()), pa.array([p for _, p in votes], pa.string()),
                                              pa.array([round(v * 1e6) for v in votes.values()], pa.int64())],
                                             ["host", "path", "score"])

    votes = sited.select("host", "html").mapInArrow(vote, "host string, path string, score bigint")
    winners = staged(votes.groupBy("host", "path").agg(F.sum("score").alias("score"))
                     .groupBy("host").agg(F.max(F.struct("score", "path"))["path"].alias("path")), "host-paths")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text_under(read_page(page), path)
                     for page, path in zip(batch.column("html").to_pylist(), batch.column("path").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                              pa.array([len(t) for t in texts], pa.int64()), batch.column("path")],
                                             ["page_id", "url", "text", "n_chars", "path"])

    return (sited.join(broadcast_below(winners, 200), "host", "left").select("page_id", "url", "html", "path")
            .mapInArrow(extract, "page_id bigint, url string, text string, n_chars bigint, path string"))
