"""Main text of web pages by wrapper induction.

Pages of one host share a template.  A page of median length stands for
its host; every other page's tree is aligned with it by simple tree matching.
Places whose text is the same on nearly all pages are template, and places whose
text varies are slots.  The article is the <article> or <main> element with most
of the varying text; without one it is all that isn't template.  Counts per
place are summed over all pages of the host.  Parts that say what they are
(menus, footers, adverts, forms and so on, by element or class) are left out
beforehand.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retentia.llm.storage import sized, stored

#: A place is template if its text is the same on this share of at least so many pages that differ otherwise.
TEMPLATE_SHARE = 0.9
TEMPLATE_PAGES = 3
#: Wrappers are sent to all executors up to this many hosts.
BROADCAST_HOSTS = 20_000

_RAW = ("script", "style", "noscript", "template", "textarea", "iframe", "svg", "title")
_LEFT_OUT = {*_RAW, "head", "nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu"}
_LEFT_OUT_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "sponsor", "sponsored", "promo",
    "sidebar", "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "footer", "masthead", "cookie", "cookies",
    "consent", "notice", "popup", "modal", "newsletter", "subscribe", "social", "share", "sharing", "comment",
    "comments", "disqus", "related", "contentinfo", "complementary", "search",
}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark",
    "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
_CONTAINERS = {"html", "body", "div", "section", "main", "article", "table", "tbody", "tr", "td", "center"}
#: Elements that a start tag ends if they are open.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
         "option": {"option"}, "body": {"head"}}
#: Elements nested deeper become neighbours, as in browsers; the functions below go down a tree level by level.
_MAX_DEPTH = 200
#: A quote opens a value only after an equals sign.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:(?>=\s*\"[^\"]*\"|=\s*'[^']*'|[^>=]++|=))*+)>|[^<]+|<", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


@dataclass(slots=True, eq=False)
class Node:
    """An element with its content in order: texts and elements."""

    tag: str
    names: frozenset[str] = frozenset()
    content: list = field(default_factory=list)
    wraps_article: bool = False

    @property
    def left_out(self) -> bool:
        return self.tag in _LEFT_OUT or (self.tag not in ("html", "body", "article", "main") and not self.wraps_article
                                         and not self.names.isdisjoint(_LEFT_OUT_NAMES))


def _mark_wrappers(root: Node) -> None:
    """Mark the elements around the article, which may be named after a part beside it ("has-sidebar").

    These are the elements around the longest <article> and the longest <main>,
    and those with over half the text of the innermost of these or, without one, of the page.
    """
    sizes: list[tuple[int, tuple[Node, ...]]] = []

    def measure(node: Node, around: tuple[Node, ...]) -> int:
        path = (*around, node)
        size = sum(len(x.strip()) if isinstance(x, str) else measure(x, path) for x in node.content
                   if isinstance(x, str) or x.tag not in _LEFT_OUT)
        sizes.append((size, path))
        return size

    scope = measure(root, ()), (root,)
    for tag in ("main", "article"):
        named = max((s for s in sizes if s[1][-1].tag == tag and s[0]), key=lambda s: s[0], default=None)
        if named:
            scope = named
            for node in named[1]:
                node.wraps_article = True
    for size, path in sizes:
        if 2 * size > scope[0] and scope[1][-1] in path:
            path[-1].wraps_article = True


def parse(page: str) -> Node:
    """The page's tree.  Missing end tags are filled in and stray ones ignored, as browsers do."""
    root = Node("html")
    open_nodes, at = [root], 0
    too_deep: list[str] = []
    while at < len(page):
        m = _TOKEN.match(page, at)
        at = m.end()
        tag = m[2]
        if tag is None:
            if not m[0].startswith(("<!", "<?")):
                open_nodes[-1].content.append(html.unescape(m[0]))
            continue
        tag = tag.lower()
        if m[1]:
            if tag in too_deep:
                del too_deep[len(too_deep) - 1 - too_deep[::-1].index(tag):]
                continue
            depth = next((i for i in range(len(open_nodes) - 1, 0, -1) if open_nodes[i].tag == tag), 0)
            if depth:
                del open_nodes[depth:]
            continue
        if tag == "html":
            continue
        ended = _ENDS.get(tag) or (() if tag in _INLINE or tag in _VOID else {"p"})
        for i in range(len(open_nodes) - 1, 0, -1):
            if open_nodes[i].tag in ended:
                del open_nodes[i:]
                break
            if open_nodes[i].tag in _CONTAINERS or open_nodes[i].tag in ("ul", "ol", "dl", "select"):
                break
        names = frozenset(w for n in _NAMES.findall(m[3]) for w in re.split(r"[^a-z]+", "".join(n).lower()) if w) if m[3] else frozenset()
        node = Node(tag, names)
        open_nodes[-1].content.append(node)
        if tag in _RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in _VOID and len(open_nodes) < _MAX_DEPTH:
            open_nodes.append(node)
        elif tag not in _VOID:
            too_deep.append(tag)
    _mark_wrappers(root)
    return root


def text_of(node: Node, without: frozenset[int] = frozenset()) -> str:
    """The text under a node: white space as one space, blocks parted by one space.  Nodes in without (by id()) are left out."""
    parts: list[str] = []

    def walk(n: Node) -> None:
        for x in n.content:
            if isinstance(x, str):
                parts.append(x)
            elif not x.left_out and id(x) not in without:
                inline = x.tag in _INLINE
                if not inline:
                    parts.append(" ")
                walk(x)
                if not inline:
                    parts.append(" ")

    walk(node)
    return " ".join("".join(parts).split())


@dataclass(slots=True)
class Place:
    """A place in a template: one element, or neighbours of the same kind taken together."""

    kind: str
    nodes: list[Node]
    parts: list[Place]
    text: str = ""
    shape: int = 0
    size: int = 1

    def __post_init__(self) -> None:
        self.shape, self.size = _shape(self)


def _shape(place: Place | Pattern) -> tuple[int, int]:
    """A hash of the kinds of a place and all under it, for use in one process, and their number."""
    return hash((place.kind, *(p.shape for p in place.parts))), 1 + sum(p.size for p in place.parts)


def places(nodes: list[Node]) -> Place:
    """The tree of places under like elements; several like neighbours are one place without parts."""
    kind = ".".join([nodes[0].tag, *sorted(nodes[0].names)])
    parts: list[list[Node]] = []
    if len(nodes) == 1 and nodes[0].tag in _CONTAINERS:
        for x in nodes[0].content:
            if isinstance(x, Node) and not x.left_out and x.tag not in _VOID:
                if parts and (parts[-1][0].tag, parts[-1][0].names) == (x.tag, x.names):
                    parts[-1].append(x)
                else:
                    parts.append([x])
    return Place(kind, nodes, [places(p) for p in parts], " ".join(filter(None, map(text_of, nodes))))


def align(a: Place, b: Pattern) -> list[tuple[Place, Pattern]]:
    """Simple tree matching: pairs of places, as many of the two trees as can be paired in order."""
    tables: dict[tuple[int, int], tuple[int, list[list[int]]]] = {}

    def score(x: Place, y: Pattern) -> int:
        if x.kind != y.kind:
            return 0
        if x.shape == y.shape:
            return x.size
        key = id(x), id(y)
        if key not in tables:
            same = _same_ends(x.parts, y.parts)
            left, right = (parts[same[0]:len(parts) - same[1]] for parts in (x.parts, y.parts))
            rows = [[0] * (len(right) + 1)]
            for p in left:
                row = [0]
                for j, q in enumerate(right):
                    row.append(max(rows[-1][j + 1], row[j], rows[-1][j] + score(p, q)))
                rows.append(row)
            tables[key] = 1 + sum(p.size for p in x.parts[:same[0]] + x.parts[len(x.parts) - same[1]:]), rows
        outside, rows = tables[key]
        return outside + rows[-1][-1]

    pairs, found = [], [(a, b)] if score(a, b) else []
    while found:
        x, y = found.pop()
        pairs.append((x, y))
        if x.shape == y.shape:
            found += zip(x.parts, y.parts, strict=True)
            continue
        first, last = _same_ends(x.parts, y.parts)
        found += [*zip(x.parts[:first], y.parts[:first], strict=True), *zip(x.parts[len(x.parts) - last:], y.parts[len(y.parts) - last:], strict=True)]
        rows = tables[id(x), id(y)][1]
        i, j = len(rows) - 1, len(rows[0]) - 1
        while i and j:
            if rows[i][j] == rows[i - 1][j]:
                i -= 1
            elif rows[i][j] == rows[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                found.append((x.parts[first + i], y.parts[first + j]))
    return pairs


def _same_ends(a: list[Place], b: list[Pattern]) -> tuple[int, int]:
    """How many places of two lists have the same shape at the start, and of the others at the end."""
    most = min(len(a), len(b))
    first = next((i for i in range(most) if a[i].shape != b[i].shape), most)
    last = next((i for i in range(most - first) if a[-1 - i].shape != b[-1 - i].shape), most - first)
    return first, last


@dataclass(slots=True)
class Pattern:
    """A host's example page without its text: places by number, with a hash and the length of what they held."""

    kind: str
    number: int
    text: int
    parts: list[Pattern]
    shape: int = 0
    size: int = 1

    def __post_init__(self) -> None:
        self.shape, self.size = _shape(self)


def _dump(place: Place, numbers: Iterator[int]) -> list:
    return [place.kind, next(numbers), hash_of(place.text), [_dump(p, numbers) for p in place.parts]]


def _load(dumped: list) -> Pattern:
    return Pattern(dumped[0], dumped[1], dumped[2], [_load(p) for p in dumped[3]])


def hash_of(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=7).digest(), "big")


def host_of(url: Column) -> Column:
    """The host of a URL in lower case; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", 1)), F.lit(""))


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        patterns = [json.dumps(_dump(places([parse(h or "")]), iter(range(10**9)))) for h in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(patterns, pa.string())], names=["host", "pattern"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each page that differs from its host's example, the aligned places: same text or not, and characters."""
    known: dict[str, Pattern] = {}
    for batch in batches:
        rows = []
        for host, pattern, page in zip(*(batch.column(c).to_pylist() for c in ("host", "pattern", "html")), strict=True):
            example = known.get(pattern) or known.setdefault(pattern, _load(json.loads(pattern)))
            tree = places([parse(page or "")])
            if hash_of(tree.text) != example.text:
                rows += [(host, b.number, int(hash_of(a.text) == b.text), len(a.text)) for a, b in align(tree, example)]
            if len(known) > 1000:
                known.clear()
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.string()), *(pa.array(c, pa.int64()) for c in columns[1:])], names=["host", "place", "same", "chars"])


def _holds_article(place: Pattern) -> bool:
    return any(p.kind.split(".")[0] in ("article", "main") or _holds_article(p) for p in place.parts)


def _article(pattern: Pattern, seen: dict[int, tuple[int, int, int]]) -> tuple[int, set[int]]:
    """The number of the place that holds the article, and those of template places.

    The way to an <article> or <main> leads through containers with most of the
    varying text, or that hold one if no text is known to vary.  If it leads to none, the article is the whole page without its template.
    """
    constant = {k for k, (pages, same, _) in seen.items() if pages >= TEMPLATE_PAGES and same >= TEMPLATE_SHARE * pages}
    varying = lambda p: 0 if p.number in constant else seen.get(p.number, (0, 0, 0))[2]
    place = found = pattern
    while True:
        tag = place.kind.split(".")[0]
        named = [p for p in place.parts if p.kind.split(".")[0] in ("article", "main")]
        inner = named or [p for p in place.parts if p.kind.split(".")[0] in _CONTAINERS
                          and (varying(p) > 0.8 * varying(place) if varying(place) else _holds_article(p))]
        if tag == "article" or not inner or (len(named) > 1 and not any(map(varying, named))):
            return found.number, constant
        place = max(inner, key=varying)
        if place.kind.split(".")[0] in ("article", "main"):
            found = place


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: dict[tuple, tuple] = {}
    names = ("pattern", "seen", "html")
    for batch in batches:
        texts = []
        for pattern, seen, page in zip(*(batch.column(c).to_pylist() for c in names), strict=True):
            key = (pattern, json.dumps(seen))
            if key not in known:
                if len(known) > 1000:
                    known.clear()
                example = _load(json.loads(pattern))
                known[key] = example, *_article(example, {s["place"]: (s["pages"], s["same"], s["chars"]) for s in seen or ()})
            example, article, constant = known[key]
            tree = places([parse(page or "")])
            pairs = align(tree, example)
            place = next((a for a, b in pairs if b.number == article), tree)
            template = frozenset(id(n) for a, b in pairs if b.number in constant and hash_of(a.text) == b.text for n in a.nodes)
            texts.append(" ".join(filter(None, (text_of(n, template) for n in place.nodes))))
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                         names=["page_id", "url", "text"])


def main_text(pages: DataFrame) -> DataFrame:
    """Per page (page_id, url, html): page_id, url and text, the article's text.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by one space.  A null or empty page has an
    empty text.  Pages without a host are treated as one host; a page that
    doesn't fit its host's template is read on its own.
    """
    hosted = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    sizes = hosted.where("html is not null").select("host", "page_id", F.char_length("html").alias("chars"))
    median = stored(sizes.groupBy("host").agg(F.percentile_approx("chars", 0.5).alias("chars")))
    first = sizes.join(sized(median), ["host", "chars"]).groupBy("host").agg(F.min("page_id").alias("page_id"))
    examples = stored(hosted.join(sized(stored(first)), ["host", "page_id"]).mapInArrow(_examples, "host string, pattern string")
                      .groupBy("host").agg(F.min("pattern").alias("pattern")))
    compared = (hosted.where("html is not null").join(sized(examples, BROADCAST_HOSTS), "host").select("host", "pattern", "html")
                .mapInArrow(_compared, "host string, place long, same long, chars long"))
    seen = (compared.groupBy("host", "place").agg(F.count("*").alias("pages"), F.sum("same").alias("same"), F.sum("chars").alias("chars"))
            .groupBy("host").agg(F.sort_array(F.collect_list(F.struct("place", "pages", "same", "chars"))).alias("seen")))
    wrappers = stored(examples.join(seen, "host", "left"))
    blank = json.dumps(["html", 0, 0, []])
    return (hosted.join(sized(wrappers, BROADCAST_HOSTS), "host", "left").fillna({"pattern": blank})
            .select("page_id", "url", "html", "pattern", "seen").mapInArrow(_extract, "page_id long, url string, text string"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page with its length."""
    return main_text(spark.read.parquet(f"{root}/pages.parquet")).withColumn("n_chars", F.char_length("text").cast("long"))
