"""Main text of web pages, with the templates of each site removed.

Every page is parsed into a tree. Hashes of its element subtrees are counted per
host; subtrees that recur on most of a host's different pages are its template
and are deleted, next to the parts that their tag or class marks as not content.
Near copies of a page count as one, so what they share stays content.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.llm.tables import broadcast_if_small, checkpointed, unused_name
from wearline.session import ship_package

MIN_PAGES = 10
MIN_SHARE = 0.5
# Pages are near copies if they agree on all ``BAND_ROWS`` smallest shingle hashes of one of ``BANDS`` bands: nearly
# always from 90 % of common shingles on, hardly ever below 60 %.
BANDS, BAND_ROWS = 16, 16
SHINGLE_WORDS = 3

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*)", re.S)
# Attributes up to the tag's end. A quote opens a value only after an equals sign, and only if it is closed again.
_ATTRIBUTES = re.compile(r"""((?:[^>=]|=\s*(?:"[^"]*"|'[^']*')|=)*+)>?""")
_LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HOST = r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)"
_SPACE = re.compile(r"\s+")

# Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not parsed.
RAW = set("script style title textarea noscript template iframe xmp".split())
# Elements that start and end a block of text.
BLOCKS = set("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre
section select summary table tbody td tfoot th thead tr ul""".split())
# Elements that a start tag of the same group ends.
SIBLINGS = [{"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}]
# Elements that are never main text.
CLUTTER_TAGS = set("nav aside footer form button select dialog menu head object canvas svg audio video".split())
# Words in class, id or role that mark menus, notices, adverts, comments and the like.
CLUTTER_LABELS = set("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent
cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup
promo related replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
# Words by which a class name tells of another element, such as has-sidebar.
ELSEWHERE = {"has", "no", "with", "without"}
# Elements whose articles are never the main one: teasers and comments.
ASIDE_TAGS = set("nav aside footer dialog menu".split())
ASIDE_LABELS = set("comment comments disqus related replies respond".split())
# Elements that may be a template part even within an article.
CONTAINERS = set("aside details dialog div dl fieldset figure footer form header menu nav ol section table ul".split())


class Node:
    """An element: its tag, the words that label it, and its children (nodes and strings)."""

    __slots__ = ("tag", "labels", "children", "parent", "holds_article", "below")

    def __init__(self, tag: str, labels: frozenset[str] = frozenset(), parent: Node | None = None):
        self.tag, self.labels, self.children, self.parent = tag, labels, [], parent
        self.holds_article = False
        self.below: list[Node] = []  # of a page's root: all its elements in page order

    def walk(self, enter: Callable[[Node], bool]) -> Iterator[Node]:
        """The elements below this one in page order, without what is inside those that ``enter`` refuses."""
        waiting = [self]
        while waiting:
            node = waiting.pop()
            if node is not self:
                yield node
                if not enter(node):
                    continue
            waiting += [c for c in reversed(node.children) if isinstance(c, Node)]

    @property
    def is_main(self) -> bool:
        return self.tag in ("article", "main") or "main" in self.labels and self.tag != "body"

    @property
    def is_clutter(self) -> bool:
        return not self.holds_article and (
            self.tag in CLUTTER_TAGS or self.tag not in ("html", "body") and bool(self.labels & CLUTTER_LABELS))


def parse(html: str) -> Node:
    """The element tree of a page, however broken its markup is."""
    root = Node("html")
    stack, n_open, at = [root], Counter(), 0

    def close(depth: int) -> None:
        n_open.subtract(node.tag for node in stack[depth:])
        del stack[depth:]

    while found := _MARKUP.search(html, at):
        if found.start() > at:
            stack[-1].children.append(unescape(html[at:found.start()]))
        at, tag = found.end(), (found[2] or "").lower()
        if not tag:
            continue
        if html.startswith(">", at):
            at, attributes = at + 1, ""
        else:
            rest = _ATTRIBUTES.match(html, at)
            at, attributes = rest.end(), rest[1]
        if found[1]:
            if n_open[tag]:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag))
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        ends = next((s for s in SIBLINGS if tag in s), {"p"} if tag in BLOCKS else ())
        if any(n_open[t] for t in ends):
            _end_implied(stack, ends, close)
        node = Node(tag, _label_words(attributes), stack[-1])
        stack[-1].children.append(node)
        root.below.append(node)
        if tag not in VOID and not attributes.endswith("/"):
            stack.append(node)
            n_open[tag] += 1
    if at < len(html):
        stack[-1].children.append(unescape(html[at:]))
    _free_main_article(root)
    return root


def _label_words(attributes: str) -> frozenset[str]:
    """The words in class, id and role, without names that tell of another element."""
    if not attributes:
        return frozenset()
    names = (re.findall("[a-z]+", name) for a in _LABELS.findall(attributes) for name in "".join(a).lower().split())
    return frozenset(w for words in names if ELSEWHERE.isdisjoint(words) for w in words)


def _end_implied(stack: list[Node], ends: set[str], close: Callable[[int], None]) -> None:
    """Ends the elements that a start tag ends: an open paragraph, or an earlier sibling."""
    for i in range(len(stack) - 1, 0, -1):
        if stack[i].tag in ends:
            close(i)
            return
        if stack[i].tag in BLOCKS and stack[i].tag != "p":
            return


def _digests(root: Node) -> dict[int, int]:
    """Hashes of all elements with what is in them, by object id."""
    import xxhash

    found: dict[int, int] = {}
    for node in reversed(root.below):
        inner = "\x01".join(str(found[id(c)]) if isinstance(c, Node) else _SPACE.sub(" ", c) for c in node.children)
        value = xxhash.xxh64_intdigest(f"{node.tag}\x02{' '.join(sorted(node.labels))}\x02{inner}")
        found[id(node)] = value - (1 << 64) if value >> 63 else value
    return found


def _template_candidates(root: Node) -> Iterator[Node]:
    """Subtrees that may belong to a template: whole blocks outside the article, containers within it."""
    nodes, in_main, holds_main = root.below, set(), set()
    for node in reversed(nodes):
        if node.is_main or id(node) in holds_main:
            holds_main |= {id(node), id(node.parent)}
    for node in nodes:
        if id(node.parent) in in_main or node.parent.is_main and node.parent is not root:
            in_main.add(id(node))
        if id(node) not in holds_main and (node.tag in CONTAINERS or id(node) not in in_main and node.tag in BLOCKS):
            yield node


def _blocks(top: Node, dropped: set[int], in_main: bool, out: list[list[str]]) -> None:
    """Appends the text of ``top`` to ``out``, one list of strings for each block."""
    waiting: list = [(c, in_main) for c in reversed(top.children)]
    while waiting:
        child, in_main = waiting.pop()
        if child is None:
            out.append([])
        elif isinstance(child, str):
            out[-1].append(child)
        elif child.tag == "br":
            out[-1].append(" ")
        elif id(child) not in dropped and not child.is_clutter and not (child.tag == "header" and not in_main):
            if child.tag in BLOCKS:
                out.append([])
                waiting.append((None, in_main))
            inside = in_main or child.is_main
            waiting += [(c, inside) for c in reversed(child.children)]


def _main_nodes(root: Node) -> Iterator[Node]:
    """The outermost articles that are not inside clutter."""
    return (n for n in root.walk(lambda n: not n.is_clutter and not n.is_main) if n.is_main and not n.is_clutter)


def _covered_articles(root: Node) -> list[Node]:
    """Articles that are clutter by a label of theirs or of an element around them."""
    found, covered = [], set()

    def may_hold(node: Node) -> bool:
        return node.tag not in ASIDE_TAGS and not node.labels & ASIDE_LABELS

    for node in root.walk(lambda n: may_hold(n) and n.tag != "article"):
        if may_hold(node) and (id(node.parent) in covered or node.is_clutter):
            covered.add(id(node))
            if node.is_main:
                found.append(node)
    return found


def _free_main_article(root: Node) -> None:
    """Marks what holds the main article, so that it is not taken for clutter.

    A covered article is the main one if the page has no other, or if it is longer
    than all that the page gives without it.
    """
    while covered := _covered_articles(root):
        size, _, node = max((len(_text_of([n], set(), True)), -i, n) for i, n in enumerate(covered))
        if not size or any(_main_nodes(root)) and size <= len(main_text(root, set())):
            return
        while node is not root:
            node.holds_article, node = True, node.parent


def main_text(root: Node, dropped: set[int]) -> str:
    """Text of the page's articles, or of its whole body if it marks none, without ``dropped`` subtrees."""
    tops = list(_main_nodes(root))
    return _text_of(tops or [root], dropped, bool(tops))


def _text_of(tops: list[Node], dropped: set[int], in_main: bool) -> str:
    out: list[list[str]] = [[]]
    for top in tops:
        out.append([])
        _blocks(top, dropped, in_main, out)
    lines = (_SPACE.sub(" ", "".join(parts)).strip() for parts in out)
    return "\n".join(line for line in lines if line)


def text_bands(text: str) -> list[int]:
    """Hashes of a text's bands, of which near copies have at least one in common."""
    import xxhash

    words = np.array([xxhash.xxh64_intdigest(w) for w in text.split()] or [0], np.uint64)
    n = max(len(words) - SHINGLE_WORDS + 1, 1)
    shingles = np.zeros(n, np.uint64)
    for i in range(min(SHINGLE_WORDS, len(words))):
        shingles = _mixed(shingles + words[i:i + n])
    shingles = shingles.astype(np.uint32)
    factors = (_mixed(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)
    least = np.full(len(factors), np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(shingles), 1024):
        least = np.minimum(least, (factors[:, None] * shingles[at:at + 1024]).min(axis=1))
    return [xxhash.xxh64_intdigest(band.tobytes()) >> 1 for band in least.reshape(BANDS, BAND_ROWS)]


def _mixed(x: np.ndarray) -> np.ndarray:
    """64-bit numbers with every bit depending on all bits of ``x``."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def page_subtrees(html: str) -> tuple[int, list[int], list[int]]:
    """A hash of the page's main text, those of its bands, and those of the subtrees that may be template parts."""
    import xxhash

    root = parse(html)
    digests = _digests(root)
    text = main_text(root, set())
    return (xxhash.xxh64_intdigest(text) >> 1, text_bands(text),
            list({digests[id(n)] for n in _template_candidates(root)}))


def extract(html: str, template: set[int]) -> str:
    """Main text of one page, without the subtrees whose hashes are in ``template``."""
    root, dropped = parse(html), set()
    if template:
        digests = _digests(root)
        dropped = {id(n) for n in _template_candidates(root) if digests[id(n)] in template}
    return main_text(root, dropped)


def page_weights(pages: DataFrame) -> DataFrame:
    """One over the number of near copies of each page: ``host``, ``page``, ``weight``.

    ``pages`` has ``host``, ``page`` and ``bands``. The near copies of a page are
    the pages that share its most common band, itself included.
    """
    bands = (pages.select("host", "page", F.posexplode("bands").alias("at", "band"))
             .dropDuplicates(["host", "page", "at"]))
    shared = (bands.groupBy(F.col("host").alias("of_host"), F.col("at").alias("of_at"), F.col("band").alias("of_band"))
              .agg(F.count("*").alias("n")).where("n > 1"))
    same = F.col("host").eqNullSafe(F.col("of_host")) & (F.col("at") == F.col("of_at")) & (
        F.col("band") == F.col("of_band"))
    return (bands.join(shared, same, "left").groupBy("host", "page")
            .agg((1 / F.coalesce(F.max("n"), F.lit(1))).alias("weight")))


def site_templates(pages: DataFrame, host_col: str, html_col: str = "html", min_pages: int = MIN_PAGES,
                   min_share: float = MIN_SHARE) -> DataFrame:
    """Hashes of the subtrees that recur on each host: ``host``, ``template``.

    A subtree recurs if ``min_pages`` pages with different main texts have it, and
    at least ``min_share`` of the host's, which bounds the list by the mean number
    of subtrees per page over ``min_share``. Pages with the same or nearly the same
    text count as one.
    """

    @F.arrow_udf("struct<page:long,bands:array<long>,subtrees:array<long>>")
    def hashed(htmls: pa.Array) -> pa.Array:
        rows = [page_subtrees(h.as_py() or "") for h in htmls]
        longs = pa.list_(pa.int64())
        return pa.StructArray.from_arrays([pa.array([r[0] for r in rows], pa.int64()),
                                           pa.array([r[1] for r in rows], longs), pa.array([r[2] for r in rows], longs)],
                                          names=["page", "bands", "subtrees"])

    seen = checkpointed(pages.select(F.col(host_col).alias("host"), hashed(F.col(html_col)).alias("x"))
                        .select("host", "x.*"))
    weights = checkpointed(page_weights(seen))
    totals = weights.groupBy(F.col("host").alias("of_host")).agg(F.sum("weight").alias("n_pages"))
    w = weights.select(F.col("host").alias("of_host"), F.col("page").alias("of_page"), "weight")
    counts = (seen.select("host", "page", F.explode("subtrees").alias("subtree")).distinct()
              .join(w, F.col("host").eqNullSafe(F.col("of_host")) & (F.col("page") == F.col("of_page")))
              .groupBy("host", "subtree").agg(F.sum("weight").alias("n")).where(F.col("n") >= min_pages))
    return (counts.join(totals, F.col("host").eqNullSafe(F.col("of_host")))
            .where(F.col("n") >= F.col("n_pages") * min_share)
            .groupBy("host").agg(F.collect_set("subtree").alias("template")))


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html",
                      min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """Adds ``text``, the main text of each page, to ``pages``; blocks are lines.

    Whole pages are read. A null or empty page gives an empty text; pages without
    a host in their URL form a site of their own; repeated rows get equal texts.
    An input column named ``text`` is replaced.
    """
    ship_package(pages.sparkSession)
    host, site, template = (unused_name(pages, n) for n in ("_host", "_site", "_template"))
    pages = pages.withColumn(host, F.regexp_extract(F.lower(url_col), HOST, 1))
    found = checkpointed(site_templates(pages, host, html_col, min_pages, min_share))
    n_bytes = found.agg(F.sum(F.size("template") * 8 + 128)).first()[0] or 0
    found = found.select(F.col("host").alias(site), F.col("template").alias(template))

    @F.arrow_udf("string")
    def text(htmls: pa.Array, templates: pa.Array) -> pa.Array:
        last, known, out = None, set(), []
        for h, t in zip(htmls, templates):
            if last is None or not t.equals(last):
                last, known = t, set(t.as_py() or ())
            out.append(extract(h.as_py() or "", known))
        return pa.array(out, pa.string())

    return (pages.join(broadcast_if_small(found, n_bytes), F.col(host).eqNullSafe(F.col(site)), "left")
            .withColumn("text", text(F.col(html_col), F.col(template))).drop(host, site, template))
