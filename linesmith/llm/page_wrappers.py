"""Main text of web pages, by wrappers learned from the pages of each host.

The elements of a page form a tree. Trees of pages from the same host are aligned
by simple tree matching: siblings keep their order, nodes match those with the same
tag, and the match with the most equal texts, then the most nodes, counts. Text that stays the same across aligned nodes is
the host's template; what varies fills the slots. A page's main text is what fills
the slots that are not set apart as navigation, advertising, comments and the like,
with the fixed headings above it. Names only tell apart what varies, and never rule
out the element that holds the article.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from hashlib import blake2b
from html.parser import HTMLParser
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesmith.config import ship_package
from linesmith.llm.arrow_text import bounded_batches, texts_of
from linesmith.llm.url_terms import url_parts
from linesmith.llm.work_tables import written

VOID = frozenset("area base col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var".split()
)
#: Elements whose content is no text of the page.
SILENT = frozenset("audio button canvas iframe math noscript object script select style svg template textarea title video".split())
#: Elements that are set apart from the main text.
APART = frozenset("aside dialog footer form menu nav".split())
#: Words in class, id or role that set an element apart as well, unless it holds the main text.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer login masthead menu modal nav navbar navigation newsletter notice "
    "notification pager pagination popup promo promotion recommended related respond search share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar widget".split()
)
MAIN = ("article", "main")
#: Elements that end when one of the same group begins in the same parent.
SAME_LEVEL = {t: g for g in ({"p"}, {"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}) for t in g}
LISTS = frozenset("ul ol dl table".split())
#: A fixed text in one of these belongs to the varying text that follows it.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 dt th caption summary".split())
TEXT = "#text"
#: A text is template if it matches itself on this many different pages,
CONTEXTS = 5
#: and in this share of the alignments that match it with a text.
SHARE = 0.5
#: Weight of two equal texts, against 1 for any node: more than all nodes of a page.
EQUAL = 1 << 32
#: Each page is aligned with this many others before it, and so with as many after it.
PARTNERS = 3
#: Longer lists of siblings are aligned in stretches of at most this many.
STRETCH = 64
#: Elements nested more deeply than this count as siblings.
DEPTH = 100
#: Pages of one host that one task aligns; more where this would give over ``MOST_LOTS`` lots.
LOT_PAGES = 1000
MOST_LOTS = 10_000


class Block:
    """A block element, or a stretch of text in one. ``parent`` is its number in the page, ``place`` names its tags from the root."""

    __slots__ = ("aside", "parent", "pieces", "place", "remarks", "silent", "tag")

    def __init__(self, tag: str, parent: int, place: int, *, aside: bool = False, remarks: bool = False, silent: bool = False):
        self.tag, self.parent, self.place = tag, parent, place
        self.aside, self.remarks, self.silent = aside, remarks, silent
        self.pieces: list[str] = []

    def text(self) -> str:
        return " ".join("".join(self.pieces).split())


class _Builder(HTMLParser):
    """Lists the blocks of a page in page order, so parents come before what they hold."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.page = [Block("html", 0, 0)]
        self.open = [0]

    def _add(self, tag: str, aside: bool = False, remarks: bool = False) -> int:
        above = self.page[self.open[-1]]
        place = crc32(tag.encode("utf-8", "replace"), above.place)
        silent = above.silent or tag in SILENT
        self.page.append(Block(tag, self.open[-1], place, aside=aside, remarks=above.remarks or remarks, silent=silent))
        return len(self.page) - 1

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.handle_data(" ")
        if tag in INLINE or tag in ("br", "html", "head", "body"):
            return
        if tag not in VOID and tag not in SILENT and tag not in APART:
            self._end_same_level(SAME_LEVEL.get(tag, set()))
            self._end_same_level({"p"})
        named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        remarks = any(name.startswith("comment") for name in named.split())
        by_name = tag not in MAIN and not ASIDE_WORDS.isdisjoint(re.split(r"[^a-z]+", named))
        block = self._add(tag, tag in APART or remarks or by_name, remarks)
        if tag not in VOID:
            self.open.append(block)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def _end_same_level(self, tags):
        for i in range(len(self.open) - 1, 0, -1):
            tag = self.page[self.open[i]].tag
            if tag in tags:
                del self.open[i:]
                return
            if tag in LISTS or tag not in SAME_LEVEL:
                return

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.page[self.open[i]].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        if self.page[self.open[-1]].silent:
            return
        last = self.page[-1]
        if last.tag != TEXT or last.parent != self.open[-1]:
            last = self.page[self._add(TEXT)]
        last.pieces.append(data)


def parsed(html: str) -> list[Block]:
    """The blocks of a page, however malformed; an unfinished page ends where it ends."""
    builder = _Builder()
    builder.feed(html)
    builder.close()
    return builder.page


def _digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def placed_texts(page: list[Block]) -> dict[int, tuple[str, int]]:
    """By block number, the texts of a page that are not empty, each with a digest of text and place."""
    texts = ((i, b.text(), b.place) for i, b in enumerate(page) if b.tag == TEXT)
    return {i: (text, _digest(f"{place} {text}")) for i, text, place in texts if text}


def _slots(page: list[Block], texts: dict[int, tuple[str, int]], learned: bool) -> list[int]:
    """Those of ``texts`` that are not set apart.

    A header outside the article is set apart only while the host's template is
    not ``learned``; after that, what is left of it belongs to the page.
    """
    apart, marked, within = ([False] * len(page) for _ in range(3))
    for i, block in enumerate(page[1:], 1):
        within[i] = within[block.parent] or block.tag in MAIN
        marked[i] = block.aside or (block.tag == "header" and not learned and not within[i])
        apart[i] = apart[block.parent] or marked[i]
    for i in _holders(page, texts, apart):
        marked[i] = False
    for i, block in enumerate(page[1:], 1):
        apart[i] = apart[block.parent] or marked[i]
    return [i for i in texts if not apart[i]]


def _holders(page: list[Block], texts: dict[int, tuple[str, int]], apart: list[bool]) -> list[int]:
    """The elements that hold the page's article, or else most of its text, and so are not set apart whatever their names.

    An article in an element set apart, such as a teaser in a sidebar, is the
    page's only if the text that is not set apart is no longer.
    """
    size = [0] * len(page)
    for i, (text, _) in texts.items():
        size[i] = len(text)
    for i in range(len(page) - 1, 0, -1):
        size[page[i].parent] += size[i]
    articles = [i for i, b in enumerate(page) if b.tag in MAIN]
    # Where all seem to be comments, the first is what the others comment on.
    article = max((i for i in articles if not page[i].remarks), key=size.__getitem__, default=next(iter(articles), 0))
    known = article and (not apart[article] or size[article] >= sum(size[i] for i in texts if not apart[i]))
    i = article if known else max((i for i in range(len(page)) if 2 * size[i] > size[0]), default=0)
    holders = []
    while i:
        if known or page[i].tag == "form" or page[i].tag not in APART:
            holders.append(i)
        i = page[i].parent
    return holders


def _article_text(page: list[Block], texts: dict[int, tuple[str, int]]) -> str:
    """What tells different pages from copies: the text of the articles, or else all that is not set apart."""
    within = [False] * len(page)
    for i, block in enumerate(page[1:], 1):
        within[i] = within[block.parent] or block.tag in MAIN
    slots = _slots(page, texts, False)
    return "\n".join(texts[i][0] for i in [i for i in slots if within[i]] or slots)


def main_text(html: str, template: Collection[int] = ()) -> str:
    """The main text of a page: its blocks in order, joined by an empty line, white space in each as one space.

    Texts whose digests are in ``template`` are left out, but for headings of what stays.
    """
    page = parsed(html)
    texts = placed_texts(page)
    varying = {i: t for i, t in texts.items() if t[1] not in template}
    kept = set(_slots(page, varying, bool(template)))
    below = None
    for i in reversed(texts):
        heading = page[i].parent
        if i not in kept and i not in varying and below in kept and page[heading].tag in HEADINGS and _holds(page, page[heading].parent, below):
            kept.add(i)
        below = i
    return "\n\n".join(texts[i][0] for i in texts if i in kept)


def _holds(page: list[Block], outer: int, inner: int) -> bool:
    while inner > outer:
        inner = page[inner].parent
    return inner == outer


class Tree:
    """What alignment needs of a page: the elements that hold text, and which texts matched how often."""

    def __init__(self, page: list[Block], texts: dict[int, tuple[str, int]]):
        self.context = _digest(_article_text(page, texts))
        self.tags = [b.tag for b in page]
        self.texts = {i: digest for i, (_, digest) in texts.items()}
        self.below: dict[int, list[int]] = {0: []}
        self.votes: dict[int, list[int]] = {digest: [0, 0] for digest in self.texts.values()}  # matched with itself, with any text
        depth, above = [0] * len(page), [0] * len(page)
        for i, block in enumerate(page[1:], 1):
            above[i] = block.parent if depth[block.parent] < DEPTH else above[block.parent]
            depth[i] = depth[above[i]] + 1
        holding = set()
        for i in texts:
            while i and i not in holding:
                holding.add(i)
                i = above[i]
        for i in sorted(holding):
            self.below.setdefault(above[i], []).append(i)
        #: Texts, and elements that hold nothing but one text, with that text.
        self.only = {i: i for i in texts} | {i: held[0] for i, held in self.below.items() if len(held) == 1 and held[0] in self.texts}


def _match(a: Tree, b: Tree, x: int, y: int) -> tuple[int, tuple | None]:
    """Weight of the best match of two subtrees whose roots have the same tag, and its texts as nested pairs."""
    mine, other = a.below[x], b.below[y]
    parts = -(-max(len(mine), len(other)) // STRETCH)
    weight, pairs = 1, None
    for p in range(parts):
        columns = [(j, b.tags[j], b.only.get(j)) for j in other[p * len(other) // parts : (p + 1) * len(other) // parts]]
        weights, matches = [0] * (len(columns) + 1), [None] * (len(columns) + 1)  # of the siblings up to here, by column
        for i in mine[p * len(mine) // parts : (p + 1) * len(mine) // parts]:
            tag, only = a.tags[i], a.only.get(i)
            before, match_before = 0, None  # of the siblings before both i and j
            best, match = 0, None
            for k, (j, other_tag, other_only) in enumerate(columns, 1):
                above, match_above = weights[k], matches[k]
                if tag != other_tag:
                    more = 0
                elif only and other_only:
                    more, inner = 2 + EQUAL * (a.texts[only] == b.texts[other_only]), (only, other_only)
                else:
                    more, inner = _match(a, b, i, j)
                if above > best:
                    best, match = above, match_above
                if more and before + more > best:
                    best, match = before + more, (match_before, inner)
                before, match_before = above, match_above
                weights[k], matches[k] = best, match
        weight, pairs = weight + weights[-1], (pairs, matches[-1])
    return weight, pairs


def align(a: Tree, b: Tree) -> list[tuple[int, int]]:
    """The texts of two pages that stand at the same node of their best match; counts them in both pages' votes."""
    found, rest = [], [_match(a, b, 0, 0)[1]]
    while rest:
        pair = rest.pop()
        if pair and isinstance(pair[0], int):
            found.append(pair)
        elif pair:
            rest += pair
    for x, y in found:
        same = a.texts[x] == b.texts[y]
        for vote in (a.votes[a.texts[x]], b.votes[b.texts[y]]):
            vote[0] += same
            vote[1] += 1
    return found


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``host, text, context, same, matched`` for every text of pages that come sorted by host."""
    names = ["host", "text", "context", "same", "matched"]
    host, partners, rows = None, [], []

    def leave(tree: Tree) -> None:
        rows.extend((host, text, tree.context, same, matched) for text, (same, matched) in tree.votes.items() if matched)

    def taken() -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [()] * 5
        rows.clear()
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), *(pa.array(c, pa.int64()) for c in columns[1:])], names)

    for batch in bounded_batches(batches, "html"):
        for new_host, html in zip(batch.column("host").to_pylist(), texts_of(batch.column("html")).to_pylist(), strict=True):
            if new_host != host:
                for tree in partners:
                    leave(tree)
                host, partners = new_host, []
            page = parsed(html)
            tree = Tree(page, placed_texts(page))
            if any(tree.context == p.context for p in partners):
                continue  # a copy shows nothing about the template
            for other in partners:
                align(tree, other)
            partners.append(tree)
            if len(partners) > PARTNERS:
                leave(partners.pop(0))
        yield taken()
    for tree in partners:
        leave(tree)
    yield taken()


def host_templates(pages: DataFrame) -> DataFrame:
    """``host, template`` from ``host, html``: digests of the host's template texts, for hosts that have any.

    A host's pages are put in order of a hash, and each is aligned with its
    neighbours. Pages with the same main text count once, so copies of an
    article don't make it a template. The pages of a large host are dealt to
    several tasks. A template is not larger than a few pages, since its
    texts each stand on a large share of them.
    """
    counts = written(pages.groupBy("host").agg(F.count("*").alias("n")), "host-sizes")
    most = max((counts.agg(F.sum("n")).first()[0] or 0) / MOST_LOTS, LOT_PAGES)
    large = counts.where(F.col("n") > most).select("host", F.ceil(F.col("n") / most).alias("lots"))  # at most MOST_LOTS hosts
    order = F.xxhash64("html")
    dealt = pages.join(F.broadcast(large), "host", "left").select("host", "html", order.alias("at"), F.pmod(order, F.coalesce("lots", F.lit(1))).alias("lot"))
    rows = dealt.repartition("host", "lot").sortWithinPartitions("host", "lot", "at").select("host", "html")
    votes = rows.mapInArrow(_aligned, "host string, text long, context long, same long, matched long")
    found = votes.groupBy("host", "text").agg(F.count_distinct(F.when(F.col("same") > 0, F.col("context"))).alias("n"), F.sum("same").alias("same"), F.sum("matched").alias("matched"))
    fixed = found.where((F.col("n") >= CONTEXTS) & (F.col("same") >= SHARE * F.col("matched")))
    return written(fixed.groupBy("host").agg(F.collect_list("text").alias("template")), "templates")


def with_main_text(pages: DataFrame, *, url_column: str = "url", html_column: str = "html", text_column: str = "text") -> DataFrame:
    """Add the main text of every page; it is empty for null or empty pages and for those without any.

    The host's template text is left out first, then menus, footers, sidebars,
    notices, adverts, forms, scripts, styles and comments, and the page's header
    where no template is known. Nothing else is, inside or outside the article: a
    fixed heading stays with the varying text below it. Pages
    without a host (null or malformed address) share one template. Other
    columns stay; one named like the new one is replaced.
    """
    ship_package(pages.sparkSession)
    hosted = pages.withColumn("_host", F.coalesce(url_parts(F.col(url_column))[0], F.lit("")))
    templates = host_templates(hosted.select(F.col("_host").alias("host"), F.col(html_column).alias("html")))
    rows = hosted.join(templates.select(F.col("host").alias("_host"), F.col("template").alias("_template")), "_host", "left")
    kept = [c for c in pages.columns if c != text_column]
    schema = pages.select(kept).withColumn(text_column, F.lit("")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, html_column):
            templates = [frozenset(t or ()) for t in batch.column("_template").to_pylist()]
            texts = [main_text(h, t) for h, t in zip(texts_of(batch.column(html_column)).to_pylist(), templates, strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(texts, pa.string())], [*kept, text_column])

    return rows.mapInArrow(run, schema)


def page_main_texts(spark, tables_dir: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    found = with_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
