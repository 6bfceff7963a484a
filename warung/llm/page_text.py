"""Main text of web pages, with the help of a style tree for each site.

What a page says about itself comes first.  Elements that are menus, headers, footers,
sidebars, notices, adverts, forms or reader comments by their tag, role or class name
are noise.  If a page marks its article, other parts do not count, but for a top heading.

For the rest, the pages of a host are merged into one tree, whose nodes stand for parts
with the same path of tags and class names.  A node matters if it varies from page to
page, in its content (the text blocks it holds) or its presentation (the tags of its
children).  Both are entropies between 0 and 1.  Nodes that hardly vary, such as a line
about subscriptions that stands in every article, are removed from each page.

* Pages of one host with the same longest block are copies and count once.
* A node must stand on ``MIN_PAGES`` pages and on a twentieth of the host's pages, which
  bounds the nodes removed per host.  Hosts on which the articles themselves hardly vary
  tell nothing about noise and are left alone.
* Text directly in an article or the page's body is never removed in this way.

Null and empty pages give an empty text.  Pages without a readable host are judged on
their own, repeated rows alike, and an empty table gives an empty result.  Other
columns pass through unchanged.  Memory grows with the longest single page.
"""

from __future__ import annotations

import re
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from warung.llm.store import settled
from warung.llm.words import slices
from warung.sources.tables import read_table

MIN_PAGES = 5
MIN_SHARE = 0.05
#: Nodes below this importance go; the host's texts as a whole must be above ``VARIED``.
IMPORTANT, VARIED = 0.2, 0.5
#: How much of a node's importance comes from its presentation.
PRESENTATION = 0.1

#: Elements that start and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol optgroup option p pre section summary
    table tbody td tfoot th thead tr ul""".split())
#: Elements that never hold a part of the article.
NOISE_TAGS = frozenset("""aside button canvas dialog footer form head iframe input menu nav noscript object script select
    style svg template textarea""".split())
#: Words in class names, ids and roles that mark noise.
NOISE_WORDS = frozenset("""ad ads advert advertisement advertisements adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies disqus footer gdpr login masthead menu menubar modal nav navbar
    navigation newsletter notice notices pager pagination paywall popup promo promotion reactions related replies search share
    sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget widgets""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: A new element of this kind ends an open one of the same group.
_CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
           "th": ("td", "th"), "option": ("option",), "body": ("head",)}
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: A tag that the page's end cuts off; browsers do not show it.
_CUT_OFF = re.compile(r"<[A-Za-z/!?][^<>]*\Z")


def text_key(*parts: str) -> int:
    return int.from_bytes(blake2b("\0".join(parts).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


class Part:
    """An open element: its place in the site's tree, and whether its text counts."""

    __slots__ = ("tag", "path", "noise", "article", "root", "children")

    def __init__(self, tag: str, path: str, noise: bool, article: bool, root: bool):
        self.tag, self.path, self.noise, self.article, self.root, self.children = tag, path, noise, article, root, []


class Page(HTMLParser):
    """Text blocks of a page, each with the part that holds it; unclosed elements end with their parents."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open = [Part("", "", False, False, True)]
        self.blocks: list[tuple[Part, str, str]] = []
        self.said: list[str] = []
        self.feed(_CUT_OFF.sub("", html))
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self.said).split())
        self.said = []
        if text:
            holder = next(p for p in reversed(self.open) if p.root or p.tag not in ("p", "h1", "h2", "h3", "h4", "h5", "h6"))
            self.blocks.append((holder, self.open[-1].tag, text))

    def _close(self, tags: tuple[str, ...], within: tuple[str, ...]) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag in tags:
                del self.open[k:]
                return
            if self.open[k].tag in within:
                return

    def _noise(self, tag: str, names: dict[str, str | None], parent: Part) -> bool:
        if tag in NOISE_TAGS or (tag == "header" and not parent.article):
            return True
        if tag in ("html", "body"):
            return False
        marks = {w.lower() for n in ("class", "id", "role") for w in _WORD.findall(names.get(n) or "")}
        return bool(marks & NOISE_WORDS) or "hidden" in names or names.get("aria-hidden") == "true"

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.said.append(" ")
        if tag in BLOCKS:
            self._end_block()
            self._close(("p", "head"), ("table", "td", "th"))
            self._close(_CLOSES.get(tag, ()), ("ul", "ol", "dl", "table", "select"))
            self.open[-1].children.append(tag)
        if tag in VOID:
            return
        parent, names = self.open[-1], dict(attrs)
        noise = self._noise(tag, names, parent)
        if tag not in BLOCKS and not noise:
            return
        article = tag in ("article", "main") and not noise
        # An article counts even within a part with a suspicious class name, but not within comments.
        held = parent.noise and not (article and not any(p.noise and (p.tag in NOISE_TAGS or "comment" in p.path) for p in self.open))
        path = f"{parent.path}/{tag}.{names.get('class') or ''}"[-500:]
        part = Part(tag, path, noise or held, article or parent.article, article or tag in ("html", "body"))
        self.open.append(part)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "path"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_block()
        if tag not in ("html", "body"):
            self._close((tag,), ("article", "body") if tag != "article" else ("body",))

    def handle_data(self, data: str) -> None:
        if not self.open[-1].noise:
            self.said.append(data)

    def main_blocks(self) -> list[tuple[Part, str]]:
        """Blocks of the marked article and the top heading, or all blocks of a page that marks none."""
        kept = [(part, tag, text) for part, tag, text in self.blocks if not part.noise]
        if any(part.article for part, _, _ in kept):
            kept = [block for block in kept if block[0].article or block[1] == "h1"]
        return [(part, text) for part, _, text in kept]


_NODE = T.StructType([T.StructField("node", T.LongType()), T.StructField("content", T.BooleanType()), T.StructField("key", T.LongType())])
_OUTLINE = T.StructType([T.StructField("page", T.LongType()), T.StructField("nodes", T.ArrayType(_NODE))])


def _by_text(texts: pa.Array, work) -> list:
    return [work(i, text) for a, b in slices(texts) for i, text in enumerate(texts[a:b].to_pylist(), a)]


@F.arrow_udf(_OUTLINE)
def outline(html: pa.Array) -> pa.Array:
    """The nodes of each page with hashes of their content and presentation, and a key of the page's longest block."""
    def one(_, text):
        blocks = Page(text or "").main_blocks()
        nodes = {(text_key(part.path), True, text_key(said)) for part, said in blocks}
        parts = {id(part): part for part, _ in blocks}.values()
        nodes |= {(text_key(part.path), False, text_key(*part.children)) for part in parts}
        longest = max((said for _, said in blocks), key=lambda said: (len(said), said), default="")
        return {"page": text_key(longest), "nodes": [dict(zip(_NODE.names, node)) for node in sorted(nodes)]}
    kind = pa.struct([("page", pa.int64()), ("nodes", pa.list_(pa.struct([("node", pa.int64()), ("content", pa.bool_()), ("key", pa.int64())])))])
    return pa.array(_by_text(html, one), kind)


@F.arrow_udf(T.StringType())
def extract(html: pa.Array, unimportant: pa.Array) -> pa.Array:
    """The main text of each page without the site's unimportant nodes."""
    nodes = unimportant.to_pylist()

    def one(i, text):
        gone = set(nodes[i] or ())
        blocks = Page(text or "").main_blocks()
        return "\n\n".join(said for part, said in blocks if part.root or not gone or text_key(part.path) not in gone)
    return pa.array(_by_text(html, one), pa.string())


def host_of(url: Column) -> Column:
    """The host of a URL in lower case; null if there is none."""
    host = F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(host != "", host)


def unimportant_nodes(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``host`` and the ``nodes`` of its merged tree that hardly vary between pages."""
    outlines = pages.select(host_of(F.col(url)).alias("host"), outline(F.col(html)).alias("o")).where("host is not null")
    distinct = outlines.groupBy("host", F.col("o.page").alias("page")).agg(F.first("o.nodes").alias("nodes"))
    seen = (distinct.select("host", F.explode("nodes").alias("n")).select("host", "n.*")
            .groupBy("host", "node", "content", "key").agg(F.count("*").alias("k")))
    of = lambda content, value: F.sum(F.when(F.col("content") == content, value).otherwise(0))
    nodes = seen.groupBy("host", "node").agg(
        of(False, F.col("k")).alias("pages"), of(False, F.col("k") * F.log("k")).alias("styles"),
        of(True, F.lit(1)).alias("texts"), of(True, F.log("k")).alias("repeats"))
    # A text on k of m pages has entropy log k / log m; so has a presentation seen on k of them.
    spread = F.log("pages")
    content = 1 - F.col("repeats") / F.col("texts") / spread
    presentation = 1 - F.col("styles") / F.col("pages") / spread
    nodes = settled(nodes.where("pages > 1").select(
        "host", "node", "pages", "texts", content.alias("content"),
        (PRESENTATION * presentation + (1 - PRESENTATION) * content).alias("importance")), "page-text")
    hosts = nodes.groupBy("host").agg(F.max("pages").alias("all"), (F.sum(F.col("content") * F.col("texts")) / F.sum("texts")).alias("varied"))
    return (nodes.join(hosts, "host")
            .where((F.col("importance") < IMPORTANT) & (F.col("varied") > VARIED) & (F.col("pages") >= MIN_PAGES)
                   & (F.col("pages") >= MIN_SHARE * F.col("all")))
            .groupBy("host").agg(F.sort_array(F.collect_list("node")).alias("nodes")))


def main_texts(pages: DataFrame, url: str = "url", html: str = "html", result: str = "text") -> DataFrame:
    """``pages`` with a column ``result``: the main text, its blocks parted by an empty line."""
    noise = settled(unimportant_nodes(pages, url, html).toDF("__host", "__nodes"), "page-text")
    joined = pages.join(noise, host_of(F.col(url)) == F.col("__host"), "left")
    return joined.withColumn(result, extract(F.col(html), F.col("__nodes"))).drop("__host", "__nodes")


def run_page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page."""
    pages = main_texts(read_table(spark, base, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
