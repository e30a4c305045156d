"""Extract the main text of web pages with the help of their site's shared structure.

The element trees of a host's pages are merged: elements with the same place
and labels become one node of the site's tree. Every node then gets an
importance from two entropies over the host's different pages. Presentation
counts as important where pages differ in what the element contains; content
counts as important where its text differs from page to page. Menus, notices
and the like repeat and score low, the more surely the more pages there are.

Elements whose name says what they are (nav, footer, article) keep that meaning
whatever the entropies are, so copied articles stay and changing adverts go.
Labels such as "alert" or "related" inside an article only lower a node's
importance. What is left of a page without its low branches is its text.

Pages are parsed once. Only blocks of text that neither stand in an article nor
around it wait for the entropies.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestat.llm.tables import in_slices, read_table, stored
from homestat.llm.url_rules import url_host

MIN_IMPORTANCE = 0.3
DOUBT = 0.5  # what a label around articles leaves of a node's importance when it stands inside one

# Elements that never hold article text.
ASIDE_TAGS = set("head title script style noscript template nav footer aside menu dialog form button select textarea "
                 "iframe object svg canvas audio video".split())
ARTICLE_TAGS = {"article", "main"}
# Class, id and role words that name a part around the article, also inside one.
ASIDE_WORDS = set("ad ads advert advertisement advertising sponsored promo nav navigation navbar menu breadcrumb breadcrumbs "
                  "sidebar footer masthead contentinfo complementary cookie cookies newsletter subscribe signup login comments disqus".split())
# Further ones that can also label parts of an article.
VAGUE_WORDS = set("banner consent notice notices alert popup modal search share sharing social related recommended comment discussion replies".split())
INLINE_TAGS = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark meter q s samp small span strike "
                  "strong sub sup time tt u var wbr img input br picture source map area ruby rt rp".split())
VOID_TAGS = set("area base br col embed hr img input link meta param source track wbr".split())
# An opening tag ends an element that is still open: which ones, and where the search stops.
ENDS = {t: ({t}, {"ul", "ol", "menu"}) for t in ["li"]} | {t: ({"dt", "dd"}, {"dl"}) for t in ["dt", "dd"]} | {
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "body": ({"head"}, set())}

KEEP, OPEN, DOUBTED, DROP = "article", "open", "doubted", "around"


class PageReader(HTMLParser):
    """Reads a page's text blocks outside its named surroundings, and notes what the nodes hold that its site must judge."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack = [("", 0, OPEN, False)]  # tag, node, role, and whether it is an inline part to skip
        self.words: list[str] = []
        self.blocks: list[str] = []
        self.nodes: list[int] = []  # that judge the blocks; 0 for text that stays in any case
        self.children = defaultdict(list)
        self.texts = defaultdict(set)
        self.roles: dict[int, str] = {}

    def _end_block(self) -> None:
        text = " ".join("".join(self.words).split())
        self.words = []
        _, node, role, _ = self.stack[-1]
        if text and role != DROP:
            self.blocks.append(text)
            self.nodes.append(0 if role == KEEP else node)
            if role != KEEP:
                self.roles[node] = role
                self.texts[node].add(xxhash.xxh64_intdigest(text) >> 1)

    def _close(self, tags: set[str], until: set[str] = frozenset()) -> None:
        for at in range(len(self.stack) - 1, 0, -1):
            if self.stack[at][0] in tags:
                self._end_block()
                del self.stack[at:]
                return
            if self.stack[at][0] in until:
                return

    def _role(self, tag: str, attrs: list) -> str:
        """The role of an element that opens here."""
        parent = self.stack[-1][2]
        if tag in ASIDE_TAGS:
            return DROP
        labels = {k: (v or "").lower() for k, v in attrs if k in ("class", "id", "role")}
        if parent in (KEEP, DOUBTED):  # inside an article whole labels count, so that "related-work" is none
            if tag not in INLINE_TAGS:
                if not ASIDE_WORDS.isdisjoint(" ".join(labels.values()).split()):
                    return DROP
                if not VAGUE_WORDS.isdisjoint(f"{labels.get('class', '')} {labels.get('role', '')}".split()):
                    return DOUBTED
            return parent
        words = set(re.split(r"[^a-z]+", " ".join(labels.values())))
        if tag not in ("html", "body") and not words.isdisjoint(ASIDE_WORDS | VAGUE_WORDS) or tag == "header":
            return DROP
        inside = parent == DROP and any(e[0] == "aside" or e[2] == DROP and e[0] in ("section", "div", "ul", "ol") for e in self.stack)
        return KEEP if tag in ARTICLE_TAGS and not inside else parent  # also inside a form or menu left open around it

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in INLINE_TAGS:
            if tag == "br":
                self.words.append(" ")
            elif tag not in VOID_TAGS and self._role(tag, attrs) != self.stack[-1][2]:
                self.stack.append((tag, *self.stack[-1][1:3], True))
            return
        self._close({"p"}, {"td", "th", "button", "object"})
        if tag in ENDS:
            self._close(*ENDS[tag])
        self._end_block()
        if tag in VOID_TAGS:
            return
        labels = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()
        _, parent, parent_role, skipped = self.stack[-1]
        self.children[parent].append(f"{tag} {labels}")
        role = DROP if skipped else self._role(tag, attrs)
        self.stack.append((tag, xxhash.xxh64_intdigest(f"{tag} {labels}", seed=parent) >> 1, role, False))

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE_TAGS:
            if self.stack[-1][0] == tag:
                self.stack.pop()
        elif tag not in VOID_TAGS:
            self._close({tag})

    def handle_data(self, data: str) -> None:
        if not self.stack[-1][3]:
            self.words.append(data)

    def read(self, html: str | None) -> PageReader:
        self.feed(html or "")
        self.close()
        self._end_block()
        return self

    def notes(self) -> list[dict]:
        """What each node to be judged holds: its text blocks, and the elements in it."""
        found = [(node, False, t) for node in self.roles for t in self.texts[node]]
        found += [(node, True, xxhash.xxh64_intdigest("/".join(self.children[node])) >> 1) for node in self.roles]
        return [{"node": n, "doubted": self.roles[n] == DOUBTED, "is_style": style, "value": v} for n, style, v in found]


def low_nodes(read: DataFrame, least: float = MIN_IMPORTANCE) -> DataFrame:
    """Nodes (host, node) of the sites' merged trees whose importance is below ``least``.

    ``read`` has the host, a digest and the notes of each page; pages of equal
    digest count once. The importance runs from 0 to 1. A node that repeats on
    all of n pages has 1 / n, so few pages leave more in doubt than many.
    """
    seen = read.select("host", "digest", F.inline("notes")).distinct()
    values = seen.groupBy("host", "node", "doubted", "is_style", "value").agg(F.count("*").alias("n"))
    style, n = F.col("is_style"), F.col("n")
    nodes = values.groupBy("host", "node", "doubted").agg(
        F.sum(F.when(style, n)).alias("pages"), F.sum(F.when(style, n * F.ln(n))).alias("same_style"),
        F.avg(F.when(~style, F.ln(n))).alias("same_text"))
    most = F.ln("pages")
    presentation = (most - F.col("same_style") / F.col("pages")) / most
    content = 1 - F.col("same_text") / most
    repeated = F.when(F.col("pages") == 1, 0.0).otherwise((1 - presentation) * (1 - content) * (1 - 1 / F.col("pages")))
    importance = (1 - repeated) * F.when(F.col("doubted"), DOUBT).otherwise(1.0)
    return nodes.where(importance < least).select("host", "node")


PAGE_BLOCKS = ("row long, page_id long, url string, host string, digest long, blocks array<string>, nodes array<long>, "
               "notes array<struct<node: long, doubted: boolean, is_style: boolean, value: long>>")


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages`` (page_id, url, html, any other columns).

    Returns page_id, url, text and n_chars. Blocks such as headings,
    paragraphs and list items are joined by line breaks in page order, with
    white space inside a block turned into single spaces. NULL or empty html
    gives an empty text. Pages without a host are treated as one site. Copies
    of a page count once for their site, and each gets its text.
    """
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_slices(batches):
            found = [PageReader().read(html) for html in batch["html"]]
            yield batch.drop(columns="html").assign(blocks=[p.blocks for p in found], nodes=[p.nodes for p in found], notes=[p.notes() for p in found])

    read = stored(pages.select(F.monotonically_increasing_id().alias("row"), "page_id", "url", url_host(F.col("url")).alias("host"),
                               F.xxhash64("html").alias("digest"), "html").mapInPandas(parse, PAGE_BLOCKS), "page-blocks")
    waiting = F.size("notes") > 0
    judged = read.where(waiting).select("row", "host", F.posexplode("nodes").alias("place", "node"))
    gone = judged.join(low_nodes(read), ["host", "node"], "left_semi").groupBy("row").agg(F.collect_set("place").alias("gone"))
    left = F.filter("blocks", lambda block, i: ~F.array_contains(F.coalesce("gone", F.array().cast("array<int>")), i))
    texts = read.where(~waiting).select("page_id", "url", F.array_join("blocks", "\n").alias("text")).unionByName(
        read.where(waiting).join(gone, "row", "left").select("page_id", "url", F.array_join(left, "\n").alias("text")))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every stored web page."""
    return extract_text(read_table(spark, root, "pages"))
