"""Main text of web pages, without what a site repeats on its pages.

Subtrees of a page's elements are hashed with their text and counted by host.
One that recurs on many pages of its host belongs to the site's template and
is deleted, as are elements whose tag or class says that they aren't content.
In an article only boxes and lists can be template: a heading or paragraph that
many articles share stays.  Where most of a page's text is in what it marks as
its article, only headings and paragraphs are kept of the rest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitstar.llm.tables import saved
from visitstar.llm.text import text_slices

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
DROPPED = frozenset("head script style noscript template nav footer aside form button select textarea iframe object svg canvas dialog menu".split())
ARTICLES = frozenset(("article", "main"))
#: Elements that hold a page's content, and so are never a part of the template as a whole.
WHOLE = ARTICLES | {"html", "body"}
#: Words in a class, id or role that name something other than content.
NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent notice notices alert popup modal overlay sidebar "
    "nav navbar navigation menu breadcrumb breadcrumbs footer masthead comment comments disqus newsletter subscribe subscription signup login share sharing social related recommended".split()
)
#: What may stand beside them in a compound such as site-footer or ad-3.
BESIDE = frozenset("site page main top bottom left right box bar block area list links widget buttons wrap wrapper container section".split())
#: Elements that hold running text, which is content outside of the article too.
PROSE = frozenset("h1 h2 h3 h4 h5 h6 p blockquote pre".split())
#: Elements that can be a part of the template in an article.
BOXES = frozenset("div section header ul ol dl table figure".split())
#: An element that a start tag of the same kind closes.
CLOSED_BY_NEXT = frozenset("p li dt dd tr td th option".split())


def is_named(names: str) -> bool:
    """Does a class, id or role name something other than content? ``no-sidebar`` and ``has-sidebar`` don't."""
    for name in names.lower().split():
        parts = {x for x in re.split(r"[\W_\d]+", name) if x}
        if not NAMES.isdisjoint(parts) and parts <= NAMES | BESIDE:
            return True
    return False


class Page(HTMLParser):
    """Collects text blocks, and hashes the subtrees.

    ``drop`` holds the hashes of template subtrees. After ``close``, ``blocks`` has (is it content by its place?, is it in
    an article?, text) in page order and ``subtrees`` the hashes found.
    """

    def __init__(self, drop: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.drop, self.blocks, self.subtrees = drop, [], []
        # Open elements: tag, does it hide its text?, is it in an article?, the first block in it, its hash so far,
        # does its name say that it isn't content?
        self.open = [("", False, False, 0, xxhash.xxh3_64(), False)]
        # So many of them, from the first, have an element of WHOLE in them: their names don't count.
        self.holders = 0
        self.line: list[str] = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in INLINE:
            self.flush()
        if tag in VOID:
            return
        if tag in CLOSED_BY_NEXT and self.open[-1][0] == tag:
            self.handle_endtag(tag)
        _, hidden, article, *_ = self.open[-1]
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        hidden = hidden or tag in DROPPED or tag == "header" and not article
        named = not hidden and bool(names) and tag not in WHOLE and is_named(names)
        if named:
            self.flush()
        if tag in WHOLE and not hidden:
            self.holders = len(self.open)
        self.open.append((tag, hidden, article or tag in ARTICLES, len(self.blocks), xxhash.xxh3_64(f"{tag} {names}"), named))

    def handle_endtag(self, tag: str) -> None:
        if all(tag != x[0] for x in self.open[1:]):
            return
        if tag not in INLINE:
            self.flush()
        while True:
            if self.open[-1][5]:
                self.flush()
            own, hidden, article, first, content, named = self.open.pop()
            if named and len(self.open) >= self.holders:
                del self.blocks[first:]
                hidden, content = True, xxhash.xxh3_64(own)
            self.holders = min(self.holders, len(self.open))
            key = content.intdigest()
            self.open[-1][4].update(key.to_bytes(8))
            if not (hidden or own in INLINE or own in WHOLE or article and own not in BOXES) and first < len(self.blocks):
                self.subtrees.append(key - (1 << 63))
                if self.subtrees[-1] in self.drop:
                    del self.blocks[first:]
            if own == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1][1]:
            self.line.append(data)

    def flush(self) -> None:
        text = " ".join("".join(self.line).split())
        self.line.clear()
        if text:
            article = self.open[-1][2]
            block = next((x[0] for x in reversed(self.open) if x[0] not in INLINE), "")
            self.blocks.append((article or block in PROSE, article, text))
            self.open[-1][4].update(text)

    def close(self) -> None:
        super().close()
        self.flush()
        while len(self.open) > 1:
            self.handle_endtag(self.open[-1][0])

    def text(self) -> str:
        inside = sum(len(text) for _, article, text in self.blocks if article)
        mostly = 2 * inside >= sum(len(text) for *_, text in self.blocks)
        return " ".join(text for content, _, text in self.blocks if content or not mostly)


def parse(html: str | None, drop: frozenset[int] = frozenset()) -> Page:
    page = Page(drop)
    page.feed(html or "")
    page.close()
    return page


def main_text(pages: DataFrame, least: int = 10, share: float = 0.05) -> DataFrame:
    """``page_id, url, text`` for each row; null pages have an empty text.

    A subtree belongs to a host's template if it is on at least ``least`` pages and the ``share`` of the host's
    pages, unless these are all copies of one page. Pages without a host count as one site.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            parsed = [parse(html) for html in batch.column("html").to_pylist()]
            found = [list(dict.fromkeys(page.subtrees)) for page in parsed]
            content = [xxhash.xxh3_64_intdigest(page.text()) - (1 << 63) for page in parsed]
            yield pa.record_batch([batch.column("host"), pa.array(content, pa.int64()), pa.array(found, pa.list_(pa.int64()))], ["host", "content", "subtrees"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            rows = zip(batch.column("html").to_pylist(), batch.column("template").to_pylist())
            texts = [parse(html, frozenset(template or ())).text() for html, template in rows]
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    sited = pages.select("page_id", "url", "html", host.alias("host"))
    found = saved(sited.select("host", "html").mapInArrow(find, "host string, content long, subtrees array<long>"), "subtrees")
    each = found.select("host", "content", F.explode("subtrees").alias("subtree"))
    sizes = found.groupBy("host").agg(F.count("*").alias("pages"))
    counts = each.groupBy("host", "subtree").agg(F.count("*").alias("n"), F.min("content").alias("a"), F.max("content").alias("b")).where((F.col("n") >= least) & (F.col("a") < F.col("b")))
    # By the share, a host has at most 1 / share times as many of them as a page has subtrees.
    template = counts.join(sizes, "host").where(F.col("n") >= share * F.col("pages")).groupBy("host").agg(F.collect_set("subtree").alias("template"))
    kind = pages.schema["page_id"].dataType.simpleString()
    rows = sited.join(saved(template, "template"), "host", "left")
    return rows.select("page_id", "url", "html", "template").mapInArrow(read, f"page_id {kind}, url string, text string")
