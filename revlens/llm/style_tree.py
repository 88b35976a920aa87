"""Extract the main text of web pages with a style tree for each site.

Every page falls into branches: the largest elements whose name, class or role says
what they are (an article, a menu, a footer, an advert), and single blocks of text
where nothing does.  The branches of a host's pages are merged by their path of tags.
For each merged node, two entropies over the pages that have it tell how much its
content and its inner layout vary: a notice that is the same on every page has none.

A branch is worth the larger of its entropies, unless its name settles it: menus,
headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
comments are worth nothing, an article everything.  Branches worth less than
``least`` are cut.  Where a page marks an article, the page's main text is in it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.text import slices
from revlens.sources.tables import table_path

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that never hold main text.
BESIDE = set("head nav header footer aside form script style noscript template iframe object svg canvas button select textarea dialog menu".split())
# Words in a class, id or role that say the same.
BESIDE_NAMES = set("""ad ads adv advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent gdpr
notice notices alert popup modal newsletter subscribe signup sidebar menu nav navigation navbar breadcrumb breadcrumbs toolbar
header masthead footer contentinfo complementary comment comments disqus respond replies share sharing social related widget
form login search pagination""".split())
# First parts of class names that say what a layout has or lacks, not what an element is.
LAYOUT_WORDS = {"has", "no", "with", "without"}
LANDMARKS = BESIDE | {"article", "main", "section", "div", "body", "table"}


def named_beside(attrs: list[tuple[str, str | None]], whole: bool) -> bool:
    """Whether a class, id or role says that an element is beside the main text; by a part of a name unless ``whole``."""
    for name in " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower().split():
        parts = re.findall("[a-z]+", name)
        if name in BESIDE_NAMES or not whole and parts and parts[0] not in LAYOUT_WORDS and BESIDE_NAMES.intersection(parts):
            return True
    return False


class Branches(HTMLParser):
    """Collects (path, kind, blocks, layout) of each branch; kind is main, beside or open.

    Paths name tags with their classes.  The layout of a branch is its inner tags.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found, self.stack, self.text, self.branch, self.inline = [], [], [], None, []

    def path(self, *last: str) -> str:
        return "/".join([name for tag, _, name in self.stack if tag not in INLINE] + [*last])

    def flush(self) -> None:
        block = " ".join("".join(self.text).split())
        self.text, inline = [], self.inline
        self.inline = []
        if block:
            if self.branch is None:
                self.found.append((self.path(), "open", [block], inline))
            else:
                self.found[self.branch][2].append(block)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in INLINE:
            self.flush()
        else:
            self.inline.append(tag)
            if tag == "br":
                self.text.append(" ")
        if tag in VOID:
            return
        old = self.branch
        inside = self.found[old][1] if old is not None else None
        kind = "beside" if tag in BESIDE or attrs and tag not in ("body", "html", "article") and named_beside(attrs, inside == "main") else (
            "main" if tag in ("article", "main") else None)
        # some sites wrap the whole page in a form
        opens = inside != "beside" or kind == "main" and self.found[old][0].rsplit("/", 1)[-1] == "form"
        if kind and opens and kind != inside:
            self.flush()
            self.branch = len(self.found)
            self.found.append((self.path(tag), kind, [], []))
        elif old is not None:
            self.found[old][3].append(tag)
        classes = ".".join(sorted(" ".join(v for k, v in attrs if v and k == "class").split()))
        self.stack.append((tag, old, f"{tag}.{classes}" if classes else tag))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                if self.branch != self.stack[i][1]:
                    self.flush()
                self.branch = self.stack[i][1]
                del self.stack[i:]
                return
            if self.stack[i][0] in LANDMARKS and tag not in LANDMARKS:
                return  # a stray end tag doesn't close what lies around it

    def handle_data(self, data: str) -> None:
        if self.branch is None or self.found[self.branch][1] != "beside" or self.text or not data.isspace():
            self.text.append(data)


def branches(html: str | None) -> list[tuple[str, str, str, str]]:
    """(path, kind, text, layout) of a page's branches, in page order."""
    parser = Branches()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return [(path, kind, "\n".join(blocks), " ".join(layout)) for path, kind, blocks, layout in parser.found if blocks]


def _tree_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        hosts, rows = batch.column("host").to_pylist(), []
        for host, page, html in zip(hosts, batch.column("page").to_pylist(), batch.column("html").to_pylist()):
            rows += [(host, page, path, kind, text, layout) for path, kind, text, layout in branches(html) if kind != "main"]
        yield pa.record_batch([pa.array([r[i] for r in rows], pa.int64() if i == 1 else pa.string()) for i in range(6)],
                              names=["host", "page", "path", "kind", "text", "layout"])


def _page_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part = pa.list_(pa.struct([("path", pa.string()), ("kind", pa.string()), ("text", pa.string())]))
    for batch in slices(batches, "html"):
        parts = [[{"path": path, "kind": kind, "text": text} for path, kind, text, _ in branches(html) if kind != "beside"]
                 for html in batch.column("html").to_pylist()]
        yield pa.record_batch({"page_id": batch.column("page_id"), "url": batch.column("url"), "host": batch.column("host"), "parts": pa.array(parts, part)})


def style_tree(pages: DataFrame) -> DataFrame:
    """The merged nodes outside articles: host, path, kind, pages and importance from 0 to 1."""
    rows = pages.select("host", F.xxhash64("html").alias("page"), "html").mapInArrow(
        _tree_rows, "host string, page long, path string, kind string, text string, layout string")
    # mirrored pages count once
    rows = rows.select("host", "page", "path", "kind", F.xxhash64("text").alias("text"), F.xxhash64("layout").alias("layout")).distinct()
    seen = rows.groupBy("host", "path", "kind", "text", "layout").count()

    def entropy(of: str) -> DataFrame:
        alike = seen.groupBy("host", "path", "kind", of).agg(F.sum("count").alias("c"))
        total, logs = F.sum("c"), F.sum(F.col("c") * F.log(F.col("c").cast("double")))
        # of the shares c / total, over the most that so many pages can have; a node seen once tells nothing and counts in full
        return alike.groupBy("host", "path", "kind").agg(total.alias("pages"), F.when(total > 1, 1 - logs / (total * F.log(total.cast("double")))).otherwise(1.0).alias(f"{of}_entropy"))

    nodes = entropy("text").join(entropy("layout").drop("pages"), ["host", "path", "kind"])
    worth = F.when(F.col("kind") == "beside", 0.0).otherwise(F.greatest("text_entropy", "layout_entropy"))
    return nodes.withColumn("importance", worth)


def main_text(pages: DataFrame, least: float = 0.3) -> DataFrame:
    """Main text of ``pages`` (page_id, url, html): page_id, url, text and n_chars.

    White space inside a block becomes one space, and blocks are joined by a line feed.
    A null or empty html gives an empty text; pages without a host share one tree.  Repeated and mirrored pages
    count once in the tree and each give a result; a page of which nothing would be left is not cut.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[^:]*://([^/?#]*)", 1), F.lit("")))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"), host.alias("host"))
    cut = (style_tree(pages).where((F.col("kind") == "open") & (F.col("importance") < least))
           .groupBy(F.col("host").alias("site")).agg(F.collect_set("path").alias("cut")))
    rows = pages.mapInArrow(_page_rows, "page_id long, url string, host string, parts array<struct<path:string,kind:string,text:string>>")
    rows = rows.join(cut, rows["host"] == cut["site"], "left")
    article = F.filter("parts", lambda p: p["kind"] == "main")
    other = F.filter("parts", lambda p: ~F.coalesce(F.array_contains("cut", p["path"]), F.lit(False)))
    best = F.when(F.size(article) > 0, article).when(F.size(other) > 0, other).otherwise(F.col("parts"))
    text = F.array_join(F.transform(best, lambda p: p["text"]), "\n")
    return rows.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def run_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of all pages."""
    return main_text(spark.read.parquet(table_path(root, "pages")))
