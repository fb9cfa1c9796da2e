"""Main text of web pages, without what their site repeats on many of them.

Each page is parsed once.  Menus, footers, forms and the like are left out by
what they call themselves; what a site wraps around its articles without saying
so is known by recurring: the subtrees of all pages are hashed and counted per
host, and those found on many pages of one host are deleted.  Articles quote and
repeat each other, so inside them a subtree must recur at the same place in many
different articles.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.files import stored

_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_INLINE = set("a abbr b bdi bdo big br cite code del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
_LEFT_OUT = set("aside button dialog footer form head iframe menu nav noscript script select style svg template textarea".split())
#: Words in a class, id or role that name something other than the main text.
_NAMES = set(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies"
    " disqus footer menu modal nav navbar navigation newsletter notice popup promo promotion related search share sharing sidebar"
    " social sponsored subscribe widget".split()
)
#: Words that only say what shape or place such a thing has.
_SHAPES = set(
    "area bar block bottom box buttons container content form inner item items left links list main outer page panel post posts right section"
    " signup site slot text thread top unit wrap wrapper".split()
)
_ENDS_P = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
_BLOCKS = "page_id long, url string, blocks array<struct<text:string,within:array<long>>>, subtrees array<long>, article long, inside array<struct<subtree:long,article:long>>"


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) - 2**63


def _sample(text: str) -> int:
    """The least hash of any four words in a row: texts agree in it about as often as they agree in such words."""
    words = text.split()
    return min(_hash(" ".join(words[i : i + 4])) for i in range(max(1, len(words) - 3)))


def _named_otherwise(names: str) -> bool:
    """Whether a class, id or role says that this is no main text: 'site-footer' does, 'ad-free' does not."""
    parts = (set(re.split(r"[_-]+", name)) - {""} for name in names.lower().split())
    return any(name & _NAMES and name <= _NAMES | _SHAPES for name in parts)


class _Page(HTMLParser):
    """Collects blocks of text with the subtrees they stand in, and a hash of every subtree."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, bool, list[int]]] = []
        self.hashes: dict[int, int] = {}
        self.inside: set[int] = set()
        self._open: list[tuple[str, int, bool, bool, list[str]]] = [("", 0, False, False, [])]  # tag, number, left out, main, content
        self._text: list[str] = []
        self._count = 0

    def _flush(self) -> None:
        text = " ".join("".join(self._text).split())
        self._text = []
        if text and not self._open[-1][2]:
            self.blocks.append((text, self._open[-1][3], [x[1] for x in self._open[1:]]))

    def _close(self) -> None:
        tag, number, _, main, content = self._open.pop()
        own = _hash(f"<{tag}>{' '.join(content)}")
        self._open[-1][4].append(str(own))
        if main:
            self.inside.add(number)
            own = _hash(f"{'/'.join(x[0] for x in self._open if x[0] not in _INLINE)} {own}")
        self.hashes[number] = own

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE:
            self._flush()
            if self._open[-1][0] in _ENDS_P and (tag == self._open[-1][0] or self._open[-1][0] == "p"):
                self._close()
            elif tag not in _VOID:  # a paragraph left open by an unclosed inline element
                inner = next((i for i in range(len(self._open) - 1, 0, -1) if self._open[i][0] not in _INLINE), 0)
                if self._open[inner][0] == "p":
                    while len(self._open) > inner:
                        self._close()
        elif tag == "br":
            self._text.append(" ")
        if tag in _VOID:
            return
        named = tag not in ("html", "body") and any(_named_otherwise(value or "") for key, value in attrs if key in ("class", "id", "role"))
        _, _, out, main, _ = self._open[-1]
        out = out or tag in _LEFT_OUT or (tag == "header" and not main) or named or any(k == "hidden" for k, _ in attrs)
        self._count += 1
        self._open.append((tag, self._count, out, main or (tag in ("article", "main") and not out), []))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        at = next((i for i in range(len(self._open) - 1, 0, -1) if self._open[i][0] == tag), 0)
        if at:
            if any(x[0] not in _INLINE for x in self._open[at:]):
                self._flush()
            while len(self._open) > at:
                self._close()

    def handle_data(self, data: str) -> None:
        self._text.append(data)
        self._open[-1][4].append(data)

    def finish(self) -> None:
        self.close()
        self._flush()
        while len(self._open) > 1:
            self._close()


def parse_page(html: str | None) -> tuple[list[dict], list[int], int | None, list[dict]]:
    """Blocks of text in page order, hashes of all subtrees outside the article, a sample of it, and the subtrees inside.

    Each subtree inside comes with a sample of the article without it.  Copies
    of an article, changed in a few words, mostly have the same sample.
    """
    page = _Page()
    page.feed(html or "")
    page.finish()
    has_main = any(main for _, main, _ in page.blocks)
    blocks = [(text, [n for n in within if not has_main or n in page.inside]) for text, main, within in page.blocks if main or not has_main]
    article, inside = None, []
    if has_main:
        samples = sorted((_sample(text), at) for at, (text, _) in enumerate(blocks))
        article = samples[0][0]
        for n in dict.fromkeys(n for _, within in blocks for n in within):
            rest = next((sample for sample, at in samples if n not in blocks[at][1]), 0)
            inside.append({"subtree": page.hashes[n], "article": rest})
    return (
        [{"text": text, "within": [page.hashes[n] for n in within]} for text, within in blocks],
        sorted({own for n, own in page.hashes.items() if n not in page.inside}),
        article,
        inside,
    )


def extract_text(pages: DataFrame, least_pages: int = 5, least_share: float = 0.2) -> DataFrame:
    """Main text of every row of ``pages`` (page_id, url, html).

    A subtree outside an article is its site's template if it stands on at
    least ``least_pages`` pages and ``least_share`` of all pages of the host or
    of one of its folders, so that sections of large sites count by themselves.
    Inside articles the same holds for different articles instead of pages.
    Returns page_id, url, text (blocks joined by line breaks, empty if there is
    none) and n_chars.  Null html counts as empty; pages without a url form one
    host.  Rows repeated under one page_id lose the same subtrees, and pages
    without a page_id lose none.  Other columns are ignored.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("text", pa.string()), ("within", pa.list_(pa.int64()))]))
        pair = pa.list_(pa.struct([("subtree", pa.int64()), ("article", pa.int64())]))
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = batch.slice(at, 200)
                blocks, subtrees, article, inside = zip(*map(parse_page, rows.column(2).to_pylist()))
                yield pa.record_batch(
                    [rows.column(0), rows.column(1), pa.array(blocks, kind), pa.array(subtrees, pa.list_(pa.int64())),
                     pa.array(article, pa.int64()), pa.array(inside, pair)],
                    names=["page_id", "url", "blocks", "subtrees", "article", "inside"],
                )

    parsed = stored(pages.select("page_id", "url", "html").mapInArrow(parse, _BLOCKS), "parsed-pages")
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    folders = F.filter(F.split(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*/([^?#]*)/", 1), "/"), lambda x: x != "")
    # The host and every folder on the way to the page.
    sites = F.transform(F.sequence(F.lit(0), F.size("folders")), lambda n: F.xxhash64("host", F.array_join(F.slice("folders", 1, n), "/")))
    placed = parsed.withColumns({"host": host, "folders": F.coalesce(folders, F.array().cast("array<string>"))}).withColumn("site", F.explode(sites))

    def recurring(found: DataFrame, count: Column, sizes: Column) -> DataFrame:
        often = found.groupBy("site", "subtree").agg(count.alias("n")).where(F.col("n") >= least_pages)
        return often.join(placed.groupBy("site").agg(sizes.alias("size")), "site").where(F.col("n") >= least_share * F.col("size")).select("site", "subtree")

    outside = recurring(placed.select("site", F.explode("subtrees").alias("subtree")), F.count("*"), F.count("*"))
    different = F.count_distinct("article")
    inside = recurring(placed.select("site", F.inline("inside")), different, different)
    standing = placed.select("page_id", "site", F.explode(F.array_distinct(F.flatten("blocks.within"))).alias("subtree"))
    # Stored first, so that few templates are sent to the pages' subtrees instead of shuffling these.
    templates = stored(outside.unionAll(inside), "templates")
    deleted = stored(
        standing.join(templates, ["site", "subtree"]).groupBy("page_id").agg(F.collect_set("subtree").alias("deleted")), "site-templates"
    )
    left = F.filter("blocks", lambda b: F.col("deleted").isNull() | ~F.arrays_overlap(b["within"], F.col("deleted")))
    text = F.array_join(F.transform(left, lambda b: b["text"]), "\n")
    return parsed.join(deleted, "page_id", "left").select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
