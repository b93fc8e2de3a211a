"""Main text of web pages, with repeated site furniture found by its runs of tokens.

Runs of a few tokens (words and tags) are hashed and compared over all pages of
their host: first by anchors chosen from the text, then, where several pages have
an anchor, in full. Runs that occur on several pages are the menus, notices and footers of the
site. What remains are the runs that only one page has. Two checks follow, because
neither follows from repetition: a passage inside the article element stays even if
other pages carry the same article, and marked furniture goes even if only one page
has it.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm.blocks import bucket_edges, by_block, open_block, pack, pack_sorted, store_blocks, unpack, unpack_sorted
from adfunnel.llm.stages import Stage, table
from adfunnel.llm.words import Words, mix, text_slices

_TAG = re.compile(  # a tag, comment or attribute value that isn't closed runs to the end of the page
    r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*(?:\"|$)|'[^']*(?:'|$))*)(?:>|$)", re.S)
_RAW = {"script", "style", "noscript", "template", "title", "textarea", "svg", "iframe", "object"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q",
           "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_NESTED = {"article", "main", "nav", "header", "footer", "aside", "form", "section", "div", "ul", "ol", "menu", "dialog",
           "head", "button", "select"}
_FURNITURE = {"nav", "footer", "aside", "form", "menu", "dialog", "head", "button", "select"}
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)|'([^']*)|([^\s\"'>]+))", re.I)
# Words that name site furniture in a class, id or role, and words that may stand beside them.
_FURNITURE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies",
    "footer", "header", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "respond", "share", "sidebar",
    "social", "sponsor", "sponsored"}
_PLACE_WORDS = {"area", "bar", "bottom", "box", "buttons", "container", "global", "left", "links", "list", "main", "page", "primary", "right",
                "secondary", "section", "site", "slot", "top", "widget", "wrap", "wrapper"}
_CONTENT_OR_END = re.compile(r"<(article|main|h1)\b|</form\b", re.I)


def names_furniture(attributes: str, region: str) -> bool:
    """Whether a class, id or role says that an element is site furniture: ``site-footer`` does, ``share-prices`` doesn't.

    A header inside an article is the article's own.
    """
    for match in _NAMES.finditer(attributes):
        for name in (match[1] or match[2] or match[3] or "").lower().split():
            words = set(re.split("[-_]+", name))
            found = words & _FURNITURE_WORDS - ({"header"} if region == ARTICLE else set())
            if found and words <= _FURNITURE_WORDS | _PLACE_WORDS:
                return True
    return False


ARTICLE, OPEN, FURNITURE = "a", "o", "f"
_SEVERAL = np.iinfo(np.int64).min  # in place of a page's body hash: several pages of the block have the run
_BUCKET_BYTES = 12 << 20  # of text whose runs are compared at once


def page_blocks(source: str) -> list[tuple[str, str, str]]:
    """The page's text blocks in order: region (article, open or furniture), enclosing tag and text.

    Tags, comments and scripts are gone, character references decoded, and each
    run of white space is one space.
    """
    out: list[tuple[str, str, str]] = []
    stack: list[tuple[str, str]] = [("", OPEN)]
    text: list[str] = []
    at, tag = 0, ""

    def close_block() -> None:
        words = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if words:
            out.append((stack[-1][1], tag, words))

    while match := _TAG.search(source, at):
        text.append(source[at:match.start()])
        at = match.end()
        if match[2] is None:
            continue
        closing, name = match[1], match[2].lower()
        if name in _INLINE:
            continue
        close_block()
        tag = match[1] + name
        if name in _RAW and not closing:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(source, at)
            at = end.end() if end else len(source)
        elif name in _NESTED and closing:
            if any(name == x for x, _ in stack):
                while stack.pop()[0] != name:
                    pass
        elif name in _NESTED and not match[3].endswith("/"):
            region = stack[-1][1]
            if name == "form":  # some sites put the whole page into one
                content = _CONTENT_OR_END.search(source, at)
                marked = region == ARTICLE or not (content and content[1])
            else:
                marked = name in _FURNITURE or name == "header" and region != ARTICLE
            if marked or names_furniture(match[3], region):
                region = FURNITURE
            elif name in ("article", "main") and region != FURNITURE:
                region = ARTICLE
            stack.append((name, region))
    text.append(source[at:])
    close_block()
    return out


def marked_text(blocks: list[tuple[str, str, str]]) -> str:
    """A page's blocks as words between single spaces; each block starts with a mark, its region and its tag as one word."""
    return " ".join(f"\x01{region}<{tag}> {text}" for region, tag, text in blocks)


class _Pages:
    """Words of some pages, and the hashes of their runs of ``length`` tokens (words and tags) within a page."""

    def __init__(self, rows: pa.RecordBatch, length: int):
        self.rows, self.length = rows, length
        words = Words(rows.column("text"))
        self.first, self.doc = words.first, words.doc
        self.mark = words.buf[words.start] == 1
        region = words.buf[words.start[self.mark] + 1]
        self.region = region[np.cumsum(self.mark) - 1]
        words.start[self.mark] += 2  # a tag is the same token in every region
        hashes, hosts = words.hashes(), rows.column("host").to_numpy().view(np.uint64)[words.doc]
        self.start, runs = words.windows(hashes, length)
        self.runs = mix(runs ^ hosts[self.start])
        # A run's anchor is the smallest hash of the shorter runs in it; equal runs have equal anchors, and neighbours often share one.
        short = (length + 1) // 2
        at, parts = words.windows(hashes, short)
        part = np.zeros(len(hashes), dtype=np.uint64)
        part[at] = mix(parts ^ hosts[at])
        self.anchor = part[self.start]
        for k in range(1, length - short + 1):
            np.minimum(self.anchor, part[self.start + k], out=self.anchor)

    def compared(self, anchors: list[dict] | None, second: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What to compare with other pages: distinct hashes, which of them each run has, and the runs' first tokens.

        First these are the anchors of all runs; then, given which ``anchors`` several pages have, the runs that have one of those.
        """
        distinct, at = np.unique(self.anchor, return_inverse=True)
        if not second:
            return distinct, at, self.start
        near = _flags(anchors)[at]
        return *np.unique(self.runs[near], return_inverse=True), self.start[near]

    def main_texts(self, start: np.ndarray) -> list[str]:
        """Main text of each page, given where repeated runs start."""
        edge = np.bincount(start, minlength=len(self.doc) + 1) - np.bincount(start + self.length, minlength=len(self.doc) + 1)
        article = self.region == ord(ARTICLE)
        has_article = np.bincount(self.doc[article], minlength=len(self.rows)) > 0
        keep = ~self.mark & (article | (self.region == ord(OPEN)) & ~has_article[self.doc] & (np.cumsum(edge[:-1]) == 0))
        return [" ".join(compress(text.split(" "), keep[a:b]))
                for text, a, b in zip(self.rows.column("text").to_pylist(), self.first[:-1], self.first[1:], strict=True)]


def _flags(answers: list[dict] | None) -> np.ndarray:
    """Whether several pages have each of a block's distinct hashes, from its buckets' answers in order."""
    return np.concatenate([np.zeros(0, np.uint8), *[unpack(x["answer"], np.uint8) for x in answers or []]]) > 0


def _range(at: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest of ``low`` and largest of ``high`` for each number in ``at``, which holds all from 0 on."""
    if not len(at):
        return low, high
    order = np.argsort(at, kind="stable")
    first = np.flatnonzero(np.diff(at[order], prepend=-1))
    return np.minimum.reduceat(low[order], first), np.maximum.reduceat(high[order], first)


def extract_main_text(pages: DataFrame, length: int = 8, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """(id_col, url_col, text) of every row of ``pages``; a null or empty page has an empty text.

    ``length`` is the number of tokens (words and tags) from which a passage
    counts as the site's if other pages of the host have it too. Pages whose text
    outside marked furniture is equal, such as mirrors and print views, count as
    one page. Pages without a host form a host of their own.
    """
    host = F.lower(F.coalesce(F.regexp_extract(url_col, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches, "html", 4 << 20):
            blocks = [page_blocks(x.replace("\x00", " ").replace("\x01", " ")) for x in piece.column("html").to_pylist()]
            body = [" ".join(text for region, _, text in page if region != FURNITURE).encode("utf-8", "replace") for page in blocks]
            body = [int.from_bytes(blake2b(x, digest_size=8).digest(), "little", signed=True) for x in body]
            text = [marked_text(page).encode("utf-8", "replace").decode() for page in blocks]
            yield pa.record_batch([*piece.columns[:-1], pa.array(body, pa.int64()), pa.array(text, pa.string())],
                                  names=["host", "id", "url", "body", "text"])

    rows = pages.select(F.xxhash64(host).alias("host"), F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(html_col, F.lit("")).alias("html"))
    store = store_blocks(rows.mapInArrow(parse, "host long, id long, url string, body long, text string"), level=12).df
    buckets = int(1 + (store.agg(F.sum("bytes")).first()[0] or 0) // _BUCKET_BYTES)

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[dict, _Pages]]:
        for row in (x for batch in batches for i in range(batch.num_rows) for x in batch.slice(i, 1).to_pylist()):
            yield row, _Pages(open_block(row["rows"]), length)

    def deal(second: bool):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row, found in each(batches):
                hashes, at, start = found.compared(row.get("anchors"), second)
                body = found.rows.column("body").to_numpy()[found.doc[start]]
                low, high = _range(at, body, body)
                names, owner = np.unique(low, return_inverse=True)
                owner, names = np.where(low < high, len(names), owner), np.append(names, _SEVERAL)
                edges = bucket_edges(hashes, buckets)
                parts = [(k, slice(a, b)) for k, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if a < b]
                # A part names only the pages that it refers to.
                named = [np.unique(owner[p], return_inverse=True) for _, p in parts]
                yield pa.record_batch([pa.array([row["block"]] * len(parts), pa.int64()), pa.array([k for k, _ in parts], pa.int32()),
                                       pa.array([pack_sorted(hashes[p]) for _, p in parts], pa.binary()),
                                       pa.array([pack(use.astype(np.uint32)) for _, use in named], pa.binary()),
                                       pa.array([pack(names[used]) for used, _ in named], pa.binary())],
                                      names=["block", "bucket", "runs", "owners", "bodies"])

        return run

    def judge(group: pa.Table) -> pa.Table:
        runs = [unpack_sorted(x) for x in group.column("runs").to_pylist()]
        low, high = [], []
        for owners, names in zip(group.column("owners").to_pylist(), group.column("bodies").to_pylist(), strict=True):
            low.append(unpack(names, np.int64)[unpack(owners, np.uint32)])
            high.append(np.where(low[-1] == _SEVERAL, np.iinfo(np.int64).max, low[-1]))
        at = np.unique(np.concatenate(runs), return_inverse=True)[1]
        least, most = _range(at, np.concatenate(low), np.concatenate(high))
        answers = np.split((least < most)[at], np.cumsum([len(x) for x in runs])[:-1])
        return pa.table({"block": group.column("block"), "bucket": group.column("bucket"),
                         "answer": pa.array([pack(x.astype(np.uint8)) for x in answers], pa.binary())})

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, found in each(batches):
            _, at, start = found.compared(row["anchors"], second=True)
            texts = found.main_texts(start[_flags(row["answers"])[at]])
            yield pa.record_batch([found.rows.column("id"), found.rows.column("url"), pa.array(texts, pa.string())],
                                  names=["id", "url", "text"])

    def judged(blocks: DataFrame, second: bool) -> DataFrame:
        """(block, answers), written so that what was compared leaves the disk."""
        dealt = blocks.mapInArrow(deal(second), "block long, bucket int, runs binary, owners binary, bodies binary")
        answers = dealt.groupBy("bucket").applyInArrow(judge, "block long, bucket int, answer binary")
        return Stage(by_block(answers), "answers").df.hint("merge")  # they grow with the pages

    store = store.select("block", "rows")
    near = store.join(judged(store, second=False).withColumnRenamed("answers", "anchors"), "block", "left")
    return near.join(judged(near, second=True), "block", "left").select("rows", "anchors", "answers") \
        .mapInArrow(extract, "id long, url string, text string") \
        .select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return extract_main_text(table(spark, base, "pages")).withColumn("n_chars", F.length("text").cast("long"))
