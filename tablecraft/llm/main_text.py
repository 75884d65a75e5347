"""The main text of web pages.

Two kinds of evidence decide. The token streams of a host's pages are compared: runs of tokens
that many of its pages share are boilerplate, and their tokens go. Markup tells menus, adverts and the
like from text, and an article from what surrounds it. Of the text left inside and outside of
article elements, the larger part is the main text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tablecraft.llm.staging import stage
from tablecraft.sources.tables import read_table

RUN = 10  # tokens compared at once; shorter blocks are compared as a whole
SPREAD = 16  # of so many neighbouring runs at least one is compared in the first pass
LEAST_PAGES = 3  # that share a run before it can be boilerplate
LEAST_SHARE = 0.5  # of the host's pages

MAIN = {"article", "main"}
DROPPED = {
    "head", "script", "style", "noscript", "template", "nav", "footer", "aside", "button", "select",
    "textarea", "iframe", "object", "svg", "canvas", "audio", "video", "dialog", "menu",
}
DROPPED_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu"}
# Names of classes and ids that mark something other than the text: one of the first words, and
# besides it only words of either kind. So "share-bar" is one, "share-price" isn't.
NOT_TEXT = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent "
    "notice popup modal newsletter subscribe share sharing social sidebar menu nav navbar navigation breadcrumb "
    "breadcrumbs footer related comment comments disqus".split()
)
LAYOUT = set(
    "area articles bar block body bottom box button buttons container content footer form header icons inner item items "
    "left links list main media outer panel posts right row section site slot stories thread top unit widget wrap "
    "wrapper".split()
)
# A form with one of these, or with several paragraphs, holds the page and not just fields.
LANDMARKS = {"article", "main", "h1", "nav", "header", "footer"}
BLOCKS = {
    "address", "article", "blockquote", "body", "center", "dd", "details", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "li", "main", "ol", "p",
    "pre", "section", "summary", "table", "tbody", "tfoot", "thead", "tr", "ul",
}
SPACES = {"br", "td", "th", "option", "img", "wbr"}
MIX = np.uint64(0x9E3779B97F4A7C15)
FAMILY_FACTORS = np.random.default_rng(11).integers(0, 2**63, 4, np.uint64) * np.uint64(2) + np.uint64(1)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


def _marks_other_than_text(names: str) -> bool:
    """Whether one of the class names and ids says that an element isn't part of the text."""
    for name in names.lower().split():
        words = {word for word in re.split(r"[_\W\d]+", name) if word}
        if words & NOT_TEXT and words <= NOT_TEXT | LAYOUT:
            return True
    return False


class _Blocks(HTMLParser):
    """Collects blocks of text, each with whether it stands in a main element."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[bool, str]] = []
        self._html = html
        self._unclosed: dict[str, bool] = {}
        self._parts: list[str] = []
        self._open_main: list[str] = []
        self._dropped, self._depth = "", 0  # the element being left out, and how many of its kind are open
        self._form: int | None = None  # blocks before the open form
        self._form_signs = 0

    def end_block(self) -> None:
        text = " ".join("".join(self._parts).split())
        self._parts = []
        if text:
            self.blocks.append((bool(self._open_main), text))

    def _is_dropped(self, tag: str, attributes: dict[str, str | None]) -> bool:
        if tag in DROPPED or tag == "header" and not self._open_main:
            return True
        if tag in ("html", "body", "form", *MAIN) and not self._open_main:
            return False
        names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
        return "hidden" in attributes or attributes.get("role") in DROPPED_ROLES or _marks_other_than_text(names)

    def _never_closed(self, tag: str) -> bool:
        if tag not in self._unclosed:
            count = lambda start: len(re.findall(rf"{start}{tag}\b", self._html, re.I))
            self._unclosed[tag] = count("<") > count("</")
        return self._unclosed[tag]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._form_signs += 2 * (tag in LANDMARKS) + (tag == "p")
        if self._dropped:
            starts_text = tag in MAIN and self._dropped in DROPPED and not self._open_main
            if tag == "body" or self._dropped == "p" and tag in BLOCKS or starts_text and self._never_closed(self._dropped):
                self._dropped = ""
            else:
                self._depth += tag == self._dropped
                return
        if tag in BLOCKS or tag == "form":
            self.end_block()
        elif tag in SPACES:
            self._parts.append(" ")
        if tag == "form" and self._form is None:
            self._form, self._form_signs = len(self.blocks), 0
        if tag not in VOID and self._is_dropped(tag, dict(attrs)):
            self._dropped, self._depth = tag, 1
        elif tag in MAIN:
            self._open_main.append(tag)

    def _end_form(self) -> None:
        self.end_block()
        if self._form is not None and self._form_signs < 2:
            del self.blocks[self._form :]
        self._form = None

    def handle_endtag(self, tag: str) -> None:
        if self._dropped:
            self._depth -= tag == self._dropped
            if not self._depth:
                self._dropped = ""
            return
        if tag == "form":
            self._end_form()
        elif tag in BLOCKS:
            self.end_block()
        elif tag in SPACES:
            self._parts.append(" ")
        if tag in self._open_main:
            while self._open_main.pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._dropped:
            self._parts.append(data)


def marked_blocks(html: str | None) -> list[tuple[bool, str]]:
    """The page's blocks of text, without menus and the like: (in a main element, text)."""
    if not isinstance(html, str):
        return []
    parser = _Blocks(html)
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


def main_blocks(blocks: list[tuple[bool, str]]) -> list[str]:
    """The blocks inside of main elements, unless those outside hold more running text."""
    inside, outside = ([text for marked, text in blocks if marked is side] for side in (True, False))
    words = lambda texts: sum(n for text in texts if (n := text.count(" ") + 1) >= RUN)
    return inside if inside and words(inside) >= words(outside) else outside


def text_blocks(html: str) -> list[str]:
    """The page's blocks of main text, as far as its own markup tells."""
    return main_blocks(marked_blocks(html))


def hash_runs(blocks: list[tuple[bool, str]]) -> list[np.ndarray]:
    """For each block the hashes of its runs of tokens, or one for a block shorter than a run."""
    tokens = [text.split(" ") for _, text in blocks]
    hashes = np.fromiter(map(xxh3_64_intdigest, chain.from_iterable(tokens)), np.uint64)
    runs = np.zeros(max(len(hashes) - RUN + 1, 0), np.uint64)
    for i in range(RUN):
        runs = (runs ^ (runs >> np.uint64(29))) * MIX + hashes[i : i + len(runs)]
    runs ^= runs >> np.uint64(32)
    found, first = [], 0
    for (_, text), own in zip(blocks, tokens):
        long_enough = len(own) >= RUN
        found.append(runs[first : first + len(own) - RUN + 1] if long_enough else np.array([xxh3_64_intdigest(text)], np.uint64))
        first += len(own)
    return found


def choose_runs(runs: np.ndarray) -> np.ndarray:
    """The smallest of each ``SPREAD`` neighbouring hashes, so that equal stretches choose alike."""
    if len(runs) <= SPREAD:
        return runs.min(keepdims=True)
    least, span = runs, 1
    while span < SPREAD:
        step = min(span, SPREAD - span)
        least, span = np.minimum(least[:-step], least[step:]), span + step
    return least[np.diff(least, prepend=~least[:1]) != 0]


def page_family(runs: np.ndarray) -> int:
    """A number that near copies of a page most likely share: four minima of its runs' hashes."""
    return hash(tuple(int((runs * factor).min()) for factor in FAMILY_FACTORS))


def near_runs(runs: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Runs at most ``SPREAD`` places from one of the ``shared`` ones."""
    near = np.convolve(np.isin(runs, shared), np.ones(2 * SPREAD + 1, np.int64))[SPREAD : SPREAD + len(runs)]
    return runs[near > 0]


def without_runs(blocks: list[tuple[bool, str]], shared: np.ndarray) -> list[tuple[bool, str]]:
    """``blocks`` without the tokens that ``shared`` runs cover."""
    kept = []
    for (marked, text), runs in zip(blocks, hash_runs(blocks)):
        starts = np.flatnonzero(np.isin(runs, shared))
        if len(starts):
            tokens = text.split(" ")
            gone = {i for start in starts.tolist() for i in range(start, start + RUN)}
            text = " ".join(token for i, token in enumerate(tokens) if i not in gone)
        if text:
            kept.append((marked, text))
    return kept


def _shared_runs(pages: DataFrame, near: bool) -> DataFrame:
    """Runs that many pages of a host share: host, shared (an array).

    With ``near``, all runs around those in the column ``shared`` are counted, else chosen
    ones of all pages. Near copies of a page count once.
    """

    def list_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            all_runs, of_page = [np.zeros(0, np.uint64)], []
            for host, html, shared in batch.itertuples(index=False):
                found = hash_runs(marked_blocks(html))
                if not found:
                    continue
                family = page_family(np.concatenate(found))
                if near:
                    known = np.asarray(shared, np.int64).view(np.uint64)
                    found = [near_runs(runs, known) for runs in found]
                else:
                    found = [choose_runs(runs) for runs in found]
                runs = np.append(np.unique(np.concatenate(found)), np.uint64(0))  # 0 stands for the page itself
                all_runs.append(runs)
                of_page.append((host, family, len(runs)))
            hosts, families, sizes = np.array(of_page, np.int64).reshape(-1, 3).T
            runs = np.concatenate(all_runs).view(np.int64)
            yield pd.DataFrame({"host": np.repeat(hosts, sizes), "run": runs, "family": np.repeat(families, sizes)})

    runs = pages.select("host", "html", "shared").mapInPandas(list_runs, "host long, run long, family long")
    counts = stage(
        runs.groupBy("host", "run").agg(F.count_distinct("family").alias("n")).where(F.col("n") >= LEAST_PAGES), "runs"
    )
    all_pages = counts.where("run = 0").select("host", F.col("n").alias("pages"))
    often = counts.where("run != 0").join(all_pages, "host").where(F.col("n") >= LEAST_SHARE * F.col("pages"))
    return stage(often.groupBy("host").agg(F.collect_list("run").alias("shared")), "shared-runs")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) as page_id, url and text, its blocks parted by a blank line.

    Boilerplate are runs of ``RUN`` tokens on half of a host's pages and on three at least. Shared
    stretches of ``RUN + SPREAD - 1`` tokens are always found, and so are blocks shared as a whole. A page without html or without text gets an empty
    text. All columns may hold nulls and rows may repeat; pages without a url are compared with
    each other.
    """
    name = F.regexp_extract(F.lower("url"), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    pages = pages.select("page_id", "url", "html", F.xxhash64(F.coalesce(name, F.lit(""))).alias("host"))
    shared = _shared_runs(pages.withColumn("shared", F.lit(None).cast("array<long>")), near=False)
    if not shared.isEmpty():
        shared = _shared_runs(pages.join(shared, "host"), near=True)

    def clean(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = []
            for html, runs in zip(batch["html"], batch["shared"]):
                blocks = marked_blocks(html)
                if runs is not None:
                    blocks = without_runs(blocks, np.asarray(runs, np.int64).view(np.uint64))
                texts.append("\n\n".join(main_blocks(blocks)))
            yield batch[["page_id", "url"]].assign(text=texts)

    keys = {"page_id": F.col("page_id").cast("string")}  # pandas would turn numbers beside nulls into fractions
    cleaned = pages.join(shared, "host", "left").withColumns(keys).select("page_id", "url", "html", "shared")
    texts = cleaned.mapInPandas(clean, "page_id string, url string, text string")
    return texts.withColumn("page_id", F.col("page_id").cast(pages.schema["page_id"].dataType))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars."""
    return extract_main_text(read_table(spark, tables, "pages")).withColumn("n_chars", F.length("text").cast("long"))
