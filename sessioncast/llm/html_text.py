"""Main text of web pages.

A page is read as a stream of parser events and cut into blocks (paragraphs,
headings, list items and the like).  Menus, adverts, comments and other parts
that tags, roles or class names declare not to be content count as empty; names
don't count on elements that wrap the article, such as "no-sidebar".  Comments never wrap it, however long they are.  The ratio
of text to tags of each block is smoothed with a Gaussian over its
neighbours, and the blocks above a threshold form the content regions.  The
article and main elements are returned if they hold most text of these regions,
otherwise the smallest element that holds all of them, with all blocks, however short.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessioncast.llm.words import small_batches
from sessioncast.sources.tables import read_table

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark math q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr img".split()
)
_CONTAINERS = {"html", "body", "div", "article", "main", "section", "td", "center"}
# Elements that never hold article text.
_SKIPPED = set(
    "head script style noscript template nav header footer aside form button select textarea iframe object svg "
    "canvas audio video dialog menu".split()
)
_SKIPPED_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert", "alertdialog", "menu", "menubar"}
# Words of class names and ids that mark parts other than the article.
_SKIPPED_NAMES = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent "
    "gdpr notice newsletter subscribe subscription signup popup modal overlay comment comments respond disqus sidebar "
    "menu nav navbar navigation breadcrumb breadcrumbs footer header masthead share sharing social related pagination "
    "pager widget toolbar skip login".split()
)
# Of these, the names of reader comments, which can be longer than the article, and words that make them a remark about the element.
_COMMENT_NAMES = {"comment", "comments", "respond", "disqus"}
_ABOUT = {"no", "with", "without", "has", "open", "closed", "enabled", "disabled"}
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
SHARE = 0.5  # part of the content regions' text that article and main elements must exceed
_KERNEL = np.exp(-0.5 * np.arange(-2, 3) ** 2)


def element_names(attributes: dict) -> list[set[str]]:
    """The words of each class name and of the id."""
    if "class" not in attributes and "id" not in attributes:
        return []
    names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split()
    return [{word.lower() for word in _NAME.findall(name)} for name in names]


class PageBlocks(HTMLParser):
    """Collects blocks as (text, tags, path of open containers, is boilerplate, is all links, open parts named like boilerplate).

    Without ``judged`` only the texts, the title and the links are collected, which takes half the time.
    """

    def __init__(self, judged: bool = True):
        super().__init__(convert_charrefs=True)
        self.judged = judged
        self.blocks: list[tuple[str, int, tuple[int, ...], bool, bool, tuple[int, ...]]] = []
        self.open: list[tuple[str, bool, int, int]] = []  # (tag, starts a skipped part, container number or 0, number if named like boilerplate or 0)
        self.skipped = self.numbered = self.tags = 0
        self.articles: set[int] = set()  # container numbers of article and main elements
        self.text: list[str] = []
        self.plain = False  # the open block has text outside links
        self.title = ""
        self.links: list[str] = []

    def updatepos(self, i: int, j: int) -> int:
        return j  # lines needn't be counted, as no position is ever asked for

    def flush(self) -> None:
        if not self.text:
            return
        text = " ".join("".join(self.text).split())
        if text:
            path = tuple(number for _, _, number, _ in self.open if number) if self.judged else ()
            named = tuple(number for *_, number in self.open if number) if self.judged else ()
            if self.open and self.open[-1][0] == "title" and not self.title:
                self.title = text
            self.blocks.append((text, self.tags, path, self.skipped > 0, not self.plain, named))
            self.tags = 0
        self.text = []
        self.plain = False

    def _is_skipped(self, tag: str, attributes: dict, names: list[set[str]]) -> bool:
        if tag not in ("html", "body", "main") and any(_COMMENT_NAMES & words and not _ABOUT & words for words in names):
            return True
        if tag in ("html", "body", "article", "main"):
            return False
        if tag in _SKIPPED:
            # An article's own header holds its headline.
            return tag != "header" or not any(t in ("article", "main") for t, *_ in self.open)
        return (attributes.get("role") or "").lower() in _SKIPPED_ROLES or "hidden" in attributes

    def _is_named(self, tag: str, names: list[set[str]]) -> bool:
        if tag in ("html", "body", "article", "main", "header"):
            return False
        return any(_SKIPPED_NAMES & words for words in names)

    def _close(self, depth: int) -> None:
        if self.skipped:
            self.skipped -= sum(skips for _, skips, *_ in self.open[depth:])
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.tags += 1
        if tag == "br":
            self.text.append(" ")
            return
        attributes = dict(attrs)
        if tag == "a" and attributes.get("href"):
            self.links.append(attributes["href"])
        if tag not in _INLINE:
            self.flush()
            for depth in range(len(self.open) - 1, -1, -1):  # a new block ends an open paragraph or item
                name = self.open[depth][0]
                if name == "p" or (name == tag and tag in ("li", "dt", "dd", "option", "tr", "td", "th")):
                    self._close(depth)
                    break
                if name not in _INLINE:
                    break
        if tag not in _VOID and not self.judged:
            self.open.append((tag, False, 0, 0))
        elif tag not in _VOID:
            names = element_names(attributes)
            skips = self._is_skipped(tag, attributes, names)
            self.numbered += 1
            if tag in ("article", "main"):
                self.articles.add(self.numbered)
            named = self._is_named(tag, names)
            self.open.append((tag, skips, self.numbered if tag in _CONTAINERS else 0, self.numbered if named else 0))
            self.skipped += skips

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        # Outside SVG and MathML, a slash at the end of a start tag has no meaning.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in _INLINE:
            self.flush()
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                self._close(depth)
                break
            if tag in _INLINE and self.open[depth][0] not in _INLINE:
                break  # a stray inline end tag doesn't close blocks

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][0] in ("script", "style")):
            self.text.append(data)
            self.plain = self.plain or not self.judged or not (data.isspace() or self._in_link())

    def _in_link(self) -> bool:
        for tag, *_ in reversed(self.open):
            if tag == "a" or tag not in _INLINE:
                return tag == "a"
        return False


def parse_page(html: str | None, judged: bool = True) -> PageBlocks:
    page = PageBlocks(judged)
    page.feed(html or "")
    page.close()
    page.flush()
    return page


def wrapping_parts(page: PageBlocks) -> set[int]:
    """Parts named like boilerplate that hold most of the page's text, or else the longest article or main element.

    Text in a part within a part counts for the inner one, so a long list of comments isn't taken for a wrapper.
    Nor is a part inside an article, or a single block beside one, such as a long advert.
    """
    articles: Counter = Counter()
    parts: Counter = Counter()
    blocks: Counter = Counter()
    around: dict[int, tuple[int, ...]] = {}  # the named parts that an article or part lies in
    for text, _, path, skipped, _, named in page.blocks:
        if skipped:
            continue
        article = next((number for number in path if number in page.articles), 0)
        part = named[-1] if named else 0
        if article and part < article:
            articles[article] += len(text)
            around[article] = named
        if article and part > article:
            part = 0
        parts[part] += len(text)
        blocks[part] += 1
        around.setdefault(part, named)
    for part, size in parts.items():
        if part and size > parts.total() / 2 and (blocks[part] > 1 or not articles):
            return set(around[part])
    return {number for article, _ in articles.most_common(1) for number in around[article]}


def content_blocks(page: PageBlocks) -> list[str]:
    """Texts of the article's blocks, in page order."""
    wrapping = wrapping_parts(page)
    blocks = [(text, tags, path, skipped or not wrapping.issuperset(named), links) for text, tags, path, skipped, links, named in page.blocks]
    ratio = np.array([0.0 if skipped else len(text) / max(tags, 1) for text, tags, _, skipped, _ in blocks])
    if not ratio.any():
        return []
    weights = np.convolve(np.ones(len(ratio)), _KERNEL, "full")[2:-2]
    smooth = np.convolve(ratio, _KERNEL, "full")[2:-2] / weights
    # The lower of spread and mean, so that pages of even paragraphs pass as a whole.
    region = (smooth >= min(smooth.std(), smooth.mean())) & (ratio > 0)
    chosen = [(len(text), path) for (text, _, path, _, links), near in zip(blocks, region) if near and not links]
    total = sum(size for size, _ in chosen)
    if sum(size for size, path in chosen if not page.articles.isdisjoint(path)) > SHARE * total:
        wanted = page.articles
    else:
        wanted = set(os.path.commonprefix([path for _, path in chosen])[-1:])
    return [text for text, _, path, skipped, _ in blocks if not skipped and (not wanted or not wanted.isdisjoint(path))]


def main_text(html: str | None) -> str:
    """The article of a page: white space in a block is one space, blocks are joined by an empty line."""
    return "\n\n".join(content_blocks(parse_page(html)))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of ``html`` (empty for null or without content); a column named text is replaced."""
    small_batches(pages)
    return pages.withColumn("text", F.pandas_udf(lambda htmls: pd.Series([main_text(h) for h in htmls], dtype=object), "string")("html"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page: page_id, url, text and its length in characters."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
