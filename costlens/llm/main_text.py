"""The main text of web pages: the article without what surrounds it.

The page is read as a stream of parser events and cut into lines, one for each block of text. A line's score is its
text outside links for each tag in it; Gaussian smoothing lets a short paragraph share in its neighbours' scores. Lines are
grouped by the page region that they stand in, and regions that reach the threshold, one standard
deviation, are content. A region is kept whole, so no short line of an article is lost. Scripts, forms, menus,
adverts, notices and reader comments are known by their elements, names and roles, and score nothing.

Defined results for odd input: a null or empty page, and one without text outside its menus, gives an empty text. Broken
markup is read as browsers do: blocks left open end where the next one starts. White space includes non-breaking spaces.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements whose text is never shown as text, and those that surround articles.
UNSEEN = {"script", "style", "title", "noscript", "template", "iframe", "object", "svg", "math", "audio", "video", "canvas"}
AROUND = {"nav", "aside", "footer", "form", "button", "select", "textarea", "dialog", "menu"}
LANDMARKS = {"article", "main"}
REGIONS = LANDMARKS | {"body", "section", "div", "td", "header", "blockquote", "figure", "details"}
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike "
             "strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Words in an element's id, class or role that tell what it is for.
_NAMES = set("ad ads advert advertisement adverts advertising sponsor sponsored promo promotion cookie cookies consent gdpr notice popup modal "
             "newsletter subscribe subscription nav navbar navigation menu breadcrumb breadcrumbs sidebar footer masthead banner comment comments "
             "disqus respond share sharing social related recommended recommendations pagination pager search login signup toolbar "
             "complementary contentinfo alert dialog".split())
#: Parts of a page that may hold articles of their own.
_OTHERS = set("comment comments disqus respond related recommended recommendations".split())
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_KERNEL = np.exp(-np.arange(-3, 4) ** 2 / 2)
_KERNEL /= _KERNEL.sum()


class _Lines(HTMLParser):
    """Cuts a page into lines and notes the region and the surroundings of each."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, float, int, tuple[int, ...]]] = []
        self.open: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]  # tag, number, region, aside
        self.counts: dict[str, int] = {}
        self.landmarks: set[int] = set()
        self.holding: set[int] = set()  # numbers of elements around a landmark
        self.others: set[int] = set()  # numbers of elements that are never part of the main text
        self.number = self.tags = self.linked = self.links = 0
        self.text: list[str] = []

    def _end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            region = next((e[1] for e in self.open if e[1] in self.landmarks), None)
            if region is None:
                region = next(e[1] for e in reversed(self.open) if e[2] or not e[0])
            aside = tuple(e[1] for e in self.open if e[3])
            self.lines.append((text, max(0, len(text) - self.linked) / max(1, self.tags), region, aside))
        self.text, self.tags, self.linked = [], 0, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE and tag != "br":
            self._end_line()
            if self.open[-1][0] in ("p", "li") and tag not in INLINE:
                self._close(self.open[-1][0])
        self.tags += 1
        self.links += tag == "a"
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        given = dict(attrs)
        named = {w.lower() for key in ("id", "class", "role") for w in _WORD.findall(given.get(key) or "")}
        hidden = "hidden" in given or given.get("aria-hidden") == "true" or "display:none" in (given.get("style") or "").replace(" ", "")
        inside = any(e[1] in self.landmarks for e in self.open)
        aside = tag in AROUND or tag in UNSEEN or hidden or tag == "header" and not inside
        aside |= tag not in ("html", "body") and bool(named & _NAMES) and not named & {"has", "with", "no"}
        if not (aside or tag in REGIONS):
            return
        self.number += 1
        if tag in LANDMARKS and not aside:
            if tag == "article" or not inside:
                self.landmarks.add(self.number)
            # What holds the first article isn't beside it, whatever its name says.
            if not inside:
                self.holding.update(e[1] for e in self.open if e[3] and e[1] not in self.others)
        if tag in AROUND or tag in UNSEEN or named & _OTHERS:
            self.others.add(self.number)
        self.open.append((tag, self.number, tag in REGIONS, aside))
        self.counts[tag] = self.counts.get(tag, 0) + 1

    def _close(self, tag: str) -> None:
        while self.counts.get(tag):
            top = self.open.pop()[0]
            self.counts[top] -= 1
            if top == tag:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_line()
        self.links = max(0, self.links - (tag == "a"))
        self._close(tag)

    def handle_data(self, data: str) -> None:
        self.text.append(data)
        if self.links:
            self.linked += len(data)


def main_text(html: str | None) -> str:
    """The text of the content regions of ``html``, its blocks joined by one space."""
    page = _Lines()
    page.feed(html or "")
    page.close()
    page._end_line()
    shown = [page.holding.issuperset(aside) for _, _, _, aside in page.lines]
    if not any(shown):
        return ""
    score = np.array([line[1] for line in page.lines]) * shown
    smooth = np.convolve(np.pad(score, 3), _KERNEL, "valid") * (score > 0)  # links alone are never content
    lines = [(text, region, value) for (text, _, region, _), value, seen in zip(page.lines, smooth, shown) if seen]
    peaks: dict[int, float] = {}
    sizes: dict[int, int] = {}
    for text, region, value in lines:
        peaks[region] = max(peaks.get(region, 0.0), value)
        sizes[region] = sizes.get(region, 0) + len(text)
    content = {region for region, peak in peaks.items() if peak and peak >= smooth.std()}
    if content and max(content, key=sizes.get) in page.landmarks:
        content &= page.landmarks
    return " ".join(text for text, region, _ in lines if region in content)


def _main_texts(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def main_text_of(html: Column) -> Column:
    """:func:`main_text` of a column, run on Arrow batches."""
    return F.pandas_udf(_main_texts, "string")(html)


def extracted_pages(spark: SparkSession, path: str) -> DataFrame:
    """The main text of every page stored under ``path``."""
    pages = spark.read.parquet(f"{path}/pages.parquet")
    return pages.select("page_id", "url", main_text_of(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
