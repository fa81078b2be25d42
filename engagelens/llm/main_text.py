"""Main text of web pages: what a reader came for, without the page around it.

The standard library's streaming parser turns a page into lines, one for each block
element.  Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
reader comments are left out by element, role and class; a role or class around an article does not
remove it.  What remains is grouped into regions (articles, sections, divisions, lists and tables, also
inside an article).  Each line has a text-to-tag ratio; a region's ratios are smoothed with a Gaussian, and a
threshold on them separates text from lists of short links.  A region is left out only if its ratios stay below
the threshold and it is mostly links, so headings, short texts and lists of sources stay.  The scale is
logarithmic: one very long paragraph doesn't raise the threshold beyond all others.

A null or empty page, and a page without text, has the empty text.  A page is parsed whole, however long.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelens.llm.texts import read_table

# Elements that are never main text.
LEFT_OUT = frozenset("""
    aside button canvas datalist dialog footer form head iframe menu nav noscript object script select
    style svg template textarea title
""".split())
# Names in class, id or role that mark such parts, alone or joined with each other and with PLAIN words.
MARKS = frozenset("""
    ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies disqus footer menu modal nav navbar navigation newsletter notice popup promo
    related respond search share sharing sidebar social sponsored subscribe toolbar widget
""".split())
PLAIN = frozenset("""
    area bar block body box button buttons container form icons inner item items links list main menu page posts
    primary secondary section site slot wrap wrapper
""".split())
BLOCKS = frozenset("""
    address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4
    h5 h6 header hgroup hr html li main ol p pre section summary table tbody td tfoot th thead tr ul
""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
REGIONS = frozenset("article body div main ol section table td ul".split())
ARTICLES = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BY_NAME, BY_ELEMENT = 1, 2  # why an element is left out
SIGMA = 1.0


@lru_cache(10_000)
def is_mark(name: str) -> bool:
    """``cookie-notice`` and ``nav-bar`` mark a part to leave out; ``has-sidebar`` does not."""
    words = set(re.split(r"[^a-z]+", name)) - {""}
    return bool(words & MARKS) and words <= MARKS | PLAIN


class PageLines(HTMLParser):
    """Collects lines as ``(text, tags, region, is a heading, linked characters)``."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, bool, int]] = []
        self.open: list[tuple[str, int, int, bool]] = [("", 0, 0, False)]  # element, left out, region, article
        self.text: list[str] = []
        self.tags = 0
        self.regions = 0
        self.in_link = False
        self.linked = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            tag, _, region, _ = self.open[-1]
            self.lines.append((text, self.tags, region, tag in HEADINGS, self.linked))
            self.tags = 0
        self.text = []
        self.in_link, self.linked = False, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
            for closes in ("p", "li" if tag == "li" else ""):
                if closes and self.open[-1][0] == closes:
                    self.open.pop()
        elif tag == "br":
            self.text.append(" ")
        elif tag == "a":
            self.in_link = True
        if tag in VOID:
            return
        _, out, region, article = self.open[-1]
        if out == BY_NAME and tag in ARTICLES and not article:
            out = 0
        marked = BY_ELEMENT * (tag in LEFT_OUT or tag == "header" and not article)
        if attrs and not marked and tag not in ("html", "body"):
            marked = BY_NAME * any(is_mark(word) for name, value in attrs if value and name in ("class", "id", "role")
                                   for word in value.lower().split())
        if tag not in BLOCKS and not marked:
            return
        if tag in REGIONS:
            self.regions += 1
            region = self.regions
        self.open.append((tag, max(out, marked), region, article or tag in ARTICLES and not marked))

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag == "a":
            self.in_link = False
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                self.end_line()
                del self.open[depth:]
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1][1]:
            self.text.append(data)
            if self.in_link:
                self.linked += len(data.strip())


def smooth(ratios: np.ndarray, sigma: float = SIGMA) -> np.ndarray:
    """``ratios`` averaged with Gaussian weights over their neighbours."""
    reach = int(np.ceil(3 * sigma))
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    total = np.convolve(np.ones(len(ratios)), weights)[reach:reach + len(ratios)]
    return np.convolve(ratios, weights)[reach:reach + len(ratios)] / total


def main_text(html: str | None) -> str:
    """The text blocks of the content regions, one per line."""
    page = PageLines()
    page.feed(html or "")
    page.close()
    page.end_line()
    lines = page.lines
    if not lines:
        return ""
    regions = np.array([line[2] for line in lines])
    ratios = np.log1p([len(line[0]) / max(1, line[1]) for line in lines])
    for region in set(regions.tolist()):  # a list of links next to an article gains nothing from it
        ratios[regions == region] = smooth(ratios[regions == region])
    content = set(regions[ratios >= min(ratios.std(), ratios.max())].tolist())
    unlinked: Counter[int] = Counter()
    for text, _, region, heading, linked in lines:
        unlinked[region] += len(text) if heading else len(text) - 2 * linked
    return "\n".join(line[0] for line in lines if line[2] in content or unlinked[line[2]] >= 0)


def extract(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the main text of column ``html`` in column ``text``."""

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None)

    return pages.withColumn(text, extracted(F.col(html)))


def main_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Main text and its length for every page."""
    pages = extract(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text").withColumn("n_chars", F.length("text").cast("long"))
