"""Main text of web pages by text-to-tag ratios.

The standard library's parser streams a page's tags and text.  Block elements
cut the text into lines, and each line gets the ratio of its characters to its
tags.  The ratios are smoothed with a Gaussian; lines above one standard
deviation form the content cluster, and the deepest element that holds all of
them is the content region.  All of the region's lines are returned, so short
paragraphs of an article stay.  Links and copyright notices don't widen it.

Elements that are never part of an article (scripts, menus, forms, ...) are
skipped by tag, role or class name before any ratio is taken.  A null or empty
page gives an empty text.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.common import map_columns, table

#: Elements that nest lines and can be a content region.
CONTAINERS = frozenset("html body main article section div table ul ol dl blockquote center details".split())
#: Elements whose content is not part of an article.
SKIPPED = frozenset("head script style noscript template nav footer aside form button select textarea iframe svg "
                    "object menu dialog".split())
#: Other elements that start and end a line.
LINES = frozenset("p h1 h2 h3 h4 h5 h6 li tr td th dt dd pre figure figcaption address hr caption header fieldset "
                  "summary title legend option".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Words in class names, ids and roles that mark what surrounds an article.
AROUND = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary "
                   "contentinfo cookie cookies disqus footer form header masthead menu modal nav navbar navigation "
                   "newsletter notice popup promo promotion related replies search share sharing sidebar social "
                   "sponsor sponsored subscribe toolbar widget".split())
#: Stands for the region of a page without one element around its content.
WHOLE_PAGE = -1
_NAME = re.compile(r"[a-z]+")
_LAYOUT = frozenset(("has", "with", "no", "without"))

#: Lines and elements with a larger share of their text in links surround an article.
LINKED_SHARE = 0.8
_NOTICE = re.compile(r"(copyright )?(©|\(c\) ?\d{4})", re.IGNORECASE)


def _surrounds(tag: str, attrs: dict[str, str | None], in_article: bool) -> bool:
    if tag in SKIPPED or "hidden" in attrs or tag == "header" and not in_article:
        return True
    if tag in ("html", "body", "main", "article"):
        return False
    names = f"{attrs.get('class') or ''} {attrs.get('id') or ''} {attrs.get('role') or ''}".split()
    parts = [_NAME.findall(re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower()) for name in names]
    return any(p and p[0] not in _LAYOUT and (p[0] in AROUND or p[-1] in AROUND) for p in parts)


class PageLines(HTMLParser):
    """Cuts a page into lines: (text, tags, characters in links, open elements, heading)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, tuple[int, ...], bool]] = []
        self.open: list[tuple[str, int]] = []  # tag and element number, of containers and skipped elements
        self.skipped: list[int] = []           # depths in ``open`` at which skipping began
        self.kinds: dict[int, str] = {}
        self.text: list[str] = []
        self.tags = self.linked = self.links = 0
        self.heading = False

    def end_line(self) -> None:
        if line := " ".join("".join(self.text).split()):
            self.lines.append((line, self.tags, self.linked, tuple(n for _, n in self.open), self.heading))
            self.tags = 0
        self.text.clear()
        self.linked, self.heading = 0, False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            self._close("head")
        if tag in CONTAINERS or tag in LINES or tag in SKIPPED:
            self.end_line()
        self.tags += 1
        if tag == "br":
            self.text.append(" ")
        elif tag == "a":
            self.links = 1
        elif tag == "h1":
            self.heading = True
        if tag in VOID:
            return
        around = _surrounds(tag, dict(attrs), any(t in ("article", "main") for t, _ in self.open))
        if around or tag in CONTAINERS or tag in SKIPPED or tag == "header":
            self.kinds[len(self.kinds)] = tag
            self.open.append((tag, len(self.kinds) - 1))
            if around:
                if tag not in CONTAINERS and tag not in LINES:
                    self.end_line()
                self.skipped.append(len(self.open))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "iframe", "script"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in CONTAINERS or tag in LINES or tag in SKIPPED:
            self.end_line()
        elif tag == "a":
            self.links = 0
        self._close(tag)

    def _close(self, tag: str) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                if self.skipped and self.skipped[0] > at:
                    self.text.clear()
                del self.open[at:]
                self.skipped = [depth for depth in self.skipped if depth <= at]
                return

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.text.append(data)
            self.linked += self.links * len(data.strip())


def smoothed(ratios: np.ndarray, radius: int = 2) -> np.ndarray:
    """Ratios under a Gaussian of standard deviation ``radius`` / 2."""
    steps = np.arange(-radius, radius + 1)
    weights = np.exp(-0.5 * (steps / (radius / 2)) ** 2)
    padded = np.pad(ratios, radius, mode="edge")
    return np.convolve(padded, weights / weights.sum(), mode="valid")


def main_text(html: str | None) -> str:
    """The article of a page, its lines joined by single spaces."""
    page = PageLines()
    page.feed(html or "")
    page.close()
    page.end_line()
    lines = page.lines
    for kind in ("article", "main"):
        marked = [x for x in lines if any(page.kinds[n] == kind for n in x[3])]
        if marked:
            lines = marked
            break
    else:
        kind = ""
        lines = [x for x in lines if not _NOTICE.match(x[0])] or lines
    if not lines:
        return ""
    ratios = smoothed(np.array([len(text) / max(tags, 1) for text, tags, *_ in lines]))
    content = ratios >= min(ratios.std(), ratios.max())
    cluster = [x for x, chosen in zip(lines, content) if chosen]
    cluster = [x for x in cluster if x[2] <= LINKED_SHARE * len(x[0])] or cluster
    region = WHOLE_PAGE
    for n in sorted(set(cluster[0][3]).intersection(*(x[3] for x in cluster))):
        region = n
        if page.kinds[n] == kind:  # a marked article is not narrowed further: its title may stand beside its body
            break
    return " ".join(text for text, *_ in _region_lines(lines, region))


def _region_lines(lines: list, region: int) -> list:
    """The region's lines, and a title right before them, without lists of links."""
    inside = [i for i, x in enumerate(lines) if region == WHOLE_PAGE or region in x[3]]
    if inside[0] and lines[inside[0] - 1][4]:
        inside.insert(0, inside[0] - 1)
    sizes: dict[int, list[int]] = {}
    for i in inside:
        text, _, linked, elements, _ = lines[i]
        for n in elements:
            if n > region:
                size = sizes.setdefault(n, [0, 0, 0])
                size[0] += len(text)
                size[1] += linked
                size[2] += 1
    menus = {n for n, (size, linked, count) in sizes.items() if count > 1 and linked > LINKED_SHARE * size}
    return [lines[i] for i in inside if not menus.intersection(lines[i][3])]


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page."""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())])

    def start():
        def work(ids, urls, htmls):
            texts = [main_text(h) for h in htmls]
            return {"page_id": ids, "url": urls, "text": texts, "n_chars": [len(t) for t in texts]}

        return work

    return map_columns(pages.select(F.col("page_id").cast("bigint"), "url", "html"), schema, start)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract(table(spark, data_dir, "pages"))
