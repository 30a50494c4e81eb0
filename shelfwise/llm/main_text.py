"""Main text of web pages.

The standard library's parser streams a page's events into lines, one for each block
of text, with the number of tags inside it.  Every line's ratio of text to tags is
smoothed over its neighbours with a Gaussian, and lines above the threshold form the
content clusters.  The clusters decide which parts of the page are its article; all
text of these parts is kept, short lines too, except what is marked as page furniture.
Names that only furniture has always count; names that may be an article's topic, as
"related-work", count only where there is little text for the tags.  Where several sections of one kind side by side hold content, their siblings belong to it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.words import slices

# Elements that hold no article text, whatever is in them.
FURNITURE = frozenset("""head title script style noscript template nav footer aside form button select textarea iframe
    object svg canvas audio video dialog menu""".split())
# Elements that begin a new line of text.
BLOCKS = frozenset("""address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2
    h3 h4 h5 h6 header hr html li main ol p pre section summary table tbody td tfoot th thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Names that authors give to furniture in class and id, and roles that say the same.
FURNITURE_NAMES = frozenset("""ad ads advert advertisement adverts breadcrumb breadcrumbs comment comments consent cookie
    cookies disqus footer gdpr masthead modal nav navbar navigation newsletter pagination popup promo replies respond
    share sharing sidebar sponsor sponsored subscribe toolbar widget""".split())
# Names that can also come from the topic of an article's section.
TOPIC_NAMES = frozenset("""alert banner disclaimer header menu notice notices notification promotion recommended related
    social""".split())
FURNITURE_ROLES = frozenset("alert banner complementary contentinfo dialog form menu navigation search".split())
PARTS = frozenset(("article", "main"))
SIGMA, REACH = 1.0, 2       # of the Gaussian, in lines
SHORT = 25                  # characters per tag of a short line; ratios count by their logarithm above it
SPARSE = 40                 # characters per tag below which an article's section with a topic's name is furniture


class Line(NamedTuple):
    text: str
    tags: int
    part: int       # the article or main element around it, else the element it stands in
    marked: bool    # whether ``part`` is an article or main element
    named: int      # the outermost element around it in the article that has a topic's name, or 0


class Section(NamedTuple):
    parent: int     # the section around it
    tag: str
    name: str       # its class


class Open(NamedTuple):
    tag: str
    number: int
    skip: bool
    part: int
    marked: bool
    named: int


def is_furniture(tag: str, attributes: dict[str, str | None]) -> bool:
    """Whether an element is page furniture by its tag or role."""
    return tag in FURNITURE or "hidden" in attributes or (attributes.get("role") or "").lower() in FURNITURE_ROLES


def furniture_names(tag: str, attributes: dict[str, str | None]) -> set[str]:
    """What an element's class and id say that it is, as far as that can be furniture.

    Headings are never judged: their names are often made from their text.  An article or
    main element is judged by whole names only, as parts of these describe its layout.
    """
    if tag in ("html", "body") or tag in HEADINGS:
        return set()
    names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".lower().split()
    if tag in PARTS:
        return FURNITURE_NAMES & set(names)
    # The first or last part of a name says what the element is: "ad-slot", "site-footer".
    ends = {part for name in names for part in (re.split(r"[-_]+", name)[0], re.split(r"[-_]+", name)[-1])
            if not re.match(r"(has|no|with|without)[-_]", name)}
    return ends & (FURNITURE_NAMES | TOPIC_NAMES)


class LineParser(HTMLParser):
    """Collects a page's lines of text outside furniture."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[Open] = []
        self.lines: list[Line] = []
        self.sections: dict[int, Section] = {}      # outside articles, in order of their start
        self.around: dict[int, int] = {}            # the element around each article or main element
        self.text: list[str] = []
        self.tags = self.number = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            top = self.open[-1] if self.open else Open("", 0, False, 0, False, 0)
            self.lines.append(Line(text, self.tags, top.part, top.marked, top.named))
        self.text, self.tags = [], 0

    def leave(self, depth: int) -> None:
        self.end_line()
        del self.open[depth:]

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.text.append(" ")
        if tag in VOID and tag not in BLOCKS:
            self.tags += 1
            return
        if tag in BLOCKS or tag in FURNITURE:
            self.end_line()
            # A block ends an open paragraph, and an item ends the item before it.
            for depth in range(len(self.open) - 1, -1, -1):
                name = self.open[depth].tag
                if name == "p" or name == tag and tag in ("li", "dt", "dd", "td", "th", "tr") or name == "head" and tag == "body":
                    self.leave(depth)
                    break
                if name in BLOCKS or name in FURNITURE:
                    break
        self.tags += 1
        if tag in VOID:
            return
        inside = self.open[-1] if self.open else None
        self.number += 1
        skip = bool(inside and inside.skip) or is_furniture(tag, dict(attrs))
        named = inside.named if inside else 0
        names = set() if skip else furniture_names(tag, dict(attrs))
        if names & FURNITURE_NAMES or names and not (inside and inside.marked):
            skip = True
        elif names:     # in an article such a name alone does not tell; the text inside decides later
            named = named or self.number
        if tag == "header":         # of an article only its headings are text
            skip = skip or not (inside and inside.marked)
        elif inside and not skip and tag not in HEADINGS:
            skip = inside.tag == "header"
        if tag in PARTS:
            part, marked = self.number, True
            self.around[part] = inside.number if inside else 0
        elif inside and (inside.marked or tag not in ("body", "div", "section", "td")):
            part, marked = inside.part, inside.marked
        else:
            part, marked = self.number, False
            self.sections[part] = Section(inside.part if inside else 0, tag, dict(attrs).get("class") or "")
        self.open.append(Open(tag, self.number, skip, part, marked, named))

    def handle_startendtag(self, tag, attrs):
        # As in browsers, the slash means nothing on an element that can have content.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth].tag == tag:
                if tag in BLOCKS or tag in FURNITURE or any(e.tag in BLOCKS for e in self.open[depth:]):
                    self.leave(depth)
                else:
                    del self.open[depth:]
                return
            if self.open[depth].tag in BLOCKS and tag not in BLOCKS and tag not in FURNITURE:
                return      # a stray end of an inline element closes no block

    def handle_data(self, data):
        if not (self.open and (self.open[-1].skip or self.open[-1].tag == "header")):
            self.text.append(data)


def without_sparse(lines: list[Line]) -> list[Line]:
    """Drop an article's elements that have a topic's name and hold little text for their tags."""
    sizes: dict[int, list[int]] = {}
    for line in lines:
        size = sizes.setdefault(line.named, [0, 0])
        size[0] += len(line.text)
        size[1] += max(1, line.tags)
    return [line for line in lines if not line.named or sizes[line.named][0] >= SPARSE * sizes[line.named][1]]


def content_lines(lines: list[Line]) -> np.ndarray:
    """Whether each line is in a content cluster: its smoothed text-to-tag ratio reaches the threshold.

    The threshold is the standard deviation.  Ratios count by their logarithm, so that one
    very long line cannot raise it above normal text.
    """
    ratio = np.log1p(np.array([len(line.text) / max(1, line.tags) for line in lines], dtype=float) / SHORT)
    steps = np.arange(-REACH, REACH + 1)
    kernel = np.exp(-steps**2 / (2 * SIGMA**2))
    near = np.convolve(ratio, kernel, mode="full")[REACH:REACH + len(ratio)]
    near /= np.convolve(np.ones(len(ratio)), kernel, mode="full")[REACH:REACH + len(ratio)]
    return near >= min(near.std(), near.max())


def with_siblings(parts: set[int], sections: dict[int, Section]) -> set[int]:
    """Add the sections without content that have two or more siblings of their kind with content."""
    holding = set()
    for part in parts:
        while part in sections and part not in holding:
            holding.add(part)
            part = sections[part].parent
    kinds = Counter(sections[part] for part in holding)
    added: set[int] = set()
    for part, section in sections.items():
        if part not in holding and (kinds[section] >= 2 or section.parent in added):
            added.add(part)
    return parts | added


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in order, one per line; empty if there is none."""
    parser = LineParser()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    lines = without_sparse(parser.lines)
    if not lines:
        return ""
    content = content_lines(lines)
    marked = any(line.marked for line in lines)
    parts = {line.part for line, good in zip(lines, content) if good and line.marked == marked}
    if not parts:       # the marked part is too thin to stand out
        parts = {line.part for line in lines if line.marked}
    if marked:          # articles beside one with content belong to it, however short
        beside = {parser.around[part] for part in parts}
        parts |= {part for part, around in parser.around.items() if around in beside}
    else:
        parts = with_siblings(parts, parser.sections)
    return "\n".join(line.text for line in lines if line.part in parts)


def extract(pages: DataFrame) -> DataFrame:
    """Rows (page_id, url, text, n_chars), one per row of ``pages`` (page_id, url, html).

    A null or empty page, or one without an article, has an empty text.  Inside a block
    any white space becomes one space.  Broken markup is read as far as it goes.
    """
    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [main_text(page.as_py()) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                              pa.array([len(t) for t in texts], pa.int64())],
                                             names=["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", "html").mapInArrow(
        extracted, "page_id bigint, url string, text string, n_chars bigint")
