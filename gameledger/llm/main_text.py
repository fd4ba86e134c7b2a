"""Extract the main text of web pages by comparing neighbouring pages of a site.

Pages of a host are sorted by URL path, so neighbours tend to share a template.
Their lines of text are aligned by a longest common subsequence, and what both
have is template: menus, notices, footers.  The other lines are the page's own, and
the main text is where they stand.  The page's markup then settles what a single
neighbour cannot: an article with lines of its own is kept whole, even where another
page repeats some of them, and marked menus, adverts or comments are never main text.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape
from math import isqrt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gameledger.llm.common import NO_ID, own_id
from gameledger.llm.url_rules import host_of, path_of
from gameledger.session import staged

MAIN, WRAPPED, OPEN, ASIDE = "m", "w", "o", "a"
"""Where a line stands: in an article, in an article within a part whose name sounds
like a side part, in no marked place, in a marked side part."""

# A quote opens a value only behind "=", so a quote too many stays within its tag.  No
# part of the pattern gives characters back, which keeps broken pages linear.
_ATTRIBUTES = r"(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+"
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|noscript|template|textarea|select|svg|title)(?![^\s/>]){_ATTRIBUTES}(?:(?<=/)>|>.*?(?:</\1\s*>|\Z)|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.I | re.S,
)
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data dfn em font i img input kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
_ARTICLE = frozenset(("article", "main"))
_SIDE = frozenset("nav header footer aside form menu dialog button".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_LABEL = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_SIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent footer form header menu modal nav navbar navigation newsletter notice notices popup promo related share sharing sidebar social sponsored subscribe toolbar widget".split()
)
_LAYOUT_WORDS = frozenset("banner footer header menu modal nav navbar navigation sidebar toolbar widget".split())
"""Side words that frames around a whole page carry too, as in ``sidebar-left``."""
_ABOUT_OTHERS = frozenset("has with without no".split())
"""First words of names that tell what stands beside a part, as in ``has-sidebar``."""


def _side_of(tag: str, attributes: str, inside: str) -> str | None:
    """ASIDE for a marked side part, WRAPPED if an article in it may be the main text, else None."""
    if tag in _SIDE:
        return None if tag == "header" and inside in (MAIN, WRAPPED) else ASIDE
    if "=" not in attributes or tag in ("html", "body"):
        return None
    names = " ".join(a or b or c for a, b, c in _LABEL.findall(attributes)).lower().split()
    words = [re.split(r"[^a-z]+", name) for name in names]
    found = _SIDE_WORDS.intersection(w for name in words if name[0] not in _ABOUT_OTHERS for w in name)
    if not found:
        return None
    return WRAPPED if found <= _LAYOUT_WORDS else ASIDE


def page_lines(html: str) -> list[tuple[str, str]]:
    """The text blocks of a page, in order, with the place of each.

    Character references are decoded and white space in a block becomes one space.
    """
    lines: list[tuple[str, str]] = []
    parts: list[str] = []
    stack = [("", OPEN, False)]  # tag, place of its text, whether an article in it counts
    depth: Counter[str] = Counter()

    def close_line() -> None:
        if parts and (text := " ".join(unescape("".join(parts)).split())):
            lines.append((text, stack[-1][1]))
        parts.clear()

    def close_tag(tag: str) -> None:
        while depth[tag]:
            closed = stack.pop()[0]
            depth[closed] -= 1
            if closed == tag:
                return

    at = 0
    for token in _TOKEN.finditer(html):
        if token.start() > at:
            parts.append(html[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        _, place, may_hold = stack[-1]
        side = None if token[2] or (place == ASIDE and not may_hold) else _side_of(tag, token[4], place)
        if tag in _INLINE and not side:
            if tag == "br":
                parts.append(" ")
            elif token[2] and depth[tag]:
                close_line()
                close_tag(tag)
            continue
        close_line()
        if token[2]:
            close_tag(tag)
        elif tag not in _EMPTY and not token[4].endswith("/"):
            if side:
                entry = tag, ASIDE, side == WRAPPED and place in (OPEN, ASIDE)
            elif tag in _ARTICLE and place in (OPEN, ASIDE) and (place == OPEN or may_hold):
                entry = tag, MAIN if place == OPEN else WRAPPED, False
            elif tag not in ("p", "li", "dt", "dd", "tr", "td", "th", "option"):  # often left unclosed
                entry = tag, place, may_hold
            else:
                continue
            stack.append(entry)
            depth[tag] += 1
    if at < len(html):
        parts.append(html[at:])
    close_line()
    return lines


def shared_lines(own: list[str], other: list[str]) -> set[int]:
    """Places in ``own`` of a longest common subsequence with ``other``.

    A row has a bit for each line of ``other``, zero where the subsequence grows by
    that line, so one step of long integers compares a line with the whole other
    page.  Only some rows are kept; the way back computes those between them again.
    """
    wanted, copies = set(own), {}
    for k, line in enumerate(other):
        if line in wanted:
            copies[line] = copies.get(line, 0) | 1 << k
    full = (1 << len(other)) - 1

    def add(row: int, line: str) -> int:
        hits = row & copies.get(line, 0)
        return ((row + hits) | (row - hits)) & full if hits else row

    step = isqrt(len(own)) + 1
    starts, row = [], full
    for k, line in enumerate(own):
        if k % step == 0:
            starts.append(row)
        row = add(row, line)
    found, at = set(), len(other) - 1
    for first in reversed(range(0, len(own), step)):
        rows = [starts.pop()]
        for line in own[first : first + step]:
            rows.append(add(rows[-1], line))
        k = len(rows) - 1
        while k and at >= 0:
            if rows[k] >> at & 1:
                at -= 1
                continue
            k -= 1
            if rows[k] >> at & 1:
                found.add(first + k)
                at -= 1
    return found


def article_place(places: str) -> str | None:
    """The place of a page's articles: those outside all side parts come first."""
    return next((place for place in (MAIN, WRAPPED) if place in places), None)


def main_lines(texts: str, places: str, neighbour: str | None) -> str:
    """The main text of a page, given its lines, their places and the lines of its neighbour, if any.

    The article is the main text if it has lines that the neighbour lacks.  One that the
    neighbour has too is either part of the template or the text of a page that exists
    twice: it is kept unless the page has more text of its own outside.
    """
    lines = texts.split("\n")
    template = shared_lines(lines, neighbour.split("\n")) if neighbour else ()
    own = [(t, place) for k, (t, place) in enumerate(zip(lines, places)) if k not in template]
    outside = "\n".join(t for t, place in own if place == OPEN)
    article = article_place(places)
    if not article:
        return outside
    whole = "\n".join(t for t, place in zip(lines, places) if place == article)
    repeated = all(place != article for _, place in own)
    return outside if repeated and len(outside) > len(whole) else whole


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace ``html`` by its lines, compressed for the sort, and their places."""
    for batch in batches:
        pages = [page_lines(html) for html in batch["html"]]
        texts = [zlib.compress("\n".join(text for text, _ in page).encode()) for page in pages]
        places = ["".join(place for _, place in page) for page in pages]
        yield batch.drop(columns="html").assign(texts=texts, places=places)


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Main texts of a sorted part of the pages.

    Pages whose neighbour may lie in another part keep their lines and places, with
    ``side`` telling where to look.  The last row holds the ``edge`` of the part:
    its first host, that host's first lines and the next that differ; its last
    host, that host's last lines and the latest before them that differ.
    """
    columns = ["page_id", "url", "text", "places", "part", "side", "edge"]
    part = host = first_host = first = second = last = earlier = None
    waiting: list[tuple] = []

    def decided(page: tuple, neighbour: str | None) -> tuple:
        page_id, url, texts, places = page
        return page_id, url, main_lines(texts, places, neighbour), None, part, None, None

    for batch in batches:
        out = []
        for row in batch.itertuples():
            part, texts = row.part, zlib.decompress(row.texts).decode()
            texts = last if texts == last else texts  # copies that wait are held once
            page = row.page_id, row.url, texts, row.places
            if not texts:
                out.append(decided(page, None))
                continue
            if first is None:
                first_host, first = row.host, texts
            if row.host != host:
                out += [decided(p, None) for p in waiting]
                waiting, host, last, earlier = [], row.host, None, None
            if last is not None and texts != last:
                if earlier is None:
                    out += [decided(p, texts) for p in waiting]
                    waiting = []
                    if host == first_host:
                        second = texts
                earlier = last
            last = texts
            if earlier is not None:
                out.append(decided(page, earlier))
            elif host == first_host:
                out.append((*page, part, "before", None))
            else:
                waiting.append(page)
        yield pd.DataFrame(out, columns=columns)
    if first is not None:
        out = [(*p, part, "after", None) for p in waiting]
        out.append((None, None, None, None, part, None, [first_host, first, second, host, last, earlier]))
        yield pd.DataFrame(out, columns=columns)


def _carried(edges: Iterable[tuple]) -> dict[int, str | None]:
    """For each part, the nearest lines of its entry's host in the parts gone through that differ from the entry's.

    An edge is (part, host and lines of its entry, host and lines of its exit, the
    nearest lines to the exit that differ from it).
    """
    found, host, near = {}, None, ()
    for part, in_host, entry, out_host, exit_, differs in edges:
        found[part] = next((t for t in near if t and t != entry), None) if host == in_host else None
        if differs is None and in_host == out_host:
            differs = found[part]
        host, near = out_host, (exit_, differs)
    return found


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page; the text is empty if there is none.

    In the order of host, path and ``page_id``, a page is compared with the nearest
    one before it on its host whose lines differ, or with the nearest after it if
    there is none before.  A missing ``html`` counts as empty; pages without a URL
    are neighbours of each other, and pages without text are nobody's.  Repeated
    rows are all returned, other columns are not.  Pages of any length are read
    whole, in time that grows with their length.
    """
    rows = pages.select(
        F.coalesce(F.col("page_id").cast("long"), F.lit(NO_ID)).alias("page_id"),
        "url",
        F.coalesce("html", F.lit("")).alias("html"),
        F.coalesce(host_of(F.col("url")), F.lit("")).alias("host"),
        path_of(F.col("url")).alias("path"),
    )
    order = ["host", "path", "page_id"]
    parsed = rows.mapInPandas(_parse, "page_id long, url string, host string, path string, texts binary, places string")
    sorted_ = parsed.repartitionByRange(*order).sortWithinPartitions(*order).drop("path").withColumn("part", F.spark_partition_id())
    schema = "page_id long, url string, text string, places string, part int, side string, edge array<string>"
    compared = staged(sorted_.mapInPandas(_compare, schema), "compared_pages", compression="zstd")

    # Four pages of each part at most.
    edges = sorted((r.part, *r.edge) for r in compared.where("edge is not null").select("part", "edge").collect())
    after = _carried((part, *e[3:5], *e[:3]) for part, *e in reversed(edges))
    before = _carried((part, *e[:2], *e[3:]) for part, *e in edges)
    before = {part: before[part] or e[2] or after[part] for part, *e in edges}

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [main_lines(r.text, r.places, (before if r.side == "before" else after)[r.part]) for r in batch.itertuples()]
            yield batch[["page_id", "url"]].assign(text=found)

    done = compared.where("side is null and edge is null").select("page_id", "url", "text")
    rest = compared.where("side is not null").mapInPandas(finish, "page_id long, url string, text string")
    return done.unionByName(rest).withColumn("page_id", own_id("page_id"))
