"""Find and remove passages of benchmark items in training documents.

The documents of a batch form a shard.  Its word sequence, without the stretches
that hold no benchmark word and so cannot match, is turned into an FM-index: the
Burrows-Wheeler transform of the sequence in a wavelet matrix, with every eighth
suffix position kept.  All benchmark phrases are then searched backwards at once,
word by word, and each occurrence is located by walking to a kept position.
"""

from __future__ import annotations

import re
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gameledger.llm.common import free_name, whole_text

PHRASE_BYTES = 16 << 20
"""Benchmark text that a task holds at once; a larger benchmark is searched in blocks."""

KEPT_EVERY = 8

# Words are runs of digits, a-z and everything beyond ASCII, after A-Z became a-z.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
_WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def words(text: str | None) -> list[bytes]:
    """The lower-cased words of a text; none if it is missing."""
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


class FmIndex:
    """Counts and locates phrases in a sequence of small integers (0 separates)."""

    def __init__(self, symbols: np.ndarray):
        s = np.append(symbols.astype(np.int64) + 1, 0)  # the end sorts before all else
        n = len(s)
        rank, step = s, 1
        while True:
            after = np.zeros(n, np.int64)
            after[: n - step] = rank[step:] + 1
            key = rank * (max(n, int(rank.max())) + 2) + after
            order = np.argsort(key, kind="stable")
            ordered = key[order]
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(np.r_[False, ordered[1:] != ordered[:-1]])
            step *= 2
            if step >= n or rank[order[-1]] == n - 1:
                break
        self.n = n
        self.kept = np.where(order % KEPT_EVERY == 0, order, -1)
        last = s[order - 1]
        self.smaller = np.r_[0, np.cumsum(np.bincount(last))]
        self.levels = []
        for bit in range(int(s.max()).bit_length() - 1, -1, -1):
            ones = (last >> bit) & 1
            self.levels.append((bit, np.r_[0, np.cumsum(ones)], n - int(ones.sum())))
            last = np.r_[last[ones == 0], last[ones == 1]]

    def before(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """The row that ``symbol`` in front of the suffixes above ``row`` leads to."""
        first = np.zeros(len(row), np.int64)
        for bit, ones, zeros in self.levels:
            up = (symbol >> bit) & 1 == 1
            first, row = (np.where(up, zeros + ones[x], x - ones[x]) for x in (first, row))
        return self.smaller[symbol] + row - first

    def back(self, row: np.ndarray) -> np.ndarray:
        """The row of the suffix that starts one place earlier."""
        symbol, at = np.zeros(len(row), np.int64), row
        for bit, ones, zeros in self.levels:
            up = ones[at + 1] > ones[at]
            symbol |= up.astype(np.int64) << bit
            at = np.where(up, zeros + ones[at], at - ones[at])
        return self.before(symbol, row)

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (phrase, position) pairs; a phrase fills its row of ``phrases`` from the right."""
        phrases = phrases + 1
        live = np.flatnonzero(phrases.max(1) < len(self.smaller) - 1)
        low, high = np.zeros(len(live), np.int64), np.full(len(live), self.n)
        for k in range(1, phrases.shape[1] + 1):
            symbol, going = phrases[live, -k], lengths[live] >= k
            low = np.where(going, self.before(symbol, low), low)
            high = np.where(going, self.before(symbol, high), high)
            live, low, high = (x[low < high] for x in (live, low, high))
        count = high - low
        phrase = np.repeat(live, count)
        row = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        position, steps, open_ = np.zeros(len(row), np.int64), 0, np.arange(len(row))
        while len(open_):
            kept = self.kept[row]
            position[open_[kept >= 0]] = kept[kept >= 0] + steps
            open_, row = open_[kept < 0], self.back(row[kept < 0])
            steps += 1
        return phrase, position


class Phrases:
    """The windows of a block of benchmark items, as numbers of their words."""

    def __init__(self, items: list[tuple[str, str | None]], window: int):
        self.ids: dict[bytes, int] = {}
        owners: dict[tuple, set[str]] = {}
        for item, text in items:
            found = [self.ids.setdefault(w, len(self.ids) + 1) for w in words(text)]
            size = min(window, len(found))
            for k in range(len(found) - size + 1 if found else 0):
                owners.setdefault(tuple(found[k : k + size]), set()).add(item)
        self.items = [sorted(x) for x in owners.values()]
        self.lengths = np.fromiter(map(len, owners), np.int64, len(owners))
        self.windows = np.zeros((len(owners), window), np.int64)
        for k, phrase in enumerate(owners):
            self.windows[k, window - len(phrase) :] = phrase

    def search(self, texts: list[str | None]) -> tuple[list[int], dict[int, tuple[list[list[int]], list[str]]]]:
        """Words per text and, by text, merged spans (start, end) in words and items."""
        rows = [np.fromiter(map(self.ids.get, w := words(t), repeat(0)), np.int32, len(w)) for t in texts]
        sizes = np.fromiter(map(len, rows), np.int64, len(rows))
        if not len(self.lengths) or not sizes.sum():
            return sizes.tolist(), {}
        gap = np.zeros(1, np.int32)
        symbols = np.concatenate([gap, *chain.from_iterable((r, gap) for r in rows)])
        starts = 1 + np.cumsum(sizes + 1) - sizes - 1
        edges = np.flatnonzero(np.diff(symbols > 0)) + 1
        a, b = edges[::2], edges[1::2]
        long_ = b - a >= self.lengths.min()
        inside = np.zeros(len(symbols) + 1, np.int64)
        inside[a[long_]] += 1
        inside[b[long_] + 1] -= 1  # with the gap behind the stretch
        places = np.flatnonzero(np.cumsum(inside[:-1]))
        if not len(places):
            return sizes.tolist(), {}
        phrase, at = FmIndex(symbols[places]).find(self.windows, self.lengths)
        at = places[at]
        cover = np.zeros(len(symbols) + 1, np.int64)
        np.add.at(cover, at, 1)
        np.add.at(cover, at + self.lengths[phrase], -1)
        edges = np.flatnonzero(np.diff(np.cumsum(cover) > 0, prepend=False))
        found: dict[int, tuple[list[list[int]], list[str]]] = {}
        for doc, start, end in zip(np.searchsorted(starts, edges[::2], "right") - 1, edges[::2], edges[1::2]):
            found.setdefault(int(doc), ([], []))[0].append([int(start - starts[doc]), int(end - starts[doc])])
        pairs = np.unique(np.stack([np.searchsorted(starts, at, "right") - 1, phrase]), axis=1)
        for doc, p in pairs.T.tolist():
            found[doc][1].extend(self.items[p])
        return sizes.tolist(), found


def _blocks(benchmark: DataFrame, window: int) -> list[Phrases]:
    """The benchmark's phrases, in blocks of about PHRASE_BYTES of text."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("i"), whole_text().alias("t"))
    size = items.agg(F.sum(F.octet_length("t"))).first()[0] or 0
    n = size // PHRASE_BYTES + 1
    part = F.pmod(F.xxhash64("i", "t"), F.lit(n))
    return [Phrases([tuple(r) for r in items.where(part == k).collect()], window) for k in range(n)]


def _searcher(state: Broadcast[dict]):
    @F.pandas_udf("n_words long, spans array<array<int>>, items array<string>")
    def search(texts: pd.Series) -> pd.DataFrame:
        phrases, rows = Phrases.__new__(Phrases), []
        vars(phrases).update(state.value)
        for k in range(0, len(texts), 2000):
            sizes, hits = phrases.search(texts.iloc[k : k + 2000].tolist())
            rows += [(n, *hits.get(i, ([], []))) for i, n in enumerate(sizes)]
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return search


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Add ``hits``: where a document repeats benchmark text, in words.

    A hit is an occurrence of ``window`` consecutive words of an item, or of all
    words of a shorter one.  ``hits`` has ``n_words``, ``spans`` (pairs of start
    and end; those of different benchmark blocks may overlap) and ``items`` (ids
    as text; '' where missing).  Missing texts have no words.  Other columns stay; an
    existing column named ``hits`` is replaced.
    """
    found = [_searcher(docs.sparkSession.sparkContext.broadcast(vars(x)))("text") for x in _blocks(benchmark, window)]
    names = []
    for column in found:
        names.append(free_name(docs, f"block{len(names)}"))
        docs = docs.withColumn(names[-1], column)
    hits = F.struct(
        F.col(names[0])["n_words"].alias("n_words"),
        F.flatten(F.array(*(F.col(x)["spans"] for x in names))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.array(*(F.col(x)["items"] for x in names))))).alias("items"),
    )
    return docs.withColumn("hits", hits).drop(*names)


def hit_words(hits: str = "hits") -> Column:
    """Number of words under the spans."""
    places = F.transform(F.col(f"{hits}.spans"), lambda s: F.sequence(s[0], s[1] - 1))
    return F.size(F.array_distinct(F.flatten(places))).cast("long")


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents with every passage that ``benchmark_hits`` finds cut out.

    All rows and columns stay, in their order; only the texts of documents with
    hits change (they may become empty), and their ``n_chars`` if there is one.
    """
    columns = docs.columns
    kept = docs.withColumnRenamed("hits", name) if (name := free_name(docs, "own_hits")) and "hits" in columns else docs
    found = benchmark_hits(kept, benchmark, window)
    touched = F.size("hits.spans") > 0

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, own in zip(texts, spans):
            if text is None or own is None:
                out.append(None)
                continue
            places = [m.span() for m in _WORD.finditer(text)]
            parts, at = [], 0
            for start, end in sorted(map(tuple, own)):
                parts.append(text[at : places[start][0]])
                at = max(at, places[end - 1][1])
            out.append("".join([*parts, text[at:]]))
        return pd.Series(out, dtype=object)

    rest = cut(F.when(touched, F.col("text")), F.when(touched, F.col("hits.spans")))
    found = found.withColumn("text", F.coalesce(rest, F.col("text")))
    if "n_chars" in columns:
        found = found.withColumn("n_chars", F.when(touched, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    found = found.drop("hits")
    return (found.withColumnRenamed(name, "hits") if "hits" in columns else found).select(*columns)
