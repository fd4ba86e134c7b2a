"""Rank all documents for each of many queries in one pass over the documents.

The index is turned around: it holds the queries' terms, not the documents'.  Each
task streams its documents through it, adds up what every query gains from a
document's terms, and keeps the best documents of each query in a bounded heap; the
heaps of all tasks are then merged.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gameledger.llm.common import filled_id, own_id, whole_text
from gameledger.session import staged

BLOCK_BYTES = 4 << 20
"""Query text that a task holds at once; more queries are answered in blocks, one after the other."""
SCORES_AT_ONCE = 2 << 20

# Terms are runs of digits, letters and everything beyond ASCII, after A-Z became a-z.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())

DOCUMENTS, TERMS = -1, -2
"""Stand for the number of documents with terms and for all their terms among the counts by term."""


def terms(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(_FOLD).split()


class QueryIndex:
    """For each term, the queries that hold it and how often."""

    def __init__(self, texts: list[str]):
        self.ids: dict[bytes, int] = {}
        self.queries = len(texts)
        pairs = [(self.ids.setdefault(t, len(self.ids)), q) for q, text in enumerate(texts) for t in terms(text)]
        both, self.times = np.unique(np.array(pairs, np.int64).reshape(-1, 2), axis=0, return_counts=True)
        self.query = both[:, 1]
        self.first = np.searchsorted(both[:, 0], np.arange(len(self.ids) + 1))

    def counts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Terms of each text, and the (text, term, occurrences) of those that queries hold."""
        rows = [np.fromiter(map(self.ids.get, t := terms(text), repeat(-1)), np.int64, len(t)) for text in texts]
        lengths = np.fromiter(map(len, rows), np.int64, len(rows))
        term = np.concatenate([np.empty(0, np.int64), *rows])
        known = term >= 0
        keys, times = np.unique(np.repeat(np.arange(len(rows)), lengths)[known] * len(self.ids) + term[known], return_counts=True)
        return lengths, *np.divmod(keys, max(1, len(self.ids))), times

    def scores(self, text: np.ndarray, term: np.ndarray, gain: np.ndarray, texts: int) -> np.ndarray:
        """What each query (column) gains from each text (row)."""
        found = self.first[term + 1] - self.first[term]
        at = np.repeat(self.first[term] - np.cumsum(found) + found, found) + np.arange(found.sum())
        total = np.zeros(texts * self.queries, np.int64)
        np.add.at(total, np.repeat(text, found) * self.queries + self.query[at], np.repeat(gain, found) * self.times[at])
        return total.reshape(texts, self.queries)


def _restored(shared: Broadcast[dict]) -> QueryIndex:
    # Sent as a plain dictionary: a broadcast object would need this package on the executors.
    index = QueryIndex.__new__(QueryIndex)
    vars(index).update(shared.value)
    return index


def _parts(index: QueryIndex, texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """The texts in parts small enough for a table of their scores."""
    step = max(1, SCORES_AT_ONCE // max(1, index.queries))
    return ((k, texts[k : k + step]) for k in range(0, len(texts), step))


def _count_terms(docs: DataFrame, shared: Broadcast[dict]) -> dict[int, int]:
    """How many documents hold each term of the index, and the totals of the corpus."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = _restored(shared)
        held, documents, total = np.zeros(len(index.ids), np.int64), 0, 0
        for batch in batches:
            lengths, _, term, _ = index.counts(batch["text"].tolist())
            held += np.bincount(term, minlength=len(held))
            documents += np.count_nonzero(lengths)
            total += lengths.sum()
        used = np.flatnonzero(held)
        yield pd.DataFrame({"term": [DOCUMENTS, TERMS, *used], "n": [documents, total, *held[used]]})

    found = docs.select(whole_text().alias("text")).mapInPandas(count, "term long, n long")
    return {r.term: r.n for r in found.groupBy("term").agg(F.sum("n").alias("n")).collect()}


def _search_block(docs: DataFrame, texts: list[str], best: int) -> DataFrame:
    """The best documents of each query that each task found: ``query``, ``doc_id``, ``score``."""
    index = QueryIndex(texts)
    shared = docs.sparkSession.sparkContext.broadcast(vars(index))
    totals = _count_terms(docs, shared)
    n_docs, n_terms = totals.get(DOCUMENTS, 0), max(1, totals.get(TERMS, 0))
    held = np.array([totals.get(k, 0) for k in range(len(index.ids))], np.int64)
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * held + 1))).astype(np.int64)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = _restored(shared)
        heaps: list[list[tuple[int, int]]] = [[] for _ in range(index.queries)]
        least = np.ones(index.queries, np.int64)  # the score that a document needs to enter the heap
        for batch in batches:
            ids = batch["doc_id"].tolist()
            for k, part in _parts(index, batch["text"].tolist()):
                lengths, text, term, times = index.counts(part)
                size = 75 + 25 * lengths * n_docs // n_terms
                gain = weights[term] * (1_000_000_000 * times // (1000 * times + 12 * size[text]))
                scores = index.scores(text, term, gain, len(part))
                for row, query in zip(*map(np.ndarray.tolist, np.nonzero(scores >= least))):
                    heap, entry = heaps[query], (int(scores[row, query]), -ids[k + row])
                    if len(heap) < best:
                        heapq.heappush(heap, entry)
                    else:
                        heapq.heappushpop(heap, entry)
                    if len(heap) == best:
                        least[query] = heap[0][0]
        found = [(query, -own, score) for query, heap in enumerate(heaps) for score, own in heap]
        yield pd.DataFrame(found, columns=["query", "doc_id", "score"], dtype=np.int64)

    return docs.select(filled_id(), whole_text().alias("text")).mapInPandas(search, "query int, doc_id long, score long")


def best_documents(docs: DataFrame, queries: DataFrame, best: int = 20) -> DataFrame:
    """The ``best`` documents for each row of ``queries`` (``item_id``, ``text``), by term weights.

    A document's score adds up, over the query's terms with repeats, the term's rarity
    times a share that grows with its occurrences and shrinks with the document's
    length.  All is done in whole numbers, so reruns agree.  Returns ``item_id``,
    ``rank`` from 1, ``doc_id`` and ``score``; equal scores go by ascending ``doc_id``.

    Missing and empty texts have no terms: such a document is never found, and such a
    query finds nothing.  Repeated documents each take a place, a missing ``doc_id``
    comes first among equals.  Equal rows of ``queries`` count once; an ``item_id`` with
    several texts has a ranking for each.  Other columns are ignored.  A text is read
    whole, however long.
    """
    spark = docs.sparkSession
    asked = staged(queries.select("item_id", whole_text().alias("text")).distinct(), "queries")
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    found = []
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        if not own:
            continue
        numbers = spark.createDataFrame(
            [(k, r.item_id) for k, r in enumerate(own)], f"query int, item_id {asked.schema['item_id'].dataType.simpleString()}"
        )
        heaps = _search_block(docs, [r.text for r in own], best)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        merged = heaps.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
        found.append(staged(merged.join(F.broadcast(numbers), "query").select("item_id", "rank", own_id(), "score"), "ranked"))
    if not found:
        return asked.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    return reduce(DataFrame.unionAll, found)
