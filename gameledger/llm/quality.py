"""Score the quality of documents with a small convolutional network over bytes.

Each filter looks at ``WIDTH`` bytes at a time, at every place of the text.  The
text is covered by overlapping chunks; a chunk keeps the strongest response of
each filter, these add up to its log-odds, and the mean over the chunks gives
the document's probability.  Everything is numpy, for training and scoring.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gameledger.llm.common import forget_words, whole_text

WIDTH = 6
FILTERS = 16
BLOCK = 64
CHUNK = 8
"""A chunk is this many blocks of BLOCK bytes; it shares one with the next chunk."""


def layout(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as bytes, each closed by zeros up to a whole block, and their blocks."""
    raw = [t.encode("utf-8", "replace") for t in texts]
    blocks = np.array([(len(r) + WIDTH - 1 + BLOCK - 1) // BLOCK for r in raw], np.int64)
    data = b"".join(r.ljust(int(n) * BLOCK, b"\0") for r, n in zip(raw, blocks))
    return np.frombuffer(bytes(WIDTH) + data, np.uint8), blocks


def chunks(blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First block, end block and document of every chunk."""
    n = np.maximum(1, -(-(blocks - 1) // (CHUNK - 1)))
    doc = np.repeat(np.arange(len(blocks)), n)
    start = np.cumsum(blocks) - blocks
    first = start[doc] + (np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)) * (CHUNK - 1)
    return first, np.minimum(first + CHUNK, (start + blocks)[doc]), doc


class ByteNetwork:
    def __init__(self, filters: np.ndarray, weights: np.ndarray, bias: float):
        """``filters``: WIDTH x 256 x FILTERS, the response to each byte at each place."""
        self.filters, self.weights, self.bias = filters, weights, bias
        pairs = [filters[k][None, :, :] + filters[k + 1][:, None, :] for k in range(0, WIDTH, 2)]
        self.pairs = [p.reshape(1 << 16, FILTERS).astype(np.float32) for p in pairs]

    def respond(self, data: np.ndarray) -> np.ndarray:
        """Response of every filter to the WIDTH bytes that end at each place."""
        n = len(data) - WIDTH
        two = data[:-1].astype(np.uint16) | (data[1:].astype(np.uint16) << 8)
        out = self.pairs[0].take(two[1 : n + 1], 0)
        for k in range(1, WIDTH // 2):
            out += self.pairs[k].take(two[2 * k + 1 : 2 * k + 1 + n], 0)
        return out

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability of label 1 for each text."""
        data, blocks = layout(texts)
        peaks = np.empty((int(blocks.sum()), FILTERS), np.float32)
        step = 1 << 10
        for k in range(0, len(peaks), step):
            part = self.respond(data[k * BLOCK : (k + step) * BLOCK + WIDTH])
            peaks[k : k + step] = part.reshape(-1, BLOCK, FILTERS).max(1)
        first, end, doc = chunks(blocks)
        peaks = np.vstack([peaks, peaks[-1:]])
        strongest = np.maximum.reduceat(peaks, np.stack([first, end], 1).ravel(), 0)[::2]
        odds = np.maximum(strongest, 0) @ self.weights + self.bias
        return _chance(np.bincount(doc, odds) / np.bincount(doc))


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def train(texts: list[str], labels: np.ndarray, passes: int = 12, seed: int = 5) -> ByteNetwork:
    """Fit the network by gradient descent (Adam) on the documents' log loss."""
    rng = np.random.default_rng(seed)
    share = (labels.sum() + 1) / (len(labels) + 2)
    state = [
        rng.normal(0, 0.15, (WIDTH, 256, FILTERS)),
        rng.normal(0, 0.3, FILTERS),
        np.array([np.log(share / (1 - share))]),
    ]
    moments = [(np.zeros_like(x), np.zeros_like(x)) for x in state]
    step = 0
    for _ in range(passes if 0 < labels.sum() < len(labels) else 0):
        order = rng.permutation(len(texts))
        for k in range(0, len(order), 32):
            own = order[k : k + 32]
            net = ByteNetwork.__new__(ByteNetwork)
            data, blocks = layout([texts[i] for i in own])
            net.filters = state[0].astype(np.float32)
            response = net.filters[0].take(data[1 : len(data) - WIDTH + 1], 0)
            for w in range(1, WIDTH):
                response += net.filters[w].take(data[w + 1 : len(data) - WIDTH + w + 1], 0)
            first, end, doc = chunks(blocks)
            at = np.stack([response[a * BLOCK : b * BLOCK].argmax(0) + a * BLOCK for a, b in zip(first, end)])
            peak = response[at, np.arange(FILTERS)].astype(float)
            n = np.bincount(doc)
            odds = np.bincount(doc, np.maximum(peak, 0) @ state[1] + state[2][0]) / n
            error = ((_chance(odds) - labels[own]) / len(own) / n)[doc]
            back = error[:, None] * state[1] * (peak > 0)
            slopes = [np.zeros_like(state[0]), error @ np.maximum(peak, 0), np.array([error.sum()])]
            for w in range(WIDTH):
                np.add.at(slopes[0][w], (data[at + w + 1], np.arange(FILTERS)), back)
            step += 1
            for x, slope, (m, v) in zip(state, slopes, moments):
                m += 0.1 * (slope - m)
                v += 0.01 * (slope**2 - v)
                x -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return ByteNetwork(state[0].astype(np.float32), state[1], float(state[2][0]))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """True for the fifth of the documents that training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn_quality(
    docs: DataFrame, labels: DataFrame, max_rows: int = 2000, max_chars: int = 20_000
) -> ByteNetwork:
    """Train on at most ``max_rows`` labelled documents of at most ``max_chars`` characters.

    The sample is drawn by a hash of ``doc_id`` among the labelled documents that
    are not held out; it is all that reaches the driver.  Without labels of both
    kinds, every text scores the share of label 1.
    """
    known = labels.where(~held_out() & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_rows)
    texts = docs.select("doc_id", whole_text().alias("text")).where(F.length("text") <= max_chars)
    rows = texts.join(F.broadcast(known), "doc_id").limit(max_rows).collect()
    rows.sort()
    return train([r["text"] for r in rows], np.array([r["quality"] for r in rows], float))


def quality_scores(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add ``score``, the probability that a document is good, from its whole text.

    All other columns stay; an own column ``score`` is replaced.  A missing text
    is scored as an empty one.
    """
    parts = network.filters, network.weights, network.bias

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        forget_words()
        own = ByteNetwork(*parts)
        for texts in batches:
            out = [own.score(texts.iloc[k : k + 500].tolist()) for k in range(0, len(texts), 500)]
            yield pd.Series(np.concatenate(out) if out else np.empty(0))

    return docs.withColumn("score", score(whole_text()))
