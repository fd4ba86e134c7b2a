"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has a bit for each bit position that is set in over
half of its shingles' hashes.  Documents whose fingerprints differ in few bits
are linked, and linked documents form groups.

Fingerprints that differ in at most ``d`` bits agree on all but ``d`` of any
``d + 2`` blocks of bits, so they meet under one of the keys that two equal
blocks make.  Within a key, the fingerprints are sorted by their rank in a Gray
code, which puts similar ones side by side, and runs of them become the nodes of
a tree.  A node keeps the bits that all its members share; two nodes whose
shared bits already differ too often are left out with all their members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gameledger.llm.common import filled_id, forget_words, free_name, own_id, whole_text
from gameledger.llm.components import components, join_sets
from gameledger.session import staged

FANOUT = 4
PAIRS_AT_ONCE = 1 << 20
"""Pairs of nodes compared in one step, which bounds a task's memory."""


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash over the text's word shingles, repeats included (XXH64, seed 42).

    A-Z are lower-cased and words end at ASCII white space.  A text with fewer
    words is one shingle; one without words has fingerprint zero.
    """
    import xxhash

    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(k))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8")
    set_in = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8)
        set_in += np.unpackbits(part, bitorder="little").reshape(-1, 64).sum(0, dtype=np.int32)
    return int(np.packbits(2 * set_in > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, *keys: str) -> DataFrame:
    """``doc_id``, ``keys`` (long columns) and ``fingerprint`` (its 64 bits as a long) of every row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forget_words()
        for batch in batches:
            found = [fingerprint(t, shingle_words) for t in batch["text"]]
            yield batch[["doc_id", *keys]].assign(fingerprint=np.array(found, np.int64))

    rows = docs.select(filled_id(), *keys, whole_text().alias("text"))
    schema = ", ".join(f"{c} long" for c in ("doc_id", *keys, "fingerprint"))
    return rows.mapInPandas(run, schema).withColumn("doc_id", own_id())


def block_keys(max_bits: int) -> list[int]:
    """Masks over 64 bits, one of which covers only equal bits of any near pair."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [x | y for x, y in combinations(blocks, 2)]


def _gray_rank(x: np.ndarray) -> np.ndarray:
    for k in (1, 2, 4, 8, 16, 32):
        x = x ^ (x >> np.uint64(k))
    return x


def near_links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints with equal keys and few differing bits.

    Returns pairs (fingerprint, smallest one of its group within this task), which
    join the same groups as all near pairs would, but are at most one per item.
    """
    values, item = np.unique(prints, return_inverse=True)
    order = np.lexsort((_gray_rank(prints), keys))
    keys, prints, item = keys[order], prints[order], item[order]
    roots = np.arange(len(values))

    # Level 0: single fingerprints; above it, nodes of up to FANOUT neighbours with one key.
    levels = [(keys, prints, np.full(len(prints), ~np.uint64(0)), np.arange(len(prints)), np.arange(1, len(prints) + 1))]
    while True:
        key, pattern, mask, *_ = levels[-1]
        starts_key = np.r_[True, key[1:] != key[:-1]]
        if starts_key.all():
            break
        run = np.maximum.accumulate(np.where(starts_key, np.arange(len(key)), 0))
        first = np.flatnonzero((np.arange(len(key)) - run) % FANOUT == 0)
        ones = np.bitwise_and.reduceat(pattern & mask, first)
        zeros = np.bitwise_and.reduceat(~pattern & mask, first)
        levels.append((key[first], ones, ones | zeros, first, np.r_[first[1:], len(key)]))

    leaf = item
    firsts = [np.arange(len(prints))]
    for level in levels[1:]:
        firsts.append(firsts[-1][level[3]])
    # A node whose members can differ in few bits at most is a group as a whole.
    for k, level in enumerate(levels[1:], 1):
        tight = np.flatnonzero(np.bitwise_count(~level[2]) <= max_bits)
        if len(tight):
            n = level[4][tight] - level[3][tight]
            child = np.repeat(level[3][tight] - np.cumsum(n) + n, n) + np.arange(n.sum())
            roots = join_sets(roots, leaf[firsts[k - 1][child]], leaf[np.repeat(firsts[k][tight], n)])

    top = np.arange(len(levels[-1][0]))
    todo = [(len(levels) - 1, top, top)]
    while todo:
        k, a, b = todo.pop()
        if len(a) > PAIRS_AT_ONCE:
            half = len(a) // 2
            todo += [(k, a[:half], b[:half]), (k, a[half:], b[half:])]
            continue
        _, pattern, mask, start, end = levels[k]
        shared = mask[a] & mask[b]
        differ = np.bitwise_count((pattern[a] ^ pattern[b]) & shared)
        surely = differ + np.bitwise_count(~shared) <= max_bits
        if surely.any():
            roots = join_sets(roots, leaf[firsts[k][a[surely]]], leaf[firsts[k][b[surely]]])
        go = (differ <= max_bits) & ~surely
        if k and go.any():
            a, b = a[go], b[go]
            n, m = end[a] - start[a], end[b] - start[b]
            each = n * m
            pair = np.repeat(np.arange(len(a)), each)
            at = np.arange(len(pair)) - np.repeat(np.cumsum(each) - each, each)
            x, y = start[a][pair] + at // m[pair], start[b][pair] + at % m[pair]
            keep = x <= y
            if k == 1:
                keep = x < y
            todo.append((k - 1, x[keep], y[keep]))
    linked = np.flatnonzero(roots != np.arange(len(roots)))
    return values[linked], values[roots[linked]]


def _first_of_groups(prints: DataFrame, name: Column, max_bits: int) -> DataFrame:
    """``fingerprint`` and ``component_id``, the smallest ``name`` of its group, for each fingerprint."""
    groups = staged(prints.groupBy("fingerprint").agg(F.min(name).alias("first_doc")), "distinct_fingerprints")
    masks = [m - (1 << 64) if m >> 63 else m for m in block_keys(max_bits)]
    keyed = groups.select(
        "fingerprint",
        F.explode(F.array(*(F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(m))) for k, m in enumerate(masks)))).alias("key"),
    )

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [(b["key"].to_numpy(np.int64), b["fingerprint"].to_numpy(np.int64)) for b in batches]
        if parts:
            keys, values = (np.concatenate(x) for x in zip(*parts))
            a, b = near_links(keys, values.view(np.uint64), max_bits)
            for k in range(0, len(a), 100_000):
                yield pd.DataFrame({"a": a[k : k + 100_000].view(np.int64), "b": b[k : k + 100_000].view(np.int64)})

    links = keyed.repartition("key").mapInPandas(link, "a long, b long")
    roots = components(links).withColumnRenamed("node", "fingerprint")
    labelled = groups.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = labelled.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    return labelled.join(smallest, "root").select("fingerprint", "component_id")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints link them, directly or through others.

    Returns ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest
    ``doc_id`` of the group; the document's own where it has no near copy) for
    every row.  Missing texts count as empty; all texts without words share
    fingerprint zero.  Other columns of ``docs`` are ignored.
    """
    prints = staged(fingerprints(docs, shingle_words), "fingerprints")
    named = _first_of_groups(prints, F.col("doc_id"), max_bits)
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Keep exactly one row of each group of near-duplicates, with all its columns.

    The row with the smallest ``doc_id`` stays; one without an id stays only if its
    group has no other.  Rows are told apart by a key of their own, since ids can
    be missing or repeated.
    """
    key = free_name(docs, "row_key")
    rows = staged(docs.withColumn(key, F.monotonically_increasing_id()), "keyed_documents")
    prints = staged(fingerprints(rows, shingle_words, key), "fingerprints")
    named = _first_of_groups(prints, F.struct(F.col("doc_id").isNull(), "doc_id", F.col(key).alias("key")), max_bits)
    copies = prints.join(named, "fingerprint").where(F.col(key) != F.col("component_id.key")).select(key)
    return rows.join(copies, key, "left_anti").select(*docs.columns)
