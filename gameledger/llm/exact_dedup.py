"""Find documents that repeat a known text, by a minimal perfect hash.

The known texts are an index of buckets.  A bucket gives each of its digests a
slot of its own without storing keys for the search: in each round, digests that
no other one meets in a bit array claim their bit, and the rest try again in the
next, smaller array; the slot is the number of claimed bits before it.  The slot
holds the whole digest, by which a lookup tells a known text from any other, and
the document that stays.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gameledger.llm.common import filled_id, own_id, whole_text
from gameledger.session import staged

BUCKET_TEXTS = 50_000
LOOKUP_ROWS = 200_000
"""Rows of one bucket that a task looks up at most, about; a hot bucket is copied to more tasks."""

_INDEX = "bucket long, sizes array<long>, claimed binary, digests binary, keep_ids binary, group_sizes binary"


def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where each digest (a row of 32 bytes) falls in a level's bit array."""
    words = digests.view("<u8")
    mixed = words[:, 1] + np.uint64(level) * words[:, 2]
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(16)) % np.uint64(size)).astype(np.int64)


def perfect_hash(digests: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Level sizes and claimed bits that give distinct digests distinct slots 0..n-1."""
    sizes, bits, left = [], [], digests
    while len(left):
        sizes.append(2 * len(left) + 1)
        at = _places(left, len(sizes), sizes[-1])
        once = np.bincount(at, minlength=sizes[-1]) == 1
        bits.append(once)
        left = left[~once[at]]
    return sizes, np.concatenate(bits) if bits else np.zeros(0, bool)


def slots(digests: np.ndarray, sizes: list[int], claimed: np.ndarray) -> np.ndarray:
    """The slot of each digest; one that was not indexed gets any slot, or -1."""
    before = np.cumsum(claimed) - claimed
    out, left, base = np.full(len(digests), -1), np.arange(len(digests)), 0
    for level, size in enumerate(sizes, 1):
        at = base + _places(digests[left], level, size)
        hit = claimed[at]
        out[left[hit]] = before[at[hit]]
        left, base = left[~hit], base + size
    return out


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``digest`` of the text without ASCII white space, and ``n_chars`` of the text."""
    bare = F.regexp_replace(whole_text(), r"[\x20\x09-\x0D]+", "")
    return docs.select(filled_id(), F.unhex(F.sha2(bare, 256)).alias("digest"), F.length(whole_text()).alias("n_chars"))


def _winner() -> Column:
    return F.min(F.struct(-F.col("n_chars"), F.col("doc_id") == F.lit(-(1 << 63)), "doc_id"))["doc_id"]


def _bytes(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint8).reshape(-1, 32)


def build_index(digests: DataFrame) -> tuple[DataFrame, int]:
    """Index every distinct text behind ``digests`` (as of ``text_digests``).

    Returns the index, a row per bucket that has texts, and the number of buckets.

    Each text's slot names the document that stays: of the most characters, then
    of the smallest ``doc_id``.
    """
    texts = digests.groupBy("digest").agg(_winner().alias("keep_id"), F.count("*").alias("group_size"))
    texts = staged(texts, "distinct_texts")
    buckets = texts.count() // BUCKET_TEXTS + 1

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        found = _bytes(rows["digest"])
        sizes, claimed = perfect_hash(found)
        order = np.argsort(slots(found, sizes, claimed))
        numbers = [rows[c].to_numpy("<i8")[order].tobytes() for c in ("keep_id", "group_size")]
        row = [rows["bucket"].iloc[0], sizes, np.packbits(claimed).tobytes(), found[order].tobytes(), *numbers]
        return pd.DataFrame([row], columns=["bucket", "sizes", "claimed", "digests", "keep_ids", "group_sizes"])

    index = texts.withColumn("bucket", _bucket(buckets)).groupBy("bucket").applyInPandas(build, _INDEX)
    return staged(index, "text_index"), buckets


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(buckets))


def look_up(digests: DataFrame, index: DataFrame, buckets: int) -> DataFrame:
    """Add ``keep_id`` and ``group_size`` to the rows whose text the index knows; NULL for others."""
    rows = digests.withColumn("bucket", _bucket(buckets))
    counts = rows.groupBy("bucket").agg(F.expr(f"count(*) div {LOOKUP_ROWS} + 1").alias("copies"))
    rows = rows.join(F.broadcast(counts), "bucket")  # a row per BUCKET_TEXTS known texts
    rows = rows.withColumn("copy", F.pmod(F.xxhash64("doc_id", "n_chars"), "copies"))
    copied = index.join(F.broadcast(counts), "bucket").withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))).drop("copies")

    def find(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        out = rows[["doc_id", "digest", "n_chars"]].copy()
        out["keep_id"], out["group_size"] = pd.array([pd.NA] * len(out), "Int64"), pd.array([pd.NA] * len(out), "Int64")
        if len(rows) and len(known):
            part = known.iloc[0]
            sizes = [int(x) for x in part["sizes"]]
            claimed = np.unpackbits(np.frombuffer(part["claimed"], np.uint8))[: sum(sizes)].astype(bool)
            own, all_ = _bytes(rows["digest"]), np.frombuffer(part["digests"], np.uint8).reshape(-1, 32)
            slot = slots(own, sizes, claimed)
            same = np.flatnonzero((slot >= 0) & (all_[slot] == own).all(1))
            for column, stored in (("keep_id", "keep_ids"), ("group_size", "group_sizes")):
                out.iloc[same, out.columns.get_loc(column)] = np.frombuffer(part[stored], "<i8")[slot[same]]
        return out

    schema = "doc_id long, digest binary, n_chars int, keep_id long, group_size long"
    return rows.groupBy("bucket", "copy").cogroup(copied.groupBy("bucket", "copy")).applyInPandas(find, schema)


def exact_duplicates(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Group documents that are equal but for white space.

    ``known`` holds earlier documents, whose texts are all indexed; by default it
    is ``docs`` itself.  A document with an indexed text belongs to that text's
    group, whose size counts the documents of ``known``; the others are grouped
    among themselves.  Returns for
    every row ``doc_id``, ``keep_id`` (the document of its group that stays),
    ``group_size``, ``kept`` and ``text_sha256`` (of the text without white
    space).  Missing texts count as empty; a document without an id stays only if
    its group has no other.  Exactly one row of a group is ``kept``, also where rows are
    repeated or lack an id; none is if the group's winner is in ``known`` only.  Texts of
    any length are read whole, and other columns are ignored.
    """
    digests = staged(text_digests(docs), "digests")
    index, buckets = build_index(digests if known is None else text_digests(known))
    found = staged(look_up(digests, index, buckets).withColumn("row", F.monotonically_increasing_id()), "looked_up")
    new = found.where("keep_id is null").drop("keep_id", "group_size")
    groups = new.groupBy("digest").agg(_winner().alias("keep_id"), F.count("*").alias("group_size"))
    every = found.where("keep_id is not null").unionByName(new.join(groups, "digest"))
    # Rows may share the id that stays; the longest of them does, whichever was stored first.
    stays = every.where("doc_id = keep_id").groupBy("digest").agg(F.min(F.struct(-F.col("n_chars"), "row")).alias("first"))
    every = every.join(stays.select(F.col("first.row").alias("row"), F.lit(True).alias("stays")), "row", "left")
    return every.select(
        own_id(),
        own_id("keep_id"),
        "group_size",
        F.coalesce("stays", F.lit(False)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
