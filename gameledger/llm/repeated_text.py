"""Find the text that documents repeat from earlier ones, to the byte.

Every string of ``length`` bytes is filed under its anchor: of the short strings in
it, the one with the smallest hash.  Equal strings have the same anchor, so each
anchor can be searched on its own, and most anchors occur once and need no search.
Neighbouring strings with one anchor make a piece.  Of equal pieces only the first
is searched; in the others, everything is repeated.

The pieces of one task are divided into shards.  Each shard's Burrows-Wheeler
transform is built by itself; the transforms are then merged by refining their
interleave: in round h, a stable sort of the merged transform by character orders
the suffixes by their first h characters, given the order by h - 1.  Intervals
split where neighbours first differ, so after ``length`` rounds those left hold
suffixes with a common prefix that long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gameledger.llm.common import filled_id, forget_words, own_id, whole_text, worker_memory
from gameledger.session import staged

ANCHOR = 24
SHARDS = 8
BYTES_AT_ONCE = 2 << 20
PIECES_AT_ONCE = 5_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_SCATTERED = (np.arange(1, 257, dtype=np.uint64) * _MIX) ^ _ODD


def find_pieces(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Text, start, number of strings, anchor and checksum of each piece."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    data = np.frombuffer(b"".join(texts) + bytes(ANCHOR + length), np.uint8)
    n = int(sizes.sum())
    words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    hashes = words[: n + length] * _ODD
    for k in range(8, ANCHOR, 8):
        hashes = (hashes ^ (hashes >> np.uint64(29))) * _MIX + words[k : n + length + k]
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _MIX
    hashes ^= hashes >> np.uint64(31)

    # The smallest hash in reach of each place, and of equal ones the first.
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    reach, span = length - ANCHOR + 1, 1
    while 2 * span <= reach:
        least = np.minimum(least[: len(least) - span], least[span:])
        span *= 2
    least = np.minimum(least[:n], least[reach - span : reach - span + n])

    # A piece starts where the anchor changes, and with a text; the last strings that fit in one end it.
    ends = np.cumsum(sizes)
    edge = np.ones(n, bool)
    np.not_equal(least[1:], least[:-1], out=edge[1:])
    edge[(ends - sizes)[sizes > 0]] = True
    edge[(ends - length + 1)[sizes >= length]] = True
    start = np.flatnonzero(edge)
    strings = np.diff(start, append=n)
    own = np.searchsorted(ends, start, "right")
    fits = start + length <= ends[own]
    start, strings, own = start[fits], strings[fits], own[fits]

    # Checksum: the piece's bytes as digits of a number, without its place in the data.
    powers, back = _powers(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_SCATTERED.take(data[:n]) * powers[:n], out=sums[1:])
    checksum = (sums[start + strings + length - 1] - sums[start]) * back[start]
    anchor = hashes[(least[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)]
    return own, start - (ends - sizes)[own], strings, anchor.view(np.int64), checksum.view(np.int64)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of the checksum's base and of its inverse, kept by the worker."""
    memory = worker_memory()
    if len(memory.get("powers", [()])[0]) < n:
        inverse = np.uint64(pow(int(_ODD), -1, 1 << 64))
        room = max(n, BYTES_AT_ONCE)
        memory["powers"] = tuple(np.multiply.accumulate(np.r_[np.uint64(1), np.full(room - 1, x)]) for x in (_ODD, inverse))
    return memory["powers"]


class Transform:
    """Burrows-Wheeler transform of some pieces, each closed by a sign of its own.

    Row r belongs to the r-th suffix in sorted order: ``order`` has its place,
    ``last`` the character before it and ``back`` the row of the suffix from there.
    """

    def __init__(self, pieces: list[bytes], depth: int):
        joined = b"\xff".join([*pieces, b""])  # UTF-8 has no byte 255
        text = np.frombuffer(joined, np.uint8)
        around = np.frombuffer(joined + (joined * (8 // len(joined) + 1))[:7], np.uint8)
        key, step = np.ndarray((len(text),), ">u8", around, strides=(1,)).astype(np.uint64), 8
        while True:
            self.order = np.argsort(key, kind="stable")
            ordered = key[self.order]
            rank = np.empty(len(text), np.uint64)
            rank[self.order] = np.cumsum(np.r_[False, ordered[1:] != ordered[:-1]], dtype=np.uint64)
            if step >= depth or rank[self.order[-1]] == len(text) - 1:
                break
            key = (rank << np.uint64(32)) | np.roll(rank, -step)
            step *= 2
        self.last = text[self.order - 1]
        row = np.empty(len(text), np.int32)
        row[self.order] = np.arange(len(text), dtype=np.int32)
        self.back = row[self.order - 1]


def merge(transforms: list[Transform], room: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the suffixes that share their first ``depth`` characters, and their intervals.

    Places count through the texts of all transforms; ``room`` has the characters
    from each place to the end of its piece.  A suffix that is alone in its interval,
    or too near the end, can lead to no repeat and leaves the interleave.
    """
    sizes = [len(t.last) for t in transforms]
    base = np.repeat((np.cumsum(sizes) - sizes).astype(np.int32), sizes)
    last = np.concatenate([t.last for t in transforms])
    back = np.concatenate([t.back for t in transforms]) + base
    place = np.concatenate([t.order for t in transforms]) + base
    room = room[place]
    pairs, back_two = last.astype(np.uint16) | last[back].astype(np.uint16) << 8, back[back]
    row, interval, h = np.arange(len(last), dtype=np.int32), np.zeros(len(last), np.int32), 0
    while h < depth:
        if (depth - h) % 2:
            h, signs, back_ = h + 1, last, back
        else:  # two rounds at once
            h, signs, back_ = h + 2, pairs, back_two
        sign = signs[row]
        order = np.argsort(sign, kind="stable")
        row, interval, sign = back_[row[order]], interval[order], sign[order]
        fits = room[row] >= h
        row, interval, sign = row[fits], interval[fits], sign[fits]
        if not len(row):
            break
        new = np.r_[True, (interval[1:] != interval[:-1]) | (sign[1:] != sign[:-1]), True]
        shared = ~(new[1:] & new[:-1])
        interval = np.cumsum(new[:-1], dtype=np.int32)[shared]
        row = row[shared]
    return place[row], interval


def repeated_strings(pieces: pd.DataFrame, length: int) -> pd.DataFrame:
    """Runs of strings (``doc_id``, ``tie``, ``start``, ``stop``) that start earlier in another piece.

    ``pieces`` has ``doc_id``, ``tie``, ``start``, ``strings`` and ``piece`` (bytes).
    """
    order = ["doc_id", "tie", "start"]
    pieces = pieces.drop_duplicates(order).sort_values(order, ignore_index=True)
    groups = [g for g in np.array_split(np.arange(len(pieces)), SHARDS) if len(g)]
    transforms = [Transform(pieces["piece"].iloc[g].tolist(), length) for g in groups]
    sizes = pieces["piece"].map(len).to_numpy(np.int64) + 1
    base = np.cumsum(sizes) - sizes
    room = np.repeat(base + sizes - 1, sizes) - np.arange(sizes.sum())
    place, interval = merge(transforms, room.astype(np.int32), length)
    order = np.argsort(place)
    place, interval = place[order], interval[order]
    first = np.full(int(interval.max(initial=0)) + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, interval, place)  # pieces lie in the order of documents
    again = np.sort(place[place != first[interval]])
    piece = np.searchsorted(base, again, "right") - 1
    cut = np.flatnonzero(np.r_[True, (np.diff(again) != 1) | (np.diff(piece) != 0)]) if len(again) else np.empty(0, np.int64)
    stop = np.r_[cut[1:], len(again)] if len(cut) else cut
    own = pieces.iloc[piece[cut]]
    start = own["start"].to_numpy(np.int64) + again[cut] - base[piece[cut]]
    return pd.DataFrame({"doc_id": own["doc_id"].to_numpy(), "tie": own["tie"].to_numpy(), "start": start, "stop": start + stop - cut + length - 1})


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Cut from every text the bytes covered by strings that also start earlier.

    Earlier means in a document of smaller ``doc_id``, or before in the same one;
    documents with one id are ordered by a hash of their texts, and equal rows count
    as one document.  Returns for every row ``doc_id``, ``n_bytes`` of its text,
    ``n_removed``, ``n_spans`` (cuts) and ``kept``, the other bytes.  What the strings
    cover is judged on the texts as given.  Missing texts count as empty.
    """
    rows = docs.select(filled_id(), whole_text().alias("text")).withColumn("tie", F.xxhash64("text"))

    def list_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forget_words()
        for batch in batches:
            texts = [t.encode("utf-8", "replace") for t in batch["text"]]
            edges = np.flatnonzero(np.diff(np.cumsum([len(t) for t in texts]) // BYTES_AT_ONCE, prepend=-1))
            for a, b in zip(edges, [*edges[1:], len(texts)]):
                own, start, strings, anchor, checksum = find_pieces(texts[a:b], length)
                doc = batch.iloc[own + a]
                yield pd.DataFrame({"doc_id": doc["doc_id"].to_numpy(), "tie": doc["tie"].to_numpy(), "start": start, "strings": strings, "anchor": anchor, "checksum": checksum})

    pieces = rows.mapInPandas(list_pieces, "doc_id long, tie long, start long, strings int, anchor long, checksum long")
    spread = F.min("checksum") != F.max("checksum")
    shared = pieces.groupBy("anchor").agg(F.count("*").alias("n"), spread.alias("differ")).where("n > 1").drop("n")
    found = staged(pieces.join(shared, "anchor"), "shared_pieces")
    firsts = found.groupBy("anchor", "checksum").agg(F.min(F.struct("doc_id", "tie", "start")).alias("first"))
    is_first = F.struct("doc_id", "tie", "start") == F.col("first")
    found = staged(found.join(firsts, ["anchor", "checksum"]).withColumn("is_first", is_first).drop("first"), "placed_pieces")
    copies = found.where("not is_first").select("doc_id", "tie", "start", F.expr(f"start + strings + {length - 1}").alias("stop"))

    wanted = found.where("is_first and differ").groupBy("doc_id", "tie").agg(F.collect_list(F.struct("start", "strings", "anchor")).alias("pieces"))
    cut = (
        rows.join(wanted, ["doc_id", "tie"])
        .withColumn("bytes", F.encode("text", "UTF-8"))
        .select("doc_id", "tie", "bytes", F.explode("pieces").alias("p"))
        .select("doc_id", "tie", "p.*", F.expr(f"substring(bytes, cast(p.start as int) + 1, p.strings + {length - 1})").alias("piece"))
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: list[pd.DataFrame] = []
        for batch in batches:
            if sum(map(len, kept)) >= PIECES_AT_ONCE:
                open_ = pd.concat(kept)
                last = open_["anchor"] == open_["anchor"].iloc[-1]  # may go on in this batch
                if not last.all():
                    yield repeated_strings(open_[~last], length)
                kept = [open_[last]]
            kept.append(batch)
        if kept:
            yield repeated_strings(pd.concat(kept), length)

    by_anchor = cut.repartition("anchor").sortWithinPartitions("anchor")
    searched = by_anchor.mapInPandas(search, "doc_id long, tie long, start long, stop long")
    spans = copies.union(searched).groupBy("doc_id", "tie").agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("spans"))
    spans = spans.select("doc_id", "tie", F.col("spans.start").alias("starts"), F.col("spans.stop").alias("stops"))

    def cut_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, starts, stops in zip(batch["text"], batch["starts"], batch["stops"]):
                raw = text.encode("utf-8", "replace")
                parts, at, spans = [], 0, 0
                for start, stop in zip(starts, stops) if starts is not None else ():
                    if start > at or not spans:
                        parts.append(raw[at:start])
                        spans += 1
                    at = max(at, stop)
                parts.append(raw[at:])
                kept = b"".join(parts)
                out.append((len(raw), len(raw) - len(kept), spans, kept))
            done = pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])
            yield done.assign(doc_id=batch["doc_id"].to_numpy())

    joined = rows.join(spans, ["doc_id", "tie"], "left").select("doc_id", "text", "starts", "stops")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return joined.mapInPandas(cut_out, schema).withColumn("doc_id", own_id())
