"""Mix the sources of a corpus to target weights.

The words of each source, document after document, are packed into blocks of
equal length, shorter ones for a small source.  The mix is a list of output shards of equally many slots.  Each
shard draws from a multinomial how many of its slots a source gets; a source's
slots, counted over all shards, walk through its blocks in a pseudorandom order,
with a new order for each pass.  Draws beyond a source's quota go to the sources
that were drawn too rarely, so every quota is met to the block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from gameledger.llm.common import filled_id, running_total, whole_text
from gameledger.session import staged

WEIGHTS = (3.0, 1.0, 2.0)
"""Weights of the sources in order of name, repeating."""

MAX_SOURCES = 100_000
"""Sources are planned on the driver, so their number has a limit; more raise an error."""

LEAST_BLOCKS = 64
"""Blocks that a source is cut into at least, if it has the words, so that it comes near its target."""

_WORD = r"[^\x20\x09-\x0D]+"


def targets(sizes: np.ndarray, weights: np.ndarray, share: float, most: float) -> np.ndarray:
    """Words to take from each source: ``share`` of all words, split by weight.

    No source gives more than ``most`` times its size; what it would give beyond
    that is shared out again among the others.
    """
    total, full = share * sizes.sum(), np.zeros(len(sizes), bool)
    while True:
        rest = total - most * sizes[full].sum()
        out = np.where(full, most * sizes, rest * weights / max(weights[~full].sum(), 1e-300))
        if not (over := ~full & (out > most * sizes)).any():
            return out
        full |= over


def quotas(target: np.ndarray, sizes: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Blocks to take so that the words taken come nearest to the targets."""
    blocks = -(-sizes // block)
    passes = np.floor(target / np.maximum(sizes, 1) + 1e-9).astype(np.int64)
    rest = np.rint((target - passes * sizes) / block).astype(np.int64)
    return np.where(sizes > 0, passes * blocks + np.clip(rest, 0, blocks), 0)


def shuffled(k: np.ndarray, n: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Where each ``k`` goes in a pseudorandom permutation of range(n) chosen by ``seed``.

    A four-round Feistel network permutes the next even power of two; numbers that
    land outside the range go through it again.
    """
    half = np.array([max(1, (int(x - 1).bit_length() + 1) // 2) for x in np.unique(n)], np.uint64)
    half = half[np.searchsorted(np.unique(n), n)]
    low = (np.uint64(1) << half) - np.uint64(1)
    out, todo = k.astype(np.uint64), np.arange(len(k))
    while len(todo):
        h, m = half[todo], low[todo]
        left, right = out[todo] >> h, out[todo] & m
        for i in range(4):
            mixed = (right + seed[todo].astype(np.uint64) * np.uint64(4) + np.uint64(i + 1)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & m)
        out[todo] = (left << h) | right
        todo = todo[out[todo] >= n[todo].astype(np.uint64)]
    return out.astype(np.int64)


def plan_mix(
    docs: DataFrame,
    share: float = 1.5,
    most: float = 2.0,
    block: int = 256,
    shard_slots: int = 4096,
    seed: int = 17,
) -> tuple[DataFrame, DataFrame]:
    """Decide which blocks of which source fill the mix.

    ``block`` is the length of a block in words, for all but small sources.  Returns two
    tables: the documents (``row``, ``doc_id``, ``source``, ``size`` in words, ``tie``, a
    hash of the text, ``start`` in its source's words, ``source_size``, ``target``,
    ``source_no`` and ``block_words``, the length of its source's blocks) and the slots (``shard``, ``slot``, ``source_no``,
    ``block``).  NULL is a source of its own, the last one; missing texts are
    empty.  Results depend only on the rows and ``seed``.
    """
    spark = docs.sparkSession
    sized = docs.select(
        "doc_id", "source", F.regexp_count(whole_text(), F.lit(_WORD)).cast("long").alias("size"), F.xxhash64("text").alias("tie")
    ).withColumn("row", F.monotonically_increasing_id())
    sized = staged(sized, "sizes")
    found = sized.groupBy("source").agg(F.sum("size").alias("size")).orderBy(F.col("source").asc_nulls_last())
    found = found.limit(MAX_SOURCES + 1).collect()
    if len(found) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources")
    sizes = np.array([r["size"] for r in found], np.int64)
    weights = np.resize(WEIGHTS, len(found))
    target = targets(sizes, weights, share, most)
    lengths = np.clip(sizes // LEAST_BLOCKS, 1, block)
    quota = quotas(target, sizes, lengths)
    sources = spark.createDataFrame(
        [(r["source"], k, int(sizes[k]), float(target[k]), int(lengths[k])) for k, r in enumerate(found)],
        "source string, source_no int, source_size long, target double, block_words long",
    )
    same = sized["source"].eqNullSafe(sources["source"])
    placed = sized.join(F.broadcast(sources), same).drop(sources["source"])  # at most MAX_SOURCES rows
    placed = running_total(placed, "size", ["source_no"], ["doc_id", "tie", "row"], "start")

    n_slots, blocks = int(quota.sum()), -(-sizes // lengths)
    shards = -(-n_slots // shard_slots)
    odds = quota / max(n_slots, 1)

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                size = min(shard_slots, n_slots - shard * shard_slots)
                count = np.random.default_rng([seed, shard]).multinomial(size, odds)
                drawn = np.flatnonzero(count)
                yield pd.DataFrame({"shard": shard, "source_no": drawn, "slots": count[drawn]})

    draws = spark.range(shards).mapInPandas(draw, "shard long, source_no int, slots long")
    draws = staged(draws, "draws")
    drawn = np.zeros(len(quota), np.int64)
    for r in draws.groupBy("source_no").agg(F.sum("slots").alias("n")).collect():  # one row per source
        drawn[r["source_no"]] = r["n"]
    surplus, missing = np.maximum(drawn - quota, 0), np.maximum(quota - drawn, 0)
    surplus_before, missing_before = np.cumsum(surplus) - surplus, np.cumsum(missing)

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n = batch["slots"].to_numpy(np.int64)
            source = np.repeat(batch["source_no"].to_numpy(np.int64), n)
            within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            turn = np.repeat(batch["first"].to_numpy(np.int64), n) + within
            over = np.flatnonzero(turn >= quota[source])
            spare = surplus_before[source[over]] + turn[over] - quota[source[over]]
            source[over] = taker = np.searchsorted(missing_before, spare, "right")
            turn[over] = drawn[taker] + spare - (missing_before[taker] - missing[taker])
            size = blocks[source]
            place = shuffled(turn % size, size, seed + source * 1000 + turn // size)
            shard = np.repeat(batch["shard"].to_numpy(np.int64), n)
            yield pd.DataFrame({"shard": shard, "slot": within, "source_no": source, "block": place})

    counted = running_total(draws, "slots", ["source_no"], ["shard"], "first")
    slots = counted.mapInPandas(fill, "shard long, slot long, source_no int, block long")
    return placed, slots


def taken_pieces(placed: DataFrame, slots: DataFrame) -> DataFrame:
    """Join documents and slots by block: one row per document and block it reaches into.

    Adds ``first`` and ``words`` (the piece, in words of the document) and
    ``times`` (how often the mix takes it); an empty document has one row with 0.
    """
    times = slots.groupBy("source_no", "block").agg(F.count("*").alias("times"))
    last = F.expr("(start + size - 1) div block_words")
    reached = F.when(F.col("size") > 0, F.sequence(F.expr("start div block_words"), last))
    pieces = placed.withColumn("block", F.explode_outer(reached)).join(times, ["source_no", "block"], "left")
    begin = F.greatest("start", F.col("block") * F.col("block_words"))
    end = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * F.col("block_words"))
    return pieces.select(
        *placed.columns,
        F.coalesce(begin - F.col("start"), F.lit(0)).alias("first"),
        F.coalesce(end - begin, F.lit(0)).alias("words"),
        F.coalesce("times", F.lit(0)).alias("times"),
    )


def mix_counts(docs: DataFrame, **settings) -> DataFrame:
    """How many words of every document the mix takes, repeats counted.

    Columns: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``.
    """
    placed, slots = plan_mix(docs, **settings)
    row = ["row", "doc_id", "size", "source_size", "target"]
    taken = taken_pieces(placed, slots).groupBy(*row)
    return taken.agg(F.sum(F.col("words") * F.col("times")).alias("taken")).drop("row")


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix as documents, with the columns of ``docs``.

    The n-th copy of a document holds the words that the mix takes at least n
    times; a document that it never takes is left out.  White space between
    words taken together stays as it was.
    """
    placed, slots = plan_mix(docs, **settings)
    pieces = taken_pieces(placed, slots).where("times > 0")
    piece = F.struct("first", "words", "times")
    plans = pieces.groupBy("row", "size", "tie", filled_id()).agg(F.array_sort(F.collect_list(piece)).alias("plan"))
    plans = plans.groupBy("doc_id", "tie").agg(F.collect_list(F.struct("size", "plan")).alias("plans"))
    # Only the plans were computed from small rows; the texts move once, to meet them.
    own = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), filled_id(), F.xxhash64("text").alias("tie"))
    joined = own.join(plans, ["doc_id", "tie"])
    equal_rows = Window.partitionBy("doc_id", "tie").orderBy("doc_id")
    copies = (
        joined.withColumn("plan", F.get("plans", F.row_number().over(equal_rows) - 1))
        .select("doc", F.col("plan.size").alias("size"), F.col("plan.plan").alias("plan"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.array_max("plan.times").cast("int"))))
        .withColumn("plan", F.filter("plan", lambda p: p["times"] >= F.col("copy")))
        .withColumn("whole", F.aggregate("plan", F.lit(0).cast("long"), lambda n, p: n + p["words"]) == F.col("size"))
    )
    part = [F.when(~F.col("whole"), F.col(c)) for c in ("doc.text", "plan.first", "plan.words")]
    copies = copies.withColumn("mixed", F.coalesce(_cut(*part), F.col("doc.text")))
    out = {c: F.col("doc")[c] for c in docs.columns} | {"text": F.col("mixed")}
    if "n_chars" in out:
        out["n_chars"] = F.length("mixed").cast(docs.schema["n_chars"].dataType)
    return copies.select(*(c.alias(name) for name, c in out.items()))


@F.pandas_udf(StringType())
def _cut(texts: pd.Series, firsts: pd.Series, words: pd.Series) -> pd.Series:
    """The words of each text that its pieces name, with the white space between them."""
    import re

    word, out = re.compile("[^\x20\x09-\x0d]+"), []
    for text, own_firsts, own_words in zip(texts, firsts, words):
        if text is None:
            out.append(None)
            continue
        places = [m.span() for m in word.finditer(text)]
        parts, last = [], None
        for a, n in zip(own_firsts, own_words):
            gap = text[places[a - 1][1] : places[a][0]] if last == a and a else "\n" if parts else ""
            parts.append(gap + text[places[a][0] : places[a + n - 1][1]])
            last = a + n
        out.append("".join(parts))
    return pd.Series(out, dtype=object)
