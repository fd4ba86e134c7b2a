"""Mine phrases whose words stand together more often than apart.

Frequent phrases are found length by length, by joins over a stored table of
occurrences.  A block of texts keeps the number of the word at every position, in order.
Two frequent phrases at adjacent positions make one that is a word longer, so a merge
of the positions finds all longer occurrences.  Blocks send their distinct pairs, packed
and dealt by pair, to be counted together; only occurrences of frequent pairs go on to
the next length.  Occurrences of longer phrases are not stored: a block finds them again
from its words and from the stored numbers of its frequent phrases, which are far fewer.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gameledger.llm.common import whole_text
from gameledger.session import staged

BLOCK_WORDS = 1 << 20
"""Word positions that a task gathers in a block, unless one text has more."""

# A-Z become a-z; marks that end a piece become a byte that no text has; a tab is a space.
_END = b"\xff"
_FOLD = bytes(255 if b in b".,;:!?\n\v\f\r" else 32 if b == 9 else b for b in bytes(range(256)).lower())

BLOCKS = "block long, lang string, places binary, words array<string>, counts array<long>"
PAIRS = "block long, part int, numbers binary, heads binary, tails binary, counts binary"
WORDS = "block long, lang string, part int, numbers binary, words binary, counts binary"
COUNTED_WORDS = "block long, numbers array<int>, ids array<long>, langs array<string>, words array<string>, f array<long>"
COUNTED = "block long, numbers array<int>, ids array<long>, heads array<long>, tails array<long>, f array<long>"

PART_PAIRS = 2 << 20
"""Pairs of neighbours that are counted together in a task, about."""


def _packed(numbers: np.ndarray) -> bytes:
    return zlib.compress(numbers.tobytes(), 1)


def _unpacked(parts: list[bytes], kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(map(zlib.decompress, parts)), kind)


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: object) -> int:
        self[word] = number = len(self)
        return number


class _Block:
    def __init__(self):
        self.numbers = _Numbers({_END: 0})
        self.places: list[np.ndarray] = []
        self.size = 0

    def add(self, text: str) -> None:
        words = text.encode("utf-8", "replace").translate(_FOLD).replace(_END, b" \xff ").split()
        words.append(_END)
        self.places.append(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))
        self.size += len(words)


def _blocks_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number the words of texts of one language, gathered in blocks."""
    from pyspark import TaskContext

    number, open_ = TaskContext.get().partitionId() << 32, {}

    def close(lang: str) -> pd.DataFrame:
        nonlocal number
        number += 1
        block = open_.pop(lang)
        places = np.concatenate(block.places)
        counts = np.bincount(places, minlength=len(block.numbers))
        words = ["", *(w.decode() for w in list(block.numbers)[1:])]  # number 0 is the end of a piece
        row = number, lang, _packed(places), words, np.r_[0, counts[1:]]
        return pd.DataFrame([row], columns=["block", "lang", "places", "words", "counts"])

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            block = open_.setdefault(lang, _Block())
            block.add(text)
            if block.size >= BLOCK_WORDS:
                yield close(lang)
            elif len(open_) > 1 and sum(b.size for b in open_.values()) >= 2 * BLOCK_WORDS:
                yield close(max(open_, key=lambda x: open_[x].size))
    for lang in list(open_):
        yield close(lang)


def _frequent(places: np.ndarray, numbers: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keep the frequent phrases of ``places``, as positions in their sorted ids, which come second."""
    order = np.argsort(ids)
    kept = np.zeros(places.max(initial=0) + 1, np.int32)  # number 0 is for phrases that aren't frequent
    kept[numbers[order]] = np.arange(1, len(ids) + 1)
    return kept[places], np.r_[-1, ids[order]]


def _adjacent(here: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number the distinct pairs of phrases at adjacent positions, from 1 in ascending order.

    Gives the places of the pairs, the pairs as first * ``size`` + second, and their counts.
    """
    at = np.flatnonzero((here[:-1] > 0) & (here[1:] > 0))
    pairs, number, counts = np.unique(here[at].astype(np.int64) * size + here[at + 1], return_inverse=True, return_counts=True)
    places = np.zeros(len(here), np.int32)
    places[at] = number + 1
    return places, pairs, counts


def _joined(length: int, parts: int):
    """Join each block's frequent phrases of ``length`` words at adjacent positions.

    Gives their distinct pairs with counts, dealt to ``parts`` rows by the pair.
    """

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                places = _unpacked([row["places"]], np.int32)
                for k in range(1, length + 1):
                    here, ids = _frequent(places, row[f"numbers{k}"], row[f"ids{k}"])
                    places, pairs, counts = _adjacent(here, len(ids))
                head, tail = (ids[x] for x in np.divmod(pairs, len(ids)))
                part = (head * 1_000_003 + tail) % parts
                order = np.argsort(part, kind="stable")
                bounds = np.searchsorted(part[order], np.arange(parts + 1))
                rows = []
                for k, own in enumerate(order[a:b] for a, b in zip(bounds, bounds[1:])):
                    if len(own):
                        steps = np.diff(own, prepend=-1).astype(np.int32)
                        columns = steps, np.diff(head[own], prepend=0), tail[own], counts[own].astype(np.int32)
                        rows.append((row["block"], k, *map(_packed, columns)))
                yield pd.DataFrame(rows, columns=["block", "part", "numbers", "heads", "tails", "counts"])

    return join


def _counted(minimum: int, parts: int):
    """Add up one part's pairs over all blocks, and number the frequent ones.

    Gives their ids for each block, and one row (``block`` -1) that says what they are.
    """

    def count(pairs: pd.DataFrame) -> pd.DataFrame:
        numbers = [np.cumsum(_unpacked([x], np.int32)) for x in pairs["numbers"]]
        head = np.concatenate([np.cumsum(_unpacked([x], np.int64)) for x in pairs["heads"]])
        tail = _unpacked(pairs["tails"], np.int64)
        n = _unpacked(pairs["counts"], np.int32)
        order = np.lexsort((tail, head))
        first = np.flatnonzero((np.diff(head[order], prepend=-1) != 0) | (np.diff(tail[order], prepend=-1) != 0))
        f = np.add.reduceat(n[order].astype(np.int64), first)
        often = f >= minimum
        own = np.full(len(f), -1)
        own[often] = np.arange(np.count_nonzero(often)) * parts + int(pairs["part"].iloc[0])
        ids = np.empty(len(order), np.int64)
        ids[order] = np.repeat(own, np.diff(np.r_[first, len(order)]))
        rows, at = [(-1, None, own[often], head[order[first[often]]], tail[order[first[often]]], f[often])], 0
        for block, number in zip(pairs["block"], numbers):
            own = ids[at : at + len(number)]
            rows.append((block, number[own >= 0], own[own >= 0], None, None, None))
            at += len(number)
        return pd.DataFrame(rows, columns=["block", "numbers", "ids", "heads", "tails", "f"])

    return count


def _dealt_words(parts: int):
    """Deal each block's words with their counts to ``parts`` rows."""

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                words = [w.encode() for w in row.words]
                part = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % parts
                part[0] = -1  # number 0 is the end of a piece
                order = np.argsort(part, kind="stable")
                rows = []
                for own in np.split(order, np.flatnonzero(np.diff(part[order])) + 1)[1:]:
                    text = zlib.compress(b" ".join([words[k] for k in own.tolist()]), 1)
                    counts = row.counts[own].astype(np.int32)
                    rows.append((row.block, row.lang, int(part[own[0]]), _packed(own.astype(np.int32)), text, _packed(counts)))
                yield pd.DataFrame(rows, columns=["block", "lang", "part", "numbers", "words", "counts"])

    return deal


def _counted_words(minimum: int, parts: int):
    """Add up one part's words over all blocks, by language, and number the frequent ones."""

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        codes = _Numbers()
        each = [
            np.fromiter(map(codes.__getitem__, zip(repeat(lang), zlib.decompress(words).split(b" "))), np.int64)
            for lang, words in zip(rows["lang"], rows["words"])
        ]
        f = np.zeros(len(codes), np.int64)
        for code, counts in zip(each, rows["counts"]):
            f[code] += _unpacked([counts], np.int32)
        often = f >= minimum
        ids = np.where(often, np.cumsum(often) * parts + int(rows["part"].iloc[0]), -1)
        langs, words = zip(*(key for key, good in zip(codes, often.tolist()) if good)) if often.any() else ((), ())
        found = [(-1, None, ids[often], langs, [w.decode() for w in words], f[often])]
        for block, code, numbers in zip(rows["block"], each, rows["numbers"]):
            own = ids[code]
            found.append((block, _unpacked([numbers], np.int32)[own >= 0], own[own >= 0], None, None, None))
        return pd.DataFrame(found, columns=["block", "numbers", "ids", "langs", "words", "f"])

    return count


def _by_block(counted: list[DataFrame]) -> DataFrame:
    """Each block's frequent phrases of k words: their ``numbersk`` in the block and their ``idsk``."""
    lengths = range(1, len(counted) + 1)
    found = reduce(
        DataFrame.unionAll,
        [c.where(F.col("block") >= 0).select("block", F.lit(k).alias("length"), F.struct("numbers", "ids").alias("own")) for k, c in zip(lengths, counted)],
    )
    lists = found.groupBy("block").agg(*[F.collect_list(F.when(F.col("length") == k, F.col("own"))).alias(f"own{k}") for k in lengths])
    return lists.select("block", *[F.flatten(f"own{k}.{c}").alias(f"{c}{k}") for k in lengths for c in ("numbers", "ids")])


def _frequent_words(blocks: DataFrame, minimum: int, parts: int) -> tuple[DataFrame, DataFrame]:
    """Words that occur ``minimum`` times or more in a language, and the table that has each block's."""
    dealt = blocks.select("block", "lang", "words", "counts").mapInPandas(_dealt_words(parts), WORDS)
    counted = staged(dealt.groupBy("part").applyInPandas(_counted_words(minimum, parts), COUNTED_WORDS), "counted_words")
    frequent = counted.where(F.col("block") < 0).select(F.inline(F.arrays_zip("langs", "ids", "words", "f")))
    return frequent.select(F.col("langs").alias("lang"), F.col("ids").alias("id"), "f", F.array("words").alias("words")), counted


def frequent_phrases(docs: DataFrame, longest: int = 4, minimum: int = 30) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``minimum`` times or more in a language.

    Returns the phrases (``lang``, ``size`` in words, ``words``, occurrences ``f``) and
    the number ``n`` of all words by ``lang``.  See ``collocations`` for what counts.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), whole_text().alias("text"))
    blocks = staged(texts.mapInPandas(_blocks_of, BLOCKS), "words")
    totals = blocks.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    parts = (totals.agg(F.sum("n")).first()[0] or 0) // PART_PAIRS + 1
    phrases, words = _frequent_words(blocks, minimum, parts)
    found, every_count = [phrases], [words]
    for length in range(1, longest):
        own = _by_block(every_count).hint("merge")
        pairs = blocks.select("block", "places").join(own, "block").mapInPandas(_joined(length, parts), PAIRS)
        counted = staged(pairs.groupBy("part").applyInPandas(_counted(minimum, parts), COUNTED), "counted")
        every_count.append(counted)
        frequent = counted.where(F.col("block") < 0).select(F.inline(F.arrays_zip("ids", "heads", "tails", "f")))
        heads = phrases.select("lang", F.col("id").alias("heads"), F.col("words").alias("first"))
        tails = phrases.select(F.col("id").alias("tails"), F.element_at("words", -1).alias("last"))
        named = frequent.join(heads, "heads").join(tails, "tails")
        phrases = staged(named.select("lang", F.col("ids").alias("id"), "f", F.concat("first", F.array("last")).alias("words")), "phrases")
        found.append(phrases)
    every = reduce(DataFrame.unionAll, found)
    return every.select("lang", F.size("words").alias("size"), "words", "f"), totals


def _text(words: Column) -> Column:
    return F.array_join(words, " ")


def collocations(docs: DataFrame, longest: int = 4, minimum: int = 30, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of each language by how firmly their words hold together.

    Texts are split into pieces at line ends and the marks ``.,;:!?``, and pieces into
    words at spaces and tabs; A-Z count as a-z.  A phrase of 2 to ``longest`` words that
    occurs ``a`` >= ``minimum`` times within pieces is cut in two where that gives the
    lowest score 2,000,000 * a / (l + r), rounded down; l and r are the occurrences of
    both parts, and the first such cut counts.  A phrase is dropped if one longer phrase
    that holds it makes up 80 % of its occurrences.

    Returns ``lang``, ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of
    the language) and ``score``; equal scores go by ``a``, then by the phrase's bytes.
    A missing ``lang`` counts as ``und``.  Missing and empty texts have no words, repeated
    rows each count, and other columns are ignored.  A text is held whole in one task.
    """
    phrases, totals = frequent_phrases(docs, longest, minimum)
    phrases = staged(phrases.withColumn("phrase", _text(F.col("words"))), "frequent_phrases")
    longer = phrases.where(F.col("size") > 1)

    def part(name: str, count: str) -> DataFrame:
        return phrases.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))

    size, cut = F.col("size"), F.col("cut")
    cuts = (
        longer.select("lang", "phrase", "words", "size", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
        .withColumn("left", _text(F.slice("words", F.lit(1), cut)))
        .withColumn("right", _text(F.slice("words", cut + 1, size - cut)))
        .join(part("left", "l"), ["lang", "left"])
        .join(part("right", "r"), ["lang", "right"])
        .withColumn("score", F.expr("(cast(2000000 as decimal(7,0)) * cast(a as decimal(19,0))) div cast(l + r as decimal(20,0))"))
    )
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("at"))
    inner = (
        longer.where(size > 2)
        .select("lang", "words", "size", "f", F.explode(F.sequence(F.lit(2), size - 1)).alias("length"))
        .select("lang", "words", "f", "length", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)).alias("from"))
        .groupBy("lang", _text(F.slice("words", F.col("from"), F.col("length"))).alias("phrase"))
        .agg(F.max("f").alias("within"))
    )
    held = F.coalesce(F.col("within"), F.lit(0)).cast("decimal(19,0)") * 100 >= F.col("a").cast("decimal(19,0)") * 80
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        lowest.join(inner, ["lang", "phrase"], "left")
        .where(~held)
        .select("lang", "phrase", "a", "at.l", "at.r", "at.score")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= best)
        .join(totals, "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )
