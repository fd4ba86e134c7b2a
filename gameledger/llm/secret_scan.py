"""Find passwords, keys and tokens in texts by way of a trigram index.

Each rule's pattern is turned into a Boolean query of trigrams that every match must
hold.  The texts of a batch are indexed by the trigrams that the rules ask for; a
rule's pattern then runs only over the texts that its query finds there.  A rule
without a mandatory trigram, such as one for runs of hexadecimal digits, runs over
all of them.
"""

from __future__ import annotations

import re
from functools import reduce
from itertools import accumulate
from re import _constants as ops
from re import _parser as patterns
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gameledger.llm.common import whole_text


class Rule(NamedTuple):
    name: str
    pattern: str
    least: int = 0
    """Characters that a match needs, or its group 1 if it has one; shorter matches are dropped."""


BASE_RULES = (
    Rule(
        "assign",
        r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}"),  # the same spans as whole runs of 16 and more
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("maps", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("url_login", r"://[A-Za-z0-9._%-]{1,64}:[^\s:/@]{1,64}@"),
)

# A query is a trigram, or ("and" | "or", set of queries).  No condition at all:
ANY = ("and", frozenset())
FEW = 64
"""Texts that a part of a pattern may stand for before the query looks at smaller parts."""
SLICE = 4 << 20


def _all_of(queries) -> object:
    parts = {q for q in queries if q != ANY}
    return parts.pop() if len(parts) == 1 else ("and", frozenset(parts))


def _one_of(queries) -> object:
    parts = set(queries)
    if ANY in parts:
        return ANY
    # "ab or (ab and bc)" is just "ab".
    needs = {q: q[1] if q[0] == "and" else {q} for q in parts}
    parts = {q for q in parts if not any(other < needs[q] for other in needs.values())}
    return parts.pop() if len(parts) == 1 else ("or", frozenset(parts))


def _holds(texts: set[bytes]) -> object:
    """A query for matches that hold one of ``texts``."""
    return _one_of(_all_of(t[k : k + 3] for k in range(len(t) - 2)) for t in texts)


def _characters(choices: list) -> set[bytes] | None:
    found = set()
    for op, value in choices:
        if op is ops.LITERAL:
            value = value, value
        elif op is not ops.RANGE:
            return None
        found |= {bytes([c]).lower() for c in range(value[0], min(value[1], 127) + 1)}
        if value[1] > 127 or len(found) > FEW:
            return None
    return found


def _walk(parts) -> tuple[set[bytes] | None, object]:
    """The texts that a parsed pattern can match, if few, and a query that all its matches meet."""
    queries, run, whole = [], {b""}, True
    for op, value in parts:
        texts, query, repeats = None, ANY, False
        if op is ops.LITERAL:
            texts = _characters([(op, value)])
        elif op is ops.IN:
            texts = _characters(value)
        elif op is ops.SUBPATTERN:
            texts, query = _walk(value[-1])
        elif op is ops.BRANCH:
            each = [_walk(x) for x in value[1]]
            query = _one_of(q for _, q in each)
            if all(t is not None for t, _ in each):
                texts = set().union(*(t for t, _ in each))
        elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT, ops.POSSESSIVE_REPEAT):
            low, high, inner = value
            texts, query = _walk(inner)
            if low == 0:
                texts, query = (texts | {b""} if high == 1 and texts is not None else None), ANY
            repeats = high > 1
        elif op in (ops.AT, ops.ASSERT, ops.ASSERT_NOT):
            continue
        if texts is not None and len(run) * len(texts) <= FEW:
            run = {a + b for a in run for b in texts}
            if not repeats:
                continue
        queries += _holds(run), query
        run, whole = {b""}, False
    return run if whole else None, _all_of([*queries, _holds(run)])


def trigram_query(pattern: str) -> object:
    """The trigrams, in lower case, that a text must hold for ``pattern`` to match in it.

    A pattern may ignore the case of ASCII letters only, as with ``(?ai:...)``.
    """
    return _walk(patterns.parse(pattern))[1]


def _trigrams(query) -> set[bytes]:
    return {query} if isinstance(query, bytes) else set().union(*map(_trigrams, query[1]))


class TrigramIndex:
    """For each of some trigrams, the numbers of the texts that hold it in any case."""

    def __init__(self, texts: list[str], trigrams: list[bytes], slots: np.ndarray):
        """``slots`` has the place in ``trigrams``, from 1, of each trigram read as a number."""
        self.size = len(texts)
        raw = [t.encode("utf-8", "replace").lower() for t in texts]
        ends = np.fromiter(accumulate(len(r) + 2 for r in raw), np.int64, len(raw))
        data = np.frombuffer(b"\xff\xff".join([*raw, b""]), np.uint8)  # no text has this byte
        pairs = [np.empty(0, np.int64)]
        for k in range(0, len(data) - 2, SLICE):
            part = data[k : k + SLICE + 2].astype(np.int32)
            slot = slots[(part[:-2] << 16) | (part[1:-1] << 8) | part[2:]]
            hits = np.flatnonzero(slot)
            text = np.searchsorted(ends, hits + k, "right")
            pairs.append(np.unique(slot[hits].astype(np.int64) * self.size + text))
        slot, text = np.divmod(np.unique(np.concatenate(pairs)), max(1, self.size))
        bounds = np.searchsorted(slot, np.arange(1, len(trigrams) + 2))
        self.postings = {t: text[a:b] for t, a, b in zip(trigrams, bounds, bounds[1:])}

    def find(self, query) -> np.ndarray:
        """The texts that meet ``query``, ascending."""
        if query == ANY:
            return np.arange(self.size)
        if isinstance(query, bytes):
            return self.postings[query]
        merge = np.intersect1d if query[0] == "and" else np.union1d
        return reduce(merge, map(self.find, query[1]))


def slots_of(trigrams: list[bytes]) -> np.ndarray:
    slots = np.zeros(1 << 24, np.uint16)
    slots[[int.from_bytes(t) for t in trigrams]] = np.arange(1, len(trigrams) + 1)
    return slots


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Add ``found``: all spans of ``text`` that a rule matches, by start and then rule.

    A span is (``start``, ``rank`` of its rule, ``end``, ``name``); positions count
    code points and ``end`` is exclusive.  Matches of one rule don't overlap, those of
    different rules may.  Missing and empty texts have no spans; a long text is searched
    whole.  Each row is searched by itself, so repeated rows each keep theirs.  Other
    columns stay; an own column ``found`` is replaced.
    """
    queries = [trigram_query(r.pattern) for r in rules]
    trigrams = sorted(set().union(*map(_trigrams, queries)))

    @F.pandas_udf("starts array<int>, ranks array<int>, ends array<int>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        texts = texts.tolist()
        index = TrigramIndex(texts, trigrams, slots_of(trigrams))
        found: list[list] = [[] for _ in texts]
        for rank, (rule, query) in enumerate(zip(rules, queries)):
            search = re.compile(rule.pattern)
            group = min(1, search.groups)
            for k in index.find(query).tolist():
                for m in search.finditer(texts[k]):
                    if m.end(group) - m.start(group) >= rule.least:
                        found[k].append((m.start(), rank, m.end()))
        rows = [tuple(zip(*sorted(spans))) or ((), (), ()) for spans in found]
        return pd.DataFrame(rows, columns=["starts", "ranks", "ends"])

    names = F.array(*(F.lit(r.name) for r in rules))
    hits = docs.withColumn("found", scan(whole_text()))
    zipped = F.arrays_zip(*(F.col(f"found.{c}").alias(c) for c in ("starts", "ranks", "ends")))
    span = F.transform(
        zipped,
        lambda s: F.struct(
            s["starts"].alias("start"), s["ranks"].alias("rank"), s["ends"].alias("end"), names[s["ranks"]].alias("name")
        ),
    )
    return hits.withColumn("found", span)
