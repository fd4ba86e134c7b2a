"""Find personal data in texts with DataFrame functions only.

A pattern proposes spans, a check confirms them (address parts, Luhn's sum for
cards, the remainder by 97 for bank accounts, the number of digits for phones),
and words shortly before a span raise its score.  Kinds that a pattern and a
check alone cannot tell apart from other numbers need such a word to count.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gameledger.llm.common import whole_text


def digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a correct check digit."""
    backwards = F.reverse(number)

    def add(total: Column, k: Column) -> Column:
        digit = F.substring(backwards, k, F.lit(1)).cast("int") * F.when(k % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Whether an international bank account number has correct check digits."""
    bare = F.replace(account, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(bare, F.lit(5), F.length(bare)), F.substring(bare, 1, 4))

    def append(rest: Column, sign: Column) -> Column:
        code = F.ascii(sign)
        return F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.split(moved, ""), F.lit(0), append) == 1


class Kind(NamedTuple):
    name: str
    pattern: str
    check: Callable[[Column], Column]
    score: float
    context: str
    """Words that add to the score when they stand shortly before the span."""


# The patterns take each run of characters as a whole: where a match cannot start at
# the first character of a run, it cannot start later in it, unless one ended there.
BASE_KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda found: F.lit(True),
        0.8,
        "mail|write|contact|correo|adresse",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda found: F.forall(F.split(found, r"\."), lambda part: part.cast("double") <= 255),
        0.6,
        "ip|host|server|address|login",
    ),
    Kind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda found: F.when(F.length(digits(found)).between(12, 19), passes_luhn(digits(found))).otherwise(False),
        0.7,
        "card|credit|visa|mastercard|tarjeta|karte|carte",
    ),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda found: F.length(digits(found)).between(9, 15),
        0.7,
        "phone|tel|call|mobile|fax",
    ),
)
MORE_KINDS = (
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
        passes_mod97,
        0.7,
        "iban|account|bank|konto|cuenta|compte",
    ),
    Kind(
        "local_phone",
        r"(?<![0-9+(.-])(?:\([0-9]{2,4}\) ?|0[0-9]{1,4}[ -])[0-9]{3,4}[ -][0-9]{3,4}(?![0-9-])",
        lambda found: F.lit(True),
        0.3,
        "phone|tel|call|mobile|fax",
    ),
)
CONTEXT_CHARS = 40
CONTEXT_ADDS = 0.25
ACCEPTED = 0.5
"""Score that a span of MORE_KINDS needs; spans of BASE_KINDS always stay."""
GROUP = 250
"""Spans of one text that are put in place together."""


def spans_of(text: Column, kind: Kind, rank: int) -> Column:
    """Confirmed spans of one kind: (start, rank, end, name, score), in code points."""
    hint = {"email": text.contains("@"), "phone": text.contains("+")}.get(kind.name, text.rlike("[0-9]"))
    text = F.when(hint, text).otherwise("")  # spares most texts the patterns
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    gaps = F.split(text, kind.pattern, -1)
    pairs = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))
    empty = F.expr("cast(array() as array<struct<start:int,rank:int,end:int,name:string,score:double>>)")

    def place(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["hit"])
        before = F.substring(F.concat(state["before"], pair["gap"]), -CONTEXT_CHARS, CONTEXT_CHARS)
        near = before.rlike(rf"(?i)\b(?:{kind.context})")
        score = F.lit(kind.score) + F.when(near, CONTEXT_ADDS).otherwise(0.0)
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind.name).alias("name"), score.alias("score"))
        sure = kind.check(pair["hit"]) if rank < len(BASE_KINDS) else kind.check(pair["hit"]) & (score >= ACCEPTED)
        spans = F.when(sure, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        after = F.substring(F.concat(before, pair["hit"]), -CONTEXT_CHARS, CONTEXT_CHARS)
        return F.struct(end.alias("at"), after.alias("before"), spans.alias("spans"))

    def state_of(at: Column, before: Column, spans: Column) -> Column:
        return F.struct(at.alias("at"), before.alias("before"), spans.alias("spans"))

    def place_all(pairs: Column) -> Column:
        # Each span copies those of its group only, so a text may have any number of them.
        def place_group(state: Column, first: Column) -> Column:
            return F.aggregate(
                F.slice(pairs, first, F.lit(GROUP)),
                state_of(state["at"], state["before"], empty),
                place,
                lambda end: state_of(end["at"], end["before"], F.concat(state["spans"], end["spans"])),
            )

        firsts = F.sequence(F.lit(1), F.greatest(F.size(pairs), F.lit(1)), F.lit(GROUP))
        return F.aggregate(firsts, state_of(F.lit(0), F.lit(""), empty), place_group)["spans"]

    return F.transform(F.array(pairs), place_all)[0]  # as a variable, the pairs are computed once


def personal_data(docs: DataFrame) -> DataFrame:
    """Add ``found``: all spans of personal data in ``text``, by start and then kind.

    A span is (``start``, ``rank`` of its kind, ``end``, ``name``, ``score``);
    positions count code points and ``end`` is exclusive.  Missing texts have no
    spans.  Spans of different kinds may overlap.  Texts are read whole, however
    long they are or many spans they have, and repeated rows are all returned.
    Other columns stay; an own column ``found`` is replaced.
    """
    each = [spans_of(whole_text(), kind, k) for k, kind in enumerate(BASE_KINDS + MORE_KINDS)]
    return docs.withColumn("found", F.array_sort(F.concat(*each)))


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["name"], s["start"], s["end"])), ",")
