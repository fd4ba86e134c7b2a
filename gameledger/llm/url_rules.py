"""Judge URLs by allow and block rules for hosts and paths, by a sorted sweep.

With its labels reversed, a host comes right after its parent domains in sorted
order, so a rule for a host and its subdomains covers one interval of keys.  Rule
ends and URLs are sorted together.  The intervals nest, so the open rules form a
stack: its depth is the number of starts less the number of ends so far, and the
rule at a depth is the last one that started there.  Keys begin with the rule's
path; a URL takes part once for each length that a rule's path has.

Only DataFrame functions are used.  The sorted rows are range-partitioned, and
each part takes the depth and the open rules over from the parts before it, so no
host is too busy for one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gameledger.llm.common import free_name
from gameledger.session import staged

_END, _AFTER = "\x01", "\x02"
"""Closes each host label in a key; what a rule's interval ends before."""


def host_of(url: Column) -> Column:
    """Text between ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _key(path: Column, host: Column) -> Column:
    labels = F.transform(F.reverse(F.split(host, r"\.", -1)), lambda x: F.concat(x, F.lit(_END)))
    return F.concat(path, F.lit("\x00"), F.array_join(labels, ""))


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` for the column ``url``.

    ``rules`` has the columns ``verdict``, ``host`` and ``path``.  A rule fits its
    host and all subdomains where the URL's path starts with the rule's.  Of
    several, the longest wins (host and path together, then the longer host; of
    equal rules, a blocking one).  Without any, ``rule`` is NULL and ``verdict``
    is ``default``.  A missing URL has an empty host and path.  Rows and other
    columns stay; own columns with these four names are replaced.
    """
    pages = pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))}).drop("rule", "verdict")
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict")).where("host <> ''")
    lengths = rules.agg(F.collect_set(F.length("path"))).first()[0]  # no more than a path has characters
    if not lengths:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})

    key = _key(F.col("path"), F.col("host"))
    rule = F.struct((F.length("host") + F.length("path")).alias("size"), F.length("host").alias("host_size"), "verdict", F.concat("host", "path").alias("rule"))
    no_rule = F.lit(None).cast("struct<size:int,host_size:int,verdict:string,rule:string>")
    starts = rules.select(key.alias("key"), F.lit(1).alias("turn"), F.lit(1).alias("step"), rule.alias("opens"), "host", "path")
    ends = starts.select(
        F.expr(f"concat(left(key, length(key) - 1), '{_AFTER}')").alias("key"), F.lit(0), F.lit(-1), no_rule, "host", "path"
    )
    urls = pages.select("host", "path").where("host <> ''").distinct()
    reaching = F.filter(F.array(*map(F.lit, sorted(lengths))), lambda n: n <= F.length("path"))
    points = urls.withColumn("n", F.explode(reaching)).select(
        _key(F.expr("left(path, n)"), F.col("host")).alias("key"), F.lit(2), F.lit(0), no_rule, "host", "path"
    )
    order = ["key", "turn", "host", "path"]
    events = starts.union(ends).union(points).repartitionByRange(*order)
    events = staged(events.withColumn("part", F.spark_partition_id()), "url_events")

    # A row per part, and below per part and depth: small tables that the parts take over.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = events.groupBy("part").agg(F.sum("step").alias("sum"))
    bases = bases.select("part", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("base"))
    so_far = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    deep = events.join(F.broadcast(bases), "part").withColumn("depth", F.col("base") + F.sum("step").over(so_far))
    deep = staged(deep.drop("base", "step"), "url_depths")

    before = Window.partitionBy("depth").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    left_open = deep.groupBy("part", "depth").agg(F.max_by("opens", F.when(F.col("turn") == 1, F.col("key"))).alias("last"))
    left_open = left_open.select("part", "depth", F.last("last", ignorenulls=True).over(before).alias("inherited"))
    at_depth = Window.partitionBy("part", "depth").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    top = F.coalesce(F.last("opens", ignorenulls=True).over(at_depth), F.col("inherited"))
    judged = deep.join(left_open, ["part", "depth"]).withColumn("top", top).where("turn = 2 and depth > 0")
    found = free_name(pages, "found")
    judged = judged.groupBy("host", "path").agg(F.max("top").alias(found))
    return (
        pages.join(judged, ["host", "path"], "left")
        .withColumns({"rule": F.col(f"{found}.rule"), "verdict": F.coalesce(f"{found}.verdict", F.lit(default))})
        .drop(found)
    )
