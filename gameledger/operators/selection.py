"""Exact order statistics per group without sorting any group whole.

A group here can be very large (one app may hold a third of all purchases),
so sorting a group in one task is not an option.  The k-th smallest value is
found in two passes:

1. per group, a bounded-memory quantile sketch brackets the target rank with
   two values ``lo <= target <= hi``;
2. rows below ``lo`` are only counted, and rows inside the bracket are
   reduced to (value, count) pairs; a running count over those few pairs
   lands on the exact k-th value.

Groups small enough to bracket exactly use the whole group as the bracket.
Ties are handled by counts, so a value repeated millions of times costs one
row in the final step.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gameledger.operators.joins import stored_lookup, join_null_safe

SKETCH_ACCURACY = 10_000


def kth_smallest(
    values: DataFrame,
    keys: list[str],
    value: str,
    quantile: float,
    rank_of: Callable[[Column], Column],
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Per group of ``keys``: ``n`` and the exact ``rank_of(n)``-th smallest ``value``.

    ``quantile`` is where that rank lies, roughly; it only steers the sketch,
    the answer is exact.  NULL values are ignored.  Returns ``keys, n, kth``.
    """
    margin = 3.0 / accuracy
    small_group = 2 * accuracy
    present = values.where(F.col(value).isNotNull())
    stats = (
        present.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx(
                value,
                [max(quantile - margin, 0.0), min(quantile + margin, 1.0)],
                accuracy,
            ).alias("_bracket"),
        )
        .select(
            *keys,
            "n",
            rank_of(F.col("n")).alias("_k"),
            F.when(F.col("n") > small_group, F.col("_bracket")[0]).alias("_lo"),
            F.when(F.col("n") > small_group, F.col("_bracket")[1]).alias("_hi"),
        )
    )
    stats = stored_lookup(stats)
    tagged = join_null_safe(present, stats, keys)
    below = F.col("_lo").isNotNull() & (F.col(value) < F.col("_lo"))
    inside = (F.col("_lo").isNull() | (F.col(value) >= F.col("_lo"))) & (
        F.col("_hi").isNull() | (F.col(value) <= F.col("_hi"))
    )
    counts_below = tagged.groupBy(*keys).agg(
        F.count(F.when(below, F.lit(1))).alias("_below")
    )
    located = _locate(tagged.where(inside), counts_below, stats, keys, value)
    # The sketch's rank error is bounded, so the bracket holds the target;
    # should a group still come back empty, it is redone over the whole group.
    missing = join_null_safe(stats.select(*keys), located.select(*keys), keys, "left_anti")
    if missing.limit(1).count():
        redo = join_null_safe(tagged, stored_lookup(missing), keys, "left_semi")
        no_rows_below = redo.groupBy(*keys).agg(F.lit(0).cast("bigint").alias("_below"))
        located = located.unionByName(_locate(redo, no_rows_below, stats, keys, value))
    return located


def _locate(candidates: DataFrame, counts_below: DataFrame, stats: DataFrame, keys, value) -> DataFrame:
    """The smallest candidate value whose running count reaches the target rank.

    Nothing is returned for a group whose target lies outside its candidates
    (all of its rank is below them, or they do not reach it).
    """
    bracket = candidates.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy(*keys).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        bracket.withColumn("_cum", F.sum("_c").over(running))
        .transform(lambda df: join_null_safe(df, counts_below, keys))
        .transform(lambda df: join_null_safe(df, stats.select(*keys, "n", "_k"), keys))
        .where((F.col("_below") < F.col("_k")) & (F.col("_below") + F.col("_cum") >= F.col("_k")))
        .groupBy(*keys, "n")
        .agg(F.min(value).alias("kth"))
    )
