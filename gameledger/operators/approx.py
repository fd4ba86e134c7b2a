"""Approximate aggregates with stated error, and reproducible sampling.

Distinct counts use mergeable HLL sketches (exact coupon lists while a group
is small); quantiles use Spark's bounded-memory quantile sketch.  Both are
partial aggregates: each task ships a fixed-size sketch per group, whatever
the size of the group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# log2 of the HLL sketch size: relative standard error about 1.04 / sqrt(2^14) = 0.8%.
HLL_LG_K = 14


def approx_distinct(col) -> Column:
    """Estimated distinct non-null text values, rounded to a whole count.

    The sketch skips empty strings, and ``''`` is a real id here, so every
    value is prefixed with one character first (distinct values stay distinct).
    """
    c = F.col(col) if isinstance(col, str) else col
    keyed = F.concat(F.lit("#"), c.cast("string"))
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(keyed, HLL_LG_K))).cast("bigint")


def approx_daily_payers(transactions: DataFrame) -> DataFrame:
    """Estimated distinct paying users per purchase day."""
    return (
        transactions.where(F.col("datetime").isNotNull() & F.col("user_id").isNotNull())
        .groupBy(F.to_date("datetime").alias("purchase_date"))
        .agg(approx_distinct("user_id").alias("payers"))
    )


def approx_distinct_users_by_app_platform(registrations: DataFrame) -> DataFrame:
    """Estimated distinct registered users per (app, lower-cased platform) of the raw log."""
    return (
        registrations.where(F.col("user_id").isNotNull())
        .groupBy("app_name", F.lower("platform").alias("platform"))
        .agg(approx_distinct("user_id").alias("users"))
    )


def approx_quantiles(values: DataFrame, keys: list[str], value: str, quantiles, accuracy: int = 10_000) -> DataFrame:
    """Per group: exact count ``n`` and sketch quantiles (actual values of the group).

    Rank error is at most ``n / accuracy``.
    """
    return values.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, list(quantiles), accuracy).alias("_q"),
    )


def heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of the non-null rows, with their counts.

    The per-key counts are a partial aggregate, so each task sends one row
    per distinct key it saw.  The total is one number computed first, so the
    threshold is a literal and no task has to see every key.
    """
    present = df.where(F.col(key).isNotNull())
    total = present.agg(F.count(F.lit(1))).first()[0]
    counts = present.groupBy(key).agg(F.count(F.lit(1)).alias("count"))
    return counts.where(F.col("count") >= F.lit(total * min_share))


def sample_by_key(df: DataFrame, fraction: float, seed: int, key: str = "index") -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw is a hash of (seed, the row's unique key), so the same seed and
    data give the same sample however the data is partitioned.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    uniform = F.col("_h").bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    return df.withColumn("_h", h).where(uniform < fraction).drop("_h")
