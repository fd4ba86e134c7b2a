"""Join helpers: stored lookups and NULL-safe keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gameledger.session import staged


def stored_lookup(df: DataFrame) -> DataFrame:
    """Compute a lookup once and return it read back from the shared folder.

    The planner then knows its size in bytes: it broadcasts the lookup up to
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffles both sides beyond it.
    """
    return staged(df, "lookup")


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL matches NULL, as a group key does.

    Spark plans ``<=>`` keys as an ordinary hash or sort-merge join.
    """
    renamed = right.select(
        *[F.col(k).alias(f"_rk_{k}") for k in keys], *[c for c in right.columns if c not in keys]
    )
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_rk_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_rk_{k}" for k in keys])
