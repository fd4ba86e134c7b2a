"""Key, width and row-count checks that a load runs before it writes.

Parquet tables enforce no keys, so each constraint is a job that returns the
violating rows; a loader fails or sets the rows aside when any exist.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gameledger.operators.joins import join_null_safe, stored_lookup
from gameledger.schemas import WIDTHS


def user_key_violations(staged: DataFrame, users: DataFrame) -> DataFrame:
    """Users with more than one staged row; ``loaded`` when already in ``users``.

    Only the user ids of the table are read, semi-joined against the
    violating ids (few), so the join output stays small.
    """
    repeated = (
        staged.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("staged_rows"))
        .where(F.col("staged_rows") > 1)
    )
    loaded = (
        users.select("user_id")
        .join(repeated.select("user_id"), "user_id", "left_semi")
        .distinct()
        .withColumn("loaded", F.lit(True))
    )
    return repeated.join(loaded, "user_id", "left").select(
        "user_id", "staged_rows", F.coalesce("loaded", F.lit(False)).alias("loaded")
    )


def transaction_key_violations(existing: DataFrame, new: DataFrame, new_ids_only: bool = False) -> DataFrame:
    """Transaction ids that would occur more than once after appending ``new``.

    With ``new_ids_only`` the existing table is first cut down to the ids of
    the new rows by a semi-join with the stored key set, which is broadcast
    when small, so a large transaction table is scanned on one
    column but never shuffled.  Ids repeated only among existing rows are then
    left to the post-load row-count check.
    """
    if new_ids_only:
        ids = stored_lookup(new.select("order_transaction_id").distinct())
        existing = existing.join(ids, "order_transaction_id", "left_semi")
    both = existing.select(
        "order_transaction_id", "user_id", F.lit(1).alias("_existing"), F.lit(0).alias("_new")
    ).unionByName(
        new.select(
            "order_transaction_id", "user_id", F.lit(0).alias("_existing"), F.lit(1).alias("_new")
        )
    )
    return (
        both.groupBy("order_transaction_id")
        .agg(
            F.sum("_existing").cast("bigint").alias("existing_rows"),
            F.sum("_new").cast("bigint").alias("new_rows"),
            F.count_distinct("user_id").alias("users"),
        )
        .where(F.col("existing_rows") + F.col("new_rows") > 1)
    )


def orphan_transactions(new_transactions: DataFrame, users: DataFrame, new_users: DataFrame) -> DataFrame:
    """New transactions whose user is neither loaded nor about to be loaded.

    The distinct users are looked up first, so a busy user's transactions are
    not sent to one task.  ``new_transactions`` should be a stored table, since
    it is read twice.
    """
    known = users.select("user_id").unionByName(new_users.select("user_id"))
    unknown = new_transactions.select("user_id").distinct().join(known, "user_id", "left_anti")
    return join_null_safe(new_transactions, stored_lookup(unknown), ["user_id"], "left_semi")


def _width_column(name: str):
    value = F.rtrim(F.col(name)) if name == "ip_country" else F.col(name)
    return value


def over_width(df: DataFrame) -> F.Column:
    """True when any declared text column of ``df`` is longer than its width."""
    checks = [
        F.coalesce(F.length(_width_column(c)) > WIDTHS[c], F.lit(False))
        for c in df.columns
        if c in WIDTHS
    ]
    return reduce(lambda a, b: a | b, checks, F.lit(False))


def width_violations(df: DataFrame, table_name: str, id_column: str = "index") -> DataFrame:
    """One row per (row, column) whose text is longer than its declared width.

    Columns are checked side by side in one pass; only violating cells are
    emitted, so the output is small and nothing is shuffled.
    """
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.length(_width_column(c)).alias("value_length"),
                F.lit(WIDTHS[c]).alias("max_length"),
            )
            for c in df.columns
            if c in WIDTHS
        ]
    )
    violating = F.filter(cells, lambda s: s["value_length"] > s["max_length"])
    return (
        df.select(F.col(id_column).alias("index"), F.inline(violating))
        .select(
            F.lit(table_name).alias("table_name"),
            "index",
            "column_name",
            "value_length",
            "max_length",
        )
    )


def row_count_check(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """One row: all rows, distinct non-null keys, and whether they are equal."""
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(key).alias("expected"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "row_count",
        "expected",
        (F.col("row_count") == F.col("expected")).alias("passed"),
    )


def unique_key(df: DataFrame, key: str) -> bool:
    """Whether hashes alone prove that every row has a key of its own.

    As many different hashes as rows need as many different keys, and hashes are cheaper
    to bring together than keys.  False decides nothing: two keys may share a hash.
    """
    hashed = F.when(F.col(key).isNotNull(), F.xxhash64(key))
    rows, hashes = df.agg(F.count(F.lit(1)), F.count_distinct(hashed)).first()
    return rows == hashes
