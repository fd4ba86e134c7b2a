"""What each player's registration looked like over time, and what they spent meanwhile.

A player may hold a large share of all rows, so no step orders a player's whole history
in one task.  Rows are ordered within each hour, and only one row for each hour is
compared along the whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gameledger.schemas import REGISTRATION_FIELDS, SUM_MONEY
from gameledger.session import staged

DETAILS = [c for c in REGISTRATION_FIELDS if c not in ("user_id", "datetime")]


def _with_hour(rows: DataFrame) -> DataFrame:
    # Plain arithmetic: truncation would go through the session's time zone.
    past = F.expr("make_dt_interval(0, 0, minute(datetime), extract(SECOND FROM datetime))")
    return rows.withColumn("hour", F.col("datetime") - past)


def _nearest(rows: DataFrame, value: str, later: bool = False, itself: bool = False, none: Column | None = None) -> DataFrame:
    """Add ``nearest``: ``value`` of the user's closest earlier row that has one.

    With ``later`` it comes from the closest later row instead; with ``itself`` rows of
    the same time count too.  Where there is none, it is ``none``, an aggregate over the
    user's hours, whose first values are in ``first``.  ``rows`` is read twice.
    """
    time, hour = (F.desc("datetime"), F.desc("hour")) if later else (F.asc("datetime"), F.asc("hour"))
    pick = F.min_by if later else F.max_by
    has = F.col(value).isNotNull()
    ends = rows.groupBy("user_id", "hour").agg(
        pick(F.when(has, F.col(value)), F.when(has, F.col("datetime"))).alias("end"),
        F.min_by(F.when(has, F.col(value)), F.when(has, F.col("datetime"))).alias("first"),
    )
    before = Window.partitionBy("user_id").orderBy(hour).rowsBetween(Window.unboundedPreceding, -1)
    far = F.last("end", ignorenulls=True).over(before)
    if none is not None:
        far = F.coalesce(far, none.over(Window.partitionBy("user_id")))
    ends = ends.select("user_id", "hour", far.alias("far"))
    in_hour = Window.partitionBy("user_id", "hour").orderBy(time)
    frame = in_hour.rangeBetween(Window.unboundedPreceding, Window.currentRow) if itself else in_hour.rowsBetween(Window.unboundedPreceding, -1)
    near = F.last(value, ignorenulls=True).over(frame)
    return rows.join(ends, ["user_id", "hour"]).withColumn("nearest", F.coalesce(near, "far")).drop("far")


def registration_periods(registrations: DataFrame) -> DataFrame:
    """One row for each time span in which a user's registration details stayed the same.

    Rows without a user or a time are left out, and of a user's rows at one time the one
    with the largest ``index`` counts.  A period starts at ``valid_from`` and ends before
    ``valid_to``, the start of the user's next one; the last has no end.  Details are
    compared as they are, NULLs being equal, but for the platform's case.
    """
    seen = registrations.where(F.col("user_id").isNotNull() & F.col("datetime").isNotNull())
    details = F.struct(*[F.lower(c).alias(c) if c == "platform" else F.col(c) for c in DETAILS])
    moments = seen.groupBy("user_id", "datetime").agg(F.max_by(details, "index").alias("details"))
    before = _nearest(staged(_with_hour(moments), "registration_moments"), "details")
    starts = before.where(~F.col("details").eqNullSafe(F.col("nearest"))).drop("nearest")
    starts = staged(starts.withColumn("valid_from", F.col("datetime")), "registration_periods")
    return _nearest(starts, "valid_from", later=True).select(
        "user_id", "valid_from", F.col("nearest").alias("valid_to"), *[F.col(f"details.{c}").alias(c) for c in DETAILS]
    )


def player_history(registrations: DataFrame, transactions: DataFrame) -> DataFrame:
    """``registration_periods`` with the transactions and dollar revenue that fall in each.

    A user's first period also takes all earlier transactions, so a user's periods add up
    to all their transactions with a time.  Transactions of users who never registered
    count nowhere.
    """
    periods = staged(registration_periods(registrations), "player_periods")
    no_sum = F.lit(None).cast("decimal(18,2)")
    starts = periods.select("user_id", F.col("valid_from").alias("datetime"), "valid_from", no_sum.alias("dollars"))
    paid = transactions.where(F.col("user_id").isNotNull() & F.col("datetime").isNotNull()).select(
        "user_id", "datetime", F.lit(None).cast("timestamp_ntz").alias("valid_from"), F.col("order_amount_gross_dollar").alias("dollars")
    )
    both = staged(_with_hour(starts.unionByName(paid)), "periods_and_transactions")
    placed = _nearest(both, "valid_from", itself=True, none=F.min("first"))
    spent = (
        placed.where(F.col("valid_from").isNull() & F.col("nearest").isNotNull())
        .groupBy("user_id", F.col("nearest").alias("valid_from"))
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum("dollars").alias("revenue"))
    )
    return periods.join(spent, ["user_id", "valid_from"], "left").select(
        *periods.columns,
        F.coalesce("transactions", F.lit(0).cast("bigint")).alias("transactions"),
        F.coalesce("revenue", F.lit(0).cast(SUM_MONEY)).alias("revenue"),
    )
