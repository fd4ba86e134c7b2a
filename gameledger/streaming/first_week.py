"""What each new registration buys in its first days, from two streams."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gameledger.functions.dates import day_of, wall_clock
from gameledger.streaming.jobs import instant_wall_clock, keyed_purchases, run_available, wall_clock_instant
from gameledger.streaming.sinks import KeyedChangelog

MATCHES = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("register_date", T.DateType()),
        T.StructField("purchase_date", T.DateType()),
    ]
)
SEEN_PURCHASES = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("order_transaction_id", T.StringType()),
        T.StructField("datetime", T.TimestampNTZType()),
    ]
)
SEEN_REGISTRATIONS = T.StructType(
    [
        T.StructField("register_index", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("registered_at", T.TimestampNTZType()),
    ]
)


def _user_days(lines: DataFrame, name: str, late_days: int) -> DataFrame:
    """Each day on which a user has a line, once, as ``<name>_user`` and the instant ``<name>_day``."""
    user, day = f"{name}_user", f"{name}_day"
    return (
        lines.where(F.col("user_id").isNotNull() & F.col("datetime").isNotNull())
        .select(F.col("user_id").alias(user), wall_clock_instant(day_of("datetime").cast("timestamp_ntz")).alias(day))
        .withWatermark(day, f"{late_days + 1} days")
        .dropDuplicates([user, day])
    )


def first_days_stream(registrations: DataFrame, purchases: DataFrame, days: int, late_days: int) -> DataFrame:
    """Days on which a user bought, with each day up to ``days`` days before on which they registered.

    Only the days of the lines matter, so a user's lines of one day are one row of the
    state, and a busy user has no more rows than days.  The watermarks let Spark forget a
    day once only lines over ``late_days`` days late could still match it.
    """
    registered = _user_days(registrations, "registered", late_days)
    bought = _user_days(keyed_purchases(purchases), "bought", late_days)
    belongs = (
        (F.col("registered_user") == F.col("bought_user"))
        & (F.col("bought_day") >= F.col("registered_day"))
        & (F.col("bought_day") <= F.col("registered_day") + F.expr(f"INTERVAL {int(days)} DAYS"))
    )
    return registered.join(bought, belongs).select(
        F.col("bought_user").alias("user_id"),
        F.to_date(instant_wall_clock("registered_day")).alias("register_date"),
        F.to_date(instant_wall_clock("bought_day")).alias("purchase_date"),
    )


def run_first_days(
    spark: SparkSession,
    registrations: DataFrame,
    purchases: DataFrame,
    folder: str,
    days: int = 7,
    late_days: int = 16,
) -> DataFrame:
    """Transactions of each registration line's first ``days`` days, over all lines read so far.

    Returns ``register_index, user_id, registered_at, transactions, first_purchase_at``,
    also for registrations without a purchase.  ``folder`` keeps what was found and the
    checkpoints; a restart goes on from there.  A line is late if it is over ``late_days``
    days older than the newest one of the batches before; late registrations are left out.
    """
    matches = KeyedChangelog(f"{folder}/matches", ["user_id", "register_date"])
    purchased = KeyedChangelog(f"{folder}/purchases", ["user_id"])
    seen = KeyedChangelog(f"{folder}/registrations", ["register_index"])

    def keep(batch: DataFrame, batch_id: int) -> None:
        lines = batch.where(F.col("user_id").isNotNull() & F.col("datetime").isNotNull())
        newest = seen.rows(spark, SEEN_REGISTRATIONS, before=batch_id).agg(F.max("registered_at")).first()[0]
        if newest is not None:
            lines = lines.where(F.col("datetime") >= wall_clock(newest - dt.timedelta(days=late_days)))
        own = lines.select(F.col("index").alias("register_index"), "user_id", F.col("datetime").alias("registered_at"))
        seen.write_batch(own, batch_id)

    run_available(registrations.writeStream.foreachBatch(keep), f"{folder}/checkpoint-registrations")
    run_available(
        keyed_purchases(purchases)
        .select(*SEEN_PURCHASES.fieldNames())
        .writeStream.foreachBatch(lambda df, batch_id: purchased.write_batch(df, batch_id)),
        f"{folder}/checkpoint-purchases",
    )
    found = first_days_stream(registrations, purchases, days, late_days)
    run_available(
        found.writeStream.foreachBatch(lambda df, batch_id: matches.write_batch(df, batch_id)),
        f"{folder}/checkpoint-matches",
    )
    bought = (
        purchased.rows(spark, SEEN_PURCHASES)
        .withColumn("purchase_date", day_of("datetime"))
        .join(matches.rows(spark, MATCHES).drop("batch"), ["user_id", "purchase_date"])
        .groupBy("user_id", "register_date")
        .agg(F.count_distinct("order_transaction_id").alias("transactions"), F.min("datetime").alias("first_purchase_at"))
    )
    lines = seen.rows(spark, SEEN_REGISTRATIONS).withColumn("register_date", day_of("registered_at"))
    return lines.join(bought, ["user_id", "register_date"], "left").select(
        "register_index",
        "user_id",
        "registered_at",
        F.coalesce("transactions", F.lit(0)).alias("transactions"),
        "first_purchase_at",
    )
