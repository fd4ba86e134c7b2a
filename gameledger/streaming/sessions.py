"""Buying sessions: purchases of one player with no long pause between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gameledger.session import staged
from gameledger.streaming.jobs import keyed_purchases, run_available
from gameledger.streaming.sinks import KeyedChangelog

SEEN_PURCHASES = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("datetime", T.TimestampNTZType()),
        T.StructField("order_transaction_id", T.StringType()),
        T.StructField("lines", T.LongType()),
    ]
)


def seen_purchases(purchases: DataFrame) -> DataFrame:
    """What sessions need to know of purchase lines: repeats of a user, time and id become one row."""
    return (
        keyed_purchases(purchases)
        .groupBy("user_id", "datetime", "order_transaction_id")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def _starts(time: Column, last: Column, pause_minutes: int) -> Column:
    late = F.timestamp_diff("MICROSECOND", last, time) > pause_minutes * 60_000_000
    return F.coalesce(late, F.lit(True))


def sessions(seen: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Group ``seen_purchases`` into sessions that end with a pause of over ``pause_minutes``.

    Returns ``user_id, session_start, session_end, lines, transactions``.  A player's
    purchases are first grouped within each hour, and only the ends of those groups are
    compared along the player's whole history.  A busy player is thus spread over many
    tasks, and the last step sees a few rows for each hour.  ``seen`` may hold a purchase
    in several rows, and is read twice.
    """
    past = F.expr("make_dt_interval(0, 0, minute(datetime), extract(SECOND FROM datetime))")
    times = seen.select("user_id", "datetime", (F.col("datetime") - past).alias("hour")).distinct()
    in_hour = Window.partitionBy("user_id", "hour").orderBy("datetime")
    last = F.lag("datetime").over(in_hour)
    opened = F.when(_starts(F.col("datetime"), last, pause_minutes), F.col("datetime"))
    grouped = staged(times.withColumn("group_start", F.max(opened).over(in_hour)), "purchase_times")
    groups = grouped.groupBy("user_id", "group_start").agg(F.max("datetime").alias("group_end"))
    in_order = Window.partitionBy("user_id").orderBy("group_start")
    last = F.lag("group_end").over(in_order)
    opened = F.when(_starts(F.col("group_start"), last, pause_minutes), F.col("group_start"))
    whole = groups.withColumn("session_start", F.max(opened).over(in_order)).drop("group_end")
    placed = grouped.join(whole, ["user_id", "group_start"]).select("user_id", "datetime", "session_start")
    return (
        seen.join(placed, ["user_id", "datetime"])
        .groupBy("user_id", "session_start")
        .agg(
            F.max("datetime").alias("session_end"),
            F.sum("lines").alias("lines"),
            F.count_distinct("order_transaction_id").alias("transactions"),
        )
        .select("user_id", "session_start", "session_end", "lines", "transactions")
    )


def run_purchase_sessions(
    spark: SparkSession, stream: DataFrame, sink_path: str, checkpoint: str, pause_minutes: int = 30
) -> DataFrame:
    """Keep what sessions need of every batch, and return the sessions of all batches so far.

    No line is too late: one that falls between two sessions joins them when they are read.
    """
    sink = KeyedChangelog(sink_path, ["user_id", "datetime", "order_transaction_id"])
    run_available(
        stream.writeStream.foreachBatch(lambda df, batch_id: sink.write_batch(seen_purchases(df), batch_id)), checkpoint
    )
    return sessions(sink.rows(spark, SEEN_PURCHASES), pause_minutes)
