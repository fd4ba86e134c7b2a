"""Transactions, revenue and exact distinct payers by day, week and month, kept up to date load by load.

A count of distinct payers can't be added up over loads or days, but sets can be
united.  Each payer gets a number once, and the payers of a day are stored as bitmaps
of those numbers.  A load adds the totals and bitmaps of its new transactions; a
period's payers are the bits set in any bitmap of its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gameledger.functions.dates import day_of, month_start, week_start
from gameledger.functions.money import sum_money
from gameledger.plans.warehouse import Warehouse
from gameledger.schemas import SUM_MONEY

PAYER_NUMBERS = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("number", T.LongType())])
PERIOD_PARTS = T.StructType(
    [
        T.StructField("load", T.IntegerType()),
        T.StructField("purchase_date", T.DateType()),
        T.StructField("transactions", T.LongType()),
        T.StructField("revenue", SUM_MONEY),
        T.StructField("bucket", T.LongType()),
        T.StructField("payers", T.BinaryType()),
    ]
)
_ROWS_OF_TASK = 1 << 33  # monotonically_increasing_id counts each task's rows below this


def _number_payers(warehouse: Warehouse, user_ids: DataFrame) -> DataFrame:
    """Give numbers, without gaps, to users that have none yet; return all numbers."""
    known = warehouse.exists("payer_numbers", PAYER_NUMBERS)
    next_number = 0
    if known:
        numbers = warehouse.read("payer_numbers", PAYER_NUMBERS)
        next_number = (numbers.agg(F.max("number")).first()[0] or 0) + 1
        user_ids = user_ids.join(numbers, "user_id", "left_anti")
    counted = user_ids.withColumn("_at", F.monotonically_increasing_id())
    new = warehouse.stage(counted, "new_payers")  # stored, so each keeps its place
    new = new.withColumn("_task", F.floor(F.col("_at") / _ROWS_OF_TASK))
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    first = (  # one row for each task that wrote users
        new.groupBy("_task")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("_task", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) + next_number).alias("_first"))
    )
    numbered = new.join(F.broadcast(first), "_task").select(
        "user_id", (F.col("_first") + F.col("_at") % _ROWS_OF_TASK).alias("number")
    )
    warehouse.append("payer_numbers", numbered)
    return warehouse.read("payer_numbers", PAYER_NUMBERS)


def add_to_periods(warehouse: Warehouse, load: int, new_transactions: DataFrame) -> None:
    """Add one load's new transactions to the stored summary.

    ``load`` names the load: a load that the summary holds already is not added again.
    Older transactions are never read.  ``new_transactions`` is read twice and should be
    a stored table.
    """
    if warehouse.exists("period_parts", PERIOD_PARTS):
        parts = warehouse.read("period_parts", PERIOD_PARTS)
        if parts.where(F.col("load") == load).limit(1).count():
            return
    dated = new_transactions.withColumn("purchase_date", day_of("datetime"))
    totals = dated.groupBy("purchase_date").agg(
        F.count(F.lit(1)).alias("transactions"), sum_money("order_amount_gross_dollar").alias("revenue")
    )
    # A busy user is one row a day before the numbers are looked up.
    paid = warehouse.stage(dated.select("purchase_date", "user_id").where("user_id IS NOT NULL").distinct(), "paid_days")
    numbers = _number_payers(warehouse, paid.select("user_id").distinct())
    payers = (
        paid.join(numbers, "user_id")
        .groupBy("purchase_date", F.bitmap_bucket_number("number").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("payers"))
    )
    # Written together, so a stopped load has added all or nothing.
    both = totals.unionByName(payers, allowMissingColumns=True).withColumn("load", F.lit(load))
    warehouse.append("period_parts", both.select(*[F.col(f.name).cast(f.dataType) for f in PERIOD_PARTS.fields]))


def period_kpis(warehouse: Warehouse) -> DataFrame:
    """One row per day, week (from Monday) and month with a transaction, and one for ``all``.

    Transactions without a time count under ``all`` only.
    """
    day = F.col("purchase_date")
    grains = [("day", day), ("week", week_start(day)), ("month", month_start(day)), ("all", F.lit(None).cast("date"))]
    periods = F.array(*(F.struct(F.lit(g).alias("grain"), start.alias("period_start")) for g, start in grains))
    parts = warehouse.read("period_parts", PERIOD_PARTS).select("*", F.inline(periods))
    parts = parts.where(day.isNotNull() | (F.col("grain") == "all"))
    by = ["grain", "period_start"]
    totals = (
        parts.where(F.col("bucket").isNull())
        .groupBy(*by)
        .agg(F.sum("transactions").alias("transactions"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
    )
    payers = (
        parts.where(F.col("bucket").isNotNull())
        .groupBy(*by, "bucket")
        .agg(F.bitmap_count(F.bitmap_or_agg("payers")).alias("payers"))
    )
    return (
        totals.unionByName(payers.drop("bucket"), allowMissingColumns=True)
        .groupBy(*by)
        .agg(
            F.sum("transactions").alias("transactions"),
            F.coalesce(F.sum("payers"), F.lit(0)).alias("payers"),
            F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        )
    )
