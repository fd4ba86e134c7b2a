"""Payer behaviour: first purchases, repeat buying, retention, gaps, concentration.

Per-user aggregates come first (partial aggregation absorbs a busy user),
and only then meet the user table.  Where a report needs an order statistic
of a large group (median gap, top 1% threshold) it uses the exact two-pass
selection of ``operators.selection`` instead of sorting the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gameledger.functions.dates import day_of, week_start
from gameledger.functions.money import ratio, sum_money
from gameledger.operators.joins import stored_lookup, join_null_safe
from gameledger.operators.selection import kth_smallest
from gameledger.plans.reports import per_user_transactions
from gameledger.session import staged

DOLLARS = "order_amount_gross_dollar"


def first_purchase_per_user(users: DataFrame, transactions: DataFrame) -> DataFrame:
    """Each paying user's first timed purchase and the calendar days since registering.

    The earliest purchase is a ``min`` over (time, id, dollars), so ties on
    time go to the smallest id, and the aggregate is partial before the shuffle.
    """
    first = (
        transactions.where(F.col("datetime").isNotNull())
        .groupBy("user_id")
        .agg(F.min(F.struct("datetime", "order_transaction_id", DOLLARS)).alias("_first"))
    )
    return users.select("user_id", F.col("datetime").alias("_registered"), "app_name").join(
        first, "user_id"
    ).select(
        "user_id",
        F.col("_first.datetime").alias("first_purchase_at"),
        F.col("_first.order_transaction_id").alias("order_transaction_id"),
        F.col(f"_first.{DOLLARS}").alias(DOLLARS),
        F.datediff(day_of("_first.datetime"), day_of("_registered")).cast("int").alias(
            "days_to_first_purchase"
        ),
        "app_name",
    )


# Buckets of days from registration to first purchase, in display order.
DELAY_BUCKETS = ["before", "0", "1", "2-3", "4-7", "8-14", "15-30", "31+"]


def _delay_bucket(days):
    return (
        F.when(days < 0, "before")
        .when(days == 0, "0")
        .when(days == 1, "1")
        .when(days <= 3, "2-3")
        .when(days <= 7, "4-7")
        .when(days <= 14, "8-14")
        .when(days <= 30, "15-30")
        .otherwise("31+")
    )


def first_purchase_delay_buckets(users: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per app, how many payers made their first purchase within each delay bucket."""
    firsts = first_purchase_per_user(users, transactions).where(
        F.col("days_to_first_purchase").isNotNull()
    )
    counts = firsts.groupBy("app_name", _delay_bucket(F.col("days_to_first_purchase")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("payers")
    )
    app_total = F.sum("payers").over(Window.partitionBy("app_name"))
    return counts.withColumn("share", ratio(F.col("payers"), app_total, 4, 10))


def repeat_purchase_rate_by_app(users: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per registration app: payers, payers with two or more transactions, and rates."""
    per_user = per_user_transactions(transactions).where(F.col("transactions") >= 1)
    joined = users.select("user_id", "app_name").join(per_user, "user_id")
    return (
        joined.groupBy("app_name")
        .agg(
            F.count(F.lit(1)).alias("payers"),
            F.count(F.when(F.col("transactions") >= 2, F.lit(1))).alias("repeat_payers"),
            F.sum("transactions").alias("_tx"),
        )
        .select(
            "app_name",
            "payers",
            "repeat_payers",
            ratio("repeat_payers", "payers", 4, 10).alias("repeat_rate"),
            ratio("_tx", "payers", 4, 20).alias("transactions_per_payer"),
        )
    )


def payer_weekly_retention(transactions: DataFrame, weeks: int = 8) -> DataFrame:
    """Share of each first-purchase week's payers buying again 0..``weeks`` weeks later."""
    active = (
        transactions.where(F.col("datetime").isNotNull() & F.col("user_id").isNotNull())
        .select("user_id", week_start("datetime").alias("week"))
        .distinct()
    )
    first = active.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    offsets = (
        active.join(first, "user_id")
        .select("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
        .where(F.col("week_offset").between(0, weeks))
        .groupBy("cohort_week", "week_offset")
        .agg(F.count(F.lit(1)).alias("active_payers"))
    )
    grid = (
        first.groupBy("cohort_week")
        .agg(F.count(F.lit(1)).alias("cohort_payers"))
        .select(
            "cohort_week",
            "cohort_payers",
            F.explode(F.sequence(F.lit(0), F.lit(weeks))).alias("week_offset"),
        )
    )
    return (
        grid.join(offsets, ["cohort_week", "week_offset"], "left")
        .select(
            "cohort_week",
            F.col("week_offset").cast("int").alias("week_offset"),
            "cohort_payers",
            F.coalesce("active_payers", F.lit(0)).cast("bigint").alias("active_payers"),
        )
        .withColumn("retention", ratio("active_payers", "cohort_payers", 4, 10))
    )


def _hours_between(earlier, later):
    return F.timestamp_diff("MICROSECOND", earlier, later) / F.lit(3_600_000_000.0)


def purchase_gaps(transactions: DataFrame) -> DataFrame:
    """Hours between each timed purchase and the user's previous one.

    Gaps inside a day come from a window per (user, day); the gap into a day
    from the user's previous active day comes from a window over per-day
    first and last times.  A busy user is thus split by day, never sorted
    whole in one task.
    """
    timed = transactions.where(F.col("datetime").isNotNull()).select(
        "user_id", "datetime", day_of("datetime").alias("_day")
    )
    in_day = Window.partitionBy("user_id", "_day").orderBy("datetime")
    within = (
        timed.withColumn("_prev", F.lag("datetime").over(in_day))
        .where(F.col("_prev").isNotNull())
        .select("user_id", _hours_between(F.col("_prev"), F.col("datetime")).alias("gap_hours"))
    )
    days = timed.groupBy("user_id", "_day").agg(
        F.min("datetime").alias("_first"), F.max("datetime").alias("_last")
    )
    by_day = Window.partitionBy("user_id").orderBy("_day")
    across = (
        days.withColumn("_prev_last", F.lag("_last").over(by_day))
        .where(F.col("_prev_last").isNotNull())
        .select("user_id", _hours_between(F.col("_prev_last"), F.col("_first")).alias("gap_hours"))
    )
    return within.unionByName(across)


def inter_purchase_gap_by_app(users: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per registration app: number of gaps, lower median gap and mean gap, in hours."""
    gaps = purchase_gaps(transactions).join(users.select("user_id", "app_name"), "user_id")
    gaps = staged(gaps.select("app_name", "gap_hours"), "purchase_gaps")
    median = kth_smallest(gaps, ["app_name"], "gap_hours", 0.5, lambda n: F.ceil(n / 2))
    means = gaps.groupBy("app_name").agg(F.avg("gap_hours").alias("mean_gap_hours"))
    return join_null_safe(median, means, ["app_name"]).select(
        "app_name",
        F.col("n").alias("gaps"),
        F.col("kth").alias("median_gap_hours"),
        "mean_gap_hours",
    )


def whale_revenue_share(users: DataFrame, transactions: DataFrame, top_fraction: float = 0.01) -> DataFrame:
    """Share of each app's revenue from its top ``top_fraction`` of paying users.

    The cut is the exact k-th largest per-user revenue (k = ceil(fraction * n));
    the top revenue is everything above the cut plus as many copies of the cut
    value as are still needed, which equals the sum of the k largest values
    whichever tied users are chosen.
    """
    spend = (
        per_user_transactions(transactions)
        .where(F.col("revenue").isNotNull())
        .join(users.select("user_id", "app_name"), "user_id")
        .select("app_name", "revenue")
    )
    spend = staged(spend, "payer_revenue")

    def top_count(n):
        return F.ceil(n * F.lit(top_fraction)).cast("bigint")

    cut = kth_smallest(
        spend, ["app_name"], "revenue", 1.0 - top_fraction, lambda n: n - top_count(n) + 1
    )
    tagged = join_null_safe(spend, stored_lookup(cut), ["app_name"])
    sums = tagged.groupBy("app_name").agg(
        F.first("n").alias("payers"),
        F.first("kth").alias("_cut"),
        F.sum("revenue").alias("total_revenue"),
        F.sum(F.when(F.col("revenue") > F.col("kth"), F.col("revenue"))).alias("_above"),
        F.count(F.when(F.col("revenue") > F.col("kth"), F.lit(1))).alias("_n_above"),
    )
    top_payers = top_count(F.col("payers"))
    top_revenue = F.coalesce("_above", F.lit(0)) + (top_payers - F.col("_n_above")) * F.col("_cut")
    return sums.select(
        "app_name",
        "payers",
        top_payers.alias("top_payers"),
        top_revenue.cast("decimal(28,2)").alias("top_revenue"),
        F.col("total_revenue").cast("decimal(28,2)").alias("total_revenue"),
        F.when(F.col("total_revenue") == 0, F.lit(None))
        .otherwise(F.round(top_revenue.cast("decimal(28,10)") / F.col("total_revenue"), 4))
        .cast("decimal(10,4)")
        .alias("top_share"),
    )


def _mismatch(users, transactions, reg_expr, buy_expr, names, include_both_null):
    reg_name, buy_name = names
    per_user = transactions.groupBy("user_id", buy_expr.alias(buy_name)).agg(
        F.count(F.lit(1)).alias("_rows"), sum_money(DOLLARS).alias("_rev")
    )
    joined = users.select("user_id", reg_expr.alias(reg_name)).join(per_user, "user_id")
    differs = ~F.col(reg_name).eqNullSafe(F.col(buy_name))
    if include_both_null:
        differs = differs | (F.col(reg_name).isNull() & F.col(buy_name).isNull())
    return (
        joined.where(differs)
        .groupBy(reg_name, buy_name)
        .agg(
            F.sum("_rows").cast("bigint").alias("transactions"),
            F.count_distinct("user_id").alias("users"),
            F.coalesce(F.sum("_rev"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
        )
    )


def country_mismatch_purchases(users: DataFrame, transactions: DataFrame) -> DataFrame:
    """Purchases made from another country than the registration country."""
    return _mismatch(
        users,
        transactions,
        F.col("ip_country"),
        F.col("ip_country"),
        ("registration_country", "purchase_country"),
        include_both_null=False,
    )


def platform_mismatch_purchases(users: DataFrame, transactions: DataFrame) -> DataFrame:
    """Purchases made on another platform than the registration platform (case and blanks ignored)."""
    def norm(c):
        return F.lower(F.trim(F.col(c)))

    return _mismatch(
        users,
        transactions,
        norm("platform"),
        norm("platform"),
        ("registration_platform", "purchase_platform"),
        include_both_null=True,
    )


def active_payers_by_app(transactions: DataFrame, spans: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Distinct paying users per app and day, over the last 1, 7 and 30 days.

    A user who paid counts from that day until the span ends or they pay again.  So
    each purchase day of a user adds one on its day and takes it back on the day it no
    longer counts, and the sum of both so far is the number of users.  This keeps one
    row for each user and purchase day, whatever the spans.
    """
    day, later = F.col("purchase_date"), F.col("_next")
    paid = (
        transactions.where(F.col("datetime").isNotNull() & F.col("user_id").isNotNull())
        .select("app_name", "user_id", day_of("datetime").alias("purchase_date"))
        .distinct()
        .withColumn("_next", F.lead("purchase_date").over(Window.partitionBy("app_name", "user_id").orderBy("purchase_date")))
    )
    changes = F.array(
        F.struct(day.alias("day"), *(F.lit(1).alias(f"_{n}") for n in spans)),
        *(
            F.struct(F.least(F.date_add(day, n), later).alias("day"), *(F.lit(-1 if m == n else 0).alias(f"_{m}") for m in spans))
            for n in spans
        ),
    )
    by_day = (
        paid.select("app_name", F.inline(changes))
        .groupBy("app_name", "day")
        .agg(*(F.sum(f"_{n}").alias(f"_{n}") for n in spans))
    )
    # From here on there is at most one row for each app and day.
    span = paid.groupBy("app_name").agg(F.min("purchase_date").alias("_first"), F.max("purchase_date").alias("_last"))
    days = span.select("app_name", F.explode(F.sequence("_first", "_last")).alias("day"))
    so_far = Window.partitionBy("app_name").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return join_null_safe(days, by_day, ["app_name", "day"], "left").select(
        "app_name",
        F.col("day").alias("purchase_date"),
        *(F.sum(F.coalesce(f"_{n}", F.lit(0))).over(so_far).alias(f"payers_{n}d") for n in spans),
    )
