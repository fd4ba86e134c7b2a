"""Revenue breakdowns over the transaction table, alone or with the users.

Each report groups on low-cardinality keys (day, app, provider, currency...)
with partial aggregation before the shuffle, so a busy user or a busy day is
merged map-side.  Reports that need registration attributes sum the
transactions per user first and then join the users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gameledger.functions.dates import day_of, month_start, week_start
from gameledger.functions.money import money, price_in_dollars, ratio, sum_money
from gameledger.operators.joins import stored_lookup, join_null_safe
from gameledger.plans.reports import per_user_transactions

DOLLARS = "order_amount_gross_dollar"


def _revenue_or_zero():
    return F.coalesce(sum_money(DOLLARS), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)")


def _timed(transactions: DataFrame) -> DataFrame:
    return transactions.where(F.col("datetime").isNotNull())


def daily_revenue_usd(transactions: DataFrame) -> DataFrame:
    """Per purchase day: transactions, distinct payers, dollar revenue, unpriced rows."""
    return (
        _timed(transactions)
        .groupBy(day_of("datetime").alias("purchase_date"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count_distinct("user_id").alias("payers"),
            sum_money(DOLLARS).alias("revenue"),
            F.count(F.when(F.col(DOLLARS).isNull(), F.lit(1))).alias("unpriced"),
        )
    )


def app_daily_revenue(transactions: DataFrame) -> DataFrame:
    """Per (transaction app, purchase day) with a transaction: dollar revenue, 0 if unpriced."""
    return (
        _timed(transactions)
        .groupBy("app_name", day_of("datetime").alias("purchase_date"))
        .agg(_revenue_or_zero().alias("revenue"))
    )


def revenue_running_total_by_app(transactions: DataFrame) -> DataFrame:
    """Daily revenue per app and its running total from the app's first day."""
    to_date_ = Window.partitionBy("app_name").orderBy("purchase_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return app_daily_revenue(transactions).withColumn(
        "running_revenue", F.sum("revenue").over(to_date_).cast("decimal(38,2)")
    )


def rolling_7day_revenue_by_app(transactions: DataFrame) -> DataFrame:
    """Daily revenue per app over every day of its active span, with a trailing 7-day total."""
    daily = app_daily_revenue(transactions)
    calendar = (
        daily.groupBy("app_name")
        .agg(F.min("purchase_date").alias("_first"), F.max("purchase_date").alias("_last"))
        .select("app_name", F.explode(F.sequence("_first", "_last")).alias("purchase_date"))
    )
    dense = join_null_safe(calendar, daily, ["app_name", "purchase_date"], "left").select(
        "app_name",
        "purchase_date",
        F.coalesce("revenue", F.lit(0).cast("decimal(28,2)")).alias("revenue"),
    )
    week = Window.partitionBy("app_name").orderBy("purchase_date").rowsBetween(-6, 0)
    return dense.withColumn("revenue_7d", F.sum("revenue").over(week).cast("decimal(38,2)"))


def country_revenue_rank_by_month(users: DataFrame, transactions: DataFrame) -> DataFrame:
    """Registration countries ranked by dollar revenue within each purchase month."""
    monthly = (
        _timed(transactions)
        .groupBy("user_id", month_start("datetime").alias("month"))
        .agg(sum_money(DOLLARS).alias("_rev"))
    )
    joined = users.select("user_id", "ip_country").join(monthly, "user_id")
    per_country = joined.groupBy("month", "ip_country").agg(
        F.coalesce(F.sum("_rev"), F.lit(0)).cast("decimal(28,2)").alias("revenue")
    )
    order = Window.partitionBy("month").orderBy(F.col("revenue").desc())
    return per_country.withColumn("revenue_rank", F.rank().over(order).cast("int"))


def top_spenders_per_app(users: DataFrame, transactions: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` highest-spending users of each registration app, ties at the cut kept.

    ``rank() <= top`` lets Spark keep each partition's leaders per app before
    the shuffle, so a large app sends only a few rows to its ranking task.
    """
    spend = per_user_transactions(transactions).where(F.col("revenue").isNotNull())
    joined = users.select("user_id", "app_name").join(spend, "user_id")
    order = Window.partitionBy("app_name").orderBy(F.col("revenue").desc())
    return (
        joined.withColumn("spend_rank", F.rank().over(order).cast("int"))
        .where(F.col("spend_rank") <= top)
        .select(
            "app_name",
            "user_id",
            F.col("revenue").cast("decimal(28,2)").alias("revenue"),
            F.col("rows").alias("transactions"),
            "spend_rank",
        )
    )


def _ratio_decimal(num, den, places):
    q = num.cast("decimal(28,10)") / den.cast("decimal(28,2)")
    return F.when(den == 0, F.lit(None)).otherwise(F.round(q, places)).cast(f"decimal(10,{places})")


def revenue_by_payment_provider(transactions: DataFrame) -> DataFrame:
    """Transactions and dollar revenue per (payment provider, platform) with each revenue share."""
    total = transactions.agg(_revenue_or_zero()).first()[0]
    grouped = transactions.groupBy("order_payment_provider", "platform").agg(
        F.count(F.lit(1)).alias("transactions"), _revenue_or_zero().alias("revenue")
    )
    return grouped.withColumn(
        "revenue_share", _ratio_decimal(F.col("revenue"), F.lit(total).cast("decimal(28,2)"), 4)
    )


def currency_mix(transactions: DataFrame) -> DataFrame:
    """Per stored currency: transactions, local amount, dollars, priced rows and priced share."""
    return transactions.groupBy("currency").agg(
        F.count(F.lit(1)).alias("transactions"),
        sum_money("order_amount_gross").alias("local_amount"),
        sum_money(DOLLARS).alias("revenue"),
        F.count(DOLLARS).alias("priced"),
    ).withColumn("priced_share", ratio("priced", "transactions", 4, 10))


def revenue_by_level_band(transactions: DataFrame) -> DataFrame:
    """Transactions, payers and revenue per band of ten game levels (1-10, 11-20, ...)."""
    band = (F.floor((F.col("game_basic_level") - 1) / 10) * 10 + 1).cast("int")
    return transactions.groupBy(band.alias("band_start")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("user_id").alias("payers"),
        _revenue_or_zero().alias("revenue"),
    )


def hourly_purchase_profile(transactions: DataFrame) -> DataFrame:
    """Transactions and revenue per (weekday 1=Monday..7=Sunday, hour) of wall-clock time."""
    return (
        _timed(transactions)
        .groupBy(
            (F.weekday("datetime") + 1).cast("int").alias("weekday"),
            F.hour("datetime").cast("int").alias("hour"),
        )
        .agg(F.count(F.lit(1)).alias("transactions"), _revenue_or_zero().alias("revenue"))
    )


def revenue_by_app_version(transactions: DataFrame) -> DataFrame:
    """Transactions, payers and revenue per (app, client version) of the transaction."""
    return transactions.groupBy("app_name", "version").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("user_id").alias("payers"),
        _revenue_or_zero().alias("revenue"),
    )


def user_purchase_summary(users: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per user, payers or not: registration attributes, purchases, revenue, first and last purchase."""
    per_user = transactions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        sum_money(DOLLARS).alias("_rev"),
        F.min("datetime").alias("first_purchase_at"),
        F.max("datetime").alias("last_purchase_at"),
    )
    return users.join(per_user, "user_id", "left").select(
        "user_id",
        "app_name",
        "platform",
        "ip_country",
        day_of("datetime").alias("register_date"),
        F.coalesce("_rows", F.lit(0)).cast("bigint").alias("transactions"),
        F.coalesce("_rev", F.lit(0)).cast("decimal(28,2)").alias("revenue"),
        "first_purchase_at",
        "last_purchase_at",
    )


def daily_new_users(users: DataFrame) -> DataFrame:
    """Loaded users per (registration day, app, platform) and the running count per app and platform."""
    daily = (
        users.where(F.col("datetime").isNotNull())
        .groupBy(day_of("datetime").alias("register_date"), "app_name", "platform")
        .agg(F.count(F.lit(1)).alias("new_users"))
    )
    upto = Window.partitionBy("app_name", "platform").orderBy("register_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.withColumn("cumulative_users", F.sum("new_users").over(upto).cast("bigint"))


def monthly_cohort_revenue_by_app(users: DataFrame, transactions: DataFrame) -> DataFrame:
    """Users, payers, lifetime revenue and ARPU of each monthly registration cohort per app."""
    cohort = users.where(F.col("datetime").isNotNull()).select(
        "user_id", "app_name", month_start("datetime").alias("cohort_month")
    )
    joined = cohort.join(per_user_transactions(transactions), "user_id", "left")
    return (
        joined.groupBy("cohort_month", "app_name")
        .agg(
            F.count_distinct("user_id").alias("users"),
            F.count(F.when(F.col("rows") > 0, F.lit(1))).alias("payers"),
            F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        )
        .withColumn("arpu", ratio("revenue", "users", 4, 20))
    )


def ltv_curve_by_cohort_week(users: DataFrame, transactions: DataFrame, max_day: int = 60) -> DataFrame:
    """Cumulative revenue per registered user by registration week and day since registering."""
    cohort = users.where(F.col("datetime").isNotNull()).select(
        "user_id",
        day_of("datetime").alias("_reg_day"),
        week_start("datetime").alias("week_start"),
    )
    sizes = cohort.groupBy("week_start").agg(F.count(F.lit(1)).alias("users"))
    daily = (
        _timed(transactions)
        .groupBy("user_id", day_of("datetime").alias("_day"))
        .agg(sum_money(DOLLARS).alias("_rev"))
    )
    age = F.datediff("_day", "_reg_day")
    by_age = (
        cohort.join(daily, "user_id")
        .where(age.between(0, max_day))
        .groupBy("week_start", age.alias("day"))
        .agg(F.sum("_rev").alias("_rev"))
    )
    grid = sizes.select(
        "week_start", "users", F.explode(F.sequence(F.lit(0), F.lit(max_day))).alias("day")
    )
    upto = Window.partitionBy("week_start").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        grid.join(by_age, ["week_start", "day"], "left")
        .withColumn(
            "revenue",
            F.coalesce(F.sum("_rev").over(upto), F.lit(0)).cast("decimal(28,2)"),
        )
        .select(
            "week_start",
            F.col("day").cast("int").alias("day"),
            "users",
            "revenue",
            ratio("revenue", "users", 4, 20).alias("ltv"),
        )
    )


def new_vs_returning_revenue(transactions: DataFrame) -> DataFrame:
    """Per purchase day: payers and revenue from first-time payers versus returning payers.

    A payer is new on the calendar day of their first timed purchase and
    returning on every later day they buy.
    """
    daily = (
        _timed(transactions)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id", day_of("datetime").alias("purchase_date"))
        .agg(sum_money(DOLLARS).alias("_rev"))
    )
    first = daily.groupBy("user_id").agg(F.min("purchase_date").alias("_first"))
    is_new = F.col("purchase_date") == F.col("_first")
    return (
        daily.join(first, "user_id")
        .groupBy("purchase_date")
        .agg(
            F.count(F.when(is_new, F.lit(1))).alias("new_payers"),
            F.coalesce(F.sum(F.when(is_new, F.col("_rev"))), F.lit(0)).cast("decimal(28,2)").alias("new_payer_revenue"),
            F.count(F.when(~is_new, F.lit(1))).alias("returning_payers"),
            F.coalesce(F.sum(F.when(~is_new, F.col("_rev"))), F.lit(0)).cast("decimal(28,2)").alias(
                "returning_payer_revenue"
            ),
        )
    )


def revenue_at_constant_rates(transactions: DataFrame, rates: DataFrame, rate_day) -> DataFrame:
    """Per (purchase month, currency): stored dollars against dollars at one fixed day's rates.

    Each stored local amount is priced again with its currency's rate on
    ``rate_day`` (same rounding as the load); the difference between the two
    sums is the part of the revenue change due to exchange rates.  Lines
    whose currency has no rate that day are counted in ``unpriced_at_constant``.
    The fixed-day rates are one row per currency, stored before the join.
    """
    fixed = stored_lookup(
        rates.where(F.col("rate_date") == F.lit(rate_day).cast("date")).select(
            "currency", money("rate").alias("_fixed_rate")
        )
    )
    repriced = (
        _timed(transactions)
        .join(fixed, "currency", "left")
        .withColumn(
            "_constant",
            price_in_dollars(F.col("order_amount_gross").cast("double"), F.col("_fixed_rate")),
        )
    )
    return repriced.groupBy(month_start("datetime").alias("month"), "currency").agg(
        F.count(F.lit(1)).alias("transactions"),
        sum_money(DOLLARS).alias("revenue"),
        sum_money("_constant").alias("revenue_at_constant_rates"),
        F.count(F.when(F.col("_constant").isNull(), F.lit(1))).alias("unpriced_at_constant"),
    )
