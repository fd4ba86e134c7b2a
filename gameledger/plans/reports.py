"""Headline monetization reports over the user and transaction tables.

App, platform and country always come from the user's registration, never
from the transaction.  Transactions are summed per user (or per user and
day) before they meet the users, so a user holding a large share of the
purchases is reduced to one row by the partial aggregate ahead of the join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gameledger.functions.dates import day_of, wall_clock
from gameledger.functions.money import ratio, sum_money

DEFAULT_HORIZONS = (0, 3, 7, 15, 30)
MAY_2020 = (dt.datetime(2020, 5, 1), dt.datetime(2020, 6, 1))
JUNE_2020 = (dt.datetime(2020, 6, 1), dt.datetime(2020, 7, 1))


def per_user_transactions(transactions: DataFrame) -> DataFrame:
    """Per user: dollar revenue (NULL if none priced), keyed transactions and rows."""
    return transactions.groupBy("user_id").agg(
        sum_money("order_amount_gross_dollar").alias("revenue"),
        F.count("order_transaction_id").alias("transactions"),
        F.count(F.lit(1)).alias("rows"),
    )


def _no_users_error() -> Column:
    return F.raise_error(F.lit("no users: KPIs divide by the number of players"))


def _kpi_columns(number_player: Column) -> list[Column]:
    return [
        F.when(number_player == 0, _no_users_error())
        .otherwise(number_player)
        .alias("number_player"),
        F.col("_revenue").cast("decimal(38,2)").alias("revenue"),
        F.col("number_customers"),
        ratio("_revenue", number_player, 4).alias("revenues_per_user"),
        F.col("number_of_transaction"),
        ratio("number_of_transaction", number_player, 4).alias(
            "average_of_transactions_per_user"
        ),
    ]


def _kpi_aggregates() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("_players"),
        F.sum("revenue").alias("_revenue"),
        F.count(F.when(F.col("rows") > 0, F.lit(1))).alias("number_customers"),
        F.coalesce(F.sum("transactions"), F.lit(0)).cast("bigint").alias("number_of_transaction"),
    ]


def kpi_summary(users: DataFrame, transactions: DataFrame) -> DataFrame:
    """One row: players, revenue, payers, revenue per player, transactions, transactions per player.

    Distinct users are hash-partitioned by ``user_id`` once; the per-user
    transaction totals join them on that same partitioning.
    """
    players = users.select("user_id").distinct()
    joined = players.join(per_user_transactions(transactions), "user_id", "left")
    return joined.agg(*_kpi_aggregates()).select(*_kpi_columns(F.col("_players")))


def kpi_summary_by_app(users: DataFrame, transactions: DataFrame) -> DataFrame:
    """The headline KPI row for each registration app (NULL app is a group)."""
    players = users.select("app_name", "user_id").distinct()
    joined = players.join(per_user_transactions(transactions), "user_id", "left")
    return (
        joined.groupBy("app_name")
        .agg(*_kpi_aggregates())
        .select("app_name", *_kpi_columns(F.col("_players")))
    )


def arpu_by_app_platform(users: DataFrame, transactions: DataFrame) -> DataFrame:
    """Revenue per registered user (payers or not) by app and registration platform."""
    joined = users.select("app_name", "platform", "user_id").join(
        per_user_transactions(transactions), "user_id", "left"
    )
    return (
        joined.groupBy("app_name", "platform")
        .agg(F.sum("revenue").alias("_rev"), F.count_distinct("user_id").alias("_users"))
        .select(
            "app_name",
            "platform",
            ratio("_rev", "_users", 2).alias("revenue_average_per_user"),
        )
        .orderBy(F.col("app_name").asc_nulls_last(), F.col("platform").asc_nulls_last())
    )


def _arppu(users: DataFrame, transactions: DataFrame, keys: list[str]) -> DataFrame:
    joined = users.select(*keys, "user_id").join(
        per_user_transactions(transactions), "user_id", "inner"
    )
    return joined.groupBy(*keys).agg(
        F.sum("revenue").alias("_rev"), F.count_distinct("user_id").alias("_payers")
    ).select(*keys, ratio("_rev", "_payers", 2).alias("revenue_usd_average_per_customer"))


def arppu_by_country(users: DataFrame, transactions: DataFrame) -> DataFrame:
    """Revenue per paying user by registration country, highest first, NULL first."""
    return _arppu(users, transactions, ["ip_country"]).orderBy(
        F.col("revenue_usd_average_per_customer").desc_nulls_first(),
        F.col("ip_country").asc_nulls_last(),
    )


def arppu_by_app_platform(users: DataFrame, transactions: DataFrame) -> DataFrame:
    """Revenue per paying user by registration app and platform."""
    return _arppu(users, transactions, ["app_name", "platform"]).orderBy(
        F.col("app_name").asc_nulls_last(), F.col("platform").asc_nulls_last()
    )


def cohort_users(users: DataFrame, start, end) -> DataFrame:
    """Users registered in ``[start, end)``; the bounds reach the Parquet scan."""
    return users.where((F.col("datetime") >= wall_clock(start)) & (F.col("datetime") < wall_clock(end)))


def cohort_revenue_by_register_day(
    users: DataFrame, transactions: DataFrame, start=MAY_2020[0], end=MAY_2020[1]
) -> DataFrame:
    """Lifetime dollar revenue of a registration cohort, per registration day."""
    cohort = cohort_users(users, start, end).select("user_id", day_of("datetime").alias("register_date"))
    joined = cohort.join(per_user_transactions(transactions), "user_id", "left")
    return (
        joined.groupBy("register_date")
        .agg(F.sum("revenue").cast("decimal(28,2)").alias("revenue_usd"))
        .orderBy("register_date")
    )


def daily_user_revenue(transactions: DataFrame) -> DataFrame:
    """Per (user, purchase day): dollar revenue and rows; untimed purchases dropped."""
    return (
        transactions.where(F.col("datetime").isNotNull())
        .groupBy("user_id", day_of("datetime").alias("purchase_date"))
        .agg(
            sum_money("order_amount_gross_dollar").alias("revenue"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def cohort_purchases_within(
    users: DataFrame, transactions: DataFrame, start, end, max_days: int
) -> DataFrame:
    """Cohort users with their daily purchases 0..max_days calendar days after registering.

    The day band stays in the join condition of a left join, so a user with
    no purchase in the band still yields one row with NULL purchase columns.
    """
    cohort = cohort_users(users, start, end).select(
        "user_id", day_of("datetime").alias("register_date")
    )
    # No other day can fall into a band; as constants the bounds reach the scan.
    first_day = dt.datetime.combine(start, dt.time())
    after_last = dt.datetime.combine(end, dt.time()) + dt.timedelta(days=max_days + 1)
    in_reach = cohort_users(transactions, first_day, after_last)
    daily = daily_user_revenue(in_reach).withColumnRenamed("user_id", "_buyer")
    cond = (
        (cohort["user_id"] == daily["_buyer"])
        & (daily["purchase_date"] >= cohort["register_date"])
        & (daily["purchase_date"] <= F.date_add(cohort["register_date"], max_days))
    )
    return cohort.join(daily, cond, "left").select(
        "user_id",
        "register_date",
        F.datediff("purchase_date", "register_date").alias("age"),
        "revenue",
        "rows",
    )


def cohort_revenue_horizons(
    users: DataFrame,
    transactions: DataFrame,
    start=JUNE_2020[0],
    end=JUNE_2020[1],
    horizons: Sequence[int] = DEFAULT_HORIZONS,
) -> DataFrame:
    """Cumulative cohort revenue per registration day at each horizon (calendar days).

    One join at the largest horizon serves every horizon: each horizon is a
    conditional sum over the same joined rows, then the sums are unpivoted
    into one row per (day, horizon).
    """
    horizons = sorted(set(int(h) for h in horizons))
    joined = cohort_purchases_within(users, transactions, start, end, max(horizons))
    sums = joined.groupBy("register_date").agg(
        *[F.sum(F.when(F.col("age") <= h, F.col("revenue"))).alias(f"_h{h}") for h in horizons]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(h).cast("int").alias("interval"),
                F.col(f"_h{h}").cast("decimal(28,2)").alias("revenue_dollar"),
            )
            for h in horizons
        ]
    )
    return (
        sums.select(F.col("register_date").alias("fecha"), F.inline(rows))
        .orderBy("fecha", "interval")
    )


def cohort_payer_conversion(
    users: DataFrame,
    transactions: DataFrame,
    start=JUNE_2020[0],
    end=JUNE_2020[1],
    horizons: Sequence[int] = DEFAULT_HORIZONS,
) -> DataFrame:
    """Share of each registration day's cohort that has paid within each horizon."""
    horizons = sorted(set(int(h) for h in horizons))
    joined = cohort_purchases_within(users, transactions, start, end, max(horizons))
    per_user = joined.groupBy("register_date", "user_id").agg(
        F.min("age").alias("first_age")
    )
    sums = per_user.groupBy("register_date").agg(
        F.count(F.lit(1)).alias("cohort_users"),
        *[F.count(F.when(F.col("first_age") <= h, F.lit(1))).alias(f"_p{h}") for h in horizons],
    )
    rows = F.array(
        *[
            F.struct(F.lit(h).cast("int").alias("horizon"), F.col(f"_p{h}").alias("payers"))
            for h in horizons
        ]
    )
    return (
        sums.select("register_date", "cohort_users", F.inline(rows))
        .select(
            "register_date",
            "horizon",
            "cohort_users",
            "payers",
            ratio("payers", "cohort_users", 4, 10).alias("conversion"),
        )
        .orderBy("register_date", "horizon")
    )
