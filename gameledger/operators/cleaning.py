"""Cleaning of the two logs into warehouse-ready users and priced transactions.

Registrations: keep each user's earliest registration, lower-case the
platform and drop exact repeats.  Purchases: drop keyless lines, normalise
platform and currency, backfill an empty platform from the user's
registration, merge identical lines by summing their amounts, and convert the
merged amount to US dollars with the rate of its day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gameledger.functions.dates import day_of
from gameledger.functions.money import money, price_in_dollars
from gameledger.operators.joins import stored_lookup
from gameledger.schemas import (
    PURCHASE_FIELDS,
    PURCHASE_KEY_FIELDS,
    REGISTRATION_FIELDS,
    TRANSACTION_COLUMNS,
)


def _timed_registrations(registrations: DataFrame) -> DataFrame:
    # '' is a real user id; only NULL ids and NULL times are unusable.
    return registrations.where(F.col("user_id").isNotNull() & F.col("datetime").isNotNull())


def _earliest_rows(registrations: DataFrame) -> DataFrame:
    """Every row at its user's earliest time.

    ``rank() == 1`` lets Spark keep only each partition's earliest rows per
    user before the shuffle, so a user holding a large share of the log sends
    a handful of rows, not all of them.
    """
    first = Window.partitionBy("user_id").orderBy("datetime")
    return (
        _timed_registrations(registrations)
        .withColumn("_rank", F.rank().over(first))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def earliest_registration_per_user(registrations: DataFrame) -> DataFrame:
    """``user_id, first_datetime, rows_at_first`` for every user with a time."""
    return _earliest_rows(registrations).groupBy("user_id").agg(
        F.min("datetime").alias("first_datetime"),
        F.count(F.lit(1)).alias("rows_at_first"),
    )


def staged_users(registrations: DataFrame) -> DataFrame:
    """Earliest registration rows per user, platform lower-cased, repeats removed.

    Rows tied at the earliest time survive when they still differ after
    lower-casing; later registrations are dropped whatever they contain.
    """
    return (
        _earliest_rows(registrations)
        .withColumn("platform", F.lower("platform"))
        .select(*REGISTRATION_FIELDS)
        .distinct()
    )


def normalise_purchases(purchases: DataFrame) -> DataFrame:
    """Keyed purchase lines with platform lower-cased and ``'unknown'`` read as USD."""
    return purchases.where(
        F.col("user_id").isNotNull() & F.col("order_transaction_id").isNotNull()
    ).select(
        *[
            F.lower("platform").alias("platform")
            if c == "platform"
            else F.when(F.col("currency") == "unknown", F.lit("USD"))
            .otherwise(F.col("currency"))
            .alias("currency")
            if c == "currency"
            else F.col(c)
            for c in PURCHASE_FIELDS
        ]
    )


def backfill_platform(purchases: DataFrame, staged: DataFrame) -> DataFrame:
    """Take an empty platform from the user's staged registration.

    Only lines whose platform is ``''`` go through the join, so the bulk of
    the log is never shuffled by user.  Given raw lines, both tests of the
    platform reach the scan.  A user with several staged rows gives
    one copy of the line per row; a user without one leaves the platform NULL.
    """
    needs = purchases.where(F.col("platform") == "")
    rest = purchases.where(F.col("platform").isNull() | (F.col("platform") != "")).select(*PURCHASE_FIELDS)
    lookup = staged.select("user_id", F.col("platform").alias("_staged_platform"))
    filled = (
        needs.join(lookup, "user_id", "left")
        .withColumn("platform", F.col("_staged_platform"))
        .select(*PURCHASE_FIELDS)
    )
    return rest.unionByName(filled)


def merge_identical_lines(purchases: DataFrame, *also: str) -> DataFrame:
    """One line per combination of the eleven non-amount fields (and ``also``), amounts summed.

    NULLs compare equal; the sum skips NULL amounts and is NULL if all are.
    Hashing on all eleven fields spreads a busy user over every partition,
    and the partial aggregate merges repeats before the shuffle.
    """
    return purchases.groupBy(*PURCHASE_KEY_FIELDS, *also).agg(
        F.sum("order_amount_gross").alias("order_amount_gross")
    )


def unseen_transactions(lines: DataFrame, loaded: DataFrame) -> DataFrame:
    """Merged lines whose transaction id and user ``loaded`` does not hold together.

    ``rows_of_id`` counts the rows that would hold the transaction id if all of them were
    added.  Lines and loaded keys meet by transaction id in one shuffle; merging, looking
    up and counting then happen in place.
    """
    keys = ["order_transaction_id", "user_id"]
    held = loaded.select(*keys, F.lit(True).alias("_loaded"))
    merged = merge_identical_lines(
        lines.withColumn("_loaded", F.lit(False))
        .unionByName(held, allowMissingColumns=True)
        .repartition("order_transaction_id"),
        "_loaded",
    )
    return (
        merged.withColumn("_held", F.bool_or("_loaded").over(Window.partitionBy(*keys)))
        .where(F.col("_loaded") | ~F.col("_held"))
        .withColumn("rows_of_id", F.count(F.lit(1)).over(Window.partitionBy("order_transaction_id")))
        .where(~F.col("_loaded"))
        .drop("_loaded", "_held")
    )


def asof_rates(rates: DataFrame, max_days_back: int = 7) -> DataFrame:
    """Rate per (currency, day) falling back to the newest rate up to N days earlier.

    Each rate is offered to its own day and the ``max_days_back`` following
    days; for every (currency, day) the newest offer wins.  The result is at
    most ``max_days_back + 1`` times the size of the rate table and joins on
    equality, so no range join is needed.
    """
    offered = rates.select(
        "currency",
        "rate",
        F.col("rate_date").alias("source_date"),
        F.explode(
            F.sequence(F.col("rate_date"), F.date_add(F.col("rate_date"), max_days_back))
        ).alias("rate_date"),
    )
    return offered.groupBy("currency", "rate_date").agg(
        F.max_by("rate", "source_date").alias("rate")
    )


def rate_lookup(rates: DataFrame) -> DataFrame:
    """Stored ``(currency, rate_date, rate)`` with the rates rounded as ``price_lines`` needs them."""
    return stored_lookup(rates.select("currency", "rate_date", money("rate").alias("rate")))


def price_lines(merged: DataFrame, lookup: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Round merged amounts to cents and convert them with the rate of their day.

    ``lookup`` comes from ``rate_lookup``.  No rate, time or amount gives NULL
    dollars; a rate rounding to zero fails the job.  Columns named in ``keep`` stay.
    """
    joined = merged.withColumn("rate_date", day_of("datetime")).join(
        lookup, ["currency", "rate_date"], "left"
    )
    return joined.select(
        *[
            money("order_amount_gross").alias(c)
            if c == "order_amount_gross"
            else price_in_dollars(F.col("order_amount_gross"), F.col("rate")).alias(c)
            if c == "order_amount_gross_dollar"
            else F.col(c)
            for c in TRANSACTION_COLUMNS
        ],
        *keep,
    )


def priced_transactions(
    purchases: DataFrame,
    staged: DataFrame,
    rates: DataFrame,
    asof_days: int | None = None,
    loaded: DataFrame | None = None,
) -> DataFrame:
    """Clean purchases in the transaction table's shape, priced in dollars.

    With ``asof_days`` set, a day without a rate falls back to the newest
    rate of the same currency up to that many days earlier.  With ``loaded``, lines
    whose transaction id and user that table holds together are left out.
    """
    offered = rates if asof_days is None else asof_rates(rates, asof_days)
    lines = normalise_purchases(backfill_platform(purchases, staged))
    if loaded is not None:
        # Merged lines agree in both keys, so what one shuffle by them brings together
        # can be looked up and merged in place.
        keys = ["order_transaction_id", "user_id"]
        lines = lines.join(loaded.select(*keys), keys, "left_anti")
    return price_lines(merge_identical_lines(lines), rate_lookup(offered))
