"""Data-quality views of the raw logs, the rates and the loaded tables.

They explain what the cleaning and the loads will do: repeated and
conflicting purchase lines, late arrivals, refunds, unpriced purchases, rate
gaps and jumps, and rows whose stored values drifted from today's logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gameledger.functions.dates import day_of
from gameledger.functions.money import sum_money
from gameledger.operators.joins import stored_lookup
from gameledger.schemas import PURCHASE_FIELDS, PURCHASE_KEY_FIELDS, USER_COLUMNS
from gameledger.sources.json_lines import log_name, parse_lines, well_typed
from gameledger.schemas import PURCHASE_LOG, REGISTRATION_LOG
from gameledger.session import staged


def raw_column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (table, column other than ``index``): rows, NULLs, empties, distinct values, longest text.

    Each row is unpivoted into one cell per column, so every column's
    distinct count comes from a single grouping on (table, column, value)
    that spreads over the cluster.
    """
    profiles = None
    for table_name, df in tables.items():
        cells = []
        for field in df.schema.fields:
            if field.name == "index":
                continue
            c = F.col(field.name)
            is_text = isinstance(field.dataType, T.StringType)
            cells.append(
                F.struct(
                    F.lit(field.name).alias("column_name"),
                    c.cast("string").alias("value"),
                    (c == "").alias("empty") if is_text else F.lit(False).alias("empty"),
                    F.length(c).alias("length") if is_text else F.lit(None).cast("int").alias("length"),
                )
            )
        exploded = df.select(F.inline(F.array(*cells))).withColumn("table_name", F.lit(table_name))
        profiles = exploded if profiles is None else profiles.unionByName(exploded)
    return profiles.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("value").isNull(), F.lit(1))).alias("nulls"),
        F.count(F.when(F.col("empty"), F.lit(1))).alias("empties"),
        F.count_distinct("value").alias("distinct_values"),
        F.max("length").cast("int").alias("max_length"),
    )


def duplicate_purchase_lines(purchases: DataFrame) -> DataFrame:
    """Transaction ids on two or more raw lines: exact repeats, split amounts or conflicts.

    Lines are first counted per id, reading that column alone; only the lines of
    ids with several are compared.  The distinct counts are computed in two
    levels (by id and value, then by id) with partial aggregation, so an id
    repeated on a large share of the lines is still spread over the cluster.
    """
    repeated = (
        purchases.where(F.col("order_transaction_id").isNotNull())
        .groupBy("order_transaction_id")
        .count()
        .where(F.col("count") >= 2)
        .select("order_transaction_id")
    )
    dup = purchases.join(stored_lookup(repeated), "order_transaction_id", "left_semi")
    all_fields = F.struct(*PURCHASE_FIELDS)
    non_amount = F.struct(*PURCHASE_KEY_FIELDS)
    grouped = dup.groupBy("order_transaction_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(all_fields).alias("distinct_lines"),
        F.count_distinct("order_amount_gross").alias("distinct_amounts"),
        (
            F.count_distinct("user_id")
            + F.max(F.when(F.col("user_id").isNull(), 1).otherwise(0))
        ).alias("users"),
        F.count_distinct(non_amount).alias("_non_amount"),
    )
    kind = (
        F.when(F.col("distinct_lines") == 1, "repeat")
        .when(F.col("_non_amount") == 1, "split")
        .otherwise("conflict")
    )
    return grouped.select(
        "order_transaction_id",
        "lines",
        "distinct_lines",
        "distinct_amounts",
        F.col("users").cast("bigint").alias("users"),
        kind.alias("kind"),
    )


def late_arriving_purchases(
    purchases: DataFrame, late_after_hours: int = 24, blocks: int | None = None
) -> DataFrame:
    """Lines logged more than ``late_after_hours`` before the latest time already logged.

    The high-water mark is a running maximum in load order.  Load order is
    range-partitioned into ordered blocks of similar size (the load ordinal
    is unique but not dense, so blocks are cut by sampled bounds, not by
    value).  A window per block gives the maximum before each row inside its
    block, and a running maximum over the few per-block maxima gives what
    came before the block, so no task ever holds more than one block.  The
    blocked rows are written once, so both uses see the same blocks.
    """
    spark = purchases.sparkSession
    if blocks is None:
        blocks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    with_block = staged(
        purchases.select("index", "order_transaction_id", "datetime")
        .repartitionByRange(blocks, "index")
        .withColumn("_block", F.spark_partition_id()),
        "load_order_blocks",
    )
    in_block = Window.partitionBy("_block").orderBy("index").rowsBetween(
        Window.unboundedPreceding, -1
    )
    earlier_blocks = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    block_max = (
        with_block.groupBy("_block")
        .agg(F.max("datetime").alias("_block_max"))
        .withColumn("_before_block", F.max("_block_max").over(earlier_blocks))
        .select("_block", "_before_block")
    )
    marked = (
        with_block.withColumn("_before_row", F.max("datetime").over(in_block))
        # One row per block: at most ``blocks`` rows, fixed by the caller.
        .join(F.broadcast(block_max), "_block")
        .withColumn("high_water", F.greatest("_before_row", "_before_block"))
    )
    late_by = F.timestamp_diff("MICROSECOND", F.col("datetime"), F.col("high_water"))
    return marked.where(
        F.col("datetime").isNotNull() & (late_by > late_after_hours * 3_600_000_000)
    ).select(
        "index",
        "order_transaction_id",
        "datetime",
        "high_water",
        F.timestamp_diff("SECOND", F.col("datetime"), F.col("high_water")).cast("bigint").alias(
            "lateness_seconds"
        ),
    )


def refund_lines_summary(purchases: DataFrame) -> DataFrame:
    """Negative-amount raw purchase lines per (app, currency): lines, users, local amount."""
    return (
        purchases.where(F.col("order_amount_gross") < 0)
        .groupBy("app_name", "currency")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("user_id").alias("users"),
            F.sum("order_amount_gross").alias("local_amount"),
        )
    )


def unpriced_transactions_by_reason(priced: DataFrame, rates: DataFrame) -> DataFrame:
    """Cleaned purchases without dollars, by currency and the first reason that applies."""
    rated = stored_lookup(rates.select("currency").distinct().withColumn("_rated", F.lit(True)))
    unpriced = priced.where(F.col("order_amount_gross_dollar").isNull()).join(
        rated, "currency", "left"
    )
    reason = (
        F.when(F.col("datetime").isNull(), "no_time")
        .when(F.col("order_amount_gross").isNull(), "no_amount")
        .when(F.col("currency").isNull() | F.col("_rated").isNull(), "unknown_currency")
        .otherwise("no_rate_that_day")
    )
    return unpriced.groupBy("currency", reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("transactions"),
        sum_money("order_amount_gross").alias("local_amount"),
    )


def fx_coverage_gaps(rates: DataFrame, first_day, last_day) -> DataFrame:
    """(currency, day) pairs of the span on which a listed currency has no rate."""
    span = F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    grid = rates.select("currency").distinct().select("currency", F.explode(span).alias("rate_date"))
    return grid.join(rates.select("currency", "rate_date"), ["currency", "rate_date"], "left_anti")


def fx_rate_jumps(rates: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Day-over-day rate moves above ``threshold`` (relative); a zero previous rate is listed with NULL change."""
    previous = rates.select(
        "currency",
        F.date_add("rate_date", 1).alias("rate_date"),
        F.col("rate").alias("prev_rate"),
    )
    joined = rates.join(previous, ["currency", "rate_date"])
    change = F.when(F.col("prev_rate") == 0, F.lit(None)).otherwise(
        F.col("rate") / F.col("prev_rate") - 1
    )
    return (
        joined.select("currency", "rate_date", "prev_rate", "rate", change.alias("change"))
        .where((F.col("prev_rate") == 0) | (F.abs("change") > threshold))
    )


def loaded_amount_drift(loaded: DataFrame, priced: DataFrame) -> DataFrame:
    """Loaded transactions whose local or dollar amount would differ if priced again today."""
    current = priced.select(
        "order_transaction_id",
        "user_id",
        F.col("order_amount_gross").alias("current_amount"),
        F.col("order_amount_gross_dollar").alias("current_dollar"),
    )
    stored = loaded.select(
        "order_transaction_id",
        "user_id",
        F.col("order_amount_gross").alias("loaded_amount"),
        F.col("order_amount_gross_dollar").alias("loaded_dollar"),
    )
    differs = ~F.col("loaded_amount").eqNullSafe(F.col("current_amount")) | ~F.col(
        "loaded_dollar"
    ).eqNullSafe(F.col("current_dollar"))
    return (
        stored.join(current, ["order_transaction_id", "user_id"])
        .where(differs)
        .select(
            "order_transaction_id",
            "user_id",
            "loaded_amount",
            "current_amount",
            "loaded_dollar",
            "current_dollar",
        )
    )


def purchase_line_reconciliation(purchases: DataFrame, judged: DataFrame) -> DataFrame:
    """What became of every raw purchase line in a load, counted per app.

    ``judged`` holds the new transactions of the load with the ``reason`` they
    were set aside for, NULL if appended.  Lines that lack an id are ``no_key``.
    A transaction id with several new rows is set aside whole, so an id and user
    have one outcome; those without a new row were ``loaded`` before.
    """
    keys = ["order_transaction_id", "user_id"]
    keyless = F.col("order_transaction_id").isNull() | F.col("user_id").isNull()
    outcomes = judged.select(*keys, F.coalesce("reason", F.lit("appended")).alias("_new"), F.lit(0).alias("_lines"))
    # Lines and outcomes meet by transaction id in one shuffle, which the counts need too.
    both = (
        purchases.select("app_code", *keys, F.lit(1).alias("_lines"))
        .unionByName(outcomes, allowMissingColumns=True)
        .repartition("order_transaction_id")
        .withColumn("_new", F.max("_new").over(Window.partitionBy(*keys)))
        .where(F.col("_lines") == 1)
    )
    return (
        both.withColumn("outcome", F.when(keyless, "no_key").otherwise(F.coalesce("_new", F.lit("loaded"))))
        .groupBy("app_code", "outcome", "order_transaction_id")
        .agg(F.count(F.lit(1)).alias("_lines"))
        .groupBy("app_code", "outcome")
        .agg(F.sum("_lines").alias("lines"), F.count("order_transaction_id").alias("transactions"))
    )


def user_dim_drift(loaded: DataFrame, staged: DataFrame) -> DataFrame:
    """Loaded users whose cleaned registration today differs, with the changed columns."""
    others = [c for c in USER_COLUMNS if c != "user_id"]
    today = staged.select("user_id", *[F.col(c).alias(f"_new_{c}") for c in others])
    changed = F.filter(
        F.array(
            *[
                F.when(~F.col(c).eqNullSafe(F.col(f"_new_{c}")), F.lit(c))
                for c in others
            ]
        ),
        lambda x: x.isNotNull(),
    )
    return (
        loaded.join(today, "user_id")
        .select("user_id", changed.alias("changed"))
        .where(F.size("changed") > 0)
    )


def reinstall_registrations(registrations: DataFrame) -> DataFrame:
    """Users registering at two or more distinct times: how often, span and countries."""
    timed = registrations.where(F.col("user_id").isNotNull() & F.col("datetime").isNotNull())
    return (
        timed.groupBy("user_id")
        .agg(
            F.count_distinct("datetime").alias("registrations"),
            F.min("datetime").alias("first_at"),
            F.max("datetime").alias("last_at"),
            F.count_distinct("ip_country").alias("countries"),
        )
        .where(F.col("registrations") >= 2)
        .select(
            "user_id",
            "registrations",
            "first_at",
            "last_at",
            F.datediff(day_of("last_at"), day_of("first_at")).cast("int").alias("days_span"),
            "countries",
        )
    )


def log_file_manifest(lines: DataFrame) -> DataFrame:
    """Per landed file: lines, blank lines, rejected lines, time range and last line number."""
    parsed = parse_lines(lines, REGISTRATION_LOG).select(
        "file_name", "line_no", "blank", "reason", "datetime"
    ).unionByName(
        parse_lines(lines, PURCHASE_LOG).select(
            "file_name", "line_no", "blank", "reason", "datetime"
        )
    )
    other = lines.where(~log_name(F.col("file_name")).isin(REGISTRATION_LOG, PURCHASE_LOG)).select(
        "file_name",
        "line_no",
        F.col("line").rlike(r"^\s*$").alias("blank"),
        F.lit(None).cast("string").alias("reason"),
        F.lit(None).cast("timestamp_ntz").alias("datetime"),
    )
    rejected = F.col("reason").isin("malformed", "type")
    return (
        parsed.unionByName(other)
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("blank"), F.lit(1))).alias("blank"),
            F.count(F.when(rejected, F.lit(1))).alias("rejected"),
            F.min("datetime").alias("min_time"),
            F.max("datetime").alias("max_time"),
            F.max("line_no").alias("max_line_no"),
        )
    )


def purchase_arrival_completeness(lines: DataFrame) -> DataFrame:
    """How much of each purchase day had arrived after each day of waiting for its log files.

    A transaction arrives on the earliest day whose files hold a line of it.
    """
    arrived = F.regexp_extract("file_name", r"^[^/]*/(\d{4}-\d{2}-\d{2})/", 1)
    first = (
        well_typed(parse_lines(lines, PURCHASE_LOG))
        .select(day_of("datetime").alias("purchase_date"), "order_transaction_id", F.try_to_date(arrived, "yyyy-MM-dd").alias("_day"))
        .where("purchase_date IS NOT NULL AND order_transaction_id IS NOT NULL AND _day IS NOT NULL")
        .groupBy("purchase_date", "order_transaction_id")
        .agg(F.min("_day").alias("_day"))
    )
    delays = first.groupBy("purchase_date", F.date_diff("_day", "purchase_date").alias("delay_days")).agg(
        F.count(F.lit(1)).alias("transactions")
    )
    day = Window.partitionBy("purchase_date")
    so_far = day.orderBy("delay_days").rowsBetween(Window.unboundedPreceding, 0)
    return delays.withColumn("arrived_so_far", F.sum("transactions").over(so_far)).withColumn(
        "share_so_far", F.col("arrived_so_far") / F.sum("transactions").over(day)
    )
