"""Write-side jobs: raw ingest, rate refresh and the insert-only warehouse build.

A warehouse is a folder of Parquet tables under the cluster's shared folder:

* ``raw_registrations``, ``raw_purchases``: the parsed logs, replaced per ingest
  (as a new version, see ``Warehouse``);
* ``fx_rates``: daily rates, replaced per refresh (versioned);
* ``users``, ``transactions``: the dimension and fact, only ever appended to;
* ``kpi_summary``: the one-row KPI table, rebuilt after each build (versioned);
* ``quarantine_*``: rows set aside with a reason;
* ``load_report``, ``load_growth``: what each load did, only ever appended to.

Every job computes its new rows once, writes them under ``_staging/<run>``
(cutting the lineage, so a lost executor never re-runs the cleaning), checks
them, and only then writes the tables.  Appends are driven by anti-joins against the
target, so a rerun after a crash appends exactly what is missing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from gameledger.functions.dates import wall_clock
from gameledger.operators.checks import (
    orphan_transactions,
    over_width,
    row_count_check,
    unique_key,
    transaction_key_violations,
    user_key_violations,
)
from gameledger.operators.cleaning import (
    backfill_platform,
    normalise_purchases,
    price_lines,
    priced_transactions,
    rate_lookup,
    staged_users,
    unseen_transactions,
)
from gameledger.operators.joins import stored_lookup
from gameledger.plans.reports import kpi_summary
from gameledger.session import materialize, small_tasks
from gameledger.schemas import (
    FX_RATES,
    PURCHASE_FIELDS,
    PURCHASE_LOG,
    RAW_PURCHASES,
    RAW_REGISTRATIONS,
    REGISTRATION_FIELDS,
    REGISTRATION_LOG,
    TRANSACTION_COLUMNS,
    TRANSACTIONS,
    USER_COLUMNS,
    USERS,
)
from gameledger.sources.json_lines import parse_lines, well_typed
from gameledger.sources.rates import daily_rates, purchase_date_span

_SCHEMAS = {
    "raw_registrations": RAW_REGISTRATIONS,
    "raw_purchases": RAW_PURCHASES,
    "fx_rates": FX_RATES,
    "users": USERS,
    "transactions": TRANSACTIONS,
}


# So many user ids take some 200 MB in each executor; the planner decides about larger sets.
BROADCAST_USERS = 2_000_000


class LoadRejected(RuntimeError):
    """A load found violations and wrote nothing."""


def _version_id() -> str:
    """A new id that sorts after every earlier one: UTC time, then a random suffix."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


_VERSIONS = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("version", T.StringType()),
    ]
)

# Tables that a job replaces whole; every replace writes a new version.
REPLACED_TABLES = {"raw_registrations", "raw_purchases", "fx_rates", "kpi_summary", "quarantine_lines"}


class Warehouse:
    """Paths and readers of the tables of one warehouse folder.

    Append-only tables (users, transactions, quarantines, load report) are
    plain Parquet folders.  Tables that jobs replace whole are versioned:
    each replace writes ``<table>/v=<version>`` and then appends the version
    to the table's log under ``_versions``; readers take the newest logged
    version.  A replace is thus atomic for readers, and no earlier file is
    deleted.  An append-only table that was replaced once, as a restatement
    does, grows in its newest version from then on.
    """

    def __init__(self, spark: SparkSession, root: str, bases: dict[str, str] | None = None):
        """``bases`` maps append-only tables to read-only Parquet tables they extend.

        A table with a base reads as the base plus the rows appended here;
        appends never touch the base.  This starts a warehouse from existing
        tables without copying them.
        """
        self.spark = spark
        self.root = root.rstrip("/")
        self.bases = dict(bases or {})

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Materialize an intermediate result in a fresh folder under ``_staging``."""
        return materialize(df, f"{self.root}/_staging/{name}-{uuid.uuid4().hex[:12]}")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _latest_version(self, table: str) -> str | None:
        try:
            log = self.spark.read.schema(_VERSIONS).parquet(self.path(f"_versions/{table}"))
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return log.agg(F.max("version")).first()[0]

    def _location(self, table: str) -> str:
        version = self._latest_version(table)
        if version is not None:
            return f"{self.path(table)}/v={version}"
        if table in REPLACED_TABLES:
            raise AnalysisException(f"warehouse table {table} has no version yet")
        return self.path(table)

    def _read_folder(self, location: str, schema) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(location)

    def read(self, table: str, schema=None) -> DataFrame:
        schema = schema if schema is not None else _SCHEMAS.get(table)
        location = self._location(table)
        if table not in self.bases or location != self.path(table):
            return self._read_folder(location, schema)
        base = self._read_folder(self.bases[table], schema)
        if not self._folder_exists(table, schema):
            return base
        appended = self._read_folder(self.path(table), schema)
        return base.unionByName(appended.select(*base.columns))

    def _folder_exists(self, table: str, schema=None) -> bool:
        schema = schema if schema is not None else _SCHEMAS.get(table)
        try:
            self._read_folder(self.path(table), schema)
            return True
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return False

    def exists(self, table: str, schema=None) -> bool:
        """Whether the table exists."""
        if self._latest_version(table) is not None:
            return True
        if table in REPLACED_TABLES:
            return False
        if table in self.bases:
            return True
        return self._folder_exists(table, schema)

    def replace(self, table: str, df: DataFrame) -> None:
        """Write a new version of a table, then make it the current one."""
        version = _version_id()
        df.write.mode("errorifexists").parquet(f"{self.path(table)}/v={version}")
        self.spark.createDataFrame([(table, version)], _VERSIONS).coalesce(1).write.mode(
            "append"
        ).parquet(self.path(f"_versions/{table}"))

    def append(self, table: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self._location(table))

    def seed(self, users: DataFrame, transactions: DataFrame) -> None:
        """Start an empty warehouse from existing user and transaction tables."""
        self.append("users", users.select(*USER_COLUMNS))
        self.append("transactions", transactions.select(*TRANSACTION_COLUMNS))

    def ensure_tables(self) -> None:
        """Create empty user and transaction tables where none exist yet."""
        for table, schema in (("users", USERS), ("transactions", TRANSACTIONS)):
            if not self.exists(table):
                self.append(table, self.spark.createDataFrame([], schema))


# ---------------------------------------------------------------- raw ingest


def raw_rows(parsed: DataFrame, fields: list[str]) -> DataFrame:
    """The accepted lines of ``parse_lines`` as rows of a raw table."""
    # The source line id is unique and stable, so reloading the same lines
    # gives the same index and never a second copy.
    return well_typed(parsed).where(F.col("reason").isNull()).select(
        F.col("line_id").alias("index"), *fields
    )


def _line_stats(parsed: DataFrame, log: str) -> DataFrame:
    return (
        parsed.where(~F.col("blank"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("reason").isNull(), F.lit(1))).alias("accepted"),
            F.count(F.when(F.col("reason").isNotNull(), F.lit(1))).alias("rejected"),
        )
        .select(F.lit(log).alias("log"), "lines", "accepted", "rejected")
    )


def ingest_raw_logs(lines: DataFrame, warehouse: Warehouse, quarantine: bool = False) -> DataFrame:
    """Replace both raw tables with the parsed landed lines.

    Without ``quarantine`` the load is all-or-nothing: any rejected non-blank
    line (bad JSON, bad type or over-wide value) fails it before anything is
    replaced.  With ``quarantine`` rejected lines go to ``quarantine_lines``
    with their reason and the rest are loaded.
    """
    parsed = {
        log: warehouse.stage(parse_lines(lines, log), f"parsed_{log}")
        for log in (REGISTRATION_LOG, PURCHASE_LOG)
    }
    stats = _line_stats(parsed[REGISTRATION_LOG], REGISTRATION_LOG).unionByName(
        _line_stats(parsed[PURCHASE_LOG], PURCHASE_LOG)
    )
    counts = {r["log"]: r.asDict() for r in stats.collect()}
    rejected = sum(c["rejected"] for c in counts.values())
    if rejected and not quarantine:
        raise LoadRejected(
            f"raw ingest rejected {rejected} line(s): "
            + ", ".join(f"{k}={v['rejected']}" for k, v in counts.items())
        )
    if quarantine:
        bad = (
            parsed[REGISTRATION_LOG]
            .unionByName(parsed[PURCHASE_LOG], allowMissingColumns=True)
            .where(~F.col("blank") & F.col("reason").isNotNull())
            .select("file_name", "line_no", "line", "reason")
        )
        warehouse.replace("quarantine_lines", bad)
    warehouse.replace("raw_registrations", raw_rows(parsed[REGISTRATION_LOG], REGISTRATION_FIELDS))
    warehouse.replace("raw_purchases", raw_rows(parsed[PURCHASE_LOG], PURCHASE_FIELDS))
    loaded = (
        warehouse.read("raw_registrations")
        .agg(F.count(F.lit(1)).alias("rows_loaded"))
        .select(F.lit(REGISTRATION_LOG).alias("log"), "rows_loaded")
        .unionByName(
            warehouse.read("raw_purchases")
            .agg(F.count(F.lit(1)).alias("rows_loaded"))
            .select(F.lit(PURCHASE_LOG).alias("log"), "rows_loaded")
        )
    )
    lines_per_log = warehouse.spark.createDataFrame(
        [(k, int(v["lines"]), int(v["rejected"])) for k, v in sorted(counts.items())],
        "log string, lines bigint, lines_quarantined bigint",
    )
    out = lines_per_log.join(loaded, "log")
    if quarantine:
        return out.select("log", "lines", "rows_loaded", "lines_quarantined")
    return out.select("log", "lines", "rows_loaded")


# ---------------------------------------------------------------- rates


def refresh_fx_rates(payloads: DataFrame, purchases: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace ``fx_rates`` with the newest rate per day and currency over the purchase span.

    Only the span's two dates reach the driver.  The rates are checked for a
    unique (day, currency) key before the table is replaced.
    """
    span = purchase_date_span(purchases).first()
    rates = (
        daily_rates(payloads)
        .where(
            F.col("rate_date").between(
                F.lit(span["first_day"]).cast("date"), F.lit(span["last_day"]).cast("date")
            )
        )
        .select("rate_date", "currency", "rate")
    )
    rates = warehouse.stage(rates, "fx_rates")
    duplicates = (
        rates.groupBy("rate_date", "currency").count().where(F.col("count") > 1).count()
        + rates.where(F.col("rate_date").isNull() | F.col("currency").isNull()).count()
    )
    if duplicates:
        raise LoadRejected(f"rates are not unique per (rate_date, currency): {duplicates} key(s)")
    warehouse.replace("fx_rates", rates)
    return warehouse.read("fx_rates")


# ---------------------------------------------------------------- warehouse build


def _new_rows(warehouse, registrations, purchases, rates, users, transactions):
    staged = warehouse.stage(staged_users(registrations), "staged_users")
    new_users = staged.join(users.select("user_id"), "user_id", "left_anti")
    new_transactions = priced_transactions(purchases, staged, rates, loaded=transactions)
    return staged, new_users, new_transactions


def _finish(warehouse: Warehouse) -> DataFrame:
    users = warehouse.read("users")
    transactions = warehouse.read("transactions")
    warehouse.replace("kpi_summary", kpi_summary(users, transactions))
    # The KPI row has counted the distinct users already, a NULL id as one of them.
    players = warehouse.read("kpi_summary").first()["number_player"]
    in_doubt = []
    if tuple(users.agg(F.count(F.lit(1)), F.count("user_id")).first()) != (players, players):
        in_doubt.append((users, "users", "user_id"))
    if not unique_key(transactions, "order_transaction_id"):
        in_doubt.append((transactions, "transactions", "order_transaction_id"))
    checks = [row_count_check(*of).first() for of in in_doubt]
    failed = [r.asDict() for r in checks if not r["passed"]]
    if failed:
        raise LoadRejected(f"post-load row-count check failed: {failed}")
    return warehouse.read("transactions")


def build_warehouse(
    registrations: DataFrame,
    purchases: DataFrame,
    rates: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """All-or-nothing insert-only load of new users, then new transactions.

    Fails with nothing written when a staged user is not unique, a
    transaction id would repeat, a new transaction's user would not exist, or
    a new row has a value over its declared width.  Returns the transaction
    table after the load.
    """
    warehouse.ensure_tables()
    users = warehouse.read("users")
    transactions = warehouse.read("transactions")
    staged, new_users, new_transactions = _new_rows(
        warehouse, registrations, purchases, rates, users, transactions
    )
    new_users = warehouse.stage(new_users.select(*USER_COLUMNS), "new_users")
    new_transactions = warehouse.stage(new_transactions, "new_transactions")
    problems = {
        "user_key_violations": user_key_violations(staged, users).count(),
        "transaction_key_violations": transaction_key_violations(
            transactions, new_transactions, new_ids_only=True
        ).count(),
        "orphan_transactions": orphan_transactions(new_transactions, users, new_users).count(),
        "width_violations": new_users.where(over_width(new_users)).count()
        + new_transactions.where(over_width(new_transactions)).count(),
    }
    found = {k: v for k, v in problems.items() if v}
    if found:
        raise LoadRejected(f"warehouse load rejected, nothing written: {found}")
    warehouse.append("users", new_users)
    warehouse.append("transactions", new_transactions)
    return _finish(warehouse)


def _append_new_quarantine(warehouse: Warehouse, table: str, rows: DataFrame) -> None:
    # A rerun finds the same violations; only rows not yet set aside are added.
    if warehouse.exists(table, rows.schema):
        rows = rows.subtract(warehouse.read(table, rows.schema))
    warehouse.append(table, rows)


def build_warehouse_quarantine(
    registrations: DataFrame,
    purchases: DataFrame,
    rates: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Insert-only load that sets violating new rows aside instead of failing.

    Users: ``duplicate_key`` (several staged rows) or ``width``.
    Transactions: ``duplicate_key`` (id would repeat), ``width``, or
    ``orphan`` (user neither loaded nor appended now); first reason wins.
    Valid users are appended before valid transactions.  Rerunning after a
    stop at any point appends only what is missing and sets nothing aside
    twice.  Returns the transaction table after the load.
    """
    load_new_rows(registrations, purchases, rates, warehouse)
    return warehouse.read("transactions")


def load_new_rows(
    registrations: DataFrame,
    purchases: DataFrame,
    rates: DataFrame,
    warehouse: Warehouse,
) -> tuple[DataFrame, DataFrame]:
    """Run ``build_warehouse_quarantine``; return the new users and transactions it judged.

    Both are stored tables with a ``reason``: NULL for rows it appended.
    """
    with small_tasks(warehouse.spark, registrations.count() + purchases.count()):
        return _load_new_rows(registrations, purchases, rates, warehouse)


def _load_new_rows(registrations, purchases, rates, warehouse):
    warehouse.ensure_tables()
    users_flagged, tx_flagged = judge_new_rows(registrations, purchases, rates, warehouse)
    _append_new_quarantine(
        warehouse, "quarantine_users", users_flagged.where(F.col("reason").isNotNull())
    )
    _append_new_quarantine(
        warehouse, "quarantine_transactions", tx_flagged.where(F.col("reason").isNotNull())
    )
    warehouse.append("users", users_flagged.where(F.col("reason").isNull()).select(*USER_COLUMNS))
    warehouse.append(
        "transactions", tx_flagged.where(F.col("reason").isNull()).select(*TRANSACTION_COLUMNS)
    )
    _record_load(warehouse, users_flagged, tx_flagged)
    _finish(warehouse)
    return users_flagged, tx_flagged


def judge_new_rows(
    registrations: DataFrame,
    purchases: DataFrame,
    rates: DataFrame,
    warehouse: Warehouse,
) -> tuple[DataFrame, DataFrame]:
    """New users and transactions with the ``reason`` to set each aside, or NULL; nothing is loaded.

    A transaction's reason depends only on the lines of its id and on the registrations of
    their users, and a user's only on their own registrations.
    """
    people = warehouse.stage(_judged_people(registrations, purchases, warehouse.read("users")), "people")
    users_flagged = people.where(F.col("registered") & ~F.col("loaded")).select(*USER_COLUMNS, "reason")
    valid = F.col("loaded") | (F.col("registered") & F.col("reason").isNull())
    # Violations are rare, so the users they name are a small set: it is stored and then
    # broadcast, and the new transactions are marked without being shuffled by user.
    orphans = stored_lookup(
        people.where(F.col("buys") & ~valid).select("user_id", F.lit(True).alias("_orphan")).distinct()
    )
    if orphans.count() <= BROADCAST_USERS:
        orphans = F.broadcast(orphans)
    new_lines = unseen_transactions(
        normalise_purchases(backfill_platform(purchases, people.where(F.col("buys") & F.col("registered")))),
        warehouse.read("transactions"),
    )
    new_transactions = price_lines(new_lines, rate_lookup(rates), keep=["rows_of_id"])
    tx_flagged = (
        new_transactions.join(orphans, "user_id", "left")
        .withColumn(
            "reason",
            F.when(F.col("rows_of_id") > 1, F.lit("duplicate_key"))
            .when(over_width(new_transactions), F.lit("width"))
            .when(F.col("_orphan"), F.lit("orphan")),
        )
        .select(*TRANSACTION_COLUMNS, "reason")
    )
    return users_flagged, warehouse.stage(tx_flagged, "transactions_flagged")


def _judged_people(registrations: DataFrame, purchases: DataFrame, users: DataFrame) -> DataFrame:
    """Staged rows of new users and of buyers, and the buyers without one, brought together by user once.

    ``registered``, ``loaded`` and ``buys`` say where a user was found; ``reason`` is what
    speaks against adding the row to the user table.
    """
    keyed = purchases.where(F.col("user_id").isNotNull() & F.col("order_transaction_id").isNotNull())
    found = (
        users.select("user_id", F.lit(True).alias("loaded"), F.lit(False).alias("buys"))
        .unionByName(keyed.select("user_id", F.lit(False).alias("loaded"), F.lit(True).alias("buys")))
        .groupBy("user_id")
        .agg(F.bool_or("loaded").alias("loaded"), F.bool_or("buys").alias("buys"))
    )
    rows_of_user = F.count(F.lit(1)).over(Window.partitionBy("user_id"))
    people = staged_users(registrations).withColumn("_rows", rows_of_user).join(found, "user_id", "full")
    return people.select(
        *REGISTRATION_FIELDS,
        F.col("_rows").isNotNull().alias("registered"),
        F.coalesce("loaded", F.lit(False)).alias("loaded"),
        F.coalesce("buys", F.lit(False)).alias("buys"),
        F.when(F.col("_rows") > 1, F.lit("duplicate_key")).when(over_width(people), F.lit("width")).alias("reason"),
    ).where(F.col("buys") | (F.col("registered") & ~F.col("loaded")))


def load_landed_logs(lines: DataFrame, payloads: DataFrame, warehouse: Warehouse) -> DataFrame:
    """From landed log lines and rate responses to the KPI row, in one job.

    Starts from the users and transactions that ``warehouse`` holds, if any.  Replaces the raw tables with the accepted lines, refreshes the rates over
    the span of the purchases just loaded, and adds new users and transactions
    from the raw tables.  Rejected lines and violating rows are set aside.
    """
    ingest_raw_logs(lines, warehouse, quarantine=True)
    purchases = warehouse.read("raw_purchases")
    rates = refresh_fx_rates(payloads, purchases, warehouse)
    build_warehouse_quarantine(warehouse.read("raw_registrations"), purchases, rates, warehouse)
    return warehouse.read("kpi_summary")


def _record_load(warehouse: Warehouse, users_flagged: DataFrame, tx_flagged: DataFrame) -> None:
    """Append this run's outcome counts to ``load_report``: appended rows and rows set aside per reason."""
    run_id = uuid.uuid4().hex[:12]

    def outcomes(flagged: DataFrame, table: str) -> DataFrame:
        # A run that appends nothing still has its row, so it is the latest run.
        appended = flagged.agg(F.count(F.when(F.col("reason").isNull(), F.lit(1))).alias("rows"))
        set_aside = flagged.where(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
        return (
            appended.select(F.lit("appended").alias("outcome"), "rows")
            .unionByName(set_aside.withColumnRenamed("reason", "outcome"))
            .select(F.lit(table).alias("table_name"), "outcome", "rows")
        )

    report = outcomes(users_flagged, "users").unionByName(outcomes(tx_flagged, "transactions"))
    warehouse.append(
        "load_report",
        report.select(
            F.lit(run_id).alias("run_id"),
            F.current_timestamp().alias("loaded_at"),
            "table_name",
            "outcome",
            "rows",
        ),
    )


def latest_load_report(warehouse: Warehouse) -> DataFrame:
    """Outcome counts of the most recent load run, outcomes without a row left out."""
    report = warehouse.read("load_report")
    latest = report.agg(F.max_by("run_id", "loaded_at").alias("run_id"))
    own = report.join(latest, "run_id", "left_semi").where(F.col("rows") > 0)
    return own.select("table_name", "outcome", "rows")


def quarantine_summary(report: DataFrame, names: dict[str, str] | None = None) -> DataFrame:
    """Rows set aside per table and reason, with their share of the table's new rows.

    ``report`` holds the outcome counts of one load run (``latest_load_report``), a
    handful of rows.  ``names`` gives tables the names to report them under.
    """
    table = F.col("table_name")
    for stored, shown in (names or {}).items():
        table = F.when(F.col("table_name") == stored, F.lit(shown)).otherwise(table)
    new_rows = F.sum("rows").over(Window.partitionBy("table_name"))
    return (
        report.withColumn("new_rows", new_rows)
        .where(F.col("outcome") != "appended")
        .select(
            table.alias("table_name"),
            F.col("outcome").alias("reason"),
            F.col("rows").alias("rows_set_aside"),
            "new_rows",
            (F.col("rows") / F.col("new_rows")).alias("share"),
        )
    )


# Outcomes that the growth table counts, each in a column named table_outcome.
_COUNTED = [
    ("users", "appended"),
    ("transactions", "appended"),
    ("users", "duplicate_key"),
    ("users", "width"),
    ("transactions", "duplicate_key"),
    ("transactions", "width"),
    ("transactions", "orphan"),
]


def successive_loads(
    registrations: DataFrame,
    purchases: DataFrame,
    rates: DataFrame,
    warehouse: Warehouse,
    cutoffs: Sequence[dt.datetime],
) -> Iterator[tuple[int, DataFrame]]:
    """Load the logs up to each cut-off in turn, then whole; each load starts from what the last one left.

    Yields each run's number, from 1, and the transactions it appended.  The loads up
    to a cut-off leave out lines without a time; the last one takes them too.
    """
    for run, cutoff in enumerate([*cutoffs, None], start=1):
        seen = F.lit(True) if cutoff is None else F.col("datetime") < wall_clock(cutoff)
        _, judged = load_new_rows(registrations.where(seen), purchases.where(seen), rates, warehouse)
        yield run, judged.where(F.col("reason").isNull()).select(*TRANSACTION_COLUMNS)


def record_growth(warehouse: Warehouse, run: int) -> None:
    """Append to ``load_growth`` the latest load's outcome counts and the KPI row it left."""
    report = latest_load_report(warehouse)  # one row for each table and outcome
    found = {(r["table_name"], r["outcome"]): r["rows"] for r in report.collect()}
    counts = [
        F.lit(found.get(outcome, 0)).cast("bigint").alias("_".join(outcome)) for outcome in _COUNTED
    ]
    warehouse.append("load_growth", warehouse.read("kpi_summary").select(F.lit(run).alias("run"), *counts, "*"))


# ---------------------------------------------------------------- restatement


def corrected_amounts(transactions: DataFrame, priced: DataFrame) -> DataFrame:
    """Transactions with the amounts that their purchases have in ``priced``.

    A transaction takes both amounts of the one priced row with its id and user,
    if that row has a dollar amount.  Without such a row, or with several, it stays
    as it was.  Other columns never change, and no row is added or removed.
    """
    keys = ["order_transaction_id", "user_id"]
    amounts = ["order_amount_gross", "order_amount_gross_dollar"]
    today = (
        priced.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_rows"), *[F.first(c).alias(f"_{c}") for c in amounts])
        .where((F.col("_rows") == 1) & F.col("_order_amount_gross_dollar").isNotNull())
    )
    found = F.col("_rows").isNotNull()
    return transactions.join(today, keys, "left").select(
        *[
            F.when(found, F.col(f"_{c}")).otherwise(F.col(c)).alias(c) if c in amounts else F.col(c)
            for c in TRANSACTION_COLUMNS
        ]
    )


def restate_transactions(
    registrations: DataFrame,
    purchases: DataFrame,
    rates: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Replace the transaction table with one whose amounts follow the given logs and rates.

    The insert-only loads never touch a loaded row, so corrected log lines and
    revised rates reach it only here.  The KPI row is rebuilt.  Returns the new table.
    """
    priced = priced_transactions(purchases, staged_users(registrations), rates)
    warehouse.replace("transactions", corrected_amounts(warehouse.read("transactions"), priced))
    transactions = warehouse.read("transactions")
    warehouse.replace("kpi_summary", kpi_summary(warehouse.read("users"), transactions))
    return transactions


# ---------------------------------------------------------------- namespaces


def seed_namespace_copy(
    spark: SparkSession, source: DataFrame, namespace: str, table: str, location: str
) -> DataFrame:
    """Drop and recreate ``namespace`` and copy ``source`` into it as ``table``.

    The copy is an external table whose files live in ``location`` (a fresh
    folder), so dropping the namespace later removes catalog entries only.
    Returns the copy read back from the catalog.
    """
    ns = f"`{namespace.replace('`', '``')}`"
    name = f"{ns}.`{table.replace('`', '``')}`"
    spark.sql(f"DROP DATABASE IF EXISTS {ns} CASCADE")
    spark.sql(f"CREATE DATABASE {ns}")
    source.write.format("parquet").option("path", f"{location}/{table}").saveAsTable(name)
    return spark.table(name)


def post_load_row_count_check(users: DataFrame, transactions: DataFrame, names=("player_dim", "payment_fact")) -> DataFrame:
    """Two rows: whether each table holds exactly one row per non-null key."""
    return row_count_check(users, names[0], "user_id").unionByName(
        row_count_check(transactions, names[1], "order_transaction_id")
    )
