"""The warehouse run as a continuous job: landed log lines keep users and transactions up to date.

Each batch judges again only what its lines can change: the users whose staged
registration changed, the transaction ids it brings, and the ids that those users
bought under.  The judgement is that of the batch load.  Every result goes to a keyed
sink, so a later batch can change or take back rows that an earlier one added, and a
batch that is repeated after a stop replaces its own first attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gameledger.operators.cleaning import staged_users
from gameledger.operators.joins import stored_lookup
from gameledger.plans.reports import kpi_summary
from gameledger.plans.warehouse import Warehouse, judge_new_rows, raw_rows
from gameledger.schemas import (
    PURCHASE_FIELDS,
    PURCHASE_LOG,
    RAW_PURCHASES,
    REGISTRATION_FIELDS,
    REGISTRATION_LOG,
    STAGED_USERS,
    TRANSACTION_COLUMNS,
    TRANSACTIONS,
    USER_COLUMNS,
    USERS,
)
from gameledger.sources.json_lines import parse_lines
from gameledger.streaming.jobs import run_available
from gameledger.streaming.sinks import KeyedChangelog

_REASON = T.StructField("reason", T.StringType())
REJECTED_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        _REASON,
    ]
)
JUDGED_USERS = T.StructType([*USERS.fields, _REASON])
JUDGED_TRANSACTIONS = T.StructType([*TRANSACTIONS.fields, _REASON])


class StreamedWarehouse:
    """A warehouse whose users and transactions follow a stream of landed log lines.

    The tables that ``start`` holds never change; the stream's own rows are kept beside
    them, under ``<root>/streamed``.  ``rates`` should cover the days of all purchases.
    """

    def __init__(self, start: Warehouse, rates: DataFrame):
        self.start = start
        self.spark = start.spark
        self.rates = rates

        def sink(name: str, keys: list[str]) -> KeyedChangelog:
            return KeyedChangelog(start.path(f"streamed/{name}"), keys)

        self._registrations = sink("registrations", ["user_id"])
        self._purchases = sink("purchases", ["index"])
        self._rejected = sink("rejected_lines", ["file_name", "line_no"])
        self._users = sink("users", ["user_id"])
        self._transactions = sink("transactions", ["order_transaction_id"])
        self._kpis = sink("kpi_summary", [])

    def run(self, lines: DataFrame, checkpoint: str) -> None:
        """Take all log lines available now from the stream ``lines``."""
        self.start.ensure_tables()
        run_available(lines.writeStream.foreachBatch(self._load), checkpoint)

    def users(self) -> DataFrame:
        return self._table("users", self._users, JUDGED_USERS, USER_COLUMNS)

    def transactions(self) -> DataFrame:
        return self._table("transactions", self._transactions, JUDGED_TRANSACTIONS, TRANSACTION_COLUMNS)

    def _table(self, name: str, sink: KeyedChangelog, schema: T.StructType, columns: list[str]) -> DataFrame:
        added = sink.read(self.spark, schema).where(F.col("reason").isNull())
        return self.start.read(name).select(*columns).unionByName(added.select(*columns))

    def users_set_aside(self) -> DataFrame:
        return self._users.read(self.spark, JUDGED_USERS).where(F.col("reason").isNotNull())

    def transactions_set_aside(self) -> DataFrame:
        return self._transactions.read(self.spark, JUDGED_TRANSACTIONS).where(F.col("reason").isNotNull())

    def rejected_lines(self) -> DataFrame:
        return self._rejected.read(self.spark, REJECTED_LINES)

    def kpi_summary(self) -> DataFrame:
        """The KPI row as the last batch left it."""
        return self._kpis.read(self.spark, kpi_summary(self.start.read("users"), self.start.read("transactions")).schema)

    def _load(self, lines: DataFrame, batch_id: int) -> None:
        parsed = {log: self.start.stage(parse_lines(lines, log), f"parsed_{log}") for log in (REGISTRATION_LOG, PURCHASE_LOG)}
        rejected = [p.where(~F.col("blank") & F.col("reason").isNotNull()).select(*REJECTED_LINES.fieldNames()) for p in parsed.values()]
        self._rejected.write_batch(rejected[0].unionByName(rejected[1]), batch_id)
        changed_users = self._add_registrations(raw_rows(parsed[REGISTRATION_LOG], REGISTRATION_FIELDS), batch_id)
        self._purchases.write_batch(raw_rows(parsed[PURCHASE_LOG], PURCHASE_FIELDS), batch_id)

        seen = self._purchases.rows(self.spark, RAW_PURCHASES, before=batch_id + 1)
        brought = seen.where(F.col("batch") == batch_id).select("order_transaction_id")
        bought = seen.join(changed_users, "user_id", "left_semi").select("order_transaction_id")
        ids = stored_lookup(brought.unionByName(bought).distinct())
        purchases = self.start.stage(seen.join(ids, "order_transaction_id", "left_semi").select(*RAW_PURCHASES.fieldNames()), "purchases")
        judged = stored_lookup(changed_users.unionByName(purchases.select("user_id")).distinct())
        registrations = self._registrations.rows(self.spark, STAGED_USERS, before=batch_id + 1).join(judged, "user_id", "left_semi")

        users, transactions = judge_new_rows(registrations, purchases, self.rates, self.start)
        self._users.write_batch(users, batch_id)
        self._transactions.write_batch(transactions, batch_id)
        self._kpis.write_batch(kpi_summary(self.users(), self.transactions()), batch_id)

    def _add_registrations(self, registrations: DataFrame, batch_id: int) -> DataFrame:
        """Keep the batch's earliest registrations; return the users whose staged rows they change.

        The earliest of each batch's earliest rows are the earliest of all.
        """
        new = self.start.stage(staged_users(registrations), "batch_users")
        self._registrations.write_batch(new, batch_id)
        earlier = self._registrations.rows(self.spark, STAGED_USERS, before=batch_id).drop("batch")
        before = self.start.stage(staged_users(earlier.join(new.select("user_id"), "user_id", "left_semi")), "users_before")
        changed = staged_users(before.unionByName(new)).select(*REGISTRATION_FIELDS).subtract(before.select(*REGISTRATION_FIELDS))
        return stored_lookup(changed.select("user_id").distinct())
