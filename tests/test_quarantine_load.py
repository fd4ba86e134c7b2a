"""The quarantining load sets each kind of violation aside and appends the rest, once."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gameledger.operators.cleaning import priced_transactions
from gameledger.plans.warehouse import Warehouse, build_warehouse_quarantine
from gameledger.schemas import FX_RATES, RAW_PURCHASES, STAGED_USERS
from tests import golden

T = dt.datetime

# Invented rows: a tied registration with another country, an over-wide platform,
# a purchase by an unregistered user and a conflicting second line for t5.
REGISTRATIONS = golden.REGISTRATIONS + [
    ("u3", T(2020, 6, 1, 12, 0, 0), "FR", "android", "Beta"),
    ("u6", T(2020, 6, 10, 9, 0, 0), "US", "windows_phone", "Beta"),
]
PURCHASES = golden.PURCHASES + [
    ("t12", "u5", T(2020, 6, 3, 10, 0, 0), 5.0, "USD", "ios"),
    ("t5", "u3", T(2020, 6, 4, 23, 59, 58), 20.0, "USD", "android"),
]


def _run(spark, wh):
    return build_warehouse_quarantine(
        golden.registrations(spark, REGISTRATIONS),
        golden.purchases(spark, PURCHASES),
        golden.rates(spark),
        wh,
    )


@pytest.fixture()
def loaded(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    _run(spark, wh)
    return wh


def _reasons(df, key):
    return Counter((r[key], r["reason"]) for r in df.collect())


def test_users_set_aside(loaded):
    assert sorted(r.user_id for r in loaded.read("users").collect()) == ["", "u1", "u2", "u4"]
    assert _reasons(loaded.read("quarantine_users"), "user_id") == Counter(
        {("u3", "duplicate_key"): 2, ("u6", "width"): 1}
    )


def test_transactions_set_aside(loaded):
    assert sorted(r.order_transaction_id for r in loaded.read("transactions").collect()) == ["t1", "t10", "t2"]
    expected = Counter({("t5", "duplicate_key"): 2, ("t12", "orphan"): 1})
    for t in ("t3", "t4", "t6", "t7", "t8", "t9"):
        expected[(t, "orphan")] = 1
    assert _reasons(loaded.read("quarantine_transactions"), "order_transaction_id") == expected


def test_rerun_changes_nothing(spark, loaded):
    before = {t: sorted(map(tuple, loaded.read(t).collect()))
              for t in ("users", "transactions", "quarantine_users", "quarantine_transactions")}
    _run(spark, loaded)
    after = {t: sorted(map(tuple, loaded.read(t).collect())) for t in before}
    assert after == before
    kpi = loaded.read("kpi_summary").collect()
    assert len(kpi) == 1 and kpi[0].number_player == 4


def test_load_over_base_tables_leaves_them_untouched(spark, tmp_path):
    from gameledger.schemas import TRANSACTIONS, USERS

    base_users = str(tmp_path / "base_users")
    base_tx = str(tmp_path / "base_transactions")
    # An invented, already loaded user with one purchase.
    spark.createDataFrame(
        [("u9", "device", "os", dt.datetime(2020, 4, 1), "ES", "ios", "1.0", "a1", "Alpha")], USERS
    ).write.parquet(base_users)
    spark.createDataFrame(
        [(dt.datetime(2020, 4, 2), 1, "ES", None, None, "store", "t99", "ios", "u9", "1.0", "a1", "Alpha", "USD")],
        TRANSACTIONS,
    ).write.parquet(base_tx)
    before = sorted(p.name for p in (tmp_path / "base_transactions").iterdir())
    wh = Warehouse(spark, str(tmp_path / "wh"), bases={"users": base_users, "transactions": base_tx})
    _run(spark, wh)
    assert sorted(p.name for p in (tmp_path / "base_transactions").iterdir()) == before
    assert spark.read.parquet(base_tx).count() == 1
    assert sorted(r.order_transaction_id for r in wh.read("transactions").collect()) == ["t1", "t10", "t2", "t99"]
    assert sorted(r.user_id for r in wh.read("users").collect()) == ["", "u1", "u2", "u4", "u9"]


def test_loaded_purchase_lines_are_left_out_before_merging(spark):
    # Made-up purchases: two lines of a loaded transaction, its id with another user, a new one.
    lines = [(1, "t1", "u1", 1.0), (2, "t1", "u1", 2.0), (3, "t1", "u2", 4.0), (4, "t2", "u1", 8.0), (5, "t2", "u1", 16.0)]
    named = spark.createDataFrame(lines, "index long, order_transaction_id string, user_id string, order_amount_gross double")
    purchases = named.select(*[F.col(f.name) if f.name in named.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_PURCHASES])
    users = spark.createDataFrame([], STAGED_USERS)
    rates = spark.createDataFrame([], FX_RATES)
    loaded = named.where("index = 1")
    found = priced_transactions(purchases, users, rates, loaded=loaded).collect()
    assert sorted((r.order_transaction_id, r.user_id, float(r.order_amount_gross)) for r in found) == [("t1", "u2", 4.0), ("t2", "u1", 24.0)]
