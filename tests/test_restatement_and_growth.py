"""Restating loaded amounts, and following a warehouse load by load."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from gameledger.plans.warehouse import (
    Warehouse,
    build_warehouse_quarantine,
    latest_load_report,
    record_growth,
    restate_transactions,
    successive_loads,
)
from gameledger import runners
from gameledger.plans.quality import purchase_line_reconciliation
from gameledger.plans.warehouse import corrected_amounts, load_new_rows
from gameledger.schemas import TRANSACTIONS
from tests import golden
from tests.oracle import normalised

T = dt.datetime


def _amounts(df):
    return {r.order_transaction_id: (r.order_amount_gross, r.order_amount_gross_dollar) for r in df.collect()}


def _transaction(tid, user, amount, dollars, country="ES"):
    # An invented transaction.
    amount, dollars = (None if x is None else Decimal(x) for x in (amount, dollars))
    return (T(2020, 5, 2), 1, country, amount, dollars, "store", tid, "ios", user, "1.0", "a1", "Alpha", "EUR")


def test_amounts_follow_the_one_matching_row(spark):
    loaded = [
        _transaction("one", "u1", "1.00", "1.10"),
        _transaction("several", "u1", "2.00", "2.20"),
        _transaction("unpriced", "u1", "3.00", "3.30"),
        _transaction("gone", "u1", "4.00", "4.40"),
        _transaction("other user", "u1", "5.00", "5.50"),
        _transaction("no user", None, "6.00", None),
    ]
    today = [
        _transaction("one", "u1", "9.00", "9.90", country="FR"),
        _transaction("several", "u1", "9.00", "9.90"),
        _transaction("several", "u1", "8.00", "8.80"),
        _transaction("unpriced", "u1", "9.00", None),
        _transaction("other user", "u2", "9.00", "9.90"),
        _transaction("no user", None, "9.00", "9.90"),
        _transaction("new", "u1", "9.00", "9.90"),
    ]
    got = corrected_amounts(spark.createDataFrame(loaded, TRANSACTIONS), spark.createDataFrame(today, TRANSACTIONS))
    want = [_transaction("one", "u1", "9.00", "9.90"), *loaded[1:]]
    assert normalised(got.collect()) == normalised(want)


def test_restatement_corrects_once_and_later_loads_go_on(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    logs = golden.registrations(spark), golden.purchases(spark)
    build_warehouse_quarantine(*logs, golden.rates(spark), wh)
    before = _amounts(wh.read("transactions"))
    revised = golden.rates(spark, eur=0.5)
    once = _amounts(restate_transactions(*logs, revised, wh))
    assert once["t1"] == (before["t1"][0], Decimal("19.96")) and before["t1"] != once["t1"]
    assert {k: v for k, v in once.items() if k != "t1"} == {k: v for k, v in before.items() if k != "t1"}
    assert _amounts(restate_transactions(*logs, revised, wh)) == once
    more = golden.PURCHASES + [("t20", "u1", T(2020, 5, 3), 1.0, "USD", "ios")]
    build_warehouse_quarantine(logs[0], golden.purchases(spark, more), revised, wh)
    assert _amounts(wh.read("transactions")) == once | {"t20": (Decimal("1.00"), Decimal("1.00"))}
    assert wh.read("kpi_summary").first().number_of_transaction == len(once) + 1


def test_growth_adds_up_run_by_run(spark, data_root):
    d = f"{data_root}/sf0.001"
    rows = {r.run: r for r in runners.load_report_kpis(spark, d).collect()}
    assert sorted(rows) == [1, 2, 3]
    before = runners.kpi_summary(spark, d).first()
    for run in (1, 2, 3):
        assert rows[run].number_player == before.number_player + rows[run].users_appended
        assert rows[run].number_of_transaction == before.number_of_transaction + rows[run].transactions_appended
        before = rows[run]
    whole = runners.kpi_after_load(spark, d).first()
    assert sum(rows[r].users_appended for r in rows) > 0 and before.number_player == whole.number_player


def test_a_further_load_appends_nothing(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    logs = golden.registrations(spark), golden.purchases(spark), golden.rates(spark)
    appended = {}
    for run, new in successive_loads(*logs, wh, [T(2020, 5, 15), T(2020, 6, 15)]):
        appended[run] = sorted(r.order_transaction_id for r in new.collect())
        record_growth(wh, run)
    every = sum(appended.values(), [])
    assert appended[1] == ["t1"] and len(set(every)) == len(every)
    build_warehouse_quarantine(*logs, wh)
    assert not latest_load_report(wh).where("outcome = 'appended'").collect()
    growth = {r.run: r for r in wh.read("load_growth").collect()}
    assert growth[3].number_of_transaction == wh.read("transactions").count()


def test_every_purchase_line_has_one_outcome(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    registrations, rates = golden.registrations(spark), golden.rates(spark)
    first = [p for p in golden.PURCHASES if p[0] == "t1"]
    build_warehouse_quarantine(registrations, golden.purchases(spark, first), rates, wh)
    # Invented lines: an unregistered user, an id used by two users, a repeat of a new line.
    rows = golden.PURCHASES + [
        ("t12", "u5", T(2020, 6, 3, 10, 0, 0), 5.0, "USD", "ios"),
        ("t5", "u1", T(2020, 6, 4, 23, 59, 58), 20.0, "USD", "android"),
        ("t2", "u1", T(2020, 8, 1, 9, 0, 0), 1.005, "unknown", None),
    ]
    lines = golden.purchases(spark, rows)
    _, judged = load_new_rows(registrations, lines, rates, wh)
    got = {r.outcome: (r.lines, r.transactions) for r in purchase_line_reconciliation(lines, judged).collect()}
    assert got == {"no_key": (2, 1), "loaded": (2, 1), "orphan": (1, 1), "duplicate_key": (2, 1), "appended": (9, 8)}
    assert sum(n for n, _ in got.values()) == len(rows)
