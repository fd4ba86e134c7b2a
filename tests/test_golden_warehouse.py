"""The warehouse load and the five headline reports on hand-made data with known answers."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from gameledger.operators.cleaning import priced_transactions, staged_users
from gameledger.plans import reports
from gameledger.plans.warehouse import LoadRejected, Warehouse, build_warehouse, load_landed_logs
from gameledger.schemas import LOG_LINES, RATE_PAYLOADS
from tests import golden


def _load(spark, folder, regs=None, purch=None, fx=None):
    wh = Warehouse(spark, str(folder))
    build_warehouse(
        regs if regs is not None else golden.registrations(spark),
        purch if purch is not None else golden.purchases(spark),
        fx if fx is not None else golden.rates(spark),
        wh,
    )
    return wh


@pytest.fixture()
def loaded(spark, tmp_path):
    return _load(spark, tmp_path / "wh")


def test_staged_users_keep_earliest_rows_once(spark):
    staged = staged_users(golden.registrations(spark))
    rows = sorted((r.user_id, r.platform, r.ip_country) for r in staged.collect())
    assert rows == [("", "ios", "ES"), ("u1", "ios", "ES"), ("u2", "android", "US"),
                    ("u3", "android", "US"), ("u4", "ios", "JP")]


def test_priced_transactions_merge_backfill_and_round(spark):
    staged = staged_users(golden.registrations(spark))
    priced = {r.order_transaction_id: r for r in
              priced_transactions(golden.purchases(spark), staged, golden.rates(spark)).collect()}
    assert sorted(priced) == sorted(f"t{i}" for i in range(1, 11))
    assert priced["t1"].order_amount_gross == D("9.98")
    assert priced["t1"].order_amount_gross_dollar == D("10.97")
    assert priced["t1"].platform == "ios"
    assert priced["t2"].order_amount_gross == D("1.01")
    assert priced["t2"].order_amount_gross_dollar == D("1.01")
    assert priced["t2"].currency == "USD" and priced["t2"].platform is None
    assert priced["t10"].order_amount_gross_dollar is None


def test_tables_after_load(loaded):
    users = sorted(r.user_id for r in loaded.read("users").collect())
    assert users == ["", "u1", "u2", "u3", "u4"]
    assert loaded.read("transactions").count() == 10
    kpi = loaded.read("kpi_summary").collect()
    assert len(kpi) == 1


def test_kpi_summary(loaded):
    row = reports.kpi_summary(loaded.read("users"), loaded.read("transactions")).collect()[0]
    assert tuple(row) == (5, D("1281.98"), 3, D("256.3960"), 10, D("2.0000"))


def test_arpu_by_app_platform(loaded):
    rows = [tuple(r) for r in reports.arpu_by_app_platform(loaded.read("users"), loaded.read("transactions")).collect()]
    assert rows == [("Alpha", "android", None), ("Alpha", "ios", D("5.99")),
                    ("Beta", "android", D("1270.00")), ("Beta", "ios", None)]


def test_arppu_by_country(loaded):
    rows = [tuple(r) for r in reports.arppu_by_country(loaded.read("users"), loaded.read("transactions")).collect()]
    assert rows == [("JP", None), ("US", D("1270.00")), ("ES", D("11.98"))]


def test_cohort_revenue_by_register_day(loaded):
    rows = [tuple(r) for r in reports.cohort_revenue_by_register_day(loaded.read("users"), loaded.read("transactions")).collect()]
    assert rows == [(dt.date(2020, 5, 1), D("11.98")), (dt.date(2020, 5, 31), None)]


def test_cohort_revenue_horizons(loaded):
    rows = [tuple(r) for r in reports.cohort_revenue_horizons(loaded.read("users"), loaded.read("transactions")).collect()]
    june1, june30 = dt.date(2020, 6, 1), dt.date(2020, 6, 30)
    assert rows == [
        (june1, 0, D("10.00")), (june1, 3, D("30.00")), (june1, 7, D("70.00")),
        (june1, 15, D("150.00")), (june1, 30, D("310.00")),
        (june30, 0, None), (june30, 3, None), (june30, 7, None), (june30, 15, None), (june30, 30, None),
    ]


def test_rerun_adds_nothing(spark, loaded):
    before = loaded.read("transactions").collect()
    build_warehouse(golden.registrations(spark), golden.purchases(spark), golden.rates(spark), loaded)
    assert sorted(map(tuple, loaded.read("transactions").collect())) == sorted(map(tuple, before))
    assert loaded.read("users").count() == 5


def test_rerun_ignores_changes_to_loaded_keys(spark, loaded):
    changed = [(t, u, ts, 99.0 if t == "t4" else a, c, p) for t, u, ts, a, c, p in golden.PURCHASES]
    fx = golden.rates(spark, extra=[(dt.date(2020, 7, 1), "JPY", 100.0)])
    build_warehouse(golden.registrations(spark), golden.purchases(spark, changed), fx, loaded)
    tx = {r.order_transaction_id: r for r in loaded.read("transactions").collect()}
    assert tx["t4"].order_amount_gross == D("10.00")
    assert tx["t10"].order_amount_gross_dollar is None


def test_tied_registration_with_other_country_rejects(spark, tmp_path):
    rows = golden.REGISTRATIONS + [("u3", dt.datetime(2020, 6, 1, 12, 0, 0), "FR", "android", "Beta")]
    with pytest.raises(LoadRejected, match="user_key_violations"):
        _load(spark, tmp_path / "wh", regs=golden.registrations(spark, rows))
    assert not Warehouse(spark, str(tmp_path / "wh")).read("users").count()


def test_conflicting_lines_of_one_id_reject(spark, tmp_path):
    rows = golden.PURCHASES + [("t4", "u3", dt.datetime(2020, 6, 1, 1, 0, 1), 10.0, "USD", "android")]
    with pytest.raises(LoadRejected, match="transaction_key_violations"):
        _load(spark, tmp_path / "wh", purch=golden.purchases(spark, rows))


def test_loaded_id_under_another_user_rejects(spark, loaded):
    rows = [(t, "u1" if t == "t4" else u, ts, a, c, p) for t, u, ts, a, c, p in golden.PURCHASES]
    with pytest.raises(LoadRejected, match="transaction_key_violations"):
        build_warehouse(golden.registrations(spark), golden.purchases(spark, rows), golden.rates(spark), loaded)
    assert loaded.read("transactions").count() == 10


def test_purchase_of_unregistered_user_rejects(spark, tmp_path):
    rows = golden.PURCHASES + [("t12", "u5", dt.datetime(2020, 6, 3), 5.0, "USD", "ios")]
    with pytest.raises(LoadRejected, match="orphan_transactions"):
        _load(spark, tmp_path / "wh", purch=golden.purchases(spark, rows))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    assert wh.read("users").count() == 0 and wh.read("transactions").count() == 0


def test_rate_rounding_to_zero_fails(spark, tmp_path):
    with pytest.raises(Exception, match="rounds to 0.00"):
        _load(spark, tmp_path / "wh", fx=golden.rates(spark, eur=0.004))


def test_unknown_in_capitals_is_not_usd(spark):
    rows = [(t, u, ts, a, "UNKNOWN" if t == "t4" else c, p) for t, u, ts, a, c, p in golden.PURCHASES]
    staged = staged_users(golden.registrations(spark))
    priced = priced_transactions(golden.purchases(spark, rows), staged, golden.rates(spark))
    t4 = priced.where(F.col("order_transaction_id") == "t4").collect()[0]
    assert t4.order_amount_gross_dollar is None and t4.currency == "UNKNOWN"


def test_backfill_uses_only_this_runs_registrations(spark, loaded):
    regs = [r for r in golden.REGISTRATIONS if r[0] != "u1"]
    rows = golden.PURCHASES + [("t20", "u1", dt.datetime(2020, 7, 5), 3.0, "USD", "")]
    build_warehouse(golden.registrations(spark, regs), golden.purchases(spark, rows), golden.rates(spark), loaded)
    t20 = loaded.read("transactions").where(F.col("order_transaction_id") == "t20").collect()[0]
    assert t20.platform is None and t20.order_amount_gross_dollar == D("3.00")


def test_no_users_fails_kpis(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.ensure_tables()
    with pytest.raises(Exception, match="no users"):
        reports.kpi_summary(wh.read("users"), wh.read("transactions")).collect()


def test_landed_logs_give_the_same_kpis(spark, loaded, tmp_path):
    # The invented tables written as log lines and one rate response, with a cut-off line.
    lines = [("log_user_register/a.log", '{"user_id": "u')]
    for name, table in (("log_user_register", golden.registrations(spark)), ("log_monetization_transaction", golden.purchases(spark))):
        lines += [(f"{name}/a.log", x) for x in table.drop("index").toJSON().collect()]
    landed = spark.createDataFrame([(k, name, k, x) for k, (name, x) in enumerate(lines)], LOG_LINES)
    days = {}
    for r in golden.rates(spark).collect():
        days.setdefault(str(r.rate_date), {})[r.currency] = r.rate
    response = (1, dt.datetime(2020, 9, 1), "USD", None, None, 200, json.dumps({"rates": days}))
    wh = Warehouse(spark, str(tmp_path / "landed"))
    kpis = load_landed_logs(landed, spark.createDataFrame([response], RATE_PAYLOADS), wh)
    assert kpis.collect() == loaded.read("kpi_summary").collect()
    assert wh.read("quarantine_lines").count() == 1
