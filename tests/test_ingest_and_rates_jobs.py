"""Raw ingest and rate refresh: validation before replacing, and their failure cases."""

from __future__ import annotations

import datetime as dt

import pytest

from gameledger.plans.warehouse import LoadRejected, Warehouse, ingest_raw_logs, refresh_fx_rates
from gameledger.schemas import LOG_LINES, RATE_PAYLOADS
from tests import golden

REG = "log_user_register/2020-05-01/collector-00.log"
PUR = "log_monetization_transaction/2020-05-01/collector-00.log"

# Invented log lines.
GOOD = [
    (1, REG, 1, '{"user_id": "007", "datetime": "2020-05-01 10:00:00", "platform": "ios", "version": "1.10", "extra": 1}'),
    (2, REG, 2, "  "),
    (3, PUR, 1, '{"order_transaction_id": "t1", "user_id": "007", "datetime": "2020-05-02 10:00:00", "order_amount_gross": 4.99, "currency": "EUR"}'),
]
BAD = GOOD + [(4, REG, 3, '{"user_id": "u9", "platform": "windows_phone"}')]


def test_ingest_loads_and_reloads_without_duplicates(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    lines = spark.createDataFrame(GOOD, LOG_LINES)
    out = {r.log: (r.lines, r.rows_loaded) for r in ingest_raw_logs(lines, wh).collect()}
    assert out == {"log_user_register": (1, 1), "log_monetization_transaction": (1, 1)}
    ingest_raw_logs(lines, wh)
    regs = wh.read("raw_registrations").collect()
    assert len(regs) == 1 and regs[0].user_id == "007" and regs[0].version == "1.10"
    assert wh.read("raw_purchases").count() == 1


def test_ingest_rejects_and_keeps_old_rows(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    ingest_raw_logs(spark.createDataFrame(GOOD, LOG_LINES), wh)
    with pytest.raises(LoadRejected):
        ingest_raw_logs(spark.createDataFrame(BAD, LOG_LINES), wh)
    assert wh.read("raw_registrations").count() == 1


def test_quarantining_ingest_sets_bad_lines_aside(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    out = {r.log: tuple(r)[1:] for r in ingest_raw_logs(spark.createDataFrame(BAD, LOG_LINES), wh, quarantine=True).collect()}
    assert out["log_user_register"] == (2, 1, 1)
    assert [tuple(r) for r in wh.read("quarantine_lines").select("line_no", "reason").collect()] == [(3, "width")]


def test_rate_refresh_needs_purchase_times(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    payloads = spark.createDataFrame(
        [(1, dt.datetime(2020, 9, 1), "USD", dt.date(2020, 5, 1), dt.date(2020, 5, 3), 200,
          '{"rates": {"2020-05-01": {"EUR": 0.9}, "2020-05-02": {"EUR": 0.91}, "2020-05-03": {"EUR": 0.92}}}')],
        RATE_PAYLOADS,
    )
    rows = [(t, u, ts, a, c, p) for t, u, ts, a, c, p in golden.PURCHASES if ts is not None]
    span = [r for r in rows if dt.datetime(2020, 5, 2) <= r[2] < dt.datetime(2020, 5, 3)]
    rates = refresh_fx_rates(payloads, golden.purchases(spark, span), wh)
    assert [(r.rate_date, r.rate) for r in rates.collect()] == [(dt.date(2020, 5, 2), 0.91)]
    untimed = [(t, u, None, a, c, p) for t, u, ts, a, c, p in golden.PURCHASES]
    with pytest.raises(Exception, match="no datetime"):
        refresh_fx_rates(payloads, golden.purchases(spark, untimed), wh)
