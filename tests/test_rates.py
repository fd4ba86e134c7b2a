"""Rates from landed responses: usable bodies only, newest response wins."""

from __future__ import annotations

import datetime as dt

from gameledger.schemas import RATE_PAYLOADS
from gameledger.sources.rates import daily_rates, rate_payload_status, rate_revisions

D = dt.date

# Invented responses of a rate service.
PAYLOADS = [
    (1, dt.datetime(2020, 9, 1), "USD", D(2020, 5, 1), D(2020, 5, 2), 200,
     '{"success": true, "rates": {"2020-05-01": {"USD": 1, "EUR": 0.91, "ARS": null}, "2020-05-02": {}}}'),
    (2, dt.datetime(2020, 10, 1), "USD", D(2020, 5, 1), D(2020, 5, 1), 200,
     '{"success": true, "rates": {"2020-05-01": {"EUR": 0.92, "GBP": "0.8"}}}'),
    (3, dt.datetime(2020, 11, 1), "USD", D(2020, 5, 1), D(2020, 5, 1), 429,
     '{"success": false, "error": {"code": 429}}'),
    (4, dt.datetime(2020, 12, 1), "USD", D(2020, 5, 1), D(2020, 5, 1), 200,
     '{"success": true, "rates": {"2020-05-01": {"EUR": 0.95'),
]


def test_newest_usable_rate_wins(spark):
    rates = {(r.rate_date, r.currency): r.rate for r in daily_rates(spark.createDataFrame(PAYLOADS, RATE_PAYLOADS)).collect()}
    assert rates == {(D(2020, 5, 1), "USD"): 1.0, (D(2020, 5, 1), "EUR"): 0.92}


def test_revisions(spark):
    rows = [tuple(r) for r in rate_revisions(spark.createDataFrame(PAYLOADS, RATE_PAYLOADS)).collect()]
    assert rows == [(D(2020, 5, 1), "EUR", 2, 0.91, 0.92, 0.92)]


def test_payload_status(spark):
    rows = {r.response_id: r for r in rate_payload_status(spark.createDataFrame(PAYLOADS, RATE_PAYLOADS)).collect()}
    assert rows[1].usable and rows[1].days == 2 and rows[1].pairs == 2
    assert rows[1].first_day == D(2020, 5, 1) and rows[1].last_day == D(2020, 5, 2) and rows[1].in_range
    assert rows[2].usable and rows[2].pairs == 1
    assert not rows[3].usable and rows[3].days == 0
    assert not rows[4].usable


def test_bodies_of_another_form_are_unusable(spark):
    # Invented bodies: text behind the object, and rates without days.
    bodies = ['{"rates": {"2020-05-01": {"EUR": 0.9}}} x', '{"rates": {"EUR": 0.9, "GBP": 0.8}}', '{"rates": {"2020-05-01": 1}}']
    rows = [(k, dt.datetime(2020, 9, 1), "USD", D(2020, 5, 1), D(2020, 5, 2), 200, b) for k, b in enumerate(bodies)]
    payloads = spark.createDataFrame(rows, RATE_PAYLOADS)
    assert not any(r.usable for r in rate_payload_status(payloads).collect())
    assert daily_rates(payloads).count() == 0
