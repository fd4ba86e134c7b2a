"""Period totals kept up load by load equal a recount of the whole transaction table."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from gameledger import runners
from gameledger.plans.periods import add_to_periods, period_kpis
from gameledger.plans.warehouse import Warehouse
from gameledger.schemas import TRANSACTIONS
from tests.oracle import normalised

T = dt.datetime


def _recount(rows):
    found = defaultdict(lambda: [0, set(), None])
    for r in rows:
        starts = {("all", None)}
        if r.datetime is not None:
            day = r.datetime.date()
            starts |= {("day", day), ("week", day - dt.timedelta(days=day.weekday())), ("month", day.replace(day=1))}
        for key in starts:
            own = found[key]
            own[0] += 1
            own[1] |= {r.user_id} - {None}
            if r.order_amount_gross_dollar is not None:
                own[2] = (own[2] or 0) + r.order_amount_gross_dollar
    return [(*key, n, len(users), revenue) for key, (n, users, revenue) in found.items()]


def _transaction(tid, user, time, dollars):
    # An invented transaction.
    dollars = None if dollars is None else Decimal(dollars)
    return (time, 1, "ES", dollars, dollars, "store", tid, "ios", user, "1.0", "a1", "Alpha", "USD")


def test_loads_add_up_and_count_once(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    loads = [
        [_transaction("t1", "u1", T(2020, 5, 31, 23), "1.00"), _transaction("t2", "", T(2020, 6, 1), None)],
        [],
        [
            _transaction("t3", "u1", T(2020, 6, 1), "2.00"),
            _transaction("t4", "u2", None, "3.00"),
            _transaction("t5", None, T(2020, 6, 1), "-0.50"),
            _transaction("t6", "u1", T(2020, 5, 31), "1.00"),
        ],
    ]
    for load, rows in enumerate(loads):
        for _ in range(2):  # a repeated update changes nothing
            add_to_periods(wh, load, spark.createDataFrame(rows, TRANSACTIONS))
    every = spark.createDataFrame(sum(loads, []), TRANSACTIONS).collect()
    got = period_kpis(wh).select("grain", "period_start", "transactions", "payers", "revenue").collect()
    assert normalised(got) == normalised(_recount(every))


def test_periods_after_three_loads(spark, data_root, monkeypatch):
    made = []
    seeded = runners.seeded_warehouse
    monkeypatch.setattr(runners, "seeded_warehouse", lambda *a: made.append(seeded(*a)) or made[-1])
    got = runners.period_kpis_from_new_rows(spark, f"{data_root}/sf0.001").collect()
    want = _recount(made[0].read("transactions").select("datetime", "user_id", "order_amount_gross_dollar").collect())
    assert normalised([(r.grain, r.period_start, r.transactions, r.payers, r.revenue) for r in got]) == normalised(want)
