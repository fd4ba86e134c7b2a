"""Hand-made registrations, purchases and rates with known warehouse results.

Every field not listed gets one constant value.  The rows are invented for
the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gameledger.schemas import FX_RATES, RAW_PURCHASES, RAW_REGISTRATIONS

T = dt.datetime

# (user_id, datetime, ip_country, platform, app_name)
REGISTRATIONS = [
    ("u1", T(2020, 5, 1, 0, 0, 0), "ES", "iOS", "Alpha"),
    ("u1", T(2020, 5, 1, 0, 0, 0), "ES", "ios", "Alpha"),
    ("u1", T(2020, 5, 9, 8, 0, 0), "FR", "android", "Alpha"),
    ("u2", T(2020, 5, 31, 23, 59, 59), "US", "android", "Alpha"),
    ("u3", T(2020, 6, 1, 12, 0, 0), "US", "Android", "Beta"),
    ("u3", None, "FR", "ios", "Beta"),
    ("u4", T(2020, 6, 30, 23, 59, 59), "JP", "ios", "Beta"),
    ("", T(2020, 7, 1, 0, 0, 0), "ES", "ios", "Alpha"),
    (None, T(2020, 6, 2, 0, 0, 0), "ES", "ios", "Alpha"),
    ("u5", None, "ES", "ios", "Alpha"),
]

# (order_transaction_id, user_id, datetime, order_amount_gross, currency, platform)
PURCHASES = [
    ("t1", "u1", T(2020, 5, 2, 10, 0, 0), 4.99, "EUR", ""),
    ("t1", "u1", T(2020, 5, 2, 10, 0, 0), 4.99, "EUR", "IOS"),
    ("t2", "u1", T(2020, 8, 1, 9, 0, 0), 1.005, "unknown", None),
    ("t3", "u3", T(2020, 5, 31, 23, 0, 0), 640.0, "USD", "android"),
    ("t4", "u3", T(2020, 6, 1, 1, 0, 0), 10.0, "USD", "android"),
    ("t5", "u3", T(2020, 6, 4, 23, 59, 59), 20.0, "USD", "android"),
    ("t6", "u3", T(2020, 6, 5, 0, 0, 0), 40.0, "USD", "android"),
    ("t7", "u3", T(2020, 6, 16, 12, 0, 0), 80.0, "USD", "android"),
    ("t8", "u3", T(2020, 7, 1, 12, 0, 0), 160.0, "USD", "android"),
    ("t9", "u3", T(2020, 7, 2, 0, 0, 0), 320.0, "USD", "ios"),
    ("t10", "u4", T(2020, 7, 1, 8, 0, 0), 500.0, "JPY", "ios"),
    (None, "u1", T(2020, 5, 2, 11, 0, 0), 7.0, "USD", "ios"),
    ("t11", None, T(2020, 5, 2, 12, 0, 0), 7.0, "USD", "ios"),
]


def registrations(spark: SparkSession, rows=REGISTRATIONS) -> DataFrame:
    data = [
        (i, "device", "os", ts, country, platform, user, "1.0", "a1", app)
        for i, (user, ts, country, platform, app) in enumerate(rows)
    ]
    return spark.createDataFrame(data, RAW_REGISTRATIONS)


def purchases(spark: SparkSession, rows=PURCHASES) -> DataFrame:
    data = [
        (i, ts, 1, "ES", amount, "store", tid, platform, user, "1.0", "a1", "Alpha", currency)
        for i, (tid, user, ts, amount, currency, platform) in enumerate(rows)
    ]
    return spark.createDataFrame(data, RAW_PURCHASES)


def rates(spark: SparkSession, eur: float = 0.914, extra=()) -> DataFrame:
    day = dt.date(2020, 5, 2)
    rows = []
    while day <= dt.date(2020, 8, 1):
        rows.append((day, "USD", 1.0))
        day += dt.timedelta(days=1)
    rows.append((dt.date(2020, 5, 2), "EUR", eur))
    rows.append((dt.date(2020, 6, 30), "JPY", 107.5))
    rows.extend(extra)
    return spark.createDataFrame(rows, FX_RATES)
