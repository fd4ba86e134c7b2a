"""Exact order statistics per group against a brute-force sort."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from gameledger.operators.selection import kth_smallest


def test_kth_smallest_matches_sorting(spark):
    rnd = random.Random(3)
    rows = []
    for g, n in (("big", 5000), ("small", 7), (None, 40)):
        for _ in range(n):
            rows.append((g, float(rnd.choice([0, 0, 0, 1, 2.5]) if rnd.random() < 0.3 else rnd.randint(0, 400))))
    df = spark.createDataFrame(rows, "g string, v double")
    got = {
        r.g: (r.n, r.kth)
        for r in kth_smallest(df, ["g"], "v", 0.5, lambda n: F.ceil(n / 2), accuracy=100).collect()
    }
    for g in ("big", "small", None):
        values = sorted(v for gg, v in rows if gg == g)
        k = math.ceil(len(values) / 2)
        assert got[g] == (len(values), values[k - 1])


def test_kth_largest_near_the_top(spark):
    rows = [("a", float(i % 97)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v double")
    res = kth_smallest(df, ["g"], "v", 0.99, lambda n: n - F.ceil(n * 0.01) + 1, accuracy=100).collect()[0]
    values = sorted(v for _, v in rows)
    k = len(values) - math.ceil(len(values) * 0.01) + 1
    assert res.kth == values[k - 1]


def test_missed_bracket_falls_back_to_whole_group(spark, monkeypatch):
    import gameledger.operators.selection as selection

    rows = [("g", float(v)) for v in range(3000)]
    df = spark.createDataFrame(rows, "g string, v double")
    # Force a bracket that cannot hold the median, as a failed sketch would give.
    monkeypatch.setattr(selection.F, "percentile_approx", lambda c, qs, acc: F.array(F.lit(2990.0), F.lit(2995.0)))
    res = kth_smallest(df, ["g"], "v", 0.5, lambda n: F.ceil(n / 2), accuracy=100).collect()
    assert [(r.n, r.kth) for r in res] == [(3000, 1499.0)]
