"""Approximate jobs stay within their stated error; the propensity model beats the base rate."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from gameledger import runners
from gameledger.operators.approx import sample_by_key
from gameledger.plans import revenue
from gameledger.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def base_dir(request, data_root):
    return f"{data_root}/{request.param}"


def _within(estimate, exact, rel=0.05):
    if exact <= 100:
        return estimate == exact
    return abs(estimate - exact) <= rel * exact


def test_daily_payers(spark, base_dir):
    est = {r.purchase_date: r.payers for r in runners.approx_daily_payers(spark, base_dir).collect()}
    exact = {r.purchase_date: r.payers
             for r in revenue.daily_revenue_usd(read_table(spark, base_dir, "payment_fact")).collect()}
    assert set(est) == set(exact)
    assert all(_within(est[d], exact[d]) for d in exact)


def test_distinct_users_by_app_platform(spark, base_dir):
    regs = read_table(spark, base_dir, "register_log").where(F.col("user_id").isNotNull())
    exact = {(r.app_name, r.platform): r.n for r in regs.groupBy("app_name", F.lower("platform").alias("platform"))
             .agg(F.count_distinct("user_id").alias("n")).collect()}
    est = {(r.app_name, r.platform): r.users
           for r in runners.approx_distinct_users_by_app_platform(spark, base_dir).collect()}
    assert set(est) == set(exact)
    assert all(_within(est[k], exact[k]) for k in exact)


def test_revenue_quantiles_rank_error(spark, base_dir):
    users = read_table(spark, base_dir, "player_dim")
    tx = read_table(spark, base_dir, "payment_fact")
    spend = (tx.groupBy("user_id").agg(F.sum("order_amount_gross_dollar").alias("rev"))
             .where(F.col("rev").isNotNull()).join(users.select("user_id", "app_name"), "user_id"))
    values = {}
    for r in spend.collect():
        values.setdefault(r.app_name, []).append(r.rev)
    for row in runners.approx_payer_revenue_quantiles(spark, base_dir).collect():
        vals = sorted(values[row.app_name])
        n = len(vals)
        assert row.payers == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, "quantile must be an actual value"
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_top_devices(spark, base_dir):
    users = read_table(spark, base_dir, "player_dim")
    tx = read_table(spark, base_dir, "payment_fact")
    paying = users.join(tx.select("user_id").distinct(), "user_id", "left_semi").where(
        F.col("client_mobile_device").isNotNull())
    exact = {r.client_mobile_device: r["count"] for r in paying.groupBy("client_mobile_device").count().collect()}
    n = sum(exact.values())
    got = {r.client_mobile_device: r.payers for r in runners.approx_top_devices_by_payers(spark, base_dir).collect()}
    assert all(d in got for d, c in exact.items() if c >= 0.02 * n)
    assert all(exact[d] >= 0.01 * n and abs(got[d] - exact[d]) <= 0.005 * n for d in got)


def test_sample_is_reproducible_and_sized(spark, base_dir):
    purchases = read_table(spark, base_dir, "purchase_log")
    a = sample_by_key(purchases, 0.01, 42)
    b = sample_by_key(purchases.repartition(13), 0.01, 42)
    assert sorted(r["index"] for r in a.collect()) == sorted(r["index"] for r in b.collect())
    sizes = {r.app_name: r["count"] for r in purchases.groupBy("app_name").count().collect()}
    kept = {r.app_name: r["count"] for r in a.groupBy("app_name").count().collect()}
    for app, n in sizes.items():
        assert abs(kept.get(app, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2


def test_propensity_model_quality(spark, base_dir):
    scored = runners.payer_propensity_model(spark, base_dir)
    users = read_table(spark, base_dir, "player_dim")
    train = runners.models.payer_labels(users, read_table(spark, base_dir, "payment_fact")).where(
        F.col("datetime") < F.lit("2020-07-01").cast("timestamp_ntz"))
    base = train.agg(F.avg("label")).first()[0]
    eps = 1e-12
    stats = scored.agg(
        F.avg(-(F.col("label") * F.log(F.greatest(F.col("probability"), F.lit(eps)))
                + (1 - F.col("label")) * F.log(F.greatest(1 - F.col("probability"), F.lit(eps))))).alias("ll"),
        F.avg(-(F.col("label") * F.lit(math.log(base)) + (1 - F.col("label")) * F.lit(math.log(1 - base)))).alias("base_ll"),
        F.avg("probability").alias("p"),
        F.avg("label").alias("y"),
        F.min("probability").alias("lo"),
        F.max("probability").alias("hi"),
    ).first()
    assert 0 <= stats.lo and stats.hi <= 1
    assert stats.ll <= stats.base_ll + 0.01
    assert abs(stats.p - stats.y) <= 0.02
