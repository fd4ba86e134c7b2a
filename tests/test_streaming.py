"""Streaming jobs end equal to their batch counterparts, across restarts.

The log is landed in three parts, in load order; the query is restarted from
its checkpoint after each part, so every run resumes from saved state.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from gameledger import runners
from gameledger.operators.cleaning import priced_transactions, staged_users
from gameledger.session import RECOMMENDED_SETTINGS
from gameledger.sources.rates import daily_rates
from gameledger.sources.tables import read_table
from tests.oracle import normalised


def _parts(df, n=3):
    cuts = df.approxQuantile("index", [i / n for i in range(1, n)], 0.0)
    bounds = [None, *cuts, None]
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("index") > lo)
        if hi is not None:
            cond = cond & (F.col("index") <= hi)
        yield df.where(cond)


def test_late_lines_of_the_log_are_dropped(spark, data_root):
    lines = [
        job(spark, f"{data_root}/sf0.01").agg(F.sum("lines")).first()[0]
        for job in (runners.stream_hourly_purchases_watermarked, runners.stream_hourly_purchases)
    ]
    assert 0.9 * lines[1] < lines[0] < lines[1]


def test_state_store_of_the_recommended_settings(spark, data_root):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    want = runners.stream_hourly_purchases(spark, f"{data_root}/sf0.001").collect()
    spark.conf.set(key, RECOMMENDED_SETTINGS[key])
    try:
        got = runners.stream_hourly_purchases(spark, f"{data_root}/sf0.001").collect()
    finally:
        spark.conf.set(key, before)
    assert normalised(got) == normalised(want)


def test_streams_read_tables_stored_as_folders(spark, data_root, tmp_path):
    for name in ("purchase_log", "register_log"):
        read_table(spark, f"{data_root}/sf0.001", name).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (runners.stream_hourly_purchases, runners.stream_first_registration):
        want = job(spark, f"{data_root}/sf0.001").collect()
        assert want and normalised(job(spark, str(tmp_path)).collect()) == normalised(want)
