"""Model jobs against plain-Python recomputations of the same rules."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal as D

import numpy as np
import pandas as pd
import pytest

from gameledger import runners
from gameledger.plans.models import weekly_revenue_forecast
from gameledger.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(spark, data_root):
    base_dir = f"{data_root}/sf0.01"
    users = read_table(spark, base_dir, "player_dim").toPandas()
    tx = read_table(spark, base_dir, "payment_fact").toPandas()
    return base_dir, users, tx


def test_weekly_forecast_starts_after_the_last_week_for_every_app(spark):
    # Invented sales: "old" sells 20 dollars in its first week and never again.
    days = [("old", dt.datetime(2020, 6, 1)), ("new", dt.datetime(2020, 6, 1)), ("new", dt.datetime(2020, 6, 28))]
    sales = spark.createDataFrame([(a, d, D(20)) for a, d in days], "app_name string, datetime timestamp_ntz, order_amount_gross_dollar decimal(18,2)")
    got = {(r.app_name, r.week_start): r for r in weekly_revenue_forecast(sales, weeks_ahead=1).collect()}
    assert set(got) == {("old", dt.date(2020, 6, 29)), ("new", dt.date(2020, 6, 29))}
    assert {r.weeks_fitted for r in got.values()} == {4}
    assert got["old", dt.date(2020, 6, 29)].forecast_revenue == 0.0
    assert got["new", dt.date(2020, 6, 29)].forecast_revenue == pytest.approx(10.0)


def test_weekly_forecast_is_least_squares_on_complete_weeks(spark, tables):
    base_dir, _, tx = tables
    timed = tx[tx["datetime"].notna()].copy()
    timed["day"] = timed["datetime"].dt.normalize()
    first, last = timed["day"].min(), timed["day"].max()
    first_full = first + pd.Timedelta(days=(7 - first.weekday()) % 7)
    timed["week"] = timed["day"] - pd.to_timedelta(timed["day"].dt.weekday, unit="D")
    timed["usd"] = timed["order_amount_gross_dollar"].astype(float)
    weekly = timed.groupby(["app_name", "week"], dropna=False)["usd"].sum(min_count=1).fillna(0.0).reset_index()
    weekly = weekly[(weekly["week"] >= first_full) & (weekly["week"] + pd.Timedelta(days=6) <= last)]
    got = defaultdict(dict)
    for r in runners.weekly_revenue_forecast(spark, base_dir).collect():
        got[r.app_name][pd.Timestamp(r.week_start)] = r.forecast_revenue
    last_week = weekly["week"].max()
    started = timed.groupby("app_name", dropna=False)["week"].min()
    for app, g in weekly.groupby("app_name", dropna=False):
        weeks = pd.date_range(max(started[app], first_full), last_week, freq="7D")
        g = g.set_index("week")["usd"].reindex(weeks, fill_value=0.0).rename_axis("week").reset_index()
        x = ((g["week"] - pd.Timestamp("1970-01-05")).dt.days / 7).to_numpy()
        slope, intercept = np.polyfit(x, g["usd"].to_numpy(), 1)
        for k in range(1, 5):
            week = last_week + pd.Timedelta(days=7 * k)
            xk = (week - pd.Timestamp("1970-01-05")).days / 7
            assert got[app][week] == pytest.approx(max(intercept + slope * xk, 0.0), rel=1e-6, abs=1e-6)


def test_ltv30_forecast_matches_recomputation(spark, tables):
    base_dir, users, tx = tables
    timed = tx[tx["datetime"].notna()].merge(users[["user_id", "app_name"]], on="user_id", suffixes=("_tx", ""))
    timed["day"] = timed["datetime"].dt.normalize()
    timed["usd"] = timed["order_amount_gross_dollar"].astype(float)
    end = timed["day"].max()
    first = timed.groupby("user_id")["day"].min().rename("first")
    timed = timed.join(first, on="user_id")
    timed["age"] = (timed["day"] - timed["first"]).dt.days
    per_user = timed.groupby(["user_id", "app_name", "first"], dropna=False).apply(
        lambda g: pd.Series({
            "early": g.loc[g["age"] < 7, "usd"].sum(),
            "horizon": g.loc[g["age"] < 30, "usd"].sum(),
        }), include_groups=False
    ).reset_index()
    per_user["observed"] = per_user["first"] + pd.Timedelta(days=29) <= end
    obs = per_user[per_user["observed"]].groupby("app_name", dropna=False)[["horizon", "early"]].sum()
    mult = (obs["horizon"] / obs["early"]).to_dict()
    got = {r.user_id: r for r in runners.ltv30_forecast(spark, base_dir).collect()}
    assert set(got) == set(per_user["user_id"])
    for _, row in per_user.iterrows():
        g = got[row["user_id"]]
        assert float(g.early_revenue) == pytest.approx(round(row["early"], 2), abs=0.011)
        m = mult.get(row["app_name"], 1.0)
        assert g.forecast_revenue_30d == pytest.approx(row["early"] * m, rel=1e-6, abs=1e-6)
        assert (g.actual_revenue_30d is None) == (not row["observed"])


def test_payer_segments_cover_every_payer_once(spark, tables):
    base_dir, users, tx = tables
    rows = runners.payer_segments(spark, base_dir).collect()
    payers = set(tx[tx["datetime"].notna()]["user_id"]) & set(users["user_id"])
    assert sorted(r.user_id for r in rows) == sorted(payers)
    by_segment = defaultdict(list)
    for r in rows:
        by_segment[r.segment].append(float(r.revenue))
    assert set(by_segment) == {1, 2, 3, 4}
    means = [np.mean(by_segment[s]) for s in sorted(by_segment)]
    assert means == sorted(means, reverse=True)
    again = {r.user_id: r.segment for r in runners.payer_segments(spark, base_dir).collect()}
    assert again == {r.user_id: r.segment for r in rows}
