"""Physical plans: no Python in the report path, no Cartesian products, rates broadcast, one join per horizon report."""

from __future__ import annotations

import pytest

from gameledger import runners


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = [
    "arpu_by_app_platform",
    "arppu_by_country",
    "cohort_revenue_by_register_day",
    "cohort_revenue_horizons",
    "kpi_summary_by_app",
    "priced_transactions",
    "staged_users",
    "daily_revenue_usd",
    "top_spenders_per_app",
]


@pytest.mark.parametrize("job", REPORTS)
def test_no_python_or_cartesian(spark, data_root, job):
    plan = _plan(getattr(runners, job)(spark, f"{data_root}/sf0.01"))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert marker not in plan


def test_rates_are_broadcast(spark, data_root):
    plan = _plan(runners.priced_transactions(spark, f"{data_root}/sf0.01"))
    assert "BroadcastHashJoin" in plan and "rate_date" in plan


def test_horizon_report_joins_once(spark, data_root):
    plan = _plan(runners.cohort_revenue_horizons(spark, f"{data_root}/sf0.01"))
    assert plan.count("Join") == 1


def test_staged_users_limit_before_shuffle(spark, data_root):
    plan = _plan(runners.staged_users(spark, f"{data_root}/sf0.01"))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_cohort_bounds_reach_the_scan(spark, data_root):
    plan = _plan(runners.cohort_revenue_by_register_day(spark, f"{data_root}/sf0.01"))
    assert "PushedFilters: [IsNotNull(datetime), GreaterThanOrEqual(datetime" in plan


def test_platform_tests_reach_the_scan(spark, data_root):
    plan = _plan(runners.priced_transactions(spark, f"{data_root}/sf0.01"))
    assert "EqualTo(platform,)" in plan and "Not(EqualTo(platform,))" in plan
