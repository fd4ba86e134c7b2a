"""Ready-to-run jobs over a folder of input tables.

Each function takes a ``SparkSession`` and the folder holding the input
Parquet tables (``register_log``, ``purchase_log``, ``rate_payloads``,
``log_lines``, ``player_dim``, ``payment_fact``, and the ``clean_*`` logs that an
all-or-nothing load accepts) and returns the job's result as a DataFrame.  Jobs that write tables do so in a fresh folder under the
session's ``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gameledger.operators import approx, checks, cleaning
from gameledger.plans import history, models, payers, periods, quality, reports, revenue, warehouse
from gameledger.plans.warehouse import Warehouse
from gameledger.session import new_run_folder, small_tasks, staged
from gameledger.sources import json_lines, rates
from gameledger.sources.tables import read_table, table_path
from gameledger.streaming import first_week, sessions
from gameledger.streaming import jobs as streams
from gameledger.streaming.warehouse import StreamedWarehouse
from gameledger.schemas import LOG_LINES, RAW_PURCHASES, RAW_REGISTRATIONS


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def _rates(spark: SparkSession, base_dir: str) -> DataFrame:
    # Purchases all fall inside the purchase span, so pricing may use every
    # usable rate; the span only bounds what the refresh stores.
    return rates.daily_rates(_t(spark, base_dir, "rate_payloads"))


def _staged(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.staged_users(_t(spark, base_dir, "register_log"))


def _priced(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.priced_transactions(
        _t(spark, base_dir, "purchase_log"),
        _staged(spark, base_dir),
        _rates(spark, base_dir),
    )


def _new_users(spark: SparkSession, base_dir: str) -> DataFrame:
    found = _staged(spark, base_dir)
    return found.join(
        _t(spark, base_dir, "player_dim").select("user_id"), "user_id", "left_anti"
    ).select(*found.columns)


def _new_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    priced = _priced(spark, base_dir)
    loaded = _t(spark, base_dir, "payment_fact").select("order_transaction_id", "user_id")
    return priced.join(loaded, ["order_transaction_id", "user_id"], "left_anti").select(
        *priced.columns
    )


# ------------------------------------------------------------------ cleaning


def staged_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return _staged(spark, base_dir)


def earliest_registration_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.earliest_registration_per_user(_t(spark, base_dir, "register_log"))


def priced_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return _priced(spark, base_dir)


def priced_transactions_asof_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    in_span, _, _ = _fx_in_span(spark, base_dir)
    return cleaning.priced_transactions(
        _t(spark, base_dir, "purchase_log"), _staged(spark, base_dir), in_span, asof_days=7
    )


def new_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return _new_users(spark, base_dir)


def new_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return _new_transactions(spark, base_dir)


# ------------------------------------------------------------------ checks


def user_key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.user_key_violations(_staged(spark, base_dir), _t(spark, base_dir, "player_dim"))


def transaction_key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.transaction_key_violations(
        _t(spark, base_dir, "payment_fact"), _new_transactions(spark, base_dir)
    )


def orphan_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.orphan_transactions(
        staged(_new_transactions(spark, base_dir), "new_transactions"),
        _t(spark, base_dir, "player_dim"),
        _new_users(spark, base_dir),
    )


def width_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.width_violations(
        _t(spark, base_dir, "register_log"), "register_log"
    ).unionByName(checks.width_violations(_t(spark, base_dir, "purchase_log"), "purchase_log"))


def post_load_row_count_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return warehouse.post_load_row_count_check(
        _t(spark, base_dir, "player_dim"), _t(spark, base_dir, "payment_fact")
    )


# ------------------------------------------------------------------ sources


def parse_register_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return json_lines.parse_register_lines(_t(spark, base_dir, "log_lines"))


def parse_purchase_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return json_lines.parse_purchase_lines(_t(spark, base_dir, "log_lines"))


def purchase_date_span(spark: SparkSession, base_dir: str) -> DataFrame:
    return rates.purchase_date_span(_t(spark, base_dir, "purchase_log"))


def rate_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    return rates.rate_revisions(_t(spark, base_dir, "rate_payloads"))


def rate_payload_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return rates.rate_payload_status(_t(spark, base_dir, "rate_payloads"))


# ------------------------------------------------------------------ write jobs


def fx_daily_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    wh = Warehouse(spark, new_run_folder(spark, "fx_daily_rates"))
    return warehouse.refresh_fx_rates(
        _t(spark, base_dir, "rate_payloads"), _t(spark, base_dir, "purchase_log"), wh
    )


def ingest_raw_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    wh = Warehouse(spark, new_run_folder(spark, "ingest_raw_logs"))
    return warehouse.ingest_raw_logs(_t(spark, base_dir, "clean_log_lines"), wh)


def ingest_raw_logs_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    wh = Warehouse(spark, new_run_folder(spark, "ingest_raw_logs_quarantine"))
    return warehouse.ingest_raw_logs(_t(spark, base_dir, "log_lines"), wh, quarantine=True)


def seeded_warehouse(spark: SparkSession, base_dir: str, job: str) -> Warehouse:
    """A fresh warehouse over the loaded user and transaction tables.

    The loaded tables are its read-only base: nothing is copied, and the
    load's appends go to the fresh folder only.
    """
    return Warehouse(
        spark,
        new_run_folder(spark, job),
        bases={
            "users": table_path(base_dir, "player_dim"),
            "transactions": table_path(base_dir, "payment_fact"),
        },
    )


def build_inputs(spark: SparkSession, base_dir: str, wh: Warehouse, logs=("register_log", "purchase_log")):
    registrations, purchases = (_t(spark, base_dir, name) for name in logs)
    fx = warehouse.refresh_fx_rates(_t(spark, base_dir, "rate_payloads"), purchases, wh)
    return registrations, purchases, fx


def warehouse_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-or-nothing load of the logs that went through checks of their own."""
    wh = seeded_warehouse(spark, base_dir, "warehouse_build")
    inputs = build_inputs(spark, base_dir, wh, logs=("clean_register_log", "clean_purchase_log"))
    return warehouse.build_warehouse(*inputs, wh)


def warehouse_build_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    wh = seeded_warehouse(spark, base_dir, "warehouse_build_quarantine")
    return warehouse.build_warehouse_quarantine(*build_inputs(spark, base_dir, wh), wh)


def load_report(spark: SparkSession, base_dir: str) -> DataFrame:
    wh = seeded_warehouse(spark, base_dir, "load_report")
    warehouse.build_warehouse_quarantine(*build_inputs(spark, base_dir, wh), wh)
    return warehouse.latest_load_report(wh)


def kpi_after_load(spark: SparkSession, base_dir: str) -> DataFrame:
    wh = seeded_warehouse(spark, base_dir, "kpi_after_load")
    warehouse.build_warehouse_quarantine(*build_inputs(spark, base_dir, wh), wh)
    return wh.read("kpi_summary")


def kpis_from_landed_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPI row of a new warehouse filled from the landed log lines alone."""
    wh = Warehouse(spark, new_run_folder(spark, "kpis_from_landed_logs"))
    return warehouse.load_landed_logs(
        _t(spark, base_dir, "log_lines"), _t(spark, base_dir, "rate_payloads"), wh
    )


def landed_logs_to_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPI row after the landed log lines were loaded on top of the existing tables."""
    wh = seeded_warehouse(spark, base_dir, "landed_logs_to_kpis")
    return warehouse.load_landed_logs(
        _t(spark, base_dir, "log_lines"), _t(spark, base_dir, "rate_payloads"), wh
    )


TABLE_NAMES = {"users": "player_dim", "transactions": "payment_fact"}


def quarantine_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    wh = seeded_warehouse(spark, base_dir, "quarantine_summary")
    warehouse.load_new_rows(*build_inputs(spark, base_dir, wh), wh)
    return warehouse.quarantine_summary(warehouse.latest_load_report(wh), TABLE_NAMES)


def purchase_line_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    wh = seeded_warehouse(spark, base_dir, "purchase_line_reconciliation")
    registrations, purchases, fx = build_inputs(spark, base_dir, wh)
    _, judged = warehouse.load_new_rows(registrations, purchases, fx, wh)
    with small_tasks(spark, purchases.count()):
        return wh.stage(quality.purchase_line_reconciliation(purchases, judged), "outcomes")


LOAD_CUTOFFS = (dt.datetime(2020, 7, 15), dt.datetime(2020, 8, 15))


def load_report_kpis(spark: SparkSession, base_dir: str, cutoffs=LOAD_CUTOFFS) -> DataFrame:
    """Outcome counts and KPI row of loads that see the logs up to each cut-off, then whole."""
    wh = seeded_warehouse(spark, base_dir, "load_report_kpis")
    for run, _ in warehouse.successive_loads(*build_inputs(spark, base_dir, wh), wh, cutoffs):
        warehouse.record_growth(wh, run)
    return wh.read("load_growth")


def period_kpis_from_new_rows(spark: SparkSession, base_dir: str, cutoffs=LOAD_CUTOFFS) -> DataFrame:
    """Period totals after the same loads, each added from its new transactions alone."""
    wh = seeded_warehouse(spark, base_dir, "period_kpis_from_new_rows")
    periods.add_to_periods(wh, 0, wh.read("transactions"))
    for run, new in warehouse.successive_loads(*build_inputs(spark, base_dir, wh), wh, cutoffs):
        periods.add_to_periods(wh, run, new)
    return periods.period_kpis(wh)


def warehouse_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    wh = seeded_warehouse(spark, base_dir, "warehouse_restatement")
    return warehouse.restate_transactions(*build_inputs(spark, base_dir, wh), wh)


def seed_namespace_copy(spark: SparkSession, base_dir: str, namespace: str = "seeded") -> DataFrame:
    location = new_run_folder(spark, f"namespace-{namespace}")
    return warehouse.seed_namespace_copy(
        spark, _t(spark, base_dir, "player_dim"), namespace, "player_dim", location
    )


# ------------------------------------------------------------------ headline reports


def _ut(spark: SparkSession, base_dir: str):
    return _t(spark, base_dir, "player_dim"), _t(spark, base_dir, "payment_fact")


def kpi_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    wh = Warehouse(spark, new_run_folder(spark, "kpi_summary"))
    wh.replace("kpi_summary", reports.kpi_summary(*_ut(spark, base_dir)))
    return wh.read("kpi_summary")


def kpi_summary_by_app(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.kpi_summary_by_app(*_ut(spark, base_dir))


def arpu_by_app_platform(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.arpu_by_app_platform(*_ut(spark, base_dir))


def arppu_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.arppu_by_country(*_ut(spark, base_dir))


def arppu_by_app_platform(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.arppu_by_app_platform(*_ut(spark, base_dir))


def cohort_revenue_by_register_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.cohort_revenue_by_register_day(*_ut(spark, base_dir))


def cohort_revenue_horizons(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.cohort_revenue_horizons(*_ut(spark, base_dir))


def cohort_payer_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.cohort_payer_conversion(*_ut(spark, base_dir))


# ------------------------------------------------------------------ revenue


def daily_revenue_usd(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.daily_revenue_usd(_t(spark, base_dir, "payment_fact"))


def revenue_running_total_by_app(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.revenue_running_total_by_app(_t(spark, base_dir, "payment_fact"))


def rolling_7day_revenue_by_app(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.rolling_7day_revenue_by_app(_t(spark, base_dir, "payment_fact"))


def new_vs_returning_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.new_vs_returning_revenue(_t(spark, base_dir, "payment_fact"))


def country_revenue_rank_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.country_revenue_rank_by_month(*_ut(spark, base_dir))


def top_spenders_per_app(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.top_spenders_per_app(*_ut(spark, base_dir))


def revenue_by_payment_provider(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.revenue_by_payment_provider(_t(spark, base_dir, "payment_fact"))


def currency_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.currency_mix(_t(spark, base_dir, "payment_fact"))


def revenue_by_level_band(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.revenue_by_level_band(_t(spark, base_dir, "payment_fact"))


def hourly_purchase_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.hourly_purchase_profile(_t(spark, base_dir, "payment_fact"))


def revenue_by_app_version(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.revenue_by_app_version(_t(spark, base_dir, "payment_fact"))


def user_purchase_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.user_purchase_summary(*_ut(spark, base_dir))


def daily_new_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.daily_new_users(_t(spark, base_dir, "player_dim"))


def monthly_cohort_revenue_by_app(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.monthly_cohort_revenue_by_app(*_ut(spark, base_dir))


def ltv_curve_by_cohort_week(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.ltv_curve_by_cohort_week(*_ut(spark, base_dir))


# ------------------------------------------------------------------ payers


def first_purchase_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    return payers.first_purchase_per_user(*_ut(spark, base_dir)).drop("app_name")


def first_purchase_delay_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    return payers.first_purchase_delay_buckets(*_ut(spark, base_dir))


def repeat_purchase_rate_by_app(spark: SparkSession, base_dir: str) -> DataFrame:
    return payers.repeat_purchase_rate_by_app(*_ut(spark, base_dir))


def payer_weekly_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return payers.payer_weekly_retention(_t(spark, base_dir, "payment_fact"))


def inter_purchase_gap_by_app(spark: SparkSession, base_dir: str) -> DataFrame:
    return payers.inter_purchase_gap_by_app(*_ut(spark, base_dir))


def whale_revenue_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return payers.whale_revenue_share(*_ut(spark, base_dir))


def country_mismatch_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    return payers.country_mismatch_purchases(*_ut(spark, base_dir))


def platform_mismatch_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    return payers.platform_mismatch_purchases(*_ut(spark, base_dir))


# ------------------------------------------------------------------ data quality


def raw_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.raw_column_profile(
        {
            "register_log": _t(spark, base_dir, "register_log"),
            "purchase_log": _t(spark, base_dir, "purchase_log"),
        }
    )


def duplicate_purchase_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_purchase_lines(_t(spark, base_dir, "purchase_log"))


def late_arriving_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.late_arriving_purchases(_t(spark, base_dir, "purchase_log"))


def refund_lines_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.refund_lines_summary(_t(spark, base_dir, "purchase_log"))


def _span(spark: SparkSession, base_dir: str):
    row = rates.purchase_date_span(_t(spark, base_dir, "purchase_log")).first()
    return row["first_day"], row["last_day"]


def lit_date(text: str):
    return F.lit(text).cast("date")


def _fx_in_span(spark: SparkSession, base_dir: str):
    first, last = _span(spark, base_dir)
    fx = _rates(spark, base_dir).where(
        (F.col("rate_date") >= lit_date(first)) & (F.col("rate_date") <= lit_date(last))
    )
    return fx, first, last


def unpriced_transactions_by_reason(spark: SparkSession, base_dir: str) -> DataFrame:
    fx, _, _ = _fx_in_span(spark, base_dir)
    return quality.unpriced_transactions_by_reason(_priced(spark, base_dir), fx)


def currency_revenue_at_constant_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    fx, _, _ = _fx_in_span(spark, base_dir)
    rate_day = fx.agg(F.max("rate_date")).first()[0]
    return revenue.revenue_at_constant_rates(_t(spark, base_dir, "payment_fact"), fx, rate_day)


def fx_coverage_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    fx, first, last = _fx_in_span(spark, base_dir)
    return quality.fx_coverage_gaps(fx, first, last)


def fx_rate_jumps(spark: SparkSession, base_dir: str) -> DataFrame:
    fx, _, _ = _fx_in_span(spark, base_dir)
    return quality.fx_rate_jumps(fx)


def loaded_amount_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.loaded_amount_drift(_t(spark, base_dir, "payment_fact"), _priced(spark, base_dir))


def user_dim_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.user_dim_drift(_t(spark, base_dir, "player_dim"), _staged(spark, base_dir))


def reinstall_registrations(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.reinstall_registrations(_t(spark, base_dir, "register_log"))


def log_file_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.log_file_manifest(_t(spark, base_dir, "log_lines"))


def purchase_arrival_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.purchase_arrival_completeness(_t(spark, base_dir, "log_lines"))


def player_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.player_history(_t(spark, base_dir, "register_log"), _t(spark, base_dir, "payment_fact"))


def active_payers_by_app(spark: SparkSession, base_dir: str) -> DataFrame:
    return payers.active_payers_by_app(_t(spark, base_dir, "payment_fact"))


# ------------------------------------------------------------------ approximate


def approx_daily_payers(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_daily_payers(_t(spark, base_dir, "payment_fact"))


def approx_distinct_users_by_app_platform(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_distinct_users_by_app_platform(_t(spark, base_dir, "register_log"))


def approx_payer_revenue_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    users, transactions = _ut(spark, base_dir)
    spend = (
        reports.per_user_transactions(transactions)
        .join(users.select("user_id", "app_name"), "user_id")
        .select("app_name", "revenue")
    )
    q = approx.approx_quantiles(spend, ["app_name"], "revenue", [0.5, 0.9, 0.99])
    return q.select(
        "app_name",
        F.col("n").alias("payers"),
        F.col("_q")[0].cast("decimal(28,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(28,2)").alias("p90"),
        F.col("_q")[2].cast("decimal(28,2)").alias("p99"),
    )


def approx_top_devices_by_payers(spark: SparkSession, base_dir: str) -> DataFrame:
    users, transactions = _ut(spark, base_dir)
    paying = users.select("user_id", "client_mobile_device").join(
        transactions.select("user_id").distinct(), "user_id", "left_semi"
    )
    return approx.heavy_hitters(paying, "client_mobile_device", 0.015).withColumnRenamed(
        "count", "payers"
    )


def sample_purchases_by_app(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    return approx.sample_by_key(_t(spark, base_dir, "purchase_log"), 0.01, seed)


# ------------------------------------------------------------------ models


def payer_propensity_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.payer_propensity_model(*_ut(spark, base_dir))


def weekly_revenue_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.weekly_revenue_forecast(_t(spark, base_dir, "payment_fact"))


def ltv30_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.ltv30_forecast(*_ut(spark, base_dir))


def payer_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.payer_segments(*_ut(spark, base_dir))


# ------------------------------------------------------------------ streaming


def _stream_folder(spark: SparkSession, job: str) -> tuple[str, str]:
    root = new_run_folder(spark, job)
    return f"{root}/sink", f"{root}/checkpoint"


def _log_stream(spark: SparkSession, base_dir: str, name: str, schema) -> DataFrame:
    # As a pattern, the path may name a single file as well as a folder of part files.
    path = table_path(base_dir, name).removesuffix(".parquet") + "[.]parquet"
    return streams.read_log_stream(spark, path, schema)


def _purchase_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return _log_stream(spark, base_dir, "purchase_log", RAW_PURCHASES)


def stream_purchase_pricing(spark: SparkSession, base_dir: str) -> DataFrame:
    sink, ckpt = _stream_folder(spark, "stream_purchase_pricing")
    return streams.run_purchase_pricing(
        spark, _purchase_stream(spark, base_dir), _staged(spark, base_dir), _rates(spark, base_dir), sink, ckpt
    )


def stream_first_registration(spark: SparkSession, base_dir: str) -> DataFrame:
    sink, ckpt = _stream_folder(spark, "stream_first_registration")
    stream = _log_stream(spark, base_dir, "register_log", RAW_REGISTRATIONS)
    return streams.run_first_registration(spark, stream, sink, ckpt)


def stream_hourly_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    sink, ckpt = _stream_folder(spark, "stream_hourly_purchases")
    return streams.run_hourly_purchases(spark, _purchase_stream(spark, base_dir), sink, ckpt)


def stream_hourly_purchases_watermarked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly counts without the lines that came over 6 hours behind the parts of the log before them."""
    sink, ckpt = _stream_folder(spark, "stream_hourly_purchases_watermarked")
    landing = new_run_folder(spark, "purchases_in_load_order")
    for _ in streams.land_in_load_order(_t(spark, base_dir, "purchase_log"), landing, blocks=8):
        stream = streams.read_log_stream(spark, landing, RAW_PURCHASES)
        counts = streams.run_hourly_purchases(spark, stream, sink, ckpt, watermark="6 hours")
    return counts


def stream_first_seen_transaction_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    sink, ckpt = _stream_folder(spark, "stream_first_seen_transaction_ids")
    return streams.run_first_seen_transaction_ids(spark, _purchase_stream(spark, base_dir), sink, ckpt)


def stream_purchase_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    sink, ckpt = _stream_folder(spark, "stream_purchase_sessions")
    return sessions.run_purchase_sessions(spark, _purchase_stream(spark, base_dir), sink, ckpt)


def stream_first_week_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both logs land in parts of ascending load order; the streams take each part as it comes."""
    root = new_run_folder(spark, "stream_first_week_purchases")
    logs = {"register_log": RAW_REGISTRATIONS, "purchase_log": RAW_PURCHASES}
    parts = [streams.land_in_load_order(_t(spark, base_dir, name), f"{root}/{name}", blocks=4) for name in logs]
    for _ in zip(*parts):
        both = [streams.read_log_stream(spark, f"{root}/{name}", schema) for name, schema in logs.items()]
        found = first_week.run_first_days(spark, *both, f"{root}/found")
    return found


def stream_landed_logs_to_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions after both logs landed in three parts, each taken by the stream as it came."""
    start = seeded_warehouse(spark, base_dir, "stream_landed_logs_to_warehouse")
    streamed = StreamedWarehouse(start, start.stage(rates.daily_rates(_t(spark, base_dir, "rate_payloads")), "rates"))
    landing = start.path("landing")
    for _ in streams.land_in_load_order(_t(spark, base_dir, "log_lines"), landing, blocks=3, order="line_id"):
        streamed.run(streams.read_log_stream(spark, landing, LOG_LINES), start.path("checkpoint"))
    return streamed.transactions()
