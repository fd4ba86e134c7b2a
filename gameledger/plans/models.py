"""Predictive jobs: payer propensity, early-spend LTV, weekly forecasts and payer segments.

Models are Spark ML estimators (distributed fitting), fed by features built
with DataFrame aggregates.  Nothing is collected to the driver but model
parameters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gameledger.functions.dates import day_of, wall_clock, week_start
from gameledger.functions.money import sum_money
from gameledger.operators.joins import join_null_safe
from gameledger.plans.reports import daily_user_revenue
from gameledger.session import staged

DOLLARS = "order_amount_gross_dollar"
CATEGORICAL = ["app_name", "platform", "ip_country", "client_mobile_os", "version"]


def payer_labels(users: DataFrame, transactions: DataFrame, within_days: int = 7) -> DataFrame:
    """Timed users with ``label`` 1 when they bought within ``within_days`` of registering."""
    timed = users.where(F.col("datetime").isNotNull())
    daily = daily_user_revenue(transactions).select(
        F.col("user_id").alias("_buyer"), "purchase_date"
    )
    reg_day = day_of(timed["datetime"])
    cond = (
        (timed["user_id"] == daily["_buyer"])
        & (daily["purchase_date"] >= reg_day)
        & (daily["purchase_date"] <= F.date_add(reg_day, within_days))
    )
    buyers = timed.join(daily, cond, "left_semi").select("user_id").withColumn("label", F.lit(1))
    return timed.join(buyers, "user_id", "left").withColumn(
        "label", F.coalesce("label", F.lit(0)).cast("int")
    )


def _features(df: DataFrame) -> DataFrame:
    return df.withColumn("reg_hour", F.hour("datetime").cast("double")).withColumn(
        "reg_weekday", F.weekday("datetime").cast("double")
    )


def payer_propensity_model(
    users: DataFrame,
    transactions: DataFrame,
    train_before=dt.datetime(2020, 7, 1),
    score_until=dt.datetime(2020, 7, 15),
    within_days: int = 7,
) -> DataFrame:
    """Fit a logistic model of paying within a week from registration attributes; score later users.

    Train on users registered before ``train_before``; score those registered
    in ``[train_before, score_until)``.  Returns ``user_id, probability, label``.
    """
    labelled = _features(payer_labels(users, transactions, within_days))
    labelled = staged(labelled.fillna("(null)", subset=CATEGORICAL), "payer_features")
    start = wall_clock(train_before)
    train = labelled.where(F.col("datetime") < start)
    score = labelled.where(
        (F.col("datetime") >= start) & (F.col("datetime") < wall_clock(score_until))
    )
    indexer = StringIndexer(
        inputCols=CATEGORICAL,
        outputCols=[f"{c}_ix" for c in CATEGORICAL],
        handleInvalid="keep",
        stringOrderType="frequencyDesc",
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in CATEGORICAL],
        outputCols=[f"{c}_oh" for c in CATEGORICAL],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}_oh" for c in CATEGORICAL] + ["reg_hour", "reg_weekday"],
        outputCol="features",
    )
    lr = LogisticRegression(labelCol="label", featuresCol="features", regParam=0.01, maxIter=50)
    model = Pipeline(stages=[indexer, encoder, assembler, lr]).fit(train)
    return model.transform(score).select(
        "user_id",
        vector_to_array("probability")[1].alias("probability"),
        "label",
    )


def weekly_revenue_forecast(transactions: DataFrame, weeks_ahead: int = 4) -> DataFrame:
    """Next weeks' revenue per transaction app from a least-squares trend on complete weeks.

    Weeks start on Monday; weeks that the history covers only in part are left
    out of the fit, and a week without sales since an app's first one counts as
    zero.  Every app's forecast starts after the last complete week of the whole
    history, also where its own sales ended earlier.  Returns one row per app and
    future week with the forecast and the number of weeks fitted; an app that is
    younger than one complete week has none.
    """
    timed = transactions.where(F.col("datetime").isNotNull())
    weekly = timed.groupBy("app_name", week_start("datetime").alias("week_start")).agg(
        F.coalesce(sum_money(DOLLARS), F.lit(0)).cast("double").alias("revenue")
    )
    bounds = timed.agg(F.min(day_of("datetime")).alias("_d0"), F.max(day_of("datetime")).alias("_d1"))
    b = bounds.first()
    if b["_d0"] is None:
        raise ValueError("no timed transactions to forecast from")
    d0, after = b["_d0"], b["_d1"] + dt.timedelta(days=1)
    first_week = F.lit(d0 + dt.timedelta(days=-d0.weekday() % 7))
    last_week = F.lit(after - dt.timedelta(days=after.weekday() + 7))
    since = weekly.groupBy("app_name").agg(F.greatest(F.min("week_start"), first_week).alias("_since"))
    every_week = since.where(F.col("_since") <= last_week).select(
        "app_name",
        F.explode(F.sequence("_since", last_week, F.expr("INTERVAL 7 DAYS"))).alias("week_start"),
        F.lit(0.0).alias("revenue"),
    )
    complete = (
        weekly.where(F.col("week_start").between(first_week, last_week))
        .unionByName(every_week)
        .groupBy("app_name", "week_start")
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn("_x", (F.datediff("week_start", F.lit(dt.date(1970, 1, 5))) / 7).cast("double"))
    )
    fit = complete.groupBy("app_name").agg(
        F.regr_slope("revenue", "_x").alias("_slope"),
        F.regr_intercept("revenue", "_x").alias("_intercept"),
        F.avg("revenue").alias("_mean"),
        F.count(F.lit(1)).alias("weeks_fitted"),
    )
    future = fit.select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(weeks_ahead))).alias("_ahead")
    ).withColumn("week_start", F.date_add(last_week, F.col("_ahead") * 7))
    x = (F.datediff("week_start", F.lit(dt.date(1970, 1, 5))) / 7).cast("double")
    trend = F.coalesce(F.col("_intercept") + F.col("_slope") * x, F.col("_mean"))
    return future.select(
        "app_name",
        "week_start",
        F.greatest(trend, F.lit(0.0)).alias("forecast_revenue"),
        "weeks_fitted",
    )


def ltv30_forecast(
    users: DataFrame, transactions: DataFrame, early_days: int = 7, horizon_days: int = 30
) -> DataFrame:
    """Forecast each payer's revenue over ``horizon_days`` from their first ``early_days`` of spending.

    Per app, the multiplier is total horizon revenue over total early revenue
    among payers whose horizon is fully observed; a payer's forecast is their
    early revenue times that multiplier.
    """
    daily = daily_user_revenue(transactions).join(users.select("user_id", "app_name"), "user_id")
    first = daily.groupBy("user_id").agg(F.min("purchase_date").alias("first_purchase_date"))
    end = daily.agg(F.max("purchase_date").alias("_end")).first()["_end"]
    age = F.datediff("purchase_date", "first_purchase_date")
    per_user = (
        daily.join(first, "user_id")
        .groupBy("user_id", "app_name", "first_purchase_date")
        .agg(
            F.coalesce(F.sum(F.when(age < early_days, F.col("revenue"))), F.lit(0)).alias("early_revenue"),
            F.coalesce(F.sum(F.when(age < horizon_days, F.col("revenue"))), F.lit(0)).alias("_horizon"),
        )
    )
    observed = F.date_add("first_purchase_date", horizon_days - 1) <= F.lit(end)
    per_user = per_user.withColumn("_observed", observed)
    multipliers = per_user.where("_observed").groupBy("app_name").agg(
        F.try_divide(F.sum("_horizon").cast("double"), F.sum("early_revenue").cast("double")).alias("_mult")
    )
    return join_null_safe(per_user, multipliers, ["app_name"], "left").select(
        "user_id",
        "app_name",
        "first_purchase_date",
        F.col("early_revenue").cast("decimal(28,2)").alias("early_revenue"),
        (F.col("early_revenue").cast("double") * F.coalesce("_mult", F.lit(1.0))).alias(
            "forecast_revenue_30d"
        ),
        F.when(F.col("_observed"), F.col("_horizon")).cast("decimal(28,2)").alias("actual_revenue_30d"),
    )


def payer_segments(users: DataFrame, transactions: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster payers by recency, frequency and revenue with k-means; segment 1 spends most."""
    per_user = transactions.where(F.col("datetime").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(sum_money(DOLLARS), F.lit(0)).alias("revenue"),
        F.max(day_of("datetime")).alias("_last"),
    )
    end = per_user.agg(F.max("_last").alias("_end")).first()["_end"]
    payers = (
        users.select("user_id")
        .join(per_user, "user_id")
        .withColumn("recency_days", F.datediff(F.lit(end), "_last"))
        .withColumn("_r", F.log1p(F.col("recency_days").cast("double")))
        .withColumn("_f", F.log1p(F.col("frequency").cast("double")))
        .withColumn("_m", F.log1p(F.greatest(F.col("revenue").cast("double"), F.lit(0.0))))
    )
    # K-means starts from sampled rows, so a fixed order makes reruns agree.
    payers = staged(payers.orderBy("user_id"), "payer_features")
    assembled = VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw").transform(payers)
    scaled = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True).fit(assembled).transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="_cluster").fit(scaled)
    clustered = model.transform(scaled)
    order = clustered.groupBy("_cluster").agg(F.avg(F.col("revenue").cast("double")).alias("_avg"))
    order = order.withColumn("segment", F.row_number().over(Window.orderBy(F.col("_avg").desc())).cast("int"))
    # One row per cluster: ``k`` rows.
    return clustered.join(order.hint("broadcast"), "_cluster").select(
        "user_id",
        F.col("recency_days").cast("int").alias("recency_days"),
        F.col("frequency").cast("bigint").alias("frequency"),
        F.col("revenue").cast("decimal(28,2)").alias("revenue"),
        "segment",
    )
