"""Daily USD exchange rates from landed responses of a rate service.

A response body is ``{"rates": {"YYYY-MM-DD": {"EUR": 0.91, ...}, ...}}``
with rates in units of the currency per US dollar.  Responses are parsed as
VARIANTs so a cut-off body or an error response is set aside instead of
failing the read, and so JSON ``null`` or text rates are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gameledger.functions.dates import day_of
from gameledger.sources.json_lines import one_json_value

DAY_TEXT = r"^\d{4}-\d{2}-\d{2}\z"


RESPONSE_FILES = T.StructType(
    [
        T.StructField("body", T.StringType()),
        T.StructField("response_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
    ]
)


def read_landed_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Rate responses landed as files, one response per file, in the shape the rate jobs take.

    A file holds a response body as it came and lies in folders that state what else
    is known of the response:
    ``response_id=<id>/requested_at=<YYYY-MM-DD HH:MM:SS>/status=<HTTP status>/<any name>``
    (colons as ``%3A``, as Spark names such folders).
    Each file is read as one record, so a body may run over several lines.  An
    empty file gives an empty body, which the jobs take as unusable.
    """
    return spark.read.schema(RESPONSE_FILES).text(folder, wholetext=True)


def _rates_object(payloads: DataFrame) -> DataFrame:
    v = one_json_value(F.col("body"))
    return payloads.select(
        *[c for c in payloads.columns if c != "body"],
        F.try_variant_get(v, "$.rates", "map<string,variant>").alias("rates"),
    ).withColumn(
        "usable",
        (F.col("status") == 200)
        & F.col("rates").isNotNull()
        & F.forall(
            F.map_entries("rates"),
            lambda e: F.coalesce(
                e["key"].rlike(DAY_TEXT) & F.schema_of_variant(e["value"]).startswith("OBJECT"), F.lit(False)
            ),
        ),
    )


def rate_days(payloads: DataFrame) -> DataFrame:
    """One row per (usable response, day key): the day and its currency object."""
    return (
        _rates_object(payloads)
        .where("usable")
        .select(
            "response_id",
            "requested_at",
            F.explode("rates").alias("day_key", "day_value"),
        )
        .select(
            "response_id",
            "requested_at",
            F.when(F.col("day_key").rlike(DAY_TEXT), F.try_to_date("day_key", "yyyy-MM-dd")).alias(
                "rate_date"
            ),
            F.try_variant_get("day_value", "$", "map<string,variant>").alias("currencies"),
        )
    )


def rate_candidates(payloads: DataFrame) -> DataFrame:
    """Every (response, day, currency) with a non-null numeric rate."""
    exploded = (
        rate_days(payloads)
        .where(F.col("rate_date").isNotNull())
        .select(
            "response_id",
            "requested_at",
            "rate_date",
            F.explode("currencies").alias("currency", "rate_value"),
        )
    )
    t = F.schema_of_variant("rate_value")
    numeric = t.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | t.startswith(
        "DECIMAL"
    )
    return exploded.where(numeric).select(
        "response_id",
        "requested_at",
        "rate_date",
        "currency",
        F.variant_get("rate_value", "$", "double").alias("rate"),
    )


def _newest_first():
    return F.struct("requested_at", "response_id")


def daily_rates(payloads: DataFrame) -> DataFrame:
    """One rate per (rate_date, currency): the newest response wins.

    Newest means the latest ``requested_at``, then the larger
    ``response_id``.  Currency codes are kept exactly as given.
    """
    return (
        rate_candidates(payloads)
        .groupBy("rate_date", "currency")
        .agg(F.max_by("rate", _newest_first()).alias("rate"))
    )


def rate_revisions(payloads: DataFrame) -> DataFrame:
    """(day, currency) pairs on which usable responses disagree, with the kept rate."""
    return (
        rate_candidates(payloads)
        .groupBy("rate_date", "currency")
        .agg(
            F.count("*").alias("responses"),
            F.count_distinct("rate").alias("_rates"),
            F.min("rate").alias("min_rate"),
            F.max("rate").alias("max_rate"),
            F.max_by("rate", _newest_first()).alias("kept_rate"),
        )
        .where(F.col("_rates") >= 2)
        .drop("_rates")
    )


def rate_payload_status(payloads: DataFrame) -> DataFrame:
    """Per response: usable or not, how many days and pairs, and its day range."""
    parsed = _rates_object(payloads)
    days = F.map_keys("rates")
    dates = F.transform(days, lambda k: F.try_to_date(k, "yyyy-MM-dd"))

    def pair_count(values):
        per_day = F.transform(
            values,
            lambda dv: F.coalesce(
                F.size(
                    F.filter(
                        F.map_values(F.try_variant_get(dv, "$", "map<string,variant>")),
                        lambda r: F.schema_of_variant(r).isin(
                            "TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE"
                        )
                        | F.schema_of_variant(r).startswith("DECIMAL"),
                    )
                ),
                F.lit(0),
            ),
        )
        return F.aggregate(per_day, F.lit(0).cast("bigint"), lambda acc, x: acc + x)

    usable = F.col("usable")
    first_day = F.array_min(dates)
    last_day = F.array_max(dates)
    return parsed.select(
        "response_id",
        "status",
        usable.alias("usable"),
        F.when(usable, F.size(days).cast("bigint")).otherwise(F.lit(0).cast("bigint")).alias("days"),
        F.when(usable, pair_count(F.map_values("rates")))
        .otherwise(F.lit(0).cast("bigint"))
        .alias("pairs"),
        F.when(usable, first_day).alias("first_day"),
        F.when(usable, last_day).alias("last_day"),
        F.when(
            usable,
            F.forall(
                dates,
                lambda d: d.isNotNull() & d.between(F.col("start_date"), F.col("end_date")),
            ),
        )
        .otherwise(F.lit(True))
        .alias("in_range"),
    )


def purchase_date_span(purchases: DataFrame) -> DataFrame:
    """First and last calendar day of the purchase log as ISO text; one row.

    The job fails when no purchase has a time, since no rate range follows.
    """
    span = purchases.agg(
        F.min("datetime").alias("first"), F.max("datetime").alias("last")
    )
    fail = F.raise_error(F.lit("purchase log has no datetime; cannot bound the rate refresh"))
    return span.select(
        F.when(F.col("first").isNull(), fail)
        .otherwise(F.date_format(day_of("first"), "yyyy-MM-dd"))
        .alias("first_day"),
        F.date_format(day_of("last"), "yyyy-MM-dd").alias("last_day"),
    )
