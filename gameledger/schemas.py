"""Declared schemas, column orders, widths and keys of every table."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
"""Stored money: dollars and local amounts, rounded to cents."""

SUM_MONEY = T.DecimalType(28, 2)
"""Exact sums of stored money."""

# Fields of one registration log line, in log order.
REGISTRATION_FIELDS = [
    "client_mobile_device",
    "client_mobile_os",
    "datetime",
    "ip_country",
    "platform",
    "user_id",
    "version",
    "app_code",
    "app_name",
]

# Fields of one purchase log line, in log order.
PURCHASE_FIELDS = [
    "datetime",
    "game_basic_level",
    "ip_country",
    "order_amount_gross",
    "order_payment_provider",
    "order_transaction_id",
    "platform",
    "user_id",
    "version",
    "app_code",
    "app_name",
    "currency",
]

# Purchase fields that identify a line apart from its amount; identical lines merge.
PURCHASE_KEY_FIELDS = [c for c in PURCHASE_FIELDS if c != "order_amount_gross"]

# Column order of the user table.
USER_COLUMNS = [
    "user_id",
    "client_mobile_device",
    "client_mobile_os",
    "datetime",
    "ip_country",
    "platform",
    "version",
    "app_code",
    "app_name",
]

# Column order of the transaction table.
TRANSACTION_COLUMNS = [
    "datetime",
    "game_basic_level",
    "ip_country",
    "order_amount_gross",
    "order_amount_gross_dollar",
    "order_payment_provider",
    "order_transaction_id",
    "platform",
    "user_id",
    "version",
    "app_code",
    "app_name",
    "currency",
]

# Declared widths of the warehouse text columns, in characters.
WIDTHS = {
    "client_mobile_device": 64,
    "client_mobile_os": 64,
    "ip_country": 2,
    "platform": 8,
    "user_id": 64,
    "version": 32,
    "app_code": 10,
    "app_name": 64,
    "order_payment_provider": 16,
    "order_transaction_id": 255,
    "currency": 10,
}

_TYPES = {
    "index": T.LongType(),
    "client_mobile_device": T.StringType(),
    "client_mobile_os": T.StringType(),
    "datetime": T.TimestampNTZType(),
    "ip_country": T.StringType(),
    "platform": T.StringType(),
    "user_id": T.StringType(),
    "version": T.StringType(),
    "app_code": T.StringType(),
    "app_name": T.StringType(),
    "game_basic_level": T.ShortType(),
    "order_amount_gross": T.DoubleType(),
    "order_payment_provider": T.StringType(),
    "order_transaction_id": T.StringType(),
    "currency": T.StringType(),
    "order_amount_gross_dollar": MONEY,
}


def _struct(columns: list[str], overrides: dict | None = None) -> T.StructType:
    overrides = overrides or {}
    return T.StructType(
        [T.StructField(c, overrides.get(c, _TYPES[c]), True) for c in columns]
    )


RAW_REGISTRATIONS = _struct(["index"] + REGISTRATION_FIELDS)
RAW_PURCHASES = _struct(["index"] + PURCHASE_FIELDS)
STAGED_USERS = _struct(REGISTRATION_FIELDS)
USERS = _struct(USER_COLUMNS)
TRANSACTIONS = _struct(TRANSACTION_COLUMNS, {"order_amount_gross": MONEY})

RATE_PAYLOADS = T.StructType(
    [
        T.StructField("response_id", T.LongType(), True),
        T.StructField("requested_at", T.TimestampNTZType(), True),
        T.StructField("base", T.StringType(), True),
        T.StructField("start_date", T.DateType(), True),
        T.StructField("end_date", T.DateType(), True),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

FX_RATES = T.StructType(
    [
        T.StructField("rate_date", T.DateType(), True),
        T.StructField("currency", T.StringType(), True),
        T.StructField("rate", T.DoubleType(), True),
    ]
)

LOG_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# Names of the landed logs, as the first folder of a log file name.
REGISTRATION_LOG = "log_user_register"
PURCHASE_LOG = "log_monetization_transaction"

TABLE_SCHEMAS = {
    "register_log": RAW_REGISTRATIONS,
    "purchase_log": RAW_PURCHASES,
    "rate_payloads": RATE_PAYLOADS,
    "log_lines": LOG_LINES,
    "player_dim": USERS,
    "payment_fact": TRANSACTIONS,
    "clean_register_log": RAW_REGISTRATIONS,
    "clean_purchase_log": RAW_PURCHASES,
    "clean_log_lines": LOG_LINES,
}
