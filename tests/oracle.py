"""Run a job's expected-result SQL in DuckDB and compare its rows with the Spark result."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = [
    "register_log",
    "purchase_log",
    "rate_payloads",
    "log_lines",
    "player_dim",
    "payment_fact",
    "clean_register_log",
    "clean_purchase_log",
    "clean_log_lines",
]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (Decimal, float)):
        return round(float(v), 6)
    if isinstance(v, int):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalised(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_df, base_dir: str, sql: str, limit: int = 5) -> list[str]:
    """Differences between the Spark rows and the SQL rows, as readable lines (empty when equal)."""
    cols, expected = duckdb_rows(base_dir, sql)
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        return [f"columns differ: sql {cols} vs spark {spark_df.columns}"]
    got = normalised(spark_df.collect())
    want = normalised(expected)
    out = []
    for row, n in (got - want).items():
        out.append(f"extra in spark x{n}: {row}")
        if len(out) >= limit:
            break
    for row, n in (want - got).items():
        out.append(f"missing in spark x{n}: {row}")
        if len(out) >= 2 * limit:
            break
    return out
