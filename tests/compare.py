"""Order-insensitive comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

TABLES = [
    "outbreak_daily", "vaccination_daily", "property_sales", "refund_records",
    "call_records", "recording_listing", "archive_listing", "weather_obs",
]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` run by DuckDB over views named after the tables."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def canon(v):
    """A comparable form of one value: NULL and NaN kept apart, floats to 9 digits."""
    if v is None:
        return "<NULL>"
    if isinstance(v, float) and math.isnan(v):
        return "<NaN>"
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, int):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        if float(v).is_integer() and abs(float(v)) < 2**53:
            return int(v)
        return float(f"{float(v):.9g}")
    if isinstance(v, (datetime.datetime, datetime.date)):
        return v.isoformat() if isinstance(v, datetime.datetime) else datetime.datetime(v.year, v.month, v.day).isoformat()
    return str(v)


def row_keys(rows) -> list[str]:
    return sorted("|".join(str(canon(v)) for v in row) for row in rows)


def differences(spark_df, folder: str, sql: str) -> list[str]:
    """Problems found comparing a Spark DataFrame with SQL; empty when they agree."""
    cols = list(spark_df.columns)
    got = [tuple(r) for r in spark_df.collect()]
    want_cols, want = duckdb_rows(folder, sql)
    problems = []
    if want_cols != cols:
        problems.append(f"columns {cols} != {want_cols}")
        return problems
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    a, b = row_keys(got), row_keys(want)
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    if diff:
        problems.append(f"{len(diff)} differing rows, first: {diff[0]}")
    return problems
