"""Helpers shared by the tests: table folders and engine-neutral result comparison."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math
import os

import duckdb

QUOTE_TABLES = ["quote_history", "quote_batches", "raw_quotes", "quote_responses", "fetch_requests"]


def data_dir(scale: str) -> str:
    """Folder of one scale's tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in QUOTE_TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{files}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        d = v - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return ("ts", (d.days * 86400 + d.seconds) * 1_000_000 + d.microseconds)
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("num", float(v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("num", "nan")
        return ("num", round(v, 6))
    if isinstance(v, int):
        return ("num", float(v))
    return ("str", str(v))


def normalized(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(tables_dir: str, sql: str):
    return duck(tables_dir).execute(sql).fetchall()


def diff(got, expected, limit: int = 5) -> str:
    g, e = normalized(got), normalized(expected)
    extra = list((g - e).elements())[:limit]
    missing = list((e - g).elements())[:limit]
    return (f"got {sum(g.values())} rows, expected {sum(e.values())}; "
            f"unexpected {extra}; missing {missing}")


def same_rows(got, expected) -> bool:
    return normalized(got) == normalized(expected)
