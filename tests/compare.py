"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["tickets", "products", "ticket_labels", "ticket_replies", "meeting_docs", "calendar_events",
          "contacts", "meeting_log", "draft_replies"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(x) for x in r) for r in res.fetchall()]


def assert_same(df, con, sql, label=""):
    cols, expected = rows_of_duck(con, sql)
    assert list(df.columns) == cols, f"{label}: columns {df.columns} != {cols}"
    got = rows_of_spark(df)
    key = lambda r: tuple((x is None, repr(x)) for x in r)
    got_sorted, exp_sorted = sorted(got, key=key), sorted(expected, key=key)
    if got_sorted != exp_sorted:
        missing = [r for r in exp_sorted if r not in got_sorted][:3]
        extra = [r for r in got_sorted if r not in exp_sorted][:3]
        raise AssertionError(f"{label}: {len(got)} rows vs {len(expected)} expected; missing {missing}; extra {extra}")
