"""Compare a Spark DataFrame with a DuckDB query over the same tables, as
multisets of rows, with a relative tolerance for floating-point columns."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

LOGS = ("status_log", "info_log", "weather_log", "feed_responses")


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LOGS:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, f"{round(v, 6):.6f}")
    return (1, repr(v))


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(tables_dir: str, sql: str):
    con = duck(tables_dir)
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()], \
        [d[0] for d in con.description]


def assert_same_rows(df, tables_dir: str, sql: str, rel: float = 1e-9):
    got = rows_of_spark(df)
    want, names = rows_of_sql(tables_dir, sql)
    assert list(df.columns) == names, (df.columns, names)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    got.sort(key=lambda r: [_key(v) for v in r])
    want.sort(key=lambda r: [_key(v) for v in r])
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_close(a, b, rel) for a, b in zip(g, w)), (g, w)
