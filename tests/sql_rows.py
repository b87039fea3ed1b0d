"""Comparison of Spark results with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

TABLES = ("ga_hits", "ga_sessions", "landing_files", "prediction_log", "model_features")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str = "sf0.001") -> str:
    return os.path.join(data_root(), name)


def norm(v):
    """Comparable form of a value from Spark or DuckDB."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return norm(tuple(v))
    return v


def duck(sql: str, root: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def assert_same_rows(df, sql: str, root: str):
    """The Spark frame and the SQL result hold the same rows (as multisets) and column names."""
    names, expected = duck(sql, root)
    assert list(df.columns) == names, (df.columns, names)
    got = sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)
    want = sorted((tuple(norm(x) for x in r) for r in expected), key=repr)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
