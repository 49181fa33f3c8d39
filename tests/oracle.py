"""Compare a Spark result with reference SQL run by DuckDB over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/**/*.parquet' )"
                    if os.path.isdir(path) else f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(v)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (dt.date,)):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=False), digits)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _coarse(v):
    if isinstance(v, float):
        return round(v, 3)
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(_coarse(x))) for x in row)


def _close(g, w) -> bool:
    if isinstance(g, float) and isinstance(w, float):
        return math.isclose(g, w, rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(g, tuple) and isinstance(w, tuple):
        return len(g) == len(w) and all(_close(a, b) for a, b in zip(g, w))
    if isinstance(g, (int, float)) and isinstance(w, (int, float)) and not isinstance(g, bool):
        return math.isclose(float(g), float(w), rel_tol=1e-9, abs_tol=1e-6)
    return g == w


def spark_rows(df, digits: int = 6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=_key)


def duck_rows(con, sql: str, digits: int = 6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(df, con, sql: str, digits: int = 6):
    got, want = spark_rows(df, digits), duck_rows(con, sql, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert _close(g, w), f"row {i}: {g} != {w}"
    return got
