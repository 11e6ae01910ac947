"""Multiset comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

INPUT_TABLES = ["places", "region_grid", "weather_docs", "api_responses", "hourly_docs",
                "mobility_reports"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each input table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return v + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def _coarse(v):
    if isinstance(v, float):
        return round(v, 2)
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, float) and isinstance(b, int) or isinstance(a, int) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=0.0)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _close_multisets(left: list, right: list) -> bool:
    """Rows left over after exact matching pair up within float tolerance."""
    if len(left) != len(right):
        return False
    def key(row):
        return repr(_coarse(row))

    return all(_close(a, b) for a, b in zip(sorted(left, key=key), sorted(right, key=key)))


def spark_rows(df, skip: tuple[str, ...] = ()):
    cols = [c for c in df.columns if c not in skip]
    return cols, [tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def duck_rows(con, sql: str, skip: tuple[str, ...] = ()):
    rel = con.sql(sql)
    names = rel.columns
    keep = [i for i, c in enumerate(names) if c not in skip]
    rows = rel.fetchall()
    return [names[i] for i in keep], [tuple(norm(r[i]) for i in keep) for r in rows]


def assert_same(df, con, sql: str, skip: tuple[str, ...] = ()) -> int:
    """Assert the Spark frame equals the SQL result as a multiset; return rows."""
    s_cols, s_rows = spark_rows(df, skip)
    d_cols, d_rows = duck_rows(con, sql, skip)
    assert s_cols == d_cols, (s_cols, d_cols)
    cs, cd = Counter(s_rows), Counter(d_rows)
    if cs != cd and not _close_multisets(list((cs - cd).elements()),
                                         list((cd - cs).elements())):
        only_s = list((cs - cd).elements())[:5]
        only_d = list((cd - cs).elements())[:5]
        raise AssertionError(f"{len(s_rows)} spark rows vs {len(d_rows)} sql rows;"
                             f"\n spark only: {only_s}\n sql only: {only_d}")
    return len(s_rows)
