"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as _dt
import math
import os

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = ("visits", "customers", "app_events", "kb_files", "kb_files_before",
          "questions", "api_requests",
          "documents", "benchmark", "embeddings")


def _norm(value):
    if isinstance(value, Row):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return value
    if isinstance(value, _dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat(sep=" ")
    if isinstance(value, _dt.date):
        return value.isoformat()
    return value


def _coarse(value):
    """A sort key that rounding noise in floats cannot reorder."""
    if isinstance(value, tuple):
        return tuple(_coarse(v) for v in value)
    if isinstance(value, float):
        return f"{value:.6g}"
    return value


def rows_key(rows) -> list[tuple]:
    normalized = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(normalized, key=lambda r: repr(_coarse(r)))


def close(a, b) -> bool:
    """Equal, with floats equal to a relative 1e-9 (summation order may differ)."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(df: DataFrame, tables_dir: str, sql: str) -> None:
    cols, expected = duckdb_rows(tables_dir, sql)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    got = rows_key(df.collect())
    want = rows_key(expected)
    assert len(got) == len(want), f"{len(got)} rows != {len(want)}"
    for g, w in zip(got, want):
        assert close(g, w), f"first difference:\n spark  {g!r}\n duckdb {w!r}"
