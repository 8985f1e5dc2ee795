"""Comparing a Spark result with a DuckDB reference statement."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb

TABLES = [
    "trip_records",
    "trip_csv_lines",
    "extract_rows",
    "model_runs",
    "model_artifacts",
    "scoring_requests",
    "sms_messages",
    "stored_extracts",
    "trip_versions",
]


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables (``sf0.01``, ``odd``...)."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(tables_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, rel_tol):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, rel_tol) for x in v)
    return v


def _key(row):
    def one(x):
        if isinstance(x, float):
            return (False, "num", f"{x:.6g}")
        return (x is None, type(x).__name__, str(x))

    return tuple(one(x) for x in row)


def _close(a, b, rel_tol):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel_tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel_tol, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, sql: str, tables_dir: str, rel_tol: float = 1e-9):
    """The Spark DataFrame holds the same multiset of rows as the statement."""
    cols, expected = duckdb_rows(sql, tables_dir)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (
        spark_df.columns,
        cols,
    )
    got = [tuple(_norm(v, rel_tol) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v, rel_tol) for v in r) for r in expected]
    assert len(got) == len(exp), (len(got), len(exp))
    got.sort(key=_key)
    exp.sort(key=_key)
    for g, e in zip(got, exp):
        assert _close(g, e, rel_tol), (g, e)
