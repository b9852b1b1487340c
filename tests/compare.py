"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("enrollment_raw", "enrollment_store", "extract_files", "extract_lines", "venue_capacity")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, rel_tol: float):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if rel_tol:
            return float(f"{v:.{max(1, int(-math.log10(rel_tol)))}g}")
        return v
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, rel_tol) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalise(rows, rel_tol: float = 0.0) -> list[tuple]:
    return sorted((tuple(_norm(v, rel_tol) for v in r) for r in rows), key=_key)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, data_dir: str, sql: str, rel_tol: float = 0.0) -> None:
    """Same columns and the same multiset of rows (doubles to ``rel_tol`` digits)."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(data_dir, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    assert len(s_rows) == len(d_rows), f"row counts differ: {len(s_rows)} vs {len(d_rows)}"
    a, b = normalise(s_rows, rel_tol), normalise(d_rows, rel_tol)
    if a != b:
        diffs = [(x, y) for x, y in zip(a, b) if x != y][:5]
        raise AssertionError(f"rows differ, first differences: {diffs}")
