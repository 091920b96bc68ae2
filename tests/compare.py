"""Compare a Spark result with the same question answered by SQL in DuckDB."""

from __future__ import annotations

import glob
import math
import os
from datetime import date, datetime

import duckdb


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v + 0.0
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def _sort_part(x, digits: int):
    if isinstance(x, float):
        return (False, "num", round(x, digits))
    if isinstance(x, int) and not isinstance(x, bool):
        return (False, "num", float(x))
    if isinstance(x, tuple):
        return (x is None, "tuple", tuple(_sort_part(y, digits) for y in x))
    return (x is None, str(type(x)), str(x))


def normalise(rows, digits: int = 6):
    normed = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(normed, key=lambda r: tuple(_sort_part(x, digits) for x in r))


def assert_same(spark_df, sql: str, data_dir: str, digits: int = 6) -> None:
    """Spark and DuckDB give the same multiset of rows (floats rounded to ``digits``)."""
    s_cols = spark_df.columns
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_cols, d_rows = duckdb_rows(sql, data_dir)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    left, right = normalise(s_rows, digits), normalise(d_rows, digits)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    for a, b in zip(left, right):
        assert _close(a, b), f"rows differ:\n spark {a}\n sql   {b}"


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, (float, int)):
        return math.isclose(a, float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(b, float) and isinstance(a, int):
        return math.isclose(float(a), b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
