"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb

TABLES = (
    "facilities", "timecards", "bonus_awards", "facility_bonuses", "shifts", "case_log", "claims",
    "claim_events", "remit_messages",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):  # a struct, which DuckDB gives as a dict
        v = v.asDict()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 6):.6f}"))
        elif isinstance(v, int) and not isinstance(v, bool):
            out.append((1, f"{float(v):.6f}"))
        else:
            out.append((2, repr(v)))
    return tuple(out)


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b and a.time() == dt.time(0)
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return b.date() == a and b.time() == dt.time(0)
    return a == b


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str, tol: float = 1e-6) -> None:
    """Equal as multisets of rows, columns matched by name, floats within ``tol``."""
    cols = spark_df.columns
    rel = con.sql(sql)
    duck_cols = rel.columns
    missing = [c for c in cols if c not in duck_cols]
    assert not missing, f"SQL lacks columns {missing}"
    expected = [tuple(_norm(r[duck_cols.index(c)]) for c in cols) for r in rel.fetchall()]
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    got.sort(key=_sort_key)
    expected.sort(key=_sort_key)
    for i, (g, e) in enumerate(zip(got, expected)):
        assert _close(g, e, tol), f"row {i} differs:\n spark {g}\n duck  {e}"
