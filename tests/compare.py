"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
from pyspark.sql import DataFrame


def _norm(value):
    if value is None:
        return None
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return float(value)
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, dt.datetime):
        return value.date() if value.time() == dt.time(0) else value
    return value


def _sort_key(row):
    return tuple((v is None, "" if v is None else (round(v, 4) if isinstance(v, float) else str(v))) for v in row)


def _close(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(result: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, rel: float = 1e-6) -> int:
    """Rows of ``result`` equal rows of ``sql`` (column order by name, any row order)."""
    cols = result.columns
    got = [tuple(_norm(v) for v in r) for r in result.collect()]
    rel_ = con.execute(sql)
    names = [d[0] for d in rel_.description]
    missing = [c for c in cols if c not in names]
    assert not missing, f"oracle lacks columns {missing}"
    idx = [names.index(c) for c in cols]
    want = [tuple(_norm(r[i]) for i in idx) for r in rel_.fetchall()]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got.sort(key=_sort_key)
    want.sort(key=_sort_key)
    for g, w in zip(got, want):
        for c, a, b in zip(cols, g, w):
            assert _close(a, b, rel=rel), f"column {c}: {a!r} != {b!r}\n got {g}\nwant {w}"
    return len(got)
