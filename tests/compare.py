"""Row-set comparison between a Spark DataFrame and a DuckDB query."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bool, int, str, dt.date)) or v is None:
        return v
    if hasattr(v, "__float__"):
        return float(v)
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(v)) if not isinstance(v, float) else (2, "")
                 for v in row)


def _close(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df: DataFrame, con, sql: str, tol: float = 1e-6, columns=None):
    cols = columns or df.columns
    got = [tuple(_norm(v) for v in r) for r in df.select(*cols).collect()]
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in cols]
    want = [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got.sort(key=_sort_key)
    want.sort(key=_sort_key)
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w, tol)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
