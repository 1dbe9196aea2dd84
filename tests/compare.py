"""Comparison of Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

import duckdb
import pandas as pd


def duckdb_frame(sql: str, data_dir: str, tables: Sequence[str]) -> pd.DataFrame:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetch_df()


def _canon(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0):
        return tuple(_canon(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if hasattr(v, "item"):
        return _canon(v.item())
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    cols = list(pdf.columns)
    return [tuple(_canon(r[c]) for c in cols) for r in pdf.to_dict("records")]


def _sort_key(row):
    return tuple((0, "") if v is None else (1, v if not isinstance(v, float) else round(v, 4)) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(
    actual: pd.DataFrame,
    expected: pd.DataFrame,
    key: Sequence[str] | None = None,
    ordered: bool = False,
    rel: float = 1e-9,
) -> None:
    """Same columns and, up to float rounding, the same multiset (or sequence) of rows."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, e = rows_of(actual), rows_of(expected)
    assert len(a) == len(e), f"{len(a)} rows vs {len(e)} expected"
    if not ordered:
        if key:
            idx = [list(actual.columns).index(k) for k in key]
            a.sort(key=lambda r: _sort_key([r[i] for i in idx]))
            e.sort(key=lambda r: _sort_key([r[i] for i in idx]))
        else:
            a.sort(key=_sort_key)
            e.sort(key=_sort_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert _close(x, y, rel), f"row {i}: {x} != {y}"
