"""Comparison of results with DuckDB over the same tables."""

from __future__ import annotations

import math
import os
from datetime import date

import duckdb
import pandas as pd

TABLES = ["movies", "ratings", "readings", "telemetry_events", "device_events"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    """Run DuckDB SQL over the input tables of ``data_dir`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if isinstance(v, date):
        return pd.Timestamp(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, dict, bytes, bytearray)) and pd.isna(x)) else x) for x in rec))
    return out


def sort_key(row: tuple):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, ordered: bool = False) -> None:
    """Equal as multisets of rows (or as sequences when ``ordered``), floats to 9 places."""
    assert list(actual.columns) == list(expected.columns)
    a, e = rows(actual), rows(expected)
    if not ordered:
        a, e = sorted(a, key=sort_key), sorted(e, key=sort_key)
    assert len(a) == len(e)
    for x, y in zip(a, e):
        assert x == y, f"{x} != {y}"
