"""Comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["playlist_pages", "playlist_registry", "feature_responses", "stored_objects", "object_events"]


def duckdb_rows(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (list, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (int, float)) or hasattr(v, "dtype"):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        ts = pd.Timestamp(v)
        return ts.date().isoformat() if ts == ts.normalize() else ts.isoformat()
    return v


def as_multiset(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    df = df[columns].astype(object).where(df[columns].notna(), None)
    rows = [tuple(_norm(v) for v in row) for row in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, sql: str, root: str, rel_tol: float = 1e-9) -> None:
    got = spark_df.toPandas()
    want = duckdb_rows(sql, root)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    a = as_multiset(got, list(got.columns))
    b = as_multiset(want, list(got.columns))
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=1e-6, abs_tol=2e-6), (x, y)
            else:
                assert u == v, (x, y)
