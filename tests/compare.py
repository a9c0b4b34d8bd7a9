"""Helpers that run reference SQL in DuckDB and compare it with a Spark result."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "isoformat") and getattr(v, "tzinfo", None) is not None:
        return v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    if v is pd.NA:
        return None
    try:
        import numpy as np

        if isinstance(v, np.generic):
            return _norm(v.item())
    except ImportError:
        pass
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def same_rows(spark_df, sql: str, root: str, rel: float = 1e-9, check_columns: bool = True) -> None:
    """Assert the Spark result and the DuckDB result hold the same multiset of rows."""
    got_pd = spark_df.toPandas()
    want_pd = duck(root).execute(sql).df()
    if check_columns:
        assert list(got_pd.columns) == list(want_pd.columns), (list(got_pd.columns), list(want_pd.columns))
    got = sorted(rows_of(got_pd), key=_sort_key)
    want = sorted(rows_of(want_pd), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, (float, int)) and b is not None:
                assert math.isclose(a, float(b), rel_tol=rel, abs_tol=1e-9), (g, w)
            else:
                assert a == b, (g, w)
