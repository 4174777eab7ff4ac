"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "race_sessions", "lap_times", "weather", "car_samples", "pit_requests",
    "undercut_requests", "race_states", "agent_replies", "model_runs",
]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_frame(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        v = datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df[cols].itertuples(index=False, name=None)]


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b) and all(
            _close(x, y, tol) for x, y in zip(a, b)
        )
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return str(a) == str(b)


def assert_same(spark_df, sql: str, folder: str, key: list[str] | None = None, tol: float = 1e-9):
    """Assert the Spark result equals the DuckDB result as multisets of rows."""
    got = spark_df.toPandas()
    exp = duckdb_frame(sql, folder)
    cols = list(got.columns)
    assert sorted(cols) == sorted(exp.columns), f"columns differ: {cols} vs {list(exp.columns)}"
    assert len(got) == len(exp), f"row counts differ: spark {len(got)} vs sql {len(exp)}"
    key = key or cols
    g = sorted(rows_of(got, cols), key=lambda r: tuple((x is None, str(x)) for x in (r[cols.index(k)] for k in key)) + tuple((x is None, str(x)) for x in r))
    e = sorted(rows_of(exp, cols), key=lambda r: tuple((x is None, str(x)) for x in (r[cols.index(k)] for k in key)) + tuple((x is None, str(x)) for x in r))
    bad = [(a, b) for a, b in zip(g, e) if not all(_close(x, y, tol) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} rows differ, first: spark={bad[0][0]} sql={bad[0][1]} cols={cols}"
