"""Comparison of a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = ["session_events", "score_log", "model_effects", "event_feed"]


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con.execute(sql).df()


def _norm(s: pd.Series) -> pd.Series:
    if pd.api.types.is_datetime64_any_dtype(s):
        return pd.to_datetime(s, utc=True)
    return s


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str], rtol: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = actual.sort_values(keys, na_position="first").reset_index(drop=True)
    b = expected[actual.columns].sort_values(keys, na_position="first").reset_index(drop=True)
    for c in a.columns:
        x, y = _norm(a[c]), _norm(b[c])
        if pd.api.types.is_datetime64_any_dtype(x) or pd.api.types.is_datetime64_any_dtype(y):
            x, y = pd.to_datetime(x, utc=True), pd.to_datetime(y, utc=True)
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xf, yf = x.astype(float), y.astype(float)
            ok = np.isclose(xf, yf, rtol=rtol, atol=1e-9) | (xf.isna() & yf.isna())
        else:
            ok = (x.astype(object) == y.astype(object)) | (x.isna() & y.isna())
        bad = ~np.asarray(ok, dtype=bool)
        assert not bad.any(), f"column {c}: {int(bad.sum())} mismatches, e.g.\n{pd.DataFrame({'spark': x[bad], 'sql': y[bad]}).head()}"


def assert_matches_sql(df, folder: str, sql: str, keys: list[str], rtol: float = 1e-9) -> None:
    assert_frames_match(df.toPandas(), duck(folder, sql), keys, rtol)
