"""Comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = ("demand_history", "demand_requests", "demand_outcomes", "extract_lines")


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con.sql(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if str(out[c].dtype).startswith("datetime64"):
            out[c] = pd.to_datetime(out[c], utc=True).dt.tz_convert(None).astype("datetime64[us]").astype("int64")
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Equal row multisets: same columns in order, doubles equal to ``rel``, nulls equal."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, b = _normalise(actual), _normalise(expected)
    assert a.shape == b.shape, (a.shape, b.shape)
    key = list(a.columns)
    a = a.sort_values(key, na_position="first").reset_index(drop=True)
    b = b.sort_values(key, na_position="first").reset_index(drop=True)
    for c in key:
        x, y = a[c], b[c]
        if x.dtype.kind == "f" or y.dtype.kind == "f":
            xs, ys = x.astype(float).to_numpy(), y.astype(float).to_numpy()
            ok = np.isclose(xs, ys, rtol=rel, atol=rel, equal_nan=True)
            assert ok.all(), f"{c}: {a[~ok].head(3)} vs {b[~ok].head(3)}"
        else:
            xs = x.astype(object).where(x.notna(), None).astype(str).to_numpy()
            ys = y.astype(object).where(y.notna(), None).astype(str).to_numpy()
            ok = xs == ys
            assert ok.all(), f"{c}: {a[~ok].head(3)} vs {b[~ok].head(3)}"
