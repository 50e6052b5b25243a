"""Helpers to compare a Spark result with an expected result."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

PROJECT_TABLES = ("charge_sites", "tick_clock", "zone_info", "zone_readings", "charge_sessions", "tariff_runs",
                  "advice_replies")


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table of ``data_dir`` as a view, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and any(isinstance(v, (list, tuple, np.ndarray)) for v in s):
            out[c] = s.map(lambda v: None if not isinstance(v, (list, tuple, np.ndarray))
                           else tuple(None if _is_missing(x) else x for x in v))
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    """Equal as multisets of rows (repeated rows must repeat equally often)."""
    cols = list(expected.columns)
    a = _normalize(actual[cols]).astype(object).where(lambda d: d.notna(), None)
    e = _normalize(expected[cols]).astype(object).where(lambda d: d.notna(), None)
    ca = a.value_counts(dropna=False).rename("n").reset_index()
    ce = e.value_counts(dropna=False).rename("n").reset_index()
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    assert_frames_match(ca, ce, cols)


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str],
                        rel: float = 1e-6, abs_tol: float = 1e-9, columns: list[str] | None = None) -> None:
    """Same key set and, per key, equal values (floats within tolerance)."""
    cols = columns or list(expected.columns)
    a = _normalize(actual[cols]).sort_values(keys).reset_index(drop=True)
    e = _normalize(expected[cols]).sort_values(keys).reset_index(drop=True)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    dup = a.duplicated(keys).sum()
    assert dup == 0, f"{dup} duplicate keys"
    merged = a.merge(e, on=keys, how="outer", suffixes=("", "__ref"), indicator=True)
    missing = merged[merged["_merge"] != "both"]
    assert missing.empty, f"keys differ:\n{missing[keys + ['_merge']].head()}"
    for c in cols:
        if c in keys:
            continue
        x, y = merged[c], merged[c + "__ref"]
        bad = []
        for i, (u, v) in enumerate(zip(x, y)):
            if _equal(u, v, rel, abs_tol):
                continue
            bad.append(i)
        assert not bad, (f"column {c}: {len(bad)} mismatches, e.g.\n"
                         f"{merged.loc[bad[:5], keys + [c, c + '__ref']]}")


def _is_missing(v) -> bool:
    return v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v))


def _equal(u, v, rel, abs_tol) -> bool:
    if isinstance(u, tuple) and isinstance(v, tuple):
        return len(u) == len(v) and all(_equal(a, b, rel, abs_tol) for a, b in zip(u, v))
    if _is_missing(u) or _is_missing(v):
        return _is_missing(u) and _is_missing(v)
    if isinstance(u, (float, np.floating)) or isinstance(v, (float, np.floating)):
        try:
            return math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    if isinstance(u, (bool, np.bool_)) or isinstance(v, (bool, np.bool_)):
        return bool(u) == bool(v)
    if isinstance(u, (int, np.integer)) and isinstance(v, (int, np.integer)):
        return int(u) == int(v)
    return u == v
