"""Comparison of a Spark result with an expected pandas frame or DuckDB SQL."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

from barsmith.sources.tables import LANDED


def run_sql(root: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every landed table of ``root`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in LANDED:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{root}/{name}.parquet'")
    return con.sql(sql).df()


def _normalize(pdf: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    pdf = pdf.copy()
    for c in pdf.columns:
        if str(pdf[c].dtype).startswith("datetime"):
            s = pdf[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            pdf[c] = s.astype("datetime64[us]")
    return pdf.sort_values(keys, kind="mergesort").reset_index(drop=True)


def _missing(x) -> bool:
    if x is None or x is pd.NaT:
        return True
    if isinstance(x, float) and math.isnan(x):
        return True
    try:
        return bool(pd.isna(x))
    except (TypeError, ValueError):
        return False


def _same(x, y, tol: float) -> bool:
    if _missing(x) and _missing(y):
        return True
    if _missing(x) or _missing(y):
        return False
    if isinstance(x, float) or isinstance(y, float):
        try:
            return abs(float(x) - float(y)) <= tol * max(1.0, abs(float(y)))
        except (TypeError, ValueError):
            return False
    return x == y


def diff_frames(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str], tol: float = 1e-9) -> list[str]:
    """Describe every difference between two frames after ordering both by ``keys``."""
    problems: list[str] = []
    if list(actual.columns) != list(expected.columns):
        problems.append(f"columns {list(actual.columns)} != {list(expected.columns)}")
        return problems
    if len(actual) != len(expected):
        problems.append(f"rows {len(actual)} != {len(expected)}")
        return problems
    a = _normalize(actual, keys)
    b = _normalize(expected, keys)
    for c in a.columns:
        for i, (x, y) in enumerate(zip(a[c].tolist(), b[c].tolist())):
            if not _same(x, y, tol):
                problems.append(f"{c} row {i} key {a.loc[i, keys].tolist()}: {x!r} != {y!r}")
                if len(problems) > 10:
                    return problems
    return problems


def assert_matches(sdf, expected: pd.DataFrame, keys: list[str], tol: float = 1e-9) -> None:
    problems = diff_frames(sdf.toPandas(), expected, keys, tol)
    assert not problems, "\n".join(problems)
