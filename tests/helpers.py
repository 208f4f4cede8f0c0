"""Comparing Spark results with DuckDB statements as multisets of rows."""

from __future__ import annotations

import math
import numbers

import duckdb
import pandas as pd

TABLES = ("audiobooks", "purchases", "purchase_dump", "daily_rates", "rate_payloads", "value_fixes")


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.sql(sql).to_arrow_table().to_pandas(types_mapper=pd.ArrowDtype)


def spark_frame(df) -> pd.DataFrame:
    return df.toArrow().to_pandas(types_mapper=pd.ArrowDtype)


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return ("0null",)
    if isinstance(v, bool):
        return ("4bool", v)
    if isinstance(v, numbers.Number):
        f = float(v)
        return ("0nan",) if math.isnan(f) else ("1num", f)
    if hasattr(v, "isoformat"):
        return ("2time", pd.Timestamp(v).isoformat())
    return ("3", str(v))


def _key(row):
    return repr(tuple((t[0], round(t[1], 4)) if t[0] == "1num" else t for t in row))


def rows(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(v) for v in rec) for rec in df.astype(object).itertuples(index=False, name=None)]
    return sorted(out, key=_key)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, rel_tol: float = 1e-9) -> None:
    assert list(got.columns) == list(expected.columns)
    a, b = rows(got), rows(expected)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if u[0] == "1num" and v[0] == "1num":
                assert math.isclose(u[1], v[1], rel_tol=rel_tol, abs_tol=1e-9), (x, y)
            else:
                assert u == v, (x, y)
