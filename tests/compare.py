"""Multiset comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("repo_manifest", "commits", "commit_files", "methods", "token_lines")


def norm(value):
    if value is None:
        return None
    if isinstance(value, float | np.floating):
        x = float(value)
        if math.isnan(x):
            return None
        if math.isinf(x):
            return x
        return float(f"{x:.9g}")
    if isinstance(value, np.integer):
        return int(value)
    if isinstance(value, bool | np.bool_):
        return bool(value)
    if isinstance(value, pd.Timestamp | dt.datetime):
        ts = pd.Timestamp(value)
        if ts.tzinfo is None:
            ts = ts.tz_localize("UTC")
        return ts.tz_convert("UTC").isoformat()
    if isinstance(value, list | tuple | np.ndarray):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if value is pd.NA or value is pd.NaT:
        return None
    return value


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def duckdb_rows(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def spark_rows(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns)


def compare(df, tables_dir: str, sql: str) -> tuple[bool, str]:
    """(equal, message) for a Spark DataFrame against the reference query."""
    expected = duckdb_rows(tables_dir, sql)
    actual = spark_rows(df)
    cols = list(expected.columns)
    if sorted(cols) != sorted(actual.columns):
        return False, f"columns differ: {sorted(actual.columns)} vs {sorted(cols)}"
    a, e = rows_of(actual, cols), rows_of(expected, cols)
    if a == e:
        return True, f"{len(a)} rows"
    sa, se = set(a), set(e)
    return False, f"{len(a)} vs {len(e)} rows; only spark {list(sa - se)[:2]}; only reference {list(se - sa)[:2]}"
