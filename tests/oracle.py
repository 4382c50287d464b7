"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(f"{tables}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None).isoformat() if v.tzinfo else v.isoformat()
    if hasattr(v, "isoformat"):
        try:
            return pd.Timestamp(v).tz_localize(None).isoformat() if getattr(v, "tzinfo", None) else pd.Timestamp(v).isoformat()
        except (ValueError, TypeError):
            return v.isoformat()
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, str)):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm(x) for x in seq)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, float) is False and isinstance(v, bool) is False and isinstance(v, int):
        return v
    return v


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    rows = rel.fetchall()
    return cols, sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same(df, con, sql: str) -> None:
    cols, expected = rows_of_duck(con, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = rows_of_spark(df)
    assert len(got) == len(expected), (len(got), len(expected))
    diffs = [(g, e) for g, e in zip(got, expected) if g != e]
    assert not diffs, diffs[:3]
