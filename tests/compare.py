"""Compare a Spark result with the same question answered by DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from commitlake.sources.exports import export_path

EXPORTS = ["repos", "commits", "file_changes", "file_lines", "ref_updates"]


def duckdb_rows(sql: str, data_dir: str, tables=EXPORTS) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{export_path(data_dir, t)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def assert_same_rows(df: DataFrame, sql: str, data_dir: str) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, data_dir)
    assert s_cols == d_cols, (s_cols, d_cols)
    left, right = normalized(s_rows), normalized(d_rows)
    assert len(left) == len(right), (len(left), len(right))
    for a, b in zip(left, right):
        assert a == b, (a, b)
