"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def sql_rows(con, sql: str):
    rel = con.sql(sql)
    return rel.columns, [tuple(norm(v) for v in row) for row in rel.fetchall()]


def spark_rows(df, columns):
    return [tuple(norm(row[c]) for c in columns) for row in df.select(*columns).collect()]


def difference(df, con, sql: str, limit: int = 5):
    """None when equal as multisets, else a short description of the difference."""
    columns, expected = sql_rows(con, sql)
    got = spark_rows(df, columns)
    e, g = Counter(expected), Counter(got)
    if e == g:
        return None
    missing = list((e - g).elements())[:limit]
    extra = list((g - e).elements())[:limit]
    return (f"{len(expected)} expected rows, {len(got)} returned; "
            f"missing {missing}; unexpected {extra}")
