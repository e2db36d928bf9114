"""Compare a Spark result with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb

def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path).removesuffix(".parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "**", "*.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "is_integer") and not isinstance(v, int):  # Decimal
        return round(float(v), digits)
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df, digits: int = 9):
    return [tuple(_norm(x, digits) for x in r) for r in df.collect()]


def rows_of_sql(con, sql: str, digits: int = 9):
    return [tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall()]


def assert_same(spark_df, sql: str, tables_dir: str, ordered: bool = False, digits: int = 9):
    got = rows_of_spark(spark_df, digits)
    want = rows_of_sql(duck(tables_dir), sql, digits)
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"\n got  {a}\n want {b}"
    return got
