"""Comparing a Spark result with the same query in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` over the folder's tables, as Python values."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value, digits: int):
    if value is None or value is pd.NaT:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, digits)
    if isinstance(value, pd.Timestamp):
        if value is pd.NaT:
            return None
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if hasattr(value, "tolist") and not isinstance(value, str):
        value = value.tolist()
    if isinstance(value, decimal.Decimal):
        return int(value) if value == int(value) else round(float(value), digits)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return int(value)
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(value, "item"):
        return _norm(value.item(), digits)
    return value


def _sorted(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda r: tuple((v is None, repr(type(v)), v if v is not None else 0)
                                            for v in r))


def rows_of(rows: list[tuple], digits: int = 6) -> list[tuple]:
    out = []
    for rec in rows:
        out.append(tuple(_norm(v, digits) for v in rec))
    return _sorted(out)


def spark_rows(df, digits: int = 6) -> list[tuple]:
    out = []
    for row in df.collect():
        out.append(tuple(_norm(v, digits) for v in row))
    return _sorted(out)


def assert_matches_sql(df, data_dir: str, sql: str, digits: int = 6) -> None:
    """The Spark DataFrame holds exactly the rows of ``sql`` (as a multiset, any order)."""
    columns, expected = duckdb_rows(data_dir, sql)
    assert columns == df.columns, (columns, df.columns)
    got = spark_rows(df, digits)
    want = rows_of(expected, digits)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert a == b, (a, b)
