"""Helpers comparing Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import datetime
import decimal
import glob
import os

import duckdb


def duckdb_over(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table under ``base_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(base_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize(value, digits: int = 9):
    """Make a value comparable across engines: round floats, tuple-ize lists."""
    if isinstance(value, float):
        return round(value, digits) + 0.0
    if isinstance(value, decimal.Decimal):
        return normalize(float(value), digits)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v, digits) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normalize(v, digits) for v in value)
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value
    return value


def rows_of_spark(df, digits: int = 9):
    return sorted((normalize(tuple(r), digits) for r in df.collect()), key=repr)


def rows_of_duckdb(con, sql: str, digits: int = 9):
    return sorted((normalize(tuple(r), digits) for r in con.execute(sql).fetchall()), key=repr)


def assert_same_rows(df, con, sql: str, digits: int = 9):
    got = rows_of_spark(df, digits)
    want = rows_of_duckdb(con, sql, digits)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs duckdb {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"first difference at sorted row {i}:\n spark  {g}\n duckdb {w}"
