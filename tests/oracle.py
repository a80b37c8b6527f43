"""Compare a Spark query with its SQL statement run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from meterwise.schemas import ADDITIONS, TABLES


def duckdb_rows(location: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in (*TABLES, *ADDITIONS):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{location}/{name}.parquet')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return columns, cursor.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return ("num", str(value.normalize()) if value != 0 else "0")
    if isinstance(value, float):
        return ("float", round(value, 6)) if not math.isnan(value) else ("float", "nan")
    if isinstance(value, int):
        return ("num", str(decimal.Decimal(value).normalize()) if value != 0 else "0")
    if isinstance(value, dt.datetime):
        return ("ts", value.replace(tzinfo=None).isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    return value


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def compare(spark_df, location: str, sql: str) -> tuple[bool, str]:
    """Equal column names and equal multisets of rows; returns (ok, explanation)."""
    got_cols = spark_df.columns
    rows = [tuple(r) for r in spark_df.collect()]
    want_cols, want = duckdb_rows(location, sql)
    if list(got_cols) != list(want_cols):
        return False, f"columns differ: spark {got_cols} sql {want_cols}"
    g, w = normalized(rows), normalized(want)
    if g == w:
        return True, f"{len(rows)} rows equal"
    extra = list((g - w).elements())[:5]
    missing = list((w - g).elements())[:5]
    return False, f"spark {len(rows)} rows, sql {len(want)}; only in spark {extra}; only in sql {missing}"
