"""Compare a Spark DataFrame with the rows of a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["theft_reports", "report_lines", "brand_origins", "model_patterns", "theft_updates",
          "document_records"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each input table registered as a view, times in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), digits)
    return v


def rows_of_spark(df, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in df.collect())


def rows_of_sql(con, sql: str, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall())


def diff(df, con, sql: str, digits: int = 6) -> str:
    """Empty string when equal as multisets of rows, else a short description."""
    a, b = rows_of_spark(df, digits), rows_of_sql(con, sql, digits)
    if a == b:
        return ""
    only_a, only_b = a - b, b - a
    return (f"spark rows={sum(a.values())} sql rows={sum(b.values())}; "
            f"only spark: {list(only_a.items())[:3]}; only sql: {list(only_b.items())[:3]}")
