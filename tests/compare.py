"""Compare a Spark DataFrame with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

INPUT_TABLES = ["readings", "load_runs", "feed_pages", "source_day_counts", "state_updates", "table_files", "backfill_requests", "source_requests", "source_responses"]


def duckdb_over(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_duckdb(con, sql: str, columns: list[str]) -> Counter:
    rel = con.sql(sql)
    out = rel.select(*[f'"{c}"' for c in columns]).fetchall()
    return Counter(tuple(_norm(v) for v in r) for r in out)


def diff(spark_rows: Counter, duck_rows: Counter, limit: int = 3) -> str | None:
    if spark_rows == duck_rows:
        return None
    extra = list((spark_rows - duck_rows).items())[:limit]
    missing = list((duck_rows - spark_rows).items())[:limit]
    return (
        f"spark {sum(spark_rows.values())} rows, duckdb {sum(duck_rows.values())} rows; "
        f"only in spark: {extra}; only in duckdb: {missing}"
    )
