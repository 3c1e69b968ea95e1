"""Helpers that compare Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

RAW_TABLES = (
    "txn_lines",
    "card_links",
    "calendar_days",
    "week_overrides",
    "outlets",
    "products",
    "price_families",
    "cost_weeks",
)


def duck_connection(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v.quantize(decimal.Decimal("0.0001"))
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalize_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duck_rows(con, sql: str, columns: list[str]):
    rel = con.sql(sql)
    cols = rel.columns
    idx = [cols.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def spark_rows(df, columns: list[str]):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def diff(spark_df, con, sql: str, columns: list[str] | None = None, limit: int = 5) -> str:
    """Empty string when equal as multisets; else a short description of the difference."""
    columns = columns or spark_df.columns
    a = normalize_rows(spark_rows(spark_df, columns))
    b = normalize_rows(duck_rows(con, sql, columns))
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (
        f"spark {sum(a.values())} rows, duckdb {sum(b.values())} rows\n"
        f"only in spark: {only_a}\nonly in duckdb: {only_b}"
    )
