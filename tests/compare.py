"""Compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = (
    "bronze_customers", "bronze_orders", "order_line_versions", "profile_updates",
    "customer_change_feed", "customer_deletions", "events", "lineitem", "orders", "customer",
)
VOLATILE = {"_ingested_at"}


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df, columns):
    return Counter(tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(row[i]) for i in idx) for row in rel.fetchall())


def compare(df, con, sql, ignore=VOLATILE):
    """Return (ok, message) comparing the common, non-volatile columns."""
    ref_cols = con.sql(sql).columns
    columns = [c for c in df.columns if c in ref_cols and c not in ignore]
    missing = [c for c in ref_cols if c not in df.columns]
    got, want = spark_rows(df, columns), duck_rows(con, sql, columns)
    if missing:
        return False, f"columns missing from result: {missing}"
    if got == want:
        return True, f"{sum(want.values())} rows equal"
    extra, lost = got - want, want - got
    return False, (f"{sum(got.values())} vs {sum(want.values())} rows; "
                   f"unexpected {list(extra.items())[:3]}; missing {list(lost.items())[:3]}")
