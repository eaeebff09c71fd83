"""Run reference SQL in DuckDB and compare it with a Spark result, order-insensitively."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import duckdb

RAW_TABLES = ("customers", "subscription_plans", "customer_subscriptions", "usage_records", "billing_records",
              "support_tickets", "network_quality", "change_log", "business_events")


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, Decimal):
        return ("n", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", str(Decimal(v).normalize()) if v != 0 else "0")
    if v is None:
        return ("z",)
    return ("s", str(v))


def normalized(rows):
    return sorted(tuple(_norm(x) for x in r) for r in rows)


def compare(spark_df, folder: str, sql: str):
    cols, expected = duckdb_rows(folder, sql)
    got = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    e, g = normalized(expected), normalized(got)
    if e != g:
        missing = [r for r in e if r not in set(g)][:5]
        extra = [r for r in g if r not in set(e)][:5]
        raise AssertionError(f"{len(e)} expected vs {len(g)} rows; missing {missing}; extra {extra}")
