"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb

TABLES = ("restaurant_sales", "menu", "loyalty_members", "site_users", "web_events",
          "page_hierarchy", "event_identifier", "campaign_identifier")


def duck_connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def compare(spark_df, sql: str, data_dir: str) -> tuple[list, list]:
    """Return (spark_rows, duck_rows), both normalised and sorted."""
    got = normalize(tuple(r) for r in spark_df.collect())
    con = duck_connect(data_dir)
    want = normalize(con.execute(sql).fetchall())
    con.close()
    return got, want


def diff_summary(got: list, want: list, limit: int = 5) -> str:
    gs, ws = set(got), set(want)
    only_got = [r for r in got if r not in ws][:limit]
    only_want = [r for r in want if r not in gs][:limit]
    return (f"spark rows={len(got)} duckdb rows={len(want)}\n"
            f"only in spark: {only_got}\nonly in duckdb: {only_want}")
