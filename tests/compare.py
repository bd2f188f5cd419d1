"""Comparing Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["cost_centers", "vendor_accounts", "contracts", "employees", "software_licenses",
          "hardware_assets", "license_usage_log", "invoices", "invoice_feed",
          "license_assignments", "exchange_rates"]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else float(f"{v:.9g}"))
    if isinstance(v, Decimal):
        return ("n", v.normalize() if v != 0 else Decimal(0))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("n", Decimal(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    return ("v", v)


def _key(row):
    return tuple((k, 0, "") if x is None else (k, 1, str(x)) for k, x in row)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def run_sql(con, sql: str):
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def assert_same(spark_df, con, sql: str, label: str = ""):
    cols, expected = run_sql(con, sql)
    assert spark_df.columns == cols, f"{label}: columns {spark_df.columns} != {cols}"
    got = normalized(tuple(r) for r in spark_df.collect())
    want = normalized(expected)
    assert len(got) == len(want), f"{label}: {len(got)} rows, reference has {len(want)}"
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, f"{label}: {len(diffs)} differing rows, first {diffs[:3]}"
