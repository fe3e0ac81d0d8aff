"""Comparing a job's rows with DuckDB running its reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from chargepulse.plans import queries, streams
from chargepulse.plans.reference_sql import reference_sql

TABLES = ("recharge_messages", "province_lines", "log_files", "offset_commits", "kv_totals")


def duck(data_dir: str):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{p}'")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(v)
    return v


def canonical(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def job(name: str):
    return getattr(queries, name, None) or getattr(streams, name)


def compare(spark, data_dir: str, name: str, sql: str | None = None):
    rel = duck(data_dir).sql(sql or reference_sql(name))
    expected = canonical(rel.fetchall())
    got = canonical(job(name)(spark, data_dir).select(*rel.columns).collect())
    return expected, got
