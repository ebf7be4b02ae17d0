"""Compare a Spark job's result with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "programmes", "country_names", "project_records", "org_records", "topic_records",
    "vocab_records", "legal_records", "link_records", "json_members", "target_projects",
    "load_attempts",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_equal(spark_rows, duck_rows):
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    if a == b:
        return True, ""
    diff_a = [r for r in a if r not in set(b)][:3]
    diff_b = [r for r in b if r not in set(a)][:3]
    return False, f"spark {len(a)} rows, sql {len(b)} rows; only spark: {diff_a}; only sql: {diff_b}"


def compare(spark, job, sql: str, data_dir: str):
    df = job(spark, data_dir)
    cols = df.columns
    spark_rows = [tuple(r) for r in df.collect()]
    con = duck(data_dir)
    res = con.execute(sql)
    duck_cols = [d[0] for d in res.description]
    duck_rows = res.fetchall()
    if [c.lower() for c in duck_cols] != [c.lower() for c in cols]:
        return False, f"columns differ: spark {cols} sql {duck_cols}"
    return rows_equal(spark_rows, duck_rows)
