"""Compare a Spark result with DuckDB SQL over the same stored tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = (
    "churn_profiles",
    "sales_ledger",
    "upload_files",
    "upload_lines",
    "cleaning_plans",
    "column_actions",
)


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same(spark_df, con, sql: str):
    got = normalized([tuple(r) for r in spark_df.collect()])
    want = normalized(con.sql(sql).fetchall())
    assert len(got) == len(want), f"{len(got)} rows against {len(want)}"
    cols = spark_df.columns
    for g, w in zip(got, want):
        assert g == w, f"columns {cols}\n spark {g}\n duckdb {w}"
