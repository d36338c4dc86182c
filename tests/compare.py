"""Comparing Spark results with reference SQL run by DuckDB, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

TABLES = ["catalog_feed", "transaction_feed", "transaction_payloads", "wh_products", "wh_customers",
          "wh_fact_sales", "report_ranges"]


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def canon(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if math.isinf(value):
            return "inf" if value > 0 else "-inf"
        return float(f"{value:.12g}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "as_integer_ratio") and not isinstance(value, (int, bool)):
        return canon(float(value))
    return value


def rows_of(df: DataFrame):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df: DataFrame, tables_dir: str, sql: str, ordered: bool = False):
    s_cols, s_rows = rows_of(spark_df)
    d_cols, d_rows = duckdb_rows(tables_dir, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    s = [tuple(canon(v) for v in r) for r in s_rows]
    d = [tuple(canon(v) for v in r) for r in d_rows]
    if ordered:
        assert s == d
        return
    cs, cd = Counter(s), Counter(d)
    only_s = list((cs - cd).elements())[:5]
    only_d = list((cd - cs).elements())[:5]
    assert cs == cd, f"{len(s)} vs {len(d)} rows; only in Spark: {only_s}; only in SQL: {only_d}"
