"""Shared pieces of the query plans: reading inputs and default parameters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.tables import read_table
from ledgerlake.sources.warehouse import SEED_NAMES, Warehouse


def as_date(value) -> dt.date | None:
    if value is None or (isinstance(value, dt.date) and not isinstance(value, dt.datetime)):
        return value
    if isinstance(value, dt.datetime):
        return value.date()
    return dt.date.fromisoformat(str(value)[:10])


def latest_feed_date(spark: SparkSession, tables_dir: str) -> dt.date | None:
    """Default run date: the most recent day of the transaction feed."""
    return read_table(spark, tables_dir, "transaction_feed").agg(F.max("feed_date")).first()[0]


def resolve_run(spark: SparkSession, tables_dir: str, run_date=None, run_time=None) -> tuple[dt.date, dt.datetime]:
    """Run date (default: latest feed day) and run time (default: midnight ending that day)."""
    day = as_date(run_date) or latest_feed_date(spark, tables_dir)
    if day is None:
        day = dt.date(1970, 1, 1)
    if run_time is None:
        run_time = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
    elif isinstance(run_time, str):
        run_time = dt.datetime.fromisoformat(run_time)
    return day, run_time


def feeds(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "catalog_feed"), read_table(spark, tables_dir, "transaction_feed")


def stored(spark: SparkSession, tables_dir: str, name: str, warehouse_root: str | None = None) -> DataFrame:
    """A stored warehouse table (``wh_products``, ...), or what loads have committed for it under ``warehouse_root``."""
    if warehouse_root is None:
        return read_table(spark, tables_dir, name)
    table = next(t for t, seed in SEED_NAMES.items() if seed == name)
    return Warehouse(spark, warehouse_root, tables_dir).read(table)


def warehouse(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Products, customers and facts, as in :func:`stored`."""
    return tuple(stored(spark, tables_dir, name, warehouse_root) for name in SEED_NAMES.values())
