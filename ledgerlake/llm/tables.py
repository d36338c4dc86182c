"""Intermediate tables: written to the shared work folder, so that lost executors cost no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.config import fresh_folder

#: Rows of a few numbers each up to which a table may be sent to every executor (tens of megabytes).
SMALL_ROWS = 500_000


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows, written once and read from there."""
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def broadcast_if_small(saved_table: DataFrame) -> DataFrame:
    """A broadcast hint for a saved table of narrow rows if their number is small; else as it is."""
    return F.broadcast(saved_table) if saved_table.count() <= SMALL_ROWS else saved_table
