"""Queries over channel uploads: scan, quarantine and clean ingest (batch form).

The streaming form of the ingest is in :mod:`ledgerlake.streaming.payload_stream`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import cleaning as ops
from ledgerlake.schemas import TRANSACTION_COLUMNS
from ledgerlake.sources import payloads
from ledgerlake.sources.tables import read_table

INGEST_COLUMNS = ["payload_id", "channel", "feed_date"] + TRANSACTION_COLUMNS


def json_array_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects of the valid uploads, one row each, fields as text."""
    rows = payloads.json_array_scan(read_table(spark, tables_dir, "transaction_payloads"))
    return rows.select("payload_id", "position", *TRANSACTION_COLUMNS)


def payload_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads that are not a single JSON array, with the reason."""
    return payloads.payload_quarantine(read_table(spark, tables_dir, "transaction_payloads"))


def clean_payload_rows(rows: DataFrame) -> DataFrame:
    """Clean scanned upload objects as transaction records (bad quantities dropped)."""
    typed = ops.clean_transactions(rows, "drop", by_day=False, extra_keys=["payload_id", "channel", "feed_date"])
    return typed.select(*INGEST_COLUMNS).distinct()


def payload_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, clean transaction rows from all valid uploads (batch form)."""
    rows = payloads.json_array_scan(read_table(spark, tables_dir, "transaction_payloads"))
    return clean_payload_rows(rows)
