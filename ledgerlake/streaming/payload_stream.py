"""Channel uploads as a stream: quarantine bad uploads, ingest clean rows.

Each micro-batch parses its uploads once, keeps every upload that is not a
valid JSON array unchanged in the quarantine (with its reason) for a later
resend, and writes the clean, typed rows of the valid ones.  Outputs are
written per batch id, so a batch replayed after a restart overwrites its
own output; the checkpoint records which uploads were already read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.config import fresh_folder
from ledgerlake.plans.payloads import INGEST_COLUMNS, clean_payload_rows
from ledgerlake.schemas import TRANSACTION_PAYLOADS
from ledgerlake.sources import fs, payloads

INGEST_SCHEMA = ("payload_id bigint, channel string, feed_date date, transaction_id string, customer_id string, "
                 "product_id string, quantity bigint, price double, timestamp timestamp_ntz")


def payload_stream(spark: SparkSession, tables_dir: str, batch_bytes: int = 1 << 30) -> DataFrame:
    """The uploads read as a file stream: ``transaction_payloads.parquet`` and every ``transaction_payloads-<number>.parquet``, each a file or a folder of part files."""
    return (spark.readStream.schema(TRANSACTION_PAYLOADS).option("maxBytesPerTrigger", batch_bytes)
            .parquet(f"{tables_dir.rstrip('/')}/transaction_payloads{{.parquet,-[0-9]*.parquet}}"))


def run_payload_stream(spark: SparkSession, tables_dir: str, root: str) -> str:
    def ingest_batch(batch: DataFrame, batch_id: int):
        parsed = payloads.with_parsed(batch).persist()
        try:
            payloads.payload_quarantine(parsed, parsed=True, keep_payload=True) \
                .write.mode("overwrite").parquet(f"{root}/quarantine/batch_id={batch_id}")
            clean_payload_rows(payloads.json_array_scan(parsed, parsed=True)) \
                .write.mode("overwrite").parquet(f"{root}/rows/batch_id={batch_id}")
        finally:
            parsed.unpersist()

    query = (payload_stream(spark, tables_dir).writeStream.foreachBatch(ingest_batch)
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return root


def payload_ingest_stream(spark: SparkSession, tables_dir: str, work_root: str | None = None) -> DataFrame:
    """Typed, clean transaction rows of all valid uploads, read as a stream."""
    root = run_payload_stream(spark, tables_dir, work_root or fresh_folder(spark, "payload_stream"))
    if not fs.list_names(spark, f"{root}/rows"):
        return spark.createDataFrame([], INGEST_SCHEMA)
    return spark.read.schema(INGEST_SCHEMA + ", batch_id int").parquet(f"{root}/rows") \
        .select(*INGEST_COLUMNS).distinct()


def quarantined_uploads(spark: SparkSession, work_root: str) -> DataFrame:
    """Uploads kept aside by the stream, unchanged, with the reason."""
    return spark.read.parquet(f"{work_root}/quarantine")
