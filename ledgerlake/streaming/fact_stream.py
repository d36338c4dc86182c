"""The transaction feed as a stream: latest clean version per sale, and daily units.

Records are cleaned one by one as they arrive.  Spark's own streaming
aggregation keeps, per ``transaction_id``, the greatest version
``max(struct(feed_day, customer_id, product_id, quantity, price, time))``
in its checkpointed state store: the record with the latest ``feed_date``,
ties broken by the row's values, so the outcome does not depend on arrival
order.  In update mode each micro-batch emits only the sales whose latest
version changed.  There is no lateness limit: a record arriving 60 days
late is compared with the state like any other.

Each micro-batch writes, under its own batch id (so a batch replayed after a
restart overwrites its own output and nothing is lost or repeated):

* the changed sales' new latest versions, from which the fact table is the
  stored facts overwritten by each sale's last version;
* the signed change in units per sale date: +units on the new date and
  -units on the date of the version it replaces, looked up among the
  versions emitted by earlier batches for just the changed keys.  Summing
  these per date gives the daily totals, which therefore move when a
  correction changes a sale's date or units.

Records whose sale time is null after cleaning are set aside, with a
reason, by a second query on the same stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.config import fresh_folder
from ledgerlake.operators import cleaning as ops
from ledgerlake.plans.backfill import latest_by_key
from ledgerlake.schemas import TRANSACTION_COLUMNS, TRANSACTION_FEED
from ledgerlake.sources import fs
from ledgerlake.sources.tables import read_table

#: Input of one micro-batch; a larger file is one by itself.
BATCH_BYTES = 8 << 30
VALUE_COLUMNS = ["feed_day", "customer_id", "product_id", "quantity", "price", "ts_text"]
LATEST_SCHEMA = ("transaction_id string, feed_day string, customer_id string, product_id string, "
                 "quantity bigint, price double, ts_text string")


def feed_stream(spark: SparkSession, tables_dir: str, name: str = "transaction_feed", batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The feed read as a file stream, about ``batch_bytes`` per micro-batch.

    The table is ``<name>.parquet`` and every ``<name>-<number>.parquet`` in the folder, each a file or a folder of part files.
    """
    return (spark.readStream.schema(TRANSACTION_FEED).option("maxBytesPerTrigger", batch_bytes)
            .parquet(f"{tables_dir.rstrip('/')}/{name}{{.parquet,-[0-9]*.parquet}}"))


def clean_stream(stream: DataFrame) -> DataFrame:
    typed = ops.typed_transactions(stream, "drop")
    return typed.select("transaction_id", "customer_id", "product_id", "quantity", "price",
                        F.date_format("feed_date", "yyyy-MM-dd").alias("feed_day"),
                        F.col("timestamp").cast("string").alias("ts_text"), "timestamp", "feed_date")


def _version_struct(prefix: str = "") -> F.Column:
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in VALUE_COLUMNS])


def daily_deltas(updates: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """Signed units per sale date for the keys whose latest version changed.

    ``updates`` holds each changed key's new latest version; ``earlier`` the
    versions emitted by earlier micro-batches.  A key counts +units on its
    new sale date and, when it had a version before, -units on the old one.
    """
    plus = updates.select(F.to_date(F.col("ts_text").cast("timestamp_ntz")).alias("date"),
                          F.col("quantity").alias("units"), F.lit(1).alias("sales"))
    if earlier is None:
        minus = None
    else:
        keys = updates.select("transaction_id")
        prev = (earlier.join(keys, "transaction_id", "left_semi").groupBy("transaction_id")
                .agg(F.max(_version_struct()).alias("p")))
        minus = prev.select(F.to_date(F.col("p.ts_text").cast("timestamp_ntz")).alias("date"),
                            (-F.col("p.quantity")).alias("units"), F.lit(-1).alias("sales"))
    signed = plus if minus is None else plus.unionByName(minus)
    return signed.groupBy("date").agg(F.sum("units").alias("units"), F.sum("sales").alias("sales"))


def run_latest_stream(spark: SparkSession, tables_dir: str, root: str, batch_bytes: int = BATCH_BYTES) -> str:
    """Keep each sale's latest clean version with Spark's own streaming aggregation.

    ``max(struct(feed_day, values...))`` per ``transaction_id`` lives in the
    JVM state store; in update mode every micro-batch emits only the keys
    whose latest version changed.  Each batch writes those rows, and the
    signed change in units per sale date they cause, under its batch id.
    """
    cleaned = clean_stream(feed_stream(spark, tables_dir, batch_bytes=batch_bytes))
    set_aside = (cleaned.where(F.col("timestamp").isNull())
                 .select(*TRANSACTION_COLUMNS, "feed_date", F.lit("null_timestamp").alias("reason")))
    q1 = (set_aside.writeStream.format("parquet").option("path", f"{root}/set_aside")
          .option("checkpointLocation", f"{root}/checkpoints/set_aside").trigger(availableNow=True).start())
    latest = (cleaned.where(F.col("timestamp").isNotNull()).groupBy("transaction_id")
              .agg(F.max(_version_struct()).alias("v"))
              .select("transaction_id", *[F.col(f"v.{c}").alias(c) for c in VALUE_COLUMNS]))

    def write_latest(batch: DataFrame, batch_id: int):
        done = [int(n.split("=", 1)[1]) for n in fs.list_names(spark, f"{root}/latest") if n.startswith("batch_id=")]
        earlier_ids = [b for b in done if b < batch_id]
        earlier = (spark.read.schema(LATEST_SCHEMA + ", batch_id int").parquet(f"{root}/latest")
                   .where(F.col("batch_id").isin(earlier_ids)) if earlier_ids else None)
        batch.write.mode("overwrite").parquet(f"{root}/latest/batch_id={batch_id}")
        updates = spark.read.schema(LATEST_SCHEMA).parquet(f"{root}/latest/batch_id={batch_id}")
        daily_deltas(updates, earlier).write.mode("overwrite").parquet(f"{root}/daily/batch_id={batch_id}")

    q2 = (latest.writeStream.outputMode("update").foreachBatch(write_latest)
          .option("checkpointLocation", f"{root}/checkpoints/latest").trigger(availableNow=True).start())
    q1.awaitTermination()
    q2.awaitTermination()
    return root


def streaming_fact_ingest(spark: SparkSession, tables_dir: str, work_root: str | None = None,
                          batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The stored facts kept current with each sale's latest clean streamed version."""
    root = run_latest_stream(spark, tables_dir, work_root or fresh_folder(spark, "fact_stream"), batch_bytes)
    stored = read_table(spark, tables_dir, "wh_fact_sales").withColumn("quantity", F.col("quantity").cast("bigint"))
    if not fs.list_names(spark, f"{root}/latest"):
        return stored.select(*TRANSACTION_COLUMNS)
    updates = spark.read.schema(LATEST_SCHEMA + ", batch_id int").parquet(f"{root}/latest")
    # Emitted versions only grow, so a key's update of the last batch is its latest version.
    accepted = updates.select("transaction_id", "customer_id", "product_id", "quantity", "price",
                              F.col("ts_text").cast("timestamp_ntz").alias("timestamp"),
                              F.col("batch_id").alias("feed_date"))
    out = latest_by_key(stored, accepted, "transaction_id", TRANSACTION_COLUMNS[1:])
    return out.select(*TRANSACTION_COLUMNS)


def streaming_daily_quantity(spark: SparkSession, tables_dir: str, work_root: str | None = None,
                             batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Units per sale date over the streamed feed, each sale at its latest version."""
    root = run_latest_stream(spark, tables_dir, work_root or fresh_folder(spark, "fact_stream"), batch_bytes)
    if not fs.list_names(spark, f"{root}/daily"):
        return spark.createDataFrame([], "date date, total_quantity bigint")
    deltas = spark.read.schema("date date, units bigint, sales bigint, batch_id int").parquet(f"{root}/daily")
    totals = deltas.groupBy("date").agg(F.sum("units").alias("total_quantity"), F.sum("sales").alias("_sales"))
    return totals.where(F.col("_sales") > 0).select("date", F.col("total_quantity").cast("bigint")).orderBy("date")
