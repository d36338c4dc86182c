"""Loading the uploads of other sales channels together with the daily feed, and what each channel sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.config import fresh_folder
from ledgerlake.operators import metrics
from ledgerlake.plans.common import feeds
from ledgerlake.plans.feed_load import load_feeds
from ledgerlake.schemas import TRANSACTION_COLUMNS
from ledgerlake.sources import payloads
from ledgerlake.sources.tables import read_table, written
from ledgerlake.sources.warehouse import Warehouse, new_version

#: Channels of the records of the daily feed, and of facts that no record of this load replaced.
FEED, STORED = "feed", "stored"


def channel_sales(facts: DataFrame, merged: DataFrame) -> DataFrame:
    """``channel, month, sales, customers, units, revenue`` of the facts.

    ``merged`` has one version of a sale for each day.  A fact belongs to the channel of
    its last one, to the first name if several sent it that day.  Sums leave out nulls and infinite prices.
    """
    owners = merged.groupBy("transaction_id").agg(F.max_by(F.array_min("senders"), "feed_date").alias("channel"))
    facts = facts.select("transaction_id", "customer_id", "quantity", "price", F.trunc("timestamp", "month").alias("month"))
    owned = facts.join(owners, "transaction_id", "left").withColumn("channel", F.coalesce("channel", F.lit(STORED)))
    # One row for each customer first, which counts them without another pass.
    each = (owned.groupBy("channel", "month", "customer_id")
            .agg(F.count("*").alias("sales"), F.sum("quantity").alias("units"), *metrics.exact_sum_parts(metrics.finite())))
    total = each.groupBy("channel", "month").agg(F.sum("sales").alias("sales"), F.count("customer_id").alias("customers"),
                                                 F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"), *metrics.merge_sum_parts())
    return total.select("channel", "month", "sales", "customers", "units", F.coalesce(metrics.exact_total(), F.lit(0.0)).alias("revenue"))


def load_channels(target: Warehouse, catalog: DataFrame, feed: DataFrame, uploads: DataFrame) -> DataFrame:
    """Load the feed and all uploads into ``target`` with one commit; returns :func:`channel_sales`.

    A day's batch holds the records of all channels.  Below the warehouse, ``quarantine``
    keeps uploads that can't be read, and ``set_aside`` the records that were not merged,
    with channel, day and reason.
    """
    parsed = written(payloads.with_parsed(uploads), "uploads")
    columns = [*TRANSACTION_COLUMNS, "feed_date", "channel"]
    records = (feed.withColumn("channel", F.lit(FEED)).select(*columns)
               .unionByName(payloads.json_array_scan(parsed, parsed=True).select(*columns)))
    _, sales = load_feeds(target, catalog, records, "channel_load", keep_rows=True, sender="channel")
    version = new_version()
    payloads.payload_quarantine(parsed, parsed=True, keep_payload=True).write.parquet(f"{target.root}/quarantine/{version}")
    aside = sales.where("reason is not null").withColumn("channel", F.explode_outer("senders"))
    aside.select(*TRANSACTION_COLUMNS, "channel", "feed_date", "reason").write.parquet(f"{target.root}/set_aside/{version}")
    return channel_sales(target.read("fact_sales"), sales.where("reason is null"))


def channel_sales_load(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Load feed and uploads on top of the stored tables; sales of each channel and month."""
    target = Warehouse(spark, warehouse_root or fresh_folder(spark, "warehouse"), tables_dir)
    return load_channels(target, *feeds(spark, tables_dir), read_table(spark, tables_dir, "transaction_payloads"))
