"""Getting sales back: from lake snapshots after a loss, and from feeds that a load dropped."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.config import fresh_folder
from ledgerlake.functions.dates import catalogue_in_force
from ledgerlake.operators import cleaning as ops
from ledgerlake.plans import backfill
from ledgerlake.plans.common import feeds
from ledgerlake.plans.daily_load import stage_facts
from ledgerlake.plans.feed_load import load_feeds
from ledgerlake.schemas import CLEAN_TRANSACTIONS, TRANSACTION_COLUMNS
from ledgerlake.sources import lake
from ledgerlake.sources.tables import written
from ledgerlake.sources.warehouse import Warehouse, new_version


def restore_facts(spark: SparkSession, snapshot_root: str, warehouse_root: str | None = None) -> DataFrame:
    """Rebuild the fact table from the dated sales snapshots of a lake alone; returns its six data columns.

    The snapshots are replayed by the dates in their names into an empty warehouse,
    with the rules of the feed backfill.
    """
    sales = lake.read_all_snapshots(spark, snapshot_root, "sales", CLEAN_TRANSACTIONS)
    rows = backfill.with_fact_reasons(sales.select(*TRANSACTION_COLUMNS, "feed_date"))
    latest = backfill.latest_versions(rows.where("reason is null"), "transaction_id", TRANSACTION_COLUMNS[1:])
    target, version = Warehouse(spark, warehouse_root or fresh_folder(spark, "warehouse")), new_version()
    now = dt.datetime.now().replace(microsecond=0)
    months, _ = stage_facts(target, target.read("fact_sales"), latest, now, version)
    target.commit({"fact_sales": months}, version, None, now, {"kind": "lake_restore"})
    return target.read("fact_sales").select(*TRANSACTION_COLUMNS)


def recover_dropped_sales(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Load the sales that were dropped because that day's catalogue lacked a product which the warehouse now knows.

    Returns each recovered sale with ``action``: ``insert`` if the fact table had no
    such sale, ``update`` if the dropped record corrects one.  A dropped record that
    repeats what is stored, or that a later one replaced, gives no row.  Without a
    warehouse folder, the feeds are loaded into a fresh one first.
    """
    catalog, feed = feeds(spark, tables_dir)
    target = Warehouse(spark, warehouse_root or fresh_folder(spark, "warehouse"), tables_dir)
    if warehouse_root is None:
        load_feeds(target, catalog, feed)
    facts = target.read("fact_sales")
    known = ops.typed_transactions(feed).join(target.read("dim_products").select("product_id"), "product_id", "left_semi")
    rows = backfill.with_fact_reasons(known.select(*TRANSACTION_COLUMNS, "feed_date"))
    latest = backfill.latest_versions(rows.where("reason is null").withColumn("day", F.col("feed_date")), "transaction_id", [*TRANSACTION_COLUMNS[1:], "day"])
    listed = ops.clean_products(catalog, by_file=True).select(F.col("feed_date").alias("file"), "product_id").distinct()
    dropped = latest.withColumn("file", catalogue_in_force(F.col("day"), ops.file_dates(catalog)))
    dropped = dropped.join(listed, ["file", "product_id"], "left_anti").select(*TRANSACTION_COLUMNS).withColumn("quantity", F.col("quantity").cast("int"))

    stored = facts.select("transaction_id", F.struct(*TRANSACTION_COLUMNS[1:]).alias("stored"))
    found = dropped.join(stored, "transaction_id", "left").where(~F.struct(*TRANSACTION_COLUMNS[1:]).eqNullSafe(F.col("stored")))
    action = F.when(F.col("stored").isNull(), "insert").otherwise("update").alias("action")
    found = written(found.select(*TRANSACTION_COLUMNS, action), "recovered")
    version, now = new_version(), dt.datetime.now().replace(microsecond=0)
    months, _ = stage_facts(target, facts, found.drop("action"), now, version)
    target.commit({"fact_sales": months}, version, None, now, {"kind": "recovered_sales"})
    return found
