"""Loading whole feeds into the warehouse, from tables or from delivered files.

All catalogue files and all transaction files are merged as if they had been
loaded one by one in date order: each key ends with its version from the latest
file that was accepted (see :mod:`ledgerlake.plans.backfill`).  Stored rows keep
their other columns, such as customer names and audit times.  The three tables
appear together, with one commit.

:func:`file_account` says what became of the rows of every file.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.config import fresh_folder
from ledgerlake.operators import cleaning as ops
from ledgerlake.operators import merge as merge_ops
from ledgerlake.plans import backfill
from ledgerlake.plans.daily_load import stage_facts
from ledgerlake.schemas import PRODUCT_COLUMNS, TRANSACTION_COLUMNS
from ledgerlake.sources.files import read_delivery
from ledgerlake.sources.tables import written
from ledgerlake.sources.warehouse import Warehouse, new_version

ACCOUNT = ["records", "rejected", "clean_rows", "unmatched", "set_aside", "inserted", "updated"]


def load_feeds(target: Warehouse, catalog: DataFrame, feed: DataFrame, kind: str = "feed_load",
               keep_rows: bool = False, sender: str | None = None, unmatched: bool = False) -> tuple[DataFrame, DataFrame]:
    """Merge all catalogue and transaction files into ``target`` with one commit.

    Returns the clean rows of the catalogue and of the sales, each with its
    ``feed_date`` and the ``reason`` it was set aside for, null if it was merged.
    ``keep_rows`` writes the sales rows once for callers that read them again, beside
    the stored facts of their keys (see :func:`ledgerlake.operators.merge.beside_stored`), so
    that neither the merge nor :func:`file_account` moves them again; else
    they go straight into the merge.  ``sender`` names the column of ``feed`` that
    tells who sent a record; the sales rows then have ``senders``.  ``unmatched`` keeps
    the sales of unknown products among the rows.  New rows get midnight after the last
    transaction file as their creation time.
    """
    days = ops.file_dates(feed)
    run_time = dt.datetime.combine((days[-1] if days else dt.date(1970, 1, 1)) + dt.timedelta(days=1), dt.time())
    current, version = target.read_all(), new_version()
    facts = current["fact_sales"].withColumn("quantity", F.col("quantity").cast("bigint"))
    by_month = target.parts("fact_sales") is not None
    products = backfill.product_replay_rows(catalog)
    products = written(merge_ops.beside_stored(products, current["dim_products"], "product_id") if keep_rows else products, "product_rows")
    sales = backfill.fact_replay_rows(catalog, feed, products=products, sender=sender, unmatched=unmatched)
    if keep_rows:
        sales = merge_ops.beside_stored(sales, facts, "transaction_id", every=not by_month)
    if keep_rows or by_month:  # a table kept by month is merged in two passes over the batch
        sales = written(sales, "sale_rows")
    latest = backfill.latest_versions(products.where("reason is null"), "product_id", PRODUCT_COLUMNS[1:])
    customers = ops.customer_dimension(ops.clean_transactions(feed))
    staged = target.stage({"dim_products": merge_ops.upsert(current["dim_products"], latest, "product_id", run_time),
                           "dim_customers": merge_ops.insert_if_absent(current["dim_customers"], customers, "customer_id", run_time)}, version)
    if keep_rows and not by_month:
        merged = merge_ops.upsert_beside_stored(sales, facts, "transaction_id", run_time, TRANSACTION_COLUMNS[1:])
        staged["fact_sales"], _ = target.stage_by_month("fact_sales", merged, version, [])
        sales = sales.where("sent")
    else:
        batch = backfill.latest_versions(sales.where("reason is null"), "transaction_id", TRANSACTION_COLUMNS[1:])
        staged["fact_sales"], _ = stage_facts(target, current["fact_sales"], batch, run_time, version)
    target.commit(staged, version, None, run_time, {"kind": kind})
    return products, sales


def file_account(catalog: DataFrame, feed: DataFrame, products: DataFrame, sales: DataFrame) -> DataFrame:
    """What became of the rows of each file: ``file_kind, feed_date`` and the counts of :data:`ACCOUNT`.

    ``products`` and ``sales`` come from :func:`load_feeds` with ``keep_rows`` and
    ``unmatched``.  A key counts as inserted in the first file that was
    merged for it, unless it was stored, and as updated in every other.
    ``clean_rows`` is always the sum of the four counts after it.
    """
    fate = (F.when(F.col("reason") == backfill.UNMATCHED, "unmatched").when(F.col("reason").isNotNull(), "set_aside")
            .when(F.col("inserted"), "inserted").otherwise("updated"))
    parts = []
    for kind, raw, rejects, rows in (("products", catalog, ops.catalog_rejects(catalog), products),
                                     ("transactions", feed, ops.transaction_rejects(feed), sales)):
        for part, measure in ((raw, F.lit("records")), (rejects, F.lit("rejected")), (rows, fate)):
            n = part.groupBy("feed_date", measure.alias("measure")).agg(F.count("*").alias("n"))
            parts.append(n.select(F.lit(kind).alias("file_kind"), "feed_date", "measure", "n"))
    summed = {m: [m] for m in ACCOUNT} | {"clean_rows": ACCOUNT[3:]}
    total = lambda m: F.coalesce(F.sum(F.when(F.col("measure").isin(summed[m]), F.col("n"))), F.lit(0)).alias(m)
    return reduce(DataFrame.unionByName, parts).groupBy("file_kind", "feed_date").agg(*map(total, ACCOUNT))


def unloaded_rows(catalog: DataFrame, feed: DataFrame, products: DataFrame, sales: DataFrame) -> DataFrame:
    """Every rejected or set-aside row: ``file_kind, feed_date, reason, record`` (the row as JSON)."""
    def told(kind, rows, columns):
        return rows.select(F.lit(kind).alias("file_kind"), "feed_date", "reason", F.to_json(F.struct(*columns)).alias("record"))

    aside = F.col("reason") != backfill.UNMATCHED  # neither are merged rows, which have none
    return (told("products", ops.catalog_rejects(catalog), PRODUCT_COLUMNS).union(told("products", products.where(aside), PRODUCT_COLUMNS))
            .union(told("transactions", ops.transaction_rejects(feed), TRANSACTION_COLUMNS))
            .union(told("transactions", sales.where(aside), TRANSACTION_COLUMNS)))


def load_delivered_files(spark: SparkSession, delivery_root: str, seed_dir: str | None = None, warehouse_root: str | None = None) -> DataFrame:
    """Load every file below ``delivery_root`` into the warehouse; returns :func:`file_account`.

    Reads ``products`` (CSV) and ``transactions`` (JSON arrays), dated by their paths.
    The warehouse starts from the stored tables in ``seed_dir``, or empty.  Rows that
    were not loaded are kept below ``<warehouse_root>/not_loaded``.
    """
    root = warehouse_root or fresh_folder(spark, "warehouse")
    target = Warehouse(spark, root, seed_dir)
    catalog, feed = (written(rows, "delivery") for rows in read_delivery(spark, delivery_root))
    products, sales = load_feeds(target, catalog, feed, "delivered_files", keep_rows=True, unmatched=True)
    unloaded_rows(catalog, feed, products, sales).write.parquet(f"{root}/not_loaded/{new_version()}")
    return file_account(catalog, feed, products, sales)
