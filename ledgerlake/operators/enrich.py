"""Joins of sales to products and customers.

``enrich_sales`` attaches, to every day's clean transactions, the product
name and category of the catalogue file in force that day.  The file in
force is found with a JVM-side array lookup over the list of catalogue
file dates (one entry per file), so no join is needed for it; the product
join is then an equi-join on ``(catalogue date, product_id)`` that Spark
may broadcast (when the measured catalogue side is small) or shuffle; a
product holding a large share of the day's sales is salted over several
tasks (:mod:`ledgerlake.operators.skew`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.dates import catalogue_in_force
from ledgerlake.operators.skew import salted_join
from ledgerlake.schemas import TRANSACTION_COLUMNS

SALES_COLUMNS = TRANSACTION_COLUMNS + ["product_name", "category"]


def enrich_sales(tx_by_day: DataFrame, products_by_file: DataFrame,
                 catalogue_dates: list[dt.date], raw_feed: DataFrame | None = None, carry=(), how: str = "inner") -> DataFrame:
    """Daily clean transactions joined to the clean catalogue in force on their day.

    ``tx_by_day`` holds clean transactions with ``feed_date``;
    ``products_by_file`` clean catalogue rows with the ``feed_date`` of
    their file.  A transaction matching k catalogue rows appears k times;
    unmatched ones are dropped, or kept without name and category if ``how``
    is ``left``.  The price kept is the price paid.
    ``carry`` are further columns of the transactions to keep.
    ``raw_feed`` (the feed rows before cleaning) is only read, by its
    ``feed_date`` and ``product_id`` columns, to find hot products cheaply.
    """
    tx = tx_by_day.withColumn("_catalogue_date", catalogue_in_force(F.col("feed_date"), catalogue_dates))
    products = products_by_file.select(
        F.col("feed_date").alias("_catalogue_date"), "product_id", "product_name", "category")
    keys = ["_catalogue_date", "product_id"]
    sample = None
    if raw_feed is not None:
        sample = raw_feed.select(catalogue_in_force(F.col("feed_date"), catalogue_dates).alias("_catalogue_date"),
                                 "product_id")
    joined = salted_join(tx, products, keys, how, key_sample=sample)
    return joined.select(*SALES_COLUMNS, "feed_date", *carry)


def sales_with_products(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Stored facts with the current product name and category (unknown products dropped)."""
    dim = products.select("product_id", "product_name", "category")
    return fact.join(dim, "product_id", "inner").select(*TRANSACTION_COLUMNS, "product_name", "category")


def sales_with_customers(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Stored facts whose customer is in the customer dimension (a semi join)."""
    return (fact.join(customers.select("customer_id"), "customer_id", "left_semi")
            .select(*TRANSACTION_COLUMNS))
