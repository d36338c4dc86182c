"""Queries over the raw feeds: scans, cleaning, quarantines, text reading, keys.

Each function takes the session and the folder holding the tables (plus
optional parameters) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import snapshot_name_col
from ledgerlake.functions.parsing import parse_timestamp
from ledgerlake.operators import cleaning as ops
from ledgerlake.operators import enrich as join_ops
from ledgerlake.operators import merge as merge_ops
from ledgerlake.operators import metrics
from ledgerlake.operators import quality
from ledgerlake.plans.common import feeds, resolve_run, warehouse
from ledgerlake.schemas import PRODUCT_COLUMNS, TRANSACTION_COLUMNS
from ledgerlake.sources.tables import read_table

SNAPSHOT_TABLES = ["products", "transactions", "sales"]


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue rows as text, with the missing-value tokens nulled."""
    return ops.scan_catalog_text(read_table(spark, tables_dir, "catalog_feed"))


def drop_incomplete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction records with no null field, unchanged."""
    return ops.drop_incomplete_rows(read_table(spark, tables_dir, "transaction_feed"))


def valid_price_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue rows with a usable non-negative price, plus ``price_value``."""
    return ops.valid_price_rows(read_table(spark, tables_dir, "catalog_feed"))


def dedup_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw transaction records with first/last feed date and copy count."""
    return ops.dedup_feed_rows(read_table(spark, tables_dir, "transaction_feed"))


def clean_products(spark: SparkSession, tables_dir: str, files=None) -> DataFrame:
    """Clean catalogue rows of the given files (all by default)."""
    catalog = ops.feed_days(read_table(spark, tables_dir, "catalog_feed"), files)
    return ops.clean_products(catalog)


def clean_products_for_run(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    """Clean catalogue of the file in force on the run date."""
    day, _ = resolve_run(spark, tables_dir, run_date)
    return ops.clean_products(ops.catalogue_file_for(read_table(spark, tables_dir, "catalog_feed"), day))


def clean_transactions(spark: SparkSession, tables_dir: str, days=None, on_bad_quantity: str = "drop") -> DataFrame:
    """Clean transaction records of the given feed days (all by default)."""
    feed = ops.feed_days(read_table(spark, tables_dir, "transaction_feed"), days)
    return ops.clean_transactions(feed, on_bad_quantity)


def catalog_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue rows removed by cleaning, with the first rule they fail."""
    return ops.catalog_rejects(read_table(spark, tables_dir, "catalog_feed"))


def transaction_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction records removed by cleaning, with the first rule they fail."""
    return ops.transaction_rejects(read_table(spark, tables_dir, "transaction_feed"))


def key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys with two or more clean versions within one catalogue file or one feed day."""
    catalog, feed = feeds(spark, tables_dir)
    cat = merge_ops.key_versions(ops.clean_products(catalog, by_file=True), "product_id", by=["feed_date"])
    tx = merge_ops.key_versions(ops.clean_transactions(feed, by_day=True), "transaction_id", by=["feed_date"])
    return (cat.select(F.lit("catalog").alias("source"), "feed_date",
                       F.col("product_id").alias("key_value"), "versions")
            .unionByName(tx.select(F.lit("transactions").alias("source"), "feed_date",
                                   F.col("transaction_id").alias("key_value"), "versions")))


def price_text_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each distinct price text of both feeds reads as a number."""
    return ops.price_text_parse(*feeds(spark, tables_dir))


def quantity_text_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each distinct quantity text reads as whole units."""
    return ops.quantity_text_parse(read_table(spark, tables_dir, "transaction_feed"))


def timestamp_text_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each distinct sale-time text reads as a zone-less timestamp."""
    return ops.timestamp_text_parse(read_table(spark, tables_dir, "transaction_feed"))


def customer_dimension(spark: SparkSession, tables_dir: str, days=None) -> DataFrame:
    """Distinct customer IDs of the clean transactions of the given days."""
    return ops.customer_dimension(clean_transactions(spark, tables_dir, days))


def enrich_sales(spark: SparkSession, tables_dir: str, days=None, on_bad_quantity: str = "drop") -> DataFrame:
    """Each day's clean transactions joined to the catalogue in force that day."""
    catalog, feed = feeds(spark, tables_dir)
    day_feed = ops.feed_days(feed, days)
    tx = ops.clean_transactions(day_feed, on_bad_quantity, by_day=True)
    dates = ops.file_dates(catalog)
    return join_ops.enrich_sales(tx, ops.clean_products(catalog, by_file=True), dates, raw_feed=day_feed)


def revenue_by_category_from_raw(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    """Revenue per category for one run date, straight from the cleaned and joined feeds."""
    day, _ = resolve_run(spark, tables_dir, run_date)
    sales = enrich_sales(spark, tables_dir, days=[day])
    agg = sales.groupBy("category").agg(*metrics.exact_sum_parts())
    return agg.select("category", metrics.exact_total().alias("total_revenue"))


def _preview(df: DataFrame, name: str, key: str, columns, k: int = 5) -> DataFrame:
    order = [F.col(c).asc_nulls_first() for c in columns]
    top = df.orderBy(*order).limit(k)
    return top.select(F.lit(name).alias("input"),
                      F.row_number().over(Window.orderBy(*order)).cast("int").alias("row_no"),
                      F.col(key).alias("key_value"))


def join_input_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five rows in key order of each sales-join input, for the run log."""
    catalog, feed = feeds(spark, tables_dir)
    products = _preview(ops.clean_products(catalog), "products", "product_id", PRODUCT_COLUMNS)
    tx = _preview(ops.clean_transactions(feed), "transactions", "transaction_id", TRANSACTION_COLUMNS)
    return products.unionByName(tx)


def null_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts of every raw feed column, in the check layout."""
    catalog, feed = feeds(spark, tables_dir)
    return (quality.null_checks(catalog, "catalog_feed", catalog.columns)
            .unionByName(quality.null_checks(feed, "transaction_feed", feed.columns)))


def min_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean quantities at least 1 and clean prices at least 0."""
    tx = clean_transactions(spark, tables_dir)
    return quality.min_checks(tx, "clean_transactions", {"quantity": 1.0, "price": 0.0})


def primary_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null or repeated keys of the stored tables and of all clean transactions."""
    products, customers, fact = warehouse(spark, tables_dir)
    return (quality.primary_key_violations(products, "wh_products", "product_id")
            .unionByName(quality.primary_key_violations(customers, "wh_customers", "customer_id"))
            .unionByName(quality.primary_key_violations(fact, "wh_fact_sales", "transaction_id"))
            .unionByName(quality.primary_key_violations(clean_transactions(spark, tables_dir),
                                                        "clean_transactions", "transaction_id")))


def foreign_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean transactions whose product or customer no dimension or catalogue knows."""
    catalog, feed = feeds(spark, tables_dir)
    products, customers, _ = warehouse(spark, tables_dir)
    tx = ops.clean_transactions(feed)
    known_products = products.select("product_id").unionByName(ops.clean_products(catalog).select("product_id"))
    known_customers = customers.select("customer_id").unionByName(ops.customer_dimension(tx))
    return (quality.foreign_key_violations(tx, "product_id", known_products)
            .unionByName(quality.foreign_key_violations(tx, "customer_id", known_customers)))


def snapshot_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated lake names of the three snapshot tables for every feed day."""
    days = read_table(spark, tables_dir, "transaction_feed").select(F.col("feed_date").alias("run_date")).distinct()
    names = F.array(*[F.lit(t) for t in SNAPSHOT_TABLES])
    exploded = days.select("run_date", F.explode(names).alias("table_name"))
    return exploded.select("run_date", "table_name",
                           snapshot_name_col(F.col("table_name"), F.col("run_date")).alias("snapshot_name"))


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed day, how many records arrive days after their sale, and how many restate stored facts.

    Every raw record counts, repeats included.  The delay is the number of days
    from the sale's calendar date to the feed day.
    """
    feed = read_table(spark, tables_dir, "transaction_feed")
    delay = F.date_diff("feed_date", F.to_date(parse_timestamp("timestamp")))
    days = feed.withColumn("delay", delay).groupBy("feed_date").agg(
        F.count("*").alias("records"), F.count_if(F.col("delay").isNull()).alias("undated"),
        F.count_if(F.col("delay").between(2, 60)).alias("late_2_to_60"), F.count_if(F.col("delay") > 60).alias("late_over_60"),
        F.max("delay").alias("max_delay_days"))
    known = read_table(spark, tables_dir, "wh_fact_sales").select("transaction_id")
    # One row per day and sale before the join, so that resent records don't pile up on a key.
    restated = (feed.groupBy("feed_date", "transaction_id").agg(F.count("*").alias("n")).join(known, "transaction_id", "left_semi")
                .groupBy("feed_date").agg(F.sum("n").alias("restating"), F.count("*").alias("restated_sales")))
    return days.join(restated, "feed_date", "left").fillna(0, ["restating", "restated_sales"])
