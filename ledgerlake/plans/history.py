"""Questions about time: product versions, discounts against the list price in force, customers who
return or buy most, and how late sales restate closed months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.config import fresh_folder
from ledgerlake.operators import metrics
from ledgerlake.operators.cleaning import file_dates
from ledgerlake.plans import backfill
from ledgerlake.schemas import PRODUCT_COLUMNS, TRANSACTION_COLUMNS
from ledgerlake.sources.tables import read_table

VALUES = PRODUCT_COLUMNS[1:]


def product_versions(stored: DataFrame, accepted: DataFrame) -> DataFrame:
    """Every version of each product with the dates it was in force.

    ``stored`` are the products before the first file, ``accepted`` the merged rows of
    every catalogue file with their ``feed_date``.  A new version begins where a file
    changes a value, also when it goes back to an earlier one.  ``valid_from`` is null
    for stored values, ``valid_to`` for those still in force.
    """
    states = stored.select(*PRODUCT_COLUMNS, F.lit(None).cast("date").alias("valid_from")).unionByName(
        accepted.select(*PRODUCT_COLUMNS, F.col("feed_date").alias("valid_from")))
    time = Window.partitionBy("product_id").orderBy(F.col("valid_from").asc_nulls_first())
    now = F.struct(*VALUES)
    changed = states.withColumn("before", F.lag(now).over(time)).where(~now.eqNullSafe(F.col("before")))
    return changed.select("product_id", F.row_number().over(time).cast("int").alias("version"), *VALUES, "valid_from",
                          F.lead("valid_from").over(time).alias("valid_to"))


def product_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of every product over all catalogue files."""
    rows = backfill.product_replay_rows(read_table(spark, tables_dir, "catalog_feed"))
    return product_versions(read_table(spark, tables_dir, "wh_products"), rows.where("reason is null"))


def discounts(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """What was paid against the list price on the day of sale: ``month, category, units, list_value, paid_value, paid_share``.

    Sales are summed by product and day first, so a product that sells all the time
    meets its few versions with one row a day.  Sales without a version, price or
    quantity and those with an infinite price are left out.
    """
    finite = lambda price: F.col(price) < float("inf")
    days = (facts.where(finite("price") & F.col("quantity").isNotNull())
            .groupBy("product_id", F.to_date("timestamp").alias("day"))
            .agg(F.sum("quantity").alias("units"), *metrics.exact_sum_parts(prefix="_paid")))
    lists = versions.where(finite("price")).select(F.col("product_id").alias("listed"), "category", F.col("price").alias("list_price"), "valid_from", "valid_to")
    in_force = ((F.col("product_id") == F.col("listed")) & (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("day")))
                & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("day"))))
    sums = (days.join(lists, in_force).groupBy(F.trunc("day", "month").alias("month"), "category")
            .agg(F.sum("units").alias("units"), *metrics.merge_sum_parts("_paid"), *metrics.exact_sum_parts("list_price", "units", "_list")))
    out = sums.select("month", "category", "units", metrics.exact_total("_list").alias("list_value"), metrics.exact_total("_paid").alias("paid_value"))
    return out.withColumn("paid_share", F.when(F.col("list_value") != 0, F.col("paid_value") / F.col("list_value")))


def discount_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices paid against list prices by month and category, over stored and loaded sales."""
    return discounts(backfill.feed_backfill(spark, tables_dir), product_history(spark, tables_dir))


def retention(facts: DataFrame) -> DataFrame:
    """Customers by the month of their first purchase, and how many of them buy in each later month.

    Columns: ``cohort_month, months_since, customers, cohort_size, retention``.
    Purchases without a customer are left out.
    """
    active = facts.where("customer_id is not null").select("customer_id", F.trunc(F.to_date("timestamp"), "month").alias("month")).distinct()
    joined = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    counts = joined.groupBy("cohort_month", since).agg(F.count("*").alias("customers"))
    size = F.max("customers").over(Window.partitionBy("cohort_month"))  # everyone buys in the first month
    return counts.withColumn("cohort_size", size).withColumn("retention", F.col("customers") / F.col("cohort_size"))


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention of the customers of stored and loaded sales."""
    return retention(backfill.feed_backfill(spark, tables_dir))


SCORES = {"recency_score": "last_purchase", "frequency_score": "purchases", "money_score": "revenue"}


def segments(facts: DataFrame) -> DataFrame:
    """Customers with three scores from 1 to 5: how recently, how often and for how much they bought.

    Columns: ``customer_id, last_purchase, purchases, revenue`` and the :data:`SCORES`.
    A score is one more than the number of whole fifths of all customers with a smaller
    value, so equal values score the same.  Purchases without a customer are left out;
    those without a finite price and a quantity add nothing to the revenue.

    Where a score rises depends on four values of the sorted measure, which are looked up
    exactly; no task sorts all customers.
    """
    totals = (facts.where("customer_id is not null").groupBy("customer_id")
              .agg(F.to_date(F.max("timestamp")).alias("last_purchase"), F.count("*").alias("purchases"), *metrics.exact_sum_parts(metrics.finite()))
              .select("customer_id", "last_purchase", "purchases", F.coalesce(metrics.exact_total(), F.lit(0.0)).alias("revenue")))
    folder = fresh_folder(facts.sparkSession, "segments")
    totals.write.parquet(folder)
    totals = facts.sparkSession.read.schema(totals.schema).parquet(folder)
    n = totals.count()
    ranks = [-(-n * fifth // 5) - 1 for fifth in range(1, 5)] if n else []
    scores = []
    for name, measure in SCORES.items():
        value = (F.unix_date(measure) if measure == "last_purchase" else F.col(measure)).cast("double")
        steps = metrics.order_statistics(totals.select(value.alias("v")), "v", ranks) if n else {}
        scores.append(sum((F.when(value > steps[r], 1).otherwise(0) for r in ranks), F.lit(1)).cast("int").alias(name))
    return totals.select("*", *scores)


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the customers of stored and loaded sales."""
    return segments(backfill.feed_backfill(spark, tables_dir))


def month_closes(stored: DataFrame, accepted: DataFrame, closes: list[dt.date]) -> DataFrame:
    """Figures of every sale month as the facts stood at each close: ``close_month, sale_month, sales, units, revenue``.

    ``accepted`` are the merged rows of every feed file with their ``feed_date``, ``closes``
    the first days of the months with a file.  Each version of a sale counts from the close
    of its month until a later version replaces it, maybe in another sale month.  Versions
    are summed by the closes between which they hold before they are spread over these, so
    the spread rows depend on the number of months, not of sales.
    """
    values = TRANSACTION_COLUMNS[1:]
    monthly = (accepted.groupBy("transaction_id", F.trunc("feed_date", "month").alias("since"))
               .agg(F.max_by(F.struct(*values), "feed_date").alias("v")).select("transaction_id", "since", "v.*"))
    states = stored.select(*TRANSACTION_COLUMNS, F.lit(None).cast("date").alias("since")).unionByName(monthly)
    time = Window.partitionBy("transaction_id").orderBy(F.col("since").asc_nulls_first())
    months = F.array(*[F.lit(c) for c in closes]).cast("array<date>")
    place = lambda month: F.array_position(months, month).cast("int")
    held = states.withColumns({"first": F.coalesce(place(F.col("since")), F.lit(1)),
                               "last": F.coalesce(place(F.lead("since").over(time)) - 1, F.lit(len(closes)))})
    sums = (held.where("first <= last").groupBy("first", "last", F.trunc("timestamp", "month").alias("sale_month"))
            .agg(F.count("*").alias("sales"), F.sum("quantity").alias("units"), *metrics.exact_sum_parts(metrics.finite())))
    spread = sums.withColumn("close_month", F.explode(F.slice(months, F.col("first"), F.col("last") - F.col("first") + 1)))
    out = spread.groupBy("close_month", "sale_month").agg(
        F.sum("sales").alias("sales"), F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"), *metrics.merge_sum_parts())
    return out.select("close_month", "sale_month", "sales", "units", F.coalesce(metrics.exact_total(), F.lit(0.0)).alias("revenue"))


def month_close_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late and corrected sales of the feed restate closed months."""
    feed = read_table(spark, tables_dir, "transaction_feed")
    root = fresh_folder(spark, "month_close")
    backfill.feed_backfill(spark, tables_dir, root)
    closes = sorted({day.replace(day=1) for day in file_dates(feed)})
    stored = read_table(spark, tables_dir, "wh_fact_sales")
    rows = backfill.Replay(spark, root).rows()
    accepted = stored.withColumn("feed_date", F.current_date()).where("false") if rows is None else rows.where("reason is null")
    return month_closes(stored, accepted, closes)
