"""Dashboard queries over the stored warehouse tables.

Single-range queries filter the facts once (the range reaches the Parquet
scan) and aggregate.  Queries over all report requests at once
(``report_range_bounds``, ``dashboard_bundle``) never copy facts per
request: facts are first pre-aggregated per sale day (and whether the sale
is at exactly midnight, which the inclusive end bound needs), and only
those day-level partial aggregates are joined, on the day, to the
requests expanded into the days they cover (clamped to the days that hold
facts).  That join is an equi-join on a small table of request days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import bound_day
from ledgerlake.config import fresh_folder
from ledgerlake.operators import enrich as join_ops
from ledgerlake.operators import metrics
from ledgerlake.operators import quality
from ledgerlake.plans.common import feeds, stored, warehouse
from ledgerlake.plans.feed_load import load_feeds
from ledgerlake.sources.tables import read_table
from ledgerlake.sources.warehouse import Warehouse


def _facts(spark, tables_dir, start=None, end=None, whole_end_day=False,
           warehouse_root=None) -> DataFrame:
    fact = stored(spark, tables_dir, "wh_fact_sales", warehouse_root)
    return metrics.date_range_filter(fact, start, end, whole_end_day)


def date_range_filter(spark: SparkSession, tables_dir: str, start=None, end=None,
                      whole_end_day: bool = False,
                      warehouse_root: str | None = None) -> DataFrame:
    """The six fact data columns of the facts inside the requested range."""
    return _facts(spark, tables_dir, start, end, whole_end_day, warehouse_root).select(
        "transaction_id", "customer_id", "product_id", "quantity", "price", "timestamp")


def sales_with_products(spark: SparkSession, tables_dir: str,
                        warehouse_root: str | None = None) -> DataFrame:
    """Stored facts with the current product name and category."""
    products, _, fact = warehouse(spark, tables_dir, warehouse_root)
    return join_ops.sales_with_products(fact, products)


def sales_with_customers(spark: SparkSession, tables_dir: str,
                         warehouse_root: str | None = None) -> DataFrame:
    """Stored facts whose customer is known."""
    _, customers, fact = warehouse(spark, tables_dir, warehouse_root)
    return join_ops.sales_with_customers(fact, customers)


def top_products(spark: SparkSession, tables_dir: str, start=None, end=None, k: int = 10,
                 warehouse_root: str | None = None) -> DataFrame:
    """The ten best-selling product names by units, ranked."""
    products = stored(spark, tables_dir, "wh_products", warehouse_root)
    return metrics.top_products(_facts(spark, tables_dir, start, end, warehouse_root=warehouse_root), products, k)


def avg_order_value(spark: SparkSession, tables_dir: str, start=None, end=None,
                    warehouse_root: str | None = None) -> DataFrame:
    """Mean sale-line value per known customer."""
    customers = stored(spark, tables_dir, "wh_customers", warehouse_root)
    return metrics.avg_order_value(_facts(spark, tables_dir, start, end, warehouse_root=warehouse_root), customers)


def revenue_by_category(spark: SparkSession, tables_dir: str, start=None, end=None,
                        warehouse_root: str | None = None) -> DataFrame:
    """Revenue per category at the prices paid."""
    products = stored(spark, tables_dir, "wh_products", warehouse_root)
    return metrics.revenue_by_category(_facts(spark, tables_dir, start, end, warehouse_root=warehouse_root), products)


def daily_sales_quantity(spark: SparkSession, tables_dir: str, start=None, end=None,
                         warehouse_root: str | None = None) -> DataFrame:
    """Units per calendar day, in date order."""
    return metrics.daily_sales_quantity(_facts(spark, tables_dir, start, end, warehouse_root=warehouse_root))


def revenue_share(spark: SparkSession, tables_dir: str, start=None, end=None,
                  warehouse_root: str | None = None) -> DataFrame:
    """Each category's share of all revenue."""
    return metrics.revenue_share(revenue_by_category(spark, tables_dir, start, end, warehouse_root=warehouse_root))


def order_value_distribution(spark: SparkSession, tables_dir: str, start=None, end=None,
                             warehouse_root: str | None = None) -> DataFrame:
    """Quartiles, whiskers and outliers of the per-customer average order value."""
    return metrics.order_value_distribution(avg_order_value(spark, tables_dir, start, end, warehouse_root=warehouse_root))


def approx_order_value_quartiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000,
                                 warehouse_root: str | None = None) -> DataFrame:
    """Approximate quartiles of the per-customer average order value (one sketch pass)."""
    return metrics.approx_quartiles(avg_order_value(spark, tables_dir, warehouse_root=warehouse_root), accuracy=accuracy)


def dashboard_results(spark: SparkSession, tables_dir: str, start=None, end=None,
                      warehouse_root: str | None = None) -> dict[str, DataFrame]:
    """The four dashboard results (and the two chart figures) for one date range, by name."""
    return {
        "top_products": top_products(spark, tables_dir, start, end, warehouse_root=warehouse_root),
        "avg_order_value": avg_order_value(spark, tables_dir, start, end, warehouse_root=warehouse_root),
        "revenue_by_category": revenue_by_category(spark, tables_dir, start, end, warehouse_root=warehouse_root),
        "daily_sales_quantity": daily_sales_quantity(spark, tables_dir, start, end, warehouse_root=warehouse_root),
        "revenue_share": revenue_share(spark, tables_dir, start, end, warehouse_root=warehouse_root),
    }


def warehouse_checks(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """The fourteen column checks of the stored warehouse tables."""
    return quality.warehouse_checks(*warehouse(spark, tables_dir, warehouse_root))


# --- many report requests at once ---------------------------------------------------------

def request_bounds(ranges: DataFrame) -> DataFrame:
    """``request_id, start_day, end_day, filtered`` for every report request.

    A bound that is given but is not a date has a null day; such a range keeps nothing.
    """
    s, e = bound_day("start_date"), bound_day("end_date")
    return ranges.select(
        "request_id",
        F.when(F.col("start_date").isNotNull(), s).alias("start_day"),
        F.when(F.col("end_date").isNotNull(), e).alias("end_day"),
        (F.col("start_date").isNotNull() & F.col("end_date").isNotNull()).alias("filtered"))


def _with_day(fact: DataFrame) -> DataFrame:
    day = F.to_date("timestamp")
    return fact.withColumns({"_day": day, "_midnight": F.col("timestamp") == day.cast("timestamp_ntz")})


def request_days(bounds: DataFrame, fact_days: DataFrame, whole_end_day: bool = False) -> DataFrame:
    """Requests expanded to the sale days they keep: ``request_id, _day, _midnight_only``.

    Days are clamped to the span of days holding facts, so the table has at
    most (requests x days with facts) rows.  On the end day of a filtered
    request only sales at exactly midnight count, unless ``whole_end_day``.
    """
    lo_day, hi_day = fact_days.agg(F.min("_day"), F.max("_day")).first()
    if lo_day is None:
        return bounds.sparkSession.createDataFrame([], "request_id bigint, _day date, _midnight_only boolean")
    lo = F.when(F.col("filtered"), F.greatest("start_day", F.lit(lo_day))).otherwise(F.lit(lo_day))
    hi = F.when(F.col("filtered"), F.least("end_day", F.lit(hi_day))).otherwise(F.lit(hi_day))
    readable = ~F.col("filtered") | (F.col("start_day").isNotNull() & F.col("end_day").isNotNull())
    days = bounds.select("request_id", "filtered", "end_day",
                         F.explode(F.when(readable & (lo <= hi), F.sequence(lo, hi)).otherwise(F.array().cast("array<date>")))
                         .alias("_day"))
    partial = F.lit(False) if whole_end_day else (F.col("filtered") & (F.col("_day") == F.col("end_day")))
    return days.select("request_id", "_day", partial.alias("_midnight_only"))


def _per_request(day_aggs: DataFrame, req_days: DataFrame) -> DataFrame:
    """Day-level partial aggregates attached to every request that keeps them."""
    joined = day_aggs.join(req_days, "_day", "inner")
    return joined.where(~F.col("_midnight_only") | F.col("_midnight"))


def report_range_bounds(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Normalised bounds of each report request and the facts and units it keeps."""
    ranges = read_table(spark, tables_dir, "report_ranges")
    fact = _with_day(stored(spark, tables_dir, "wh_fact_sales", warehouse_root).select("timestamp", "quantity"))
    bounds = request_bounds(ranges)
    day_aggs = fact.groupBy("_day", "_midnight").agg(
        F.count(F.lit(1)).alias("_facts"), F.sum("quantity").alias("_units"))
    kept = (_per_request(day_aggs, request_days(bounds, day_aggs))
            .groupBy("request_id").agg(F.sum("_facts").alias("facts_kept"), F.sum("_units").alias("units_kept")))
    return (bounds.join(kept, "request_id", "left")
            .select("request_id", "start_day", "end_day", "filtered",
                    F.coalesce("facts_kept", F.lit(0)).cast("bigint").alias("facts_kept"),
                    F.coalesce("units_kept", F.lit(0)).cast("bigint").alias("units_kept")))


def dashboard_rows(fact: DataFrame, products: DataFrame, customers: DataFrame,
                   req_days: DataFrame, k: int = 10) -> DataFrame:
    """The four dashboard results per request, long format.

    Columns: ``request_id, section, label, value, position``.
    """
    f = _with_day(fact.select("product_id", "customer_id", "price", "quantity", "timestamp"))
    grain = ["_day", "_midnight"]

    # Facts are first combined per day and product (or customer), so the
    # dimension joins and the request join see day-level rows only.
    per_product = f.groupBy(*grain, "product_id").agg(F.sum("quantity").alias("_q"), *metrics.exact_sum_parts())
    named = per_product.join(products.select("product_id", "product_name", "category"), "product_id", "inner")
    units = named.groupBy(*grain, "product_name").agg(F.sum("_q").alias("_q"))
    top = (_per_request(units, req_days).groupBy("request_id", "product_name")
           .agg(F.sum("_q").cast("bigint").alias("total_sold")))
    top = metrics.rank_top(top, k, by=["request_id"]).select(
        "request_id", F.lit("top_products").alias("section"), F.col("product_name").alias("label"),
        F.col("total_sold").cast("double").alias("value"), F.col("rank").cast("int").alias("position"))

    per_cust = (f.groupBy(*grain, "customer_id").agg(*metrics.exact_sum_parts())
                .join(customers.select("customer_id"), "customer_id", "left_semi"))
    aov = (_per_request(per_cust, req_days).groupBy("request_id", "customer_id")
           .agg(*metrics.merge_sum_parts())
           .select("request_id", F.lit("avg_order_value").alias("section"), F.col("customer_id").alias("label"),
                   metrics.exact_mean().alias("value"), F.lit(None).cast("int").alias("position")))

    per_cat = named.groupBy(*grain, "category").agg(*metrics.merge_sum_parts())
    rev = (_per_request(per_cat, req_days).groupBy("request_id", "category")
           .agg(*metrics.merge_sum_parts())
           .select("request_id", F.lit("revenue_by_category").alias("section"), F.col("category").alias("label"),
                   metrics.exact_total().alias("value"), F.lit(None).cast("int").alias("position")))

    per_day = f.groupBy(*grain).agg(F.sum("quantity").alias("_q"))
    daily = (_per_request(per_day, req_days).groupBy("request_id", "_day")
             .agg(F.sum("_q").cast("bigint").alias("total_quantity")))
    daily = daily.select(
        "request_id", F.lit("daily_sales_quantity").alias("section"),
        F.date_format("_day", "yyyy-MM-dd").alias("label"), F.col("total_quantity").cast("double").alias("value"),
        F.row_number().over(Window.partitionBy("request_id").orderBy("_day")).cast("int").alias("position"))
    return top.unionByName(aov).unionByName(rev).unionByName(daily)


def dashboard_bundle(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """All four dashboard results for every report request, as one long table."""
    products, customers, fact = warehouse(spark, tables_dir, warehouse_root)
    bounds = request_bounds(read_table(spark, tables_dir, "report_ranges"))
    # Requests for the same range, and all without one, share one computation.
    same = Window.partitionBy("filtered", F.when(F.col("filtered"), F.col("start_day")), F.when(F.col("filtered"), F.col("end_day")))
    bounds = bounds.withColumn("same_as", F.min("request_id").over(same))
    days = _with_day(fact.select("timestamp")).select("_day")
    req_days = request_days(bounds.where("request_id = same_as").drop("same_as"), days)
    rows = dashboard_rows(fact, products, customers, req_days).withColumnRenamed("request_id", "same_as")
    return rows.join(bounds.select("request_id", "same_as"), "same_as").select("request_id", "section", "label", "value", "position")


def loaded_warehouse_dashboard(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Load both feeds into a warehouse, then answer every report request from what the load wrote."""
    root = warehouse_root or fresh_folder(spark, "warehouse")
    load_feeds(Warehouse(spark, root, tables_dir), *feeds(spark, tables_dir))
    return dashboard_bundle(spark, tables_dir, root)
