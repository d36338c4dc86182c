"""Edge cases of the load and checks on small made-up rows."""

import datetime as dt

from ledgerlake.operators import cleaning as ops
from ledgerlake.operators import enrich as join_ops
from ledgerlake.operators import metrics, quality
from ledgerlake.schemas import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES
from tests import golden


def test_empty_tables_fail_only_quantity_minimum(spark):
    checks = quality.warehouse_checks(spark.createDataFrame([], DIM_PRODUCTS), spark.createDataFrame([], DIM_CUSTOMERS),
                                      spark.createDataFrame([], FACT_SALES)).collect()
    assert len(checks) == 14
    failed = [(r.table_name, r.column_name, r.check_name) for r in checks if not r.passed]
    assert failed == [("fact_sales", "quantity", "min")]
    assert all(r.observed == 0 for r in checks if r.check_name == "null_check")


def test_dropped_product_keeps_customer_and_price_paid_counts(spark):
    # K5's only sale is of G12, which cleaning drops (no name); G11 sells below its list price.
    sales = [("t1", "K5", "G12", "1", "1.1", "2024-02-01T00:00:00"),
             ("t2", "K7", "G11", "2", "6.5", "2024-02-02T00:00:00")]
    tx = ops.clean_transactions(golden.feed(spark, sales), by_day=True)
    joined = join_ops.enrich_sales(tx, ops.clean_products(golden.catalog(spark), by_file=True), [golden.FEED_DAY])
    assert [r.transaction_id for r in joined.collect()] == ["t2"]
    assert {r.customer_id for r in ops.customer_dimension(tx.drop("feed_date")).collect()} == {"K5", "K7"}
    agg = joined.groupBy("category").agg(*metrics.exact_sum_parts())
    assert agg.select(metrics.exact_total().alias("r")).first().r == 13.0


def test_catalogue_in_force_picks_latest_file_not_after_day(spark):
    early, late = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    catalog = golden.catalog(spark, [("G20", "Old name", "Pots", "7.5")], early).unionByName(
        golden.catalog(spark, [("G20", "New name", "Pots", "8.25")], late))
    sale = [("t1", "K5", "G20", "1", "7.5", "2024-01-20T00:00:00")]
    feed = golden.feed(spark, sale, dt.date(2024, 1, 31)).unionByName(golden.feed(spark, sale, dt.date(2024, 2, 1))) \
        .unionByName(golden.feed(spark, sale, dt.date(2023, 12, 31)))
    tx = ops.clean_transactions(feed, by_day=True)
    joined = join_ops.enrich_sales(tx, ops.clean_products(catalog, by_file=True), [early, late])
    names = sorted((r.feed_date, r.product_name, r.price) for r in joined.collect())
    assert names == [(dt.date(2024, 1, 31), "Old name", 7.5), (dt.date(2024, 2, 1), "New name", 7.5)]
