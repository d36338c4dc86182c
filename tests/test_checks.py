"""Checks, previews and joins on a few rows worked out by hand."""

import datetime as dt

from ledgerlake.operators import enrich, quality
from ledgerlake.plans import feeds
from ledgerlake.schemas import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES
from tests import golden

T0 = dt.datetime(2023, 1, 1)


def facts(spark, *rows):
    return spark.createDataFrame([(*r, T0, T0, T0, None) for r in rows], FACT_SALES)


def test_sales_of_known_customers(spark):
    customers = spark.createDataFrame([("K1", None, None, T0, T0, None)], DIM_CUSTOMERS)
    fact = facts(spark, ("a", "K1", "G1", 1, 1.0), ("b", "k1", "G1", 1, 1.0), ("c", None, "G1", 1, 1.0), ("d", "K1 ", "G1", 1, 1.0))
    assert [r.transaction_id for r in enrich.sales_with_customers(fact, customers).collect()] == ["a"]


def test_keys(spark):
    fact = facts(spark, ("a", "K1", "G1", 1, 1.0), ("a", "K2", "G9", 1, 1.0), ("b", None, "G9", 1, 1.0), (None, "K1", "G1", 1, 1.0))
    found = quality.primary_key_violations(fact, "sales", "transaction_id").collect()
    assert {tuple(r) for r in found} == {("sales", "a", 2), ("sales", None, 1)}
    known = spark.createDataFrame([("G1",), ("G1",)], "product_id string")
    assert [tuple(r) for r in quality.foreign_key_violations(fact, "product_id", known).collect()] == [("product_id", "G9", 2)]
    assert quality.foreign_key_violations(fact, "customer_id", fact.select("customer_id")).count() == 0


def test_column_rules(spark):
    products = spark.createDataFrame([("G" * 51, "é" * 255, None, 1.0, T0, T0, None), ("G1", "é" * 256, "c" * 256, None, T0, T0, None)], DIM_PRODUCTS)
    customers = spark.createDataFrame([(None, "n" * 256, None, T0, T0, None), ("K" * 50, None, None, T0, T0, None)], DIM_CUSTOMERS)
    fact = facts(spark, ("a", "K" * 51, "G1", 1, 1.0), (None, "K1", "G1", 2, 1.0)).selectExpr(
        "transaction_id", "customer_id", "product_id", "quantity * 2000000000L as quantity", "price", "timestamp")
    rows = quality.column_constraints(products, customers, fact).collect()
    broken = {(r.table_name, r.column_name, r.check_name): r.observed for r in rows if not r.passed}
    assert len(rows) == 16 and all(r.threshold == 0 for r in rows)
    assert broken == {("dim_products", "category", "not_null"): 1, ("dim_products", "price", "not_null"): 1, ("dim_products", "product_id", "max_length_50"): 1,
                      ("dim_products", "product_name", "max_length_255"): 1, ("dim_products", "category", "max_length_255"): 1,
                      ("dim_customers", "customer_id", "not_null"): 1, ("dim_customers", "customer_name", "max_length_255"): 1,
                      ("fact_sales", "transaction_id", "not_null"): 1, ("fact_sales", "customer_id", "max_length_50"): 1, ("fact_sales", "quantity", "int32_range"): 1}


def test_preview(spark, scratch_dir):
    golden.catalog(spark).write.parquet(f"{scratch_dir}/catalog_feed.parquet")
    golden.feed(spark).write.parquet(f"{scratch_dir}/transaction_feed.parquet")
    assert sorted(tuple(r) for r in feeds.join_input_preview(spark, scratch_dir).collect()) == [
        ("products", 1, "G10"), ("products", 2, "G11"), ("products", 3, "G15"),
        ("transactions", 1, "s1"), ("transactions", 2, "s2"), ("transactions", 3, "s3"), ("transactions", 4, "s4")]
