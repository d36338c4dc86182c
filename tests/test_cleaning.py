"""Cleaning rules, text reading and quarantines on small made-up rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions.parsing import parse_number, parse_quantity, parse_timestamp
from ledgerlake.operators import cleaning as ops
from tests import golden


def _one(spark, expr, text):
    return spark.createDataFrame([(text,)], "t string").select(expr(F.col("t")).alias("v")).first()["v"]


@pytest.mark.parametrize("text,expected", [
    (" 5.5 ", 5.5), ("1e3", 1000.0), ("$9.99", None), ("1,299.00", None), ("NaN", None), ("1d", None),
    ("", None), ("5\n", None), ("inf\n", None), ("inf", math.inf), ("-Infinity", -math.inf), ("+.5", 0.5), ("5.", 5.0), (".", None),
    ("19.999", 19.999), ("-100.0", -100.0), ("2f", None), ("1e", None), ("0x10", None), (None, None),
])
def test_parse_number(spark, text, expected):
    assert _one(spark, parse_number, text) == expected


@pytest.mark.parametrize("text,quantity,ok", [
    ("2.7", 2, True), ("3.0", 3, True), ("1e1", 10, True), (" 4", 4, True), ("-1", -1, True),
    ("-2.7", -2, True), ("x", None, False), ("", None, False), ("inf", None, False),
    ("9223372036854775807", None, False), ("9.2e18", 9200000000000000000, True), ("1e19", None, False),
])
def test_parse_quantity(spark, text, quantity, ok):
    row = spark.createDataFrame([(text,)], "t string").select(
        *[c.alias(n) for c, n in zip(parse_quantity(F.col("t")), ("q", "ok"))]).first()
    assert (row["q"], row["ok"]) == (quantity, ok)


@pytest.mark.parametrize("text,expected", [
    ("2024-02-04T13:06:35", dt.datetime(2024, 2, 4, 13, 6, 35)),
    ("2024-02-04 13:06:35.25", dt.datetime(2024, 2, 4, 13, 6, 35, 250000)),
    ("2024-02-04", dt.datetime(2024, 2, 4)), ("2024-02-04\n", None),
    ("2024-02-30T00:00:00", None), ("2024-02-04T13:06:35+07:00", None), ("2024-02-04T13:06:35Z", None),
    ("05/06/2024", None), ("1717000000", None), (" 2024-02-04", None), ("2024-02-04T24:00:00", None),
    ("2024-02-04T13:06:35.1234567", None),
])
def test_parse_timestamp(spark, text, expected):
    assert _one(spark, parse_timestamp, text) == expected


def test_golden_catalogue(spark):
    out = ops.clean_products(golden.catalog(spark)).collect()
    assert sorted((r.product_id, r.price) for r in out) == [("G10", 12.5), ("G11", 8.0), ("G15", 2.25)]


def test_catalogue_tokens_and_repeats(spark):
    rows = [("P1", "A", "NA", "1"), ("P2", "B", " NA", "5"), ("P2", "B", " NA", "5.0"),
            ("007", "C", "c", "0"), ("P3", "D", "d", "NaN"), ("P4", "E", "e", "1d")]
    out = ops.clean_products(golden.catalog(spark, rows)).collect()
    assert sorted(tuple(r) for r in out) == [("007", "C", "c", 0.0), ("P2", "B", " NA", 5.0)]
    rejects = {r.product_id: r.reason for r in ops.catalog_rejects(golden.catalog(spark, rows)).collect()}
    assert rejects == {"P1": "missing_value", "P3": "missing_value", "P4": "bad_price"}


def test_golden_transactions(spark):
    out = ops.clean_transactions(golden.feed(spark)).collect()
    assert sorted(r.transaction_id for r in out) == ["s1", "s2", "s3", "s4"]
    assert {r.transaction_id: r.quantity for r in out}["s3"] == 4


def test_transaction_rules_order(spark):
    rows = [("a", "C", "P", "x", "oops", "2024-01-01"), ("b", "C", "P", "2.7", "-1", "2024-01-01"),
            ("c", None, "P", "1", "1", "2024-01-01"), ("d", "", "P", "0", "1", "2024-02-30T00:00:00"),
            ("e", "C", "P", "1", "oops", "2024-01-01")]
    f = golden.feed(spark, rows)
    kept = {r.transaction_id: r for r in ops.clean_transactions(f).collect()}
    assert set(kept) == {"d"} and kept["d"].timestamp is None and kept["d"].quantity == 0
    reasons = {r.transaction_id: r.reason for r in ops.transaction_rejects(f).collect()}
    assert reasons == {"a": "bad_quantity", "b": "negative_price", "c": "missing_value", "e": "bad_price"}


def test_bad_quantity_raises(spark):
    # The bad quantity row also has a bad price: the job must still fail.
    f = golden.feed(spark, [("a", "C", "P", "x", "oops", "2024-01-01")])
    with pytest.raises(Exception, match="bad quantity"):
        ops.clean_transactions(f, on_bad_quantity="raise").collect()


def test_dedup_feed_rows_counts_copies(spark):
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 5)
    rows = [(*golden.SALES[0], d1), (*golden.SALES[0], d2), (*golden.SALES[0], d2),
            ("t9", None, None, None, None, None, d1), ("t9", None, None, None, None, None, d1)]
    from ledgerlake.schemas import TRANSACTION_FEED
    out = {r.transaction_id: r for r in ops.dedup_feed_rows(spark.createDataFrame(rows, TRANSACTION_FEED)).collect()}
    assert (out["s1"].first_feed_date, out["s1"].last_feed_date, out["s1"].copies) == (d1, d2, 3)
    assert out["t9"].copies == 2
