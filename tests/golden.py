"""A small garden shop used by several tests, built as DataFrames.

Its catalogue has one row twice and three rows that cleaning drops (no name, a
negative price, a price in words).  All rows are made up for the tests.
"""

import datetime as dt

from ledgerlake.schemas import CATALOG_FEED, TRANSACTION_FEED

FEED_DAY = dt.date(2024, 8, 3)

CATALOG_ROWS = [
    ("G10", "Rake", "Tools", "12.50"),
    ("G11", "Hose", "Water", " 8 "),
    ("G12", None, "Seeds", "1.10"),
    ("G11", "Hose", "Water", "8.00"),
    ("G13", "Spade", "Tools", "-3"),
    ("G14", "Thyme", "Seeds", "two"),
    ("G15", "Basil", "Seeds", "2.25"),
]

SALES = [
    ("s1", "K7", "G10", "2", "12.5", "2024-05-01T09:30:00"),
    ("s2", "K8", "G11", "1", "8.0", "2024-05-01T17:00:00"),
    ("s3", "K7", "G15", "4", "2.25", "2024-05-03T08:15:00"),
    ("s4", "K9", "G11", "3", "7.5", "2024-05-20T12:00:00"),
]


def catalog(spark, rows=CATALOG_ROWS, day=FEED_DAY):
    return spark.createDataFrame([(*r, day) for r in rows], CATALOG_FEED)


def feed(spark, rows=None, day=FEED_DAY):
    rows = rows if rows is not None else SALES * 4
    return spark.createDataFrame([(*r, day) for r in rows], TRANSACTION_FEED)
