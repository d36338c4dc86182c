"""Facts restored from lake snapshots, and dropped sales loaded later."""

import datetime as dt
import os

import pytest

from ledgerlake.operators import cleaning as ops
from ledgerlake.plans import backfill, feeds, recovery
from ledgerlake.schemas import CLEAN_TRANSACTIONS, DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES, TRANSACTION_COLUMNS
from ledgerlake.sources import lake
from ledgerlake.sources.tables import read_table
from ledgerlake.sources.warehouse import Warehouse
from tests import golden

T = dt.datetime(2024, 8, 1, 10, 0, 0, 250_000)


def test_restored_facts_are_those_of_the_backfill(spark, sf001, scratch_dir):
    days = ops.file_dates(read_table(spark, sf001, "transaction_feed"))
    lake.write_daily_snapshots(feeds.enrich_sales(spark, sf001), scratch_dir, "sales", days)
    assert len(os.listdir(f"{scratch_dir}/sales")) == len(days)
    restored = sorted(map(tuple, recovery.restore_facts(spark, scratch_dir).collect()), key=repr)
    loaded = {r.transaction_id: tuple(r) for r in backfill.feed_backfill(spark, sf001).collect()}
    assert restored and all(loaded[r[0]] == r for r in restored)
    old = {r.transaction_id for r in read_table(spark, sf001, "wh_fact_sales").select("transaction_id").collect()}
    assert set(loaded) - {r[0] for r in restored} <= old


def test_snapshots_are_replayed_by_date_and_keep_odd_values(spark, scratch_dir):
    rows = [(dt.date(2024, 12, 30), ("k", "C 1 ", 'P"1', 1, 0.1 + 0.2, T)), (dt.date(2025, 1, 5), ("k", "", "P,1", 2, float("inf"), T)),
            (dt.date(2025, 1, 5), ("late", None, "", 2, 1.0, None)), (dt.date(2025, 1, 5), ("two", "C", "P", 1, 1.0, T)),
            (dt.date(2025, 1, 5), ("two", "C", "P", 2, 1.0, T)), (dt.date(2025, 1, 5), ("mark", None, "", 2, 1.0, T))]
    for day in {d for d, _ in rows}:
        lake.write_snapshot(spark.createDataFrame([r for d, r in rows if d == day], CLEAN_TRANSACTIONS), scratch_dir, "sales", day)
    assert sorted(map(tuple, recovery.restore_facts(spark, scratch_dir).collect())) == [("k", "", "P,1", 2, float("inf"), T), ("mark", None, "", 2, 1.0, T)]


def test_rows_move_once_from_snapshots_to_latest_versions(spark):
    batch = spark.range(10).selectExpr("cast(id as string) transaction_id", "'C' customer_id", "'P' product_id", "id quantity", "1.0D price",
                                       "timestamp_ntz'2024-08-01' timestamp", "date'2024-08-01' feed_date")
    latest = backfill.latest_versions(backfill.with_fact_reasons(batch).where("reason is null"), "transaction_id", TRANSACTION_COLUMNS[1:])
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_a_snapshot_is_not_replaced(spark, scratch_dir):
    day, sales = dt.date(2024, 1, 2), spark.createDataFrame([(1, dt.date(2024, 1, 2))], "x int, feed_date date")
    lake.write_daily_snapshots(sales, scratch_dir, "sales", [day, dt.date(2024, 1, 3)])
    with pytest.raises(lake.SnapshotWriteError):
        lake.write_daily_snapshots(sales, scratch_dir, "sales", [day])


def test_dropped_sales(spark, scratch_dir):
    """Made-up feeds: G15 is missing from June's catalogue, and G99 from both."""
    may, june = dt.date(2024, 5, 1), dt.date(2024, 6, 1)
    first = [("s1", "K7", "G15", "1", "2.0", "2024-05-02T09:00:00"), ("s2", "K7", "G15", "1", "2.0", "2024-05-02T09:00:00")]
    later = [("s1", "K7", "G15", "1", "2.0", "2024-05-02T09:00:00"), ("s2", "K7", "G15", "7", "2.0", "2024-05-02T09:00:00"),
             ("s3", "K9", "G15", "4", "2.0", "2024-06-02T09:00:00"), ("s4", "K9", "G99", "4", "2.0", "2024-06-02T09:00:00"),
             ("s5", "K9", "G15", "4", "2.0", "some day"), ("s6", "K9", "G11", "4", "2.0", "2024-06-02T09:00:00")]
    tables = {"catalog_feed": golden.catalog(spark, day=may).union(golden.catalog(spark, golden.CATALOG_ROWS[:2], june)),
              "transaction_feed": golden.feed(spark, first, dt.date(2024, 5, 3)).union(golden.feed(spark, later, dt.date(2024, 6, 3))),
              "wh_products": spark.createDataFrame([], DIM_PRODUCTS), "wh_customers": spark.createDataFrame([], DIM_CUSTOMERS),
              "wh_fact_sales": spark.createDataFrame([], FACT_SALES)}
    for name, table in tables.items():
        table.write.parquet(f"{scratch_dir}/{name}.parquet")
    found = recovery.recover_dropped_sales(spark, scratch_dir)
    assert sorted((r.transaction_id, r.quantity, r.action) for r in found.collect()) == [("s2", 7, "update"), ("s3", 4, "insert")]
    root = f"{scratch_dir}/warehouse"
    from ledgerlake.plans.feed_load import load_feeds
    load_feeds(Warehouse(spark, root, scratch_dir), tables["catalog_feed"], tables["transaction_feed"])
    assert recovery.recover_dropped_sales(spark, scratch_dir, root).count() == 2
    assert recovery.recover_dropped_sales(spark, scratch_dir, root).count() == 0
    facts = {r.transaction_id: r.quantity for r in Warehouse(spark, root, scratch_dir).read("fact_sales").collect()}
    assert facts == {"s1": 1, "s2": 7, "s3": 4, "s6": 4}
