"""Merges, the daily load gate, restart safety and lake snapshots."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import quality
from ledgerlake.plans import daily_load
from ledgerlake.schemas import CLEAN_PRODUCTS, CLEAN_TRANSACTIONS, DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES
from ledgerlake.sources import lake
from ledgerlake.sources.tables import read_table
from tests import golden

T0, T1 = dt.datetime(2023, 5, 1), dt.datetime(2024, 8, 4)
BUSY_DAY = dt.date(2024, 5, 15)
CONFLICT_DAY = dt.date(2024, 6, 15)  # its catalogue file gives one product two prices


def _facts(df):
    return sorted(tuple(r) for r in df.collect())


def test_daily_load_and_rerun(spark, sf001, scratch_dir):
    wh, lake_root = f"{scratch_dir}/wh", f"{scratch_dir}/lake"
    first = {r.table_name: tuple(r) for r in
             daily_load.daily_etl_run(spark, sf001, BUSY_DAY, T1, lake_root, wh, fail_on_check_failure=False).collect()}
    assert all(v[4] for v in first.values())
    fact_after_first = _facts(daily_load.star_schema_load(spark, sf001, BUSY_DAY, T1, wh))
    second = {r.table_name: tuple(r) for r in
              daily_load.daily_etl_run(spark, sf001, BUSY_DAY, T1 + dt.timedelta(hours=2), lake_root, wh,
                                       fail_on_check_failure=False).collect()}
    assert first == second
    assert _facts(daily_load.star_schema_load(spark, sf001, BUSY_DAY, T1, wh)) == fact_after_first
    stored = read_table(spark, sf001, "wh_fact_sales").count()
    assert len(fact_after_first) == stored + first["fact_sales"][2]


def test_rerun_after_stop_equals_clean_load_at_rerun_time(spark, sf001, scratch_dir):
    t2 = T1 + dt.timedelta(hours=3)
    resumed = _facts(daily_load.daily_load_rerun(spark, sf001, BUSY_DAY, T1, t2, "before_commit",
                                                 f"{scratch_dir}/lake", f"{scratch_dir}/wh"))
    clean = _facts(daily_load.star_schema_load(spark, sf001, BUSY_DAY, t2, f"{scratch_dir}/wh2"))
    assert resumed == clean
    new_rows = [r for r in resumed if r[6] == t2]
    assert new_rows and all(r[7] == t2 for r in new_rows)


def test_rejected_batch_writes_nothing(spark, sf001, scratch_dir, monkeypatch):
    real = daily_load.day_batches

    def with_conflict(*args, **kwargs):
        b = real(*args, **kwargs)
        extra = b.facts.limit(1).withColumn("quantity", F.col("quantity") + 1)
        b.facts = b.facts.unionByName(extra)
        return b

    monkeypatch.setattr(daily_load, "day_batches", with_conflict)
    summary = daily_load.daily_etl_run(spark, sf001, BUSY_DAY, T1, f"{scratch_dir}/lake", f"{scratch_dir}/wh")
    assert not any(r.written for r in summary.collect())
    wh = daily_load.Warehouse(spark, f"{scratch_dir}/wh", sf001)
    assert wh.latest_commit() is None
    assert _facts(wh.read("fact_sales")) == _facts(read_table(spark, sf001, "wh_fact_sales"))


def test_long_id_blocks_load(spark, sf001, scratch_dir, monkeypatch):
    real = daily_load.day_batches

    def with_long_id(*args, **kwargs):
        b = real(*args, **kwargs)
        b.customers = b.customers.unionByName(spark.createDataFrame([("C" * 51,)], "customer_id string"))
        return b

    monkeypatch.setattr(daily_load, "day_batches", with_long_id)
    summary = daily_load.daily_etl_run(spark, sf001, BUSY_DAY, T1, f"{scratch_dir}/lake", f"{scratch_dir}/wh")
    assert not any(r.written for r in summary.collect())


def test_snapshot_round_trip_and_replace(spark, scratch_dir):
    # Made-up rows with the awkward text a CSV writer must keep.
    rows = [("a,b", 'say "hi"', "two\nlines", 3, 0.1 + 0.2, dt.datetime(2024, 1, 2, 3, 4, 5, 123456)),
            ("  spaced  ", "", None, -1, 1.23456785e7, None), ("ünï", "x", "y", 2 ** 40, 1e-7, T0)]
    df = spark.createDataFrame(rows, CLEAN_TRANSACTIONS)
    day = dt.date(2024, 8, 3)
    path = lake.write_snapshot(df, scratch_dir, "transactions", day)
    assert path.endswith("transactions/08-03-24-transactions.csv")
    assert sorted(map(tuple, lake.read_snapshot(spark, path, CLEAN_TRANSACTIONS).collect()), key=str) == \
        sorted(rows, key=str)
    lake.write_snapshot(df.limit(1), scratch_dir, "transactions", day)
    assert lake.read_snapshot(spark, path, CLEAN_TRANSACTIONS).count() == 1


def test_lake_backup_manifest(spark, sf001, scratch_dir):
    manifest = {r.table_name: r for r in daily_load.daily_lake_backup(spark, sf001, BUSY_DAY, scratch_dir).collect()}
    assert set(manifest) == {"products", "transactions", "sales"}
    assert manifest["sales"].path.endswith("sales/05-15-24-sales.csv")
    b = daily_load.day_batches(spark, sf001, BUSY_DAY)
    assert manifest["transactions"].row_count == b.transactions.count()
    assert manifest["sales"].row_count == b.sales.count()
    b.release()


def test_catalogue_conflict_day_is_rejected(spark, sf001, scratch_dir):
    summary = daily_load.daily_etl_run(spark, sf001, CONFLICT_DAY, T1, f"{scratch_dir}/lake", f"{scratch_dir}/wh")
    assert not any(r.written for r in summary.collect())
    assert daily_load.Warehouse(spark, f"{scratch_dir}/wh", sf001).latest_commit() is None


def test_load_history_lists_committed_loads(spark, sf001, scratch_dir):
    wh = f"{scratch_dir}/wh"
    day2 = dt.date(2024, 5, 16)
    daily_load.daily_etl_run(spark, sf001, BUSY_DAY, T1, f"{scratch_dir}/lake", wh, fail_on_check_failure=False)
    daily_load.daily_etl_run(spark, sf001, day2, T1, f"{scratch_dir}/lake", wh, fail_on_check_failure=False)
    history = daily_load.load_history(spark, sf001, warehouse_root=wh).collect()
    assert [r.run_date for r in history] == [BUSY_DAY] * 3 + [day2] * 3
    assert {r.table_name for r in history} == {"dim_products", "dim_customers", "fact_sales"}


def test_empty_star_schema_has_declared_types(spark):
    from ledgerlake.sources.warehouse import empty_star_schema
    tables = empty_star_schema(spark)
    assert tables["fact_sales"].schema["quantity"].dataType.simpleString() == "int"
    assert all(df.count() == 0 for df in tables.values())


def test_a_returned_sale_is_loaded_and_reported(spark, scratch_dir, caplog):
    """Made-up day whose only sale has a quantity of -1, which cleaning accepts and a warehouse check reports."""
    day = dt.date(2024, 5, 3)
    tables = {"catalog_feed": golden.catalog(spark, golden.CATALOG_ROWS[:2], dt.date(2024, 5, 1)),
              "transaction_feed": golden.feed(spark, [("back", "K7", "G11", "-1", "2.0", "2024-05-02T09:00:00")], day),
              "wh_products": spark.createDataFrame([], DIM_PRODUCTS), "wh_customers": spark.createDataFrame([], DIM_CUSTOMERS),
              "wh_fact_sales": spark.createDataFrame([], FACT_SALES)}
    for name, table in tables.items():
        table.write.parquet(f"{scratch_dir}/{name}.parquet")
    summary = {r.table_name: (r.batch_rows, r.inserted, r.written) for r in daily_load.daily_etl_run(spark, scratch_dir, day).collect()}
    assert summary["fact_sales"] == (1, 1, True) and summary["dim_customers"] == (1, 1, True)
    assert "fact_sales.quantity min: -1.0, failed" in caplog.text
    with pytest.raises(quality.CheckFailed):
        daily_load.daily_etl_run(spark, scratch_dir, day, fail_on_check_failure=True)
