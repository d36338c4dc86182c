"""Backfills and streams against brute-force sequential replays on small tables."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from ledgerlake.operators import cleaning as ops
from ledgerlake.plans import backfill, feeds
from ledgerlake.schemas import PRODUCT_COLUMNS, TRANSACTION_COLUMNS
from ledgerlake.sources.tables import read_table
from ledgerlake.streaming import fact_stream


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _sequential_fact_replay(spark, tables_dir):
    """Day-by-day replay written as a plain loop over each day's batch."""
    state = {r.transaction_id: tuple(r)[1:6] for r in
             read_table(spark, tables_dir, "wh_fact_sales").select(*TRANSACTION_COLUMNS).collect()}
    sales = feeds.enrich_sales(spark, tables_dir).select(*TRANSACTION_COLUMNS, "feed_date").distinct().collect()
    by_day = defaultdict(list)
    for r in sales:
        by_day[r.feed_date].append(r)
    for day in sorted(by_day):
        versions = defaultdict(list)
        for r in by_day[day]:
            versions[r.transaction_id].append(r)
        for key, rows in versions.items():
            if len(rows) > 1:
                continue
            r = rows[0]
            if r.timestamp is None or max(len(r.transaction_id), len(r.customer_id), len(r.product_id)) > 50:
                continue
            if not (-2 ** 31 <= r.quantity < 2 ** 31):
                continue
            state[key] = (r.customer_id, r.product_id, r.quantity, r.price, r.timestamp)
    return sorted(((k, *v) for k, v in state.items()), key=repr)


def test_feed_backfill_equals_sequential_replay(spark, sf001, scratch_dir):
    got = _rows(backfill.feed_backfill(spark, sf001, scratch_dir))
    assert got == _sequential_fact_replay(spark, sf001)


def test_feed_backfill_resumes(spark, sf001, scratch_dir):
    whole = _rows(backfill.feed_backfill(spark, sf001, f"{scratch_dir}/a"))
    partial = backfill.feed_backfill(spark, sf001, f"{scratch_dir}/b", stop_after=dt.date(2024, 5, 1))
    committed = backfill.Replay(spark, f"{scratch_dir}/b").committed()
    assert committed and max(committed) == dt.date(2024, 5, 1)
    assert partial.count() > 0
    assert _rows(backfill.feed_backfill(spark, sf001, f"{scratch_dir}/b")) == whole
    set_aside = backfill.set_aside_rows(spark, f"{scratch_dir}/b")
    assert set_aside.where(F.col("reason").isNull()).count() == 0


def test_product_backfill_equals_sequential_replay(spark, sf001, scratch_dir):
    got = _rows(backfill.product_dimension_backfill(spark, sf001, scratch_dir))
    state = {r.product_id: tuple(r)[1:] for r in
             read_table(spark, sf001, "wh_products").select(*PRODUCT_COLUMNS).collect()}
    clean = ops.clean_products(read_table(spark, sf001, "catalog_feed"), by_file=True).collect()
    by_file = defaultdict(lambda: defaultdict(list))
    for r in clean:
        by_file[r.feed_date][r.product_id].append(r)
    for day in sorted(by_file):
        for key, rows in by_file[day].items():
            r = rows[0]
            if len(rows) > 1 or len(key) > 50 or len(r.product_name) > 255 or len(r.category) > 255:
                continue
            state[key] = (r.product_name, r.category, r.price)
    assert got == sorted(((k, *v) for k, v in state.items()), key=repr)


def _latest_clean_versions(spark, tables_dir):
    typed = ops.typed_transactions(read_table(spark, tables_dir, "transaction_feed")).where(
        F.col("timestamp").isNotNull()).collect()
    best = {}
    for r in typed:
        cand = (r.feed_date, r.customer_id, r.product_id, r.quantity, r.price, r.timestamp)
        key = tuple((v is not None, v if v is not None else 0) for v in cand)
        if r.transaction_id not in best or key > best[r.transaction_id][0]:
            best[r.transaction_id] = (key, cand)
    return {k: v[1] for k, v in best.items()}


def test_streaming_fact_ingest_equals_latest_versions(spark, sf001, scratch_dir):
    latest = _latest_clean_versions(spark, sf001)
    state = {r.transaction_id: tuple(r)[1:6] for r in
             read_table(spark, sf001, "wh_fact_sales").select(*TRANSACTION_COLUMNS).collect()}
    for k, v in latest.items():
        state[k] = v[1:]
    want = sorted(((k, *v) for k, v in state.items()), key=repr)
    assert _rows(fact_stream.streaming_fact_ingest(spark, sf001, scratch_dir)) == want
    assert _rows(fact_stream.streaming_fact_ingest(spark, sf001, scratch_dir)) == want


def test_streaming_daily_quantity_equals_latest_versions(spark, sf001, scratch_dir):
    totals = defaultdict(int)
    for v in _latest_clean_versions(spark, sf001).values():
        totals[v[5].date()] += v[3]
    got = [(r.date, r.total_quantity) for r in fact_stream.streaming_daily_quantity(spark, sf001, scratch_dir).collect()]
    assert got == sorted(totals.items())


def test_stream_applies_late_corrections_across_batches(spark, scratch_dir):
    import os
    import time

    import pyarrow as pa
    import pyarrow.parquet as pq

    tables = os.path.join(scratch_dir, "tables")
    os.makedirs(tables)
    d = dt.date
    names = ["transaction_id", "customer_id", "product_id", "quantity", "price", "timestamp", "feed_date"]
    # Made-up feed files arriving one after another.
    files = [
        [("k1", "C1", "P1", "5", "1.0", "2024-01-01T10:00:00", d(2024, 1, 2)),
         ("k2", "C1", "P1", "2", "1.0", "2024-01-01T11:00:00", d(2024, 1, 2))],
        [("k1", "C1", "P1", "7", "1.0", "2024-01-03T09:00:00", d(2024, 1, 10)),
         ("k3", "C2", "P1", "4", "1.0", "2023-11-20T08:00:00", d(2024, 1, 10)),
         ("k4", "C2", "P1", "1", "1.0", "2024-01-05", d(2024, 1, 10))],
        [("k1", "C1", "P1", "5", "1.0", "2024-01-01T10:00:00", d(2024, 1, 2)),
         ("k2", "C1", "P1", "x", "1.0", "2024-01-01T11:00:00", d(2024, 1, 11)),
         ("k5", "C3", "P1", "3", "1.0", "2024-02-30T00:00:00", d(2024, 1, 11))],
    ]
    schema = pa.schema([(n, pa.string()) for n in names[:-1]] + [("feed_date", pa.date32())])
    for i, rows in enumerate(files):
        cols = list(zip(*rows))
        pq.write_table(pa.table({n: list(c) for n, c in zip(names, cols)}, schema=schema),
                       os.path.join(tables, f"transaction_feed-{i:02d}.parquet"))
        time.sleep(1.1)
    from ledgerlake.schemas import FACT_SALES
    spark.createDataFrame([], FACT_SALES).write.parquet(os.path.join(tables, "wh_fact_sales.parquet"))
    work = os.path.join(scratch_dir, "work")
    daily = [(r.date, r.total_quantity) for r in fact_stream.streaming_daily_quantity(spark, tables, work, batch_bytes=1).collect()]
    assert daily == [(d(2023, 11, 20), 4), (d(2024, 1, 1), 2), (d(2024, 1, 3), 7), (d(2024, 1, 5), 1)]
    facts = {r.transaction_id: r.quantity for r in fact_stream.streaming_fact_ingest(spark, tables, work, batch_bytes=1).collect()}
    assert facts == {"k1": 7, "k2": 2, "k3": 4, "k4": 1}
    assert len(fs_names(spark, os.path.join(work, "daily"))) == 3


def fs_names(spark, path):
    from ledgerlake.sources import fs
    return [n for n in fs.list_names(spark, path) if n.startswith("batch_id=")]
