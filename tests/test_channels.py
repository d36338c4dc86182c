"""Sales of all channels loaded together, against hand-worked results."""

import datetime as dt
import json

from ledgerlake.plans import channels
from ledgerlake.schemas import TRANSACTION_COLUMNS
from ledgerlake.sources.warehouse import Warehouse

D = dt.date
FEED = ", ".join(f"{c} string" for c in TRANSACTION_COLUMNS) + ", feed_date date"
UPLOADS = "payload_id bigint, feed_date date, channel string, payload string"


def sale(key, customer, quantity, price="0.1", day="2024-02-01", product="rake"):
    return key, customer, product, str(quantity), price, f"{day}T10:00:00"


def upload(number, day, channel, *sales):
    return number, day, channel, json.dumps([dict(zip(TRANSACTION_COLUMNS, s)) for s in sales])


def test_channels_by_hand(spark, scratch_dir, monkeypatch):
    kept, write = [], channels.written
    monkeypatch.setattr(channels, "written", lambda rows, purpose: kept.append(purpose) or write(rows, purpose))
    # Made-up sales.
    one, two = D(2024, 2, 1), D(2024, 2, 2)
    catalog = spark.createDataFrame([("rake", "Rake", "Tools", "5", D(2024, 1, 1))], "product_id string, product_name string, category string, price string, feed_date date")
    feed = [(*sale("both", "ann", 3), one), (*sale("conflict", "ann", 1), one), (*sale("moved", "bob", 1), one), (*sale("endless", "ann", 2, "inf"), one)]
    uploads = [upload(1, one, "app", sale("both", "ann", 3), sale("conflict", "ann", 2)),
               upload(2, two, "web", sale("moved", "bob", 7, day="2024-01-31"), sale("unknown", "bob", 1, product="none")), (3, two, "web", "[{")]
    target = Warehouse(spark, scratch_dir)
    found = channels.load_channels(target, catalog, spark.createDataFrame(feed, FEED), spark.createDataFrame(uploads, UPLOADS))
    assert sorted(map(tuple, found.collect())) == [("app", one, 1, 1, 3, 0.3), ("feed", one, 1, 1, 2, 0.0), ("web", D(2024, 1, 1), 1, 1, 7, 0.7)]
    aside = spark.read.parquet(f"{scratch_dir}/set_aside/*").select("transaction_id", "channel", "feed_date", "reason")
    assert sorted(map(tuple, aside.collect())) == [("conflict", "app", one, "key_conflict"), ("conflict", "feed", one, "key_conflict")]
    assert [r.payload_id for r in spark.read.parquet(f"{scratch_dir}/quarantine/*").collect()] == [3]
    assert kept == ["uploads"]  # who sent a sale comes with the load, not from cleaning all records again

    later = channels.load_channels(target, catalog, spark.createDataFrame([(*sale("both", "cat", 1), D(2024, 3, 1))], FEED), spark.createDataFrame([], UPLOADS))
    assert sorted(map(tuple, later.collect())) == [("feed", one, 1, 1, 1, 0.1), ("stored", D(2024, 1, 1), 1, 1, 7, 0.7), ("stored", one, 1, 1, 2, 0.0)]
