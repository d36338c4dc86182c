"""Upload parsing: strict JSON, numbers kept as written, quarantine, batch and stream ingest."""

import pyarrow as pa
import pytest

from ledgerlake.plans import payloads as plans
from ledgerlake.sources.payloads import UPLOADS_AT_ONCE, parsed_parts, split_payload
from ledgerlake.streaming import payload_stream


@pytest.mark.parametrize("text,status,count", [
    ('[{"transaction_id": "a", "quantity": 6}]', "ok", 1),
    (' \n [ ] \t', "ok", 0),
    ('[{"quantity": 1},', "not_json", 0),
    ('[1, 2] x', "not_json", 0),
    ("[{'quantity': 1}]", "not_json", 0),
    ('[NaN]', "not_json", 0),
    ('{"quantity": 1}', "not_array", 0),
    ('"text"', "not_array", 0),
    ('', "not_json", 0),
    ('[3, "s", null, {"price": 1.50}, [1]]', "ok", 1),
])
def test_split_payload_status(text, status, count):
    got_status, rows = split_payload(text)
    assert (got_status, len(rows)) == (status, count)


def test_split_payload_values_as_written():
    status, rows = split_payload('[{"quantity": 1e1, "price": 150.0, "customer_id": true, '
                                 '"product_id": null, "coupon": "X", "timestamp": " 2024-01-01 "}, 7, '
                                 '{"quantity": "two", "price": "19.999"}]')
    assert status == "ok"
    first, second = rows
    assert first["position"] == 0 and second["position"] == 2
    assert (first["quantity"], first["price"], first["customer_id"], first["product_id"], first["timestamp"]) == \
        ("1e1", "150.0", "true", None, " 2024-01-01 ")
    assert first["transaction_id"] is None
    assert (second["quantity"], second["price"]) == ("two", "19.999")


def test_quarantine_and_scan_cover_all_uploads(spark, sf01):
    from ledgerlake.sources.tables import read_table
    uploads = read_table(spark, sf01, "transaction_payloads")
    bad = {r.payload_id for r in plans.payload_quarantine(spark, sf01).collect()}
    scanned = {r.payload_id for r in plans.json_array_scan(spark, sf01).select("payload_id").distinct().collect()}
    assert not bad & scanned
    assert bad | scanned <= {r.payload_id for r in uploads.collect()}
    assert len(bad) >= 1


def test_stream_ingest_equals_batch(spark, sf001, scratch_dir):
    batch = sorted(tuple(r) for r in plans.payload_ingest(spark, sf001).collect())
    streamed = sorted(tuple(r) for r in payload_stream.payload_ingest_stream(spark, sf001, scratch_dir).collect())
    again = sorted(tuple(r) for r in payload_stream.payload_ingest_stream(spark, sf001, scratch_dir).collect())
    assert batch == streamed == again
    assert len(batch) > 0


def test_deep_nesting_and_lone_surrogates():
    # Made-up uploads: an extra field nested beyond any recursion limit, and half of a surrogate pair.
    deep = '{"a": [' * 50_000 + '1' + ']}' * 50_000
    status, rows = split_payload('[{"customer_id": "K1", "extra": %s, "price": [1, {"x": "a b"}]}]' % deep)
    assert status == "ok" and (rows[0]["customer_id"], rows[0]["price"]) == ("K1", '[1,{"x":"a b"}]')
    assert split_payload('[{"extra": %s}]' % deep.replace("1", "1,"))[0] == "not_json"
    assert split_payload('[{"extra": %s]' % deep)[0] == "not_json"
    assert split_payload('[{"customer_id": "x\\ud800y", "product_id": "\\ud83d\\ude00"}]')[1][0]["customer_id"] == "x\ufffdy"


def test_streams_read_tables_of_part_files(spark, sf001, scratch_dir):
    import os

    from ledgerlake.sources.tables import read_table
    from ledgerlake.streaming import fact_stream
    for name in ("transaction_payloads", "transaction_feed", "wh_fact_sales"):
        read_table(spark, sf001, name).repartition(3).write.parquet(os.path.join(scratch_dir, "tables", f"{name}.parquet"))
    for k, query in enumerate((payload_stream.payload_ingest_stream, fact_stream.streaming_fact_ingest, fact_stream.streaming_daily_quantity)):
        one, parts = (sorted(map(str, query(spark, d, os.path.join(scratch_dir, f"{k}{i}")).collect()))
                      for i, d in enumerate((sf001, os.path.join(scratch_dir, "tables"))))
        assert one == parts and one


def test_few_uploads_are_parsed_at_once():
    """A part is handed on before the next one is parsed, however many uploads a batch holds."""
    seen = []
    batch = pa.RecordBatch.from_arrays([pa.array(range(1000)), pa.array(["[]"] * 1000)], ["payload_id", "_text"])
    parts = parsed_parts([batch], ["payload_id", "status"], pa.string(), lambda text: seen.append(text) or split_payload(text)[0])
    assert next(parts).num_rows == len(seen) == UPLOADS_AT_ONCE
    assert [i for part in parts for i in part.column(0).to_pylist()] == list(range(UPLOADS_AT_ONCE, 1000))
