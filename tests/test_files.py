"""Feed files as delivered: CSV catalogue and JSON array transactions, read as text."""

import datetime as dt
import json
import os

from ledgerlake.operators import cleaning as ops
from ledgerlake.sources import files


def test_catalogue_csv_with_brackets_and_tokens(spark, scratch_dir):
    # A made-up price list; the name has glob characters on purpose.
    path = os.path.join(scratch_dir, "prices [may]*.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('product_id,product_name,category,price\n'
                '0042,"Lamp, ""Luna""",Light,39.90\n'
                'D-1,Door mat,NA,7\n'
                'D-2,N/A,Textiles,11.5\n'
                'E-9,Vase,Glass,on request\n'
                'E-8,Bowl,Glass,0\n')
    day = dt.date(2024, 5, 1)
    rows = files.read_catalogue_csv(spark, path, day)
    got = {r.product_id: r for r in rows.collect()}
    assert got["0042"].product_name == 'Lamp, "Luna"'
    assert got["D-1"].category is None and got["D-2"].product_name is None
    assert all(r.feed_date == day for r in got.values())
    assert sorted((r.product_id, r.price) for r in ops.clean_products(rows).collect()) == [("0042", 39.9), ("E-8", 0.0)]


def test_transactions_json_array(spark, scratch_dir):
    # Made-up sales: one JSON array, numbers both as JSON numbers and as text.
    path = os.path.join(scratch_dir, "sales {may}.json")
    records = [{"transaction_id": "a", "customer_id": "K1", "product_id": "0042", "quantity": 2, "price": 39.9, "timestamp": "2024-05-01T10:00:00"},
               {"transaction_id": "b", "customer_id": "K2", "product_id": "E-8", "quantity": "1.9", "price": "0.50", "timestamp": "2024-05-02"}]
    with open(path, "w", encoding="utf-8") as f:
        json.dump(records * 2, f, indent=2)
    rows = files.read_transactions_json(spark, path, dt.date(2024, 5, 2))
    assert sorted((r.transaction_id, r.product_id, r.quantity) for r in rows.collect()) == [("a", "0042", "2")] * 2 + [("b", "E-8", "1.9")] * 2
    clean = {r.transaction_id: (r.quantity, r.price) for r in ops.clean_transactions(rows).collect()}
    assert clean == {"a": (2, 39.9), "b": (1, 0.5)}


def test_result_csv_round_trip(spark, scratch_dir):
    from ledgerlake.schemas import CLEAN_PRODUCTS
    from ledgerlake.sources import lake
    df = spark.createDataFrame([("a,b", "x", "c", 1.25), ("", "y", "d", 0.0)], CLEAN_PRODUCTS)
    path = files.write_result_csv(df, os.path.join(scratch_dir, "result"))
    assert sorted(map(tuple, lake.read_snapshot(spark, path, CLEAN_PRODUCTS).collect())) == sorted(map(tuple, df.collect()))
