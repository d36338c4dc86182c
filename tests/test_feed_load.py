"""From delivered files to the dashboard, and what became of each file's rows."""

import datetime as dt
import json
import os

import pytest

from ledgerlake.plans import dashboard
from ledgerlake.plans.feed_load import load_delivered_files
from ledgerlake.schemas import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES, REPORT_RANGES, TRANSACTION_COLUMNS
from ledgerlake.sources.warehouse import Warehouse, new_version

T0 = dt.datetime(2023, 1, 1)

#: Made-up catalogue files: a quoted name with a comma, quotes and a line break, missing values, bad prices, a repeat, a key with two prices.
MAY = 'product_id,product_name,category,price\nG1,"Rake, ""big""\nblue",Tools,10\nG1,"Rake, ""big""\nblue",Tools,10.0\nG2,Hose,Water,1d\n,Pot,Clay,1\nG3,NA,Clay,1\nG4,Basil,Seeds,2\n'
JUNE = "product_id,product_name,category,price\nG1,Rake,Tools,11\nG5,Cup,Clay,3\nG5,Cup,Clay,4\n"


def sale(key, customer="K1", product="G1", quantity="1", price="10", at="2024-05-02T08:00:00"):
    return dict(zip(TRANSACTION_COLUMNS, (key, customer, product, quantity, price, at)))


#: Made-up transaction files, numbers and texts mixed.
FILES = {
    "2024-05-03": [sale("a"), sale("a"), sale("b", quantity=3, price=2.5, product="G4"), sale("c", quantity="two"), sale("d", price=None),
                   sale("e", product="G9"), sale("f", at="soon"), sale("w", quantity=5)],
    "2024-06-02": [sale("a", quantity=2), sale("g", "K2 "), sale("h"), sale("h", quantity=4), sale("b", product="G4")],
}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("deliveries"))
    os.makedirs(f"{root}/files/products")
    os.makedirs(f"{root}/files/transactions")
    for day, text in (("2024-05-01", MAY), ("2024-06-01", JUNE)):
        with open(f"{root}/files/products/catalogue-{day}.csv", "w") as f:
            f.write(text)
    for day, rows in FILES.items():
        with open(f"{root}/files/transactions/{day}.json", "w") as f:
            json.dump(rows, f, indent=1)
    tables = {"wh_products": spark.createDataFrame([("G4", "Basil", "Herbs", 1.0, T0, T0, None)], DIM_PRODUCTS),
              "wh_customers": spark.createDataFrame([("K1", "Zoë Example", "1 Garden Row", T0, T0, None)], DIM_CUSTOMERS),
              "wh_fact_sales": spark.createDataFrame([("w", "K1", "G1", 1, 9.0, dt.datetime(2023, 3, 1), T0, T0, None)], FACT_SALES),
              "report_ranges": spark.createDataFrame([(1, None, None)], REPORT_RANGES)}
    for name, table in tables.items():
        table.write.parquet(f"{root}/{name}.parquet")
    return root


def test_from_files_to_the_dashboard(spark, shop):
    warehouse = f"{shop}/warehouse"
    account = sorted(tuple(r) for r in load_delivered_files(spark, f"{shop}/files", shop, warehouse).collect())
    D = dt.date
    assert account == [  # kind, file, records, rejected, clean, unmatched, set aside, inserted, updated
        ("products", D(2024, 5, 1), 6, 3, 2, 0, 0, 1, 1), ("products", D(2024, 6, 1), 3, 0, 3, 0, 2, 0, 1),
        ("transactions", D(2024, 5, 3), 8, 2, 5, 1, 1, 2, 1), ("transactions", D(2024, 6, 2), 5, 0, 5, 1, 2, 1, 1)]
    loaded = Warehouse(spark, warehouse, shop)
    assert {tuple(r)[:4] for r in loaded.read("dim_customers").collect()} == {("K1", "Zoë Example", "1 Garden Row", T0), ("K2 ", None, None, dt.datetime(2024, 6, 3))}
    old = loaded.read("fact_sales").where("transaction_id = 'w'").first()
    assert (old.quantity, old.created_at) == (5, T0)
    kept = spark.read.parquet(f"{warehouse}/not_loaded/*")
    assert {r.reason: r.n for r in kept.groupBy("reason").agg({"*": "count"}).toDF("reason", "n").collect()} == {
        "missing_value": 3, "bad_price": 1, "key_conflict": 4, "bad_quantity": 1, "null_timestamp": 1}
    shown = {(r.section, r.label): r.value for r in dashboard.dashboard_bundle(spark, shop, warehouse).collect()}
    assert shown == {("top_products", "Rake"): 8.0, ("top_products", "Basil"): 3.0, ("avg_order_value", "K1"): (20 + 7.5 + 50) / 3, ("avg_order_value", "K2 "): 10.0,
                     ("revenue_by_category", "Tools"): 80.0, ("revenue_by_category", "Seeds"): 7.5, ("daily_sales_quantity", "2024-05-02"): 11.0}


def test_account_and_merge_move_no_sale_again(spark, shop, scratch_dir):
    """The account only adds up counts, and stored sales that the files hold in rejected or set-aside rows stay."""
    facts = [(k, "K1", "G1", 1, 9.0, dt.datetime(2023, 3, 1), T0, T0, None) for k in ("c", "e", "f", "h", "w", "z")]
    spark.createDataFrame(facts, FACT_SALES).write.parquet(f"{scratch_dir}/wh_fact_sales.parquet")
    for name in ("wh_products", "wh_customers"):
        spark.read.parquet(f"{shop}/{name}.parquet").write.parquet(f"{scratch_dir}/{name}.parquet")
    account = load_delivered_files(spark, f"{shop}/files", scratch_dir, f"{scratch_dir}/warehouse")
    counts = {r.feed_date: (r.unmatched, r.set_aside, r.inserted, r.updated) for r in account.where("file_kind = 'transactions'").collect()}
    assert counts == {dt.date(2024, 5, 3): (1, 1, 2, 1), dt.date(2024, 6, 2): (1, 2, 1, 1)}
    loaded = Warehouse(spark, f"{scratch_dir}/warehouse", scratch_dir).read("fact_sales")
    assert {r.transaction_id: (r.quantity, r.price) for r in loaded.collect()} == {
        "a": (2, 10.0), "b": (3, 2.5), "g": (1, 10.0), "w": (5, 10.0), **dict.fromkeys("cefhz", (1, 9.0))}
    again = load_delivered_files(spark, f"{shop}/files", scratch_dir, f"{scratch_dir}/warehouse").where("file_kind = 'transactions'")
    assert {r.feed_date: (r.unmatched, r.set_aside, r.inserted, r.updated) for r in again.collect()} == {
        dt.date(2024, 5, 3): (1, 1, 0, 3), dt.date(2024, 6, 2): (1, 2, 0, 2)}
    assert Warehouse(spark, f"{scratch_dir}/warehouse", scratch_dir).read("fact_sales").count() == 9
    moved = [line for line in account._jdf.queryExecution().toString().splitlines() if "Exchange" in line]
    assert moved and not [line for line in moved if "transaction_id" in line or "product_id" in line]


def test_of_two_loads_at_once_one_commits(spark, scratch_dir, monkeypatch):
    """The second load commits between the first one's check and its own record."""
    from ledgerlake.sources import fs
    first, second = Warehouse(spark, scratch_dir), Warehouse(spark, scratch_dir)
    for load in (first, second):
        load.read("dim_products")
    write = fs.write_text

    def interrupted(*args):
        monkeypatch.setattr(fs, "write_text", write)
        second.commit({}, new_version(), None, None, {"kind": "second"})
        write(*args)

    monkeypatch.setattr(fs, "write_text", interrupted)
    with pytest.raises(RuntimeError, match="same moment"):
        first.commit({}, new_version(), None, None, {"kind": "first"})
    assert [c["kind"] for c in first.commits()] == ["second"]
