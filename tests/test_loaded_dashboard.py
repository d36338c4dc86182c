"""The dashboard over a warehouse that loads have written, and late arrivals."""

import datetime as dt
import os

import pytest

from ledgerlake.plans import dashboard, feed_load, feeds
from ledgerlake.schemas import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES, REPORT_RANGES
from ledgerlake.sources.warehouse import Warehouse, new_version
from tests import golden

T0 = dt.datetime(2023, 1, 1)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """The garden shop's feeds beside a warehouse with one older sale."""
    folder = str(tmp_path_factory.mktemp("shop"))
    resent = ("w1", "K8", "G11", "6", "8.0", "2023-07-01T10:00:00")
    day = dt.date(2024, 6, 1)
    tables = {
        "catalog_feed": golden.catalog(spark, day=dt.date(2024, 5, 1)),
        "transaction_feed": golden.feed(spark, day=day).union(golden.feed(spark, [resent, ("u", None, None, None, None, "soon")], day)),
        "wh_products": spark.createDataFrame([("G11", "Old hose", "Water", 9.0, T0, T0, None)], DIM_PRODUCTS),
        "wh_customers": spark.createDataFrame([("K8", None, None, T0, T0, None)], DIM_CUSTOMERS),
        "wh_fact_sales": spark.createDataFrame([("w1", "K8", "G11", 5, 8.0, dt.datetime(2023, 7, 1, 10), T0, T0, None)], FACT_SALES),
        "report_ranges": spark.createDataFrame([(1, None, None), (2, "2024-05-01", None), (3, "2024-05-01", "2024-05-04")], REPORT_RANGES),
    }
    for name, table in tables.items():
        table.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_sales_go_straight_into_a_first_load(spark, shop, scratch_dir, monkeypatch):
    """Only a caller that reads the sales rows again has them written besides the fact table."""
    kept, write = [], feed_load.written
    monkeypatch.setattr(feed_load, "written", lambda rows, purpose: kept.append(purpose) or write(rows, purpose))
    dashboard.loaded_warehouse_dashboard(spark, shop, scratch_dir)
    assert kept == ["product_rows"]


def test_loaded_sales_reach_the_dashboard(spark, shop):
    rows = {(r.request_id, r.section, r.label): (r.value, r.position) for r in dashboard.loaded_warehouse_dashboard(spark, shop).collect()}
    may = {k[1:]: v for k, v in rows.items() if k[0] == 3}
    assert may == {("top_products", "Basil"): (4.0, 1), ("top_products", "Rake"): (2.0, 2), ("top_products", "Hose"): (1.0, 3),
                   ("avg_order_value", "K7"): (17.0, None), ("avg_order_value", "K8"): (8.0, None),
                   ("revenue_by_category", "Tools"): (25.0, None), ("revenue_by_category", "Seeds"): (9.0, None),
                   ("revenue_by_category", "Water"): (8.0, None),
                   ("daily_sales_quantity", "2024-05-01"): (3.0, 1), ("daily_sales_quantity", "2024-05-03"): (4.0, 2)}
    # The restated sale counts once, with its new units, under the product's latest name.
    assert rows[1, "top_products", "Hose"] == (10.0, 1) and rows[1, "daily_sales_quantity", "2023-07-01"] == (6.0, 1)
    assert {k[1:]: v for k, v in rows.items() if k[0] == 1} == {k[1:]: v for k, v in rows.items() if k[0] == 2}


def test_late_arrivals(spark, shop):
    assert [tuple(r) for r in feeds.late_arrival_profile(spark, shop).collect()] == [
        (dt.date(2024, 6, 1), 18, 1, 16, 1, 336, 1, 1)]


def test_a_load_does_not_overwrite_another(spark, shop, scratch_dir):
    first, second = Warehouse(spark, scratch_dir, shop), Warehouse(spark, scratch_dir, shop)
    for load in (first, second):
        load.read("dim_products")
    version = new_version()
    first.commit(first.stage({"dim_products": first.read("dim_products")}, version), version, None, None)
    with pytest.raises(RuntimeError, match="another load"):
        second.commit({}, new_version(), None, None)
    assert dashboard.sales_with_products(spark, shop, scratch_dir).count() == 1
