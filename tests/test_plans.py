"""Physical plans: filters reach the scan, columns are pruned, no Python in the hot path."""

import pytest

from ledgerlake.plans import dashboard, feeds


def _plan(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_date_range_reaches_parquet_scan(spark, sf001, capsys):
    plan = _plan(dashboard.date_range_filter(spark, sf001, "2023-02-01", "2023-03-01"), capsys)
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert any("GreaterThanOrEqual(timestamp" in line and "LessThanOrEqual(timestamp" in line for line in pushed)


def test_top_products_takes_ordered_rows(spark, sf001, capsys):
    plan = _plan(dashboard.top_products(spark, sf001), capsys)
    assert "TakeOrderedAndProject" in plan


def test_measures_read_only_needed_columns(spark, sf001, capsys):
    plan = _plan(dashboard.avg_order_value(spark, sf001), capsys)
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    fact_schema = [s for s in schemas if "price" in s][0]
    assert "transaction_id" not in fact_schema and "created_at" not in fact_schema


@pytest.mark.parametrize("name", ["clean_transactions", "clean_products", "key_conflicts", "price_text_parse"])
def test_cleaning_runs_without_python(spark, sf001, capsys, name):
    plan = _plan(getattr(feeds, name)(spark, sf001), capsys)
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_bundle_runs_without_python(spark, sf001, capsys):
    plan = _plan(dashboard.dashboard_bundle(spark, sf001), capsys)
    assert "EvalPython" not in plan
    assert "WindowGroupLimit" in plan


def test_sales_join_broadcasts_small_catalogue(spark, sf001, capsys):
    plan = _plan(feeds.enrich_sales(spark, sf001), capsys)
    assert "BroadcastHashJoin" in plan and "EvalPython" not in plan


def test_feed_days_reach_the_scan(spark, sf001, capsys):
    import datetime as dt
    plan = _plan(feeds.clean_transactions(spark, sf001, days=[dt.date(2024, 5, 15)]), capsys)
    assert any("PushedFilters" in line and "feed_date" in line for line in plan.splitlines())
