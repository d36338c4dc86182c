"""Report export file layout and caller SQL."""

import os

import pytest

from ledgerlake.plans import dashboard, reports


def test_report_export_file(spark, sf001, scratch_dir):
    path = os.path.join(scratch_dir, "report.csv")
    rows = reports.report_export(spark, sf001, "2023-01-01", "2023-03-31", path)
    text = open(path, encoding="utf-8").read().split("\n")
    names = [line for line in text if line in {s for s, _, _ in reports.SECTION_ORDER}]
    assert names == [s for s, _, _ in reports.SECTION_ORDER]
    assert text[1] == "product_name,total_sold"
    top = dashboard.top_products(spark, sf001, "2023-01-01", "2023-03-31").collect()
    assert text[2].rsplit(",", 1)[1] == str(top[0].total_sold)
    assert [r.section_no for r in rows.collect()] == sorted(r.section_no for r in rows.collect())
    per_section = {s: rows.where(f"section = '{s}'").count() for s, _, _ in reports.SECTION_ORDER}
    assert per_section["top_products"] == len(top)


def test_report_in_ordered_parts(spark, sf001, scratch_dir):
    whole, parts = os.path.join(scratch_dir, "report.csv"), os.path.join(scratch_dir, "parts")
    reports.report_export(spark, sf001, output_path=whole)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        reports.report_export(spark, sf001, output_path=parts, in_parts=True)
    finally:
        spark.conf.unset(setting)
    texts = [open(os.path.join(parts, name), encoding="utf-8").read() for name in sorted(os.listdir(parts)) if name.startswith("part-")]
    assert "".join(texts) == open(whole, encoding="utf-8").read()
    assert sum(text != "" for text in texts) > len(reports.SECTION_ORDER)
    with pytest.raises(FileExistsError):
        reports.report_export(spark, sf001, output_path=whole)


def test_sql_query_binds_dates_only_when_both_given(spark, sf001):
    query = "SELECT DISTINCT MONTH(f.timestamp) AS month FROM fact_sales f WHERE {date_range}"
    months = lambda **bounds: {r.month for r in reports.sql_query(spark, sf001, query, **bounds).collect()}
    assert months() == months(start="2023-03-01") > {3}
    assert months(start="2023-03-01", end="2023-03-31") == {3}
    every, ranged = ({r.category: r.n_sales for r in reports.sql_query(spark, sf001, **bounds).collect()}
                     for bounds in ({}, {"start": "2023-03-01", "end": "2023-03-31"}))
    assert ranged and all(n < every[c] for c, n in ranged.items())
