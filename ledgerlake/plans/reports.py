"""Report export and caller SQL over the warehouse.

``report_export`` writes the four dashboard results for one date range as
one UTF-8 CSV report in sections (name line, header line, rows, then a
blank line pair), in the fixed order top products, average order value,
revenue by category, daily units.  It is one file, or a folder of ordered
parts if one task would take too long to write it.

``sql_query`` runs caller SQL over the stored tables, binding the two
dates as named parameters only when both are given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.config import fresh_folder
from ledgerlake.functions.dates import normalize_bound
from ledgerlake.operators import metrics
from ledgerlake.plans.common import warehouse
from ledgerlake.sources import fs

SECTION_ORDER = [
    ("top_products", "product_name", "total_sold"),
    ("avg_order_value", "customer_id", "avg_order_value"),
    ("revenue_by_category", "category", "total_revenue"),
    ("daily_sales_quantity", "date", "total_quantity"),
]


def report_rows(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """``section_no, section, label, metric, value, _order`` for one date range."""
    products, customers, fact = warehouse(spark, tables_dir)
    kept = metrics.date_range_filter(fact, start, end)
    top = metrics.top_products(kept, products).select(
        F.col("product_name").alias("label"), F.col("total_sold").cast("double").alias("value"),
        F.col("rank").cast("double").alias("_order"))
    aov = metrics.avg_order_value(kept, customers).select(
        F.col("customer_id").alias("label"), F.col("avg_order_value").alias("value"), F.lit(None).cast("double").alias("_order"))
    rev = metrics.revenue_by_category(kept, products).select(
        F.col("category").alias("label"), F.col("total_revenue").alias("value"), F.lit(None).cast("double").alias("_order"))
    daily = metrics.daily_sales_quantity(kept).select(
        F.date_format("date", "yyyy-MM-dd").alias("label"), F.col("total_quantity").cast("double").alias("value"),
        F.lit(None).cast("double").alias("_order"))
    parts = []
    for i, ((section, _, metric), df) in enumerate(zip(SECTION_ORDER, (top, aov, rev, daily)), start=1):
        parts.append(df.select(F.lit(i).alias("section_no"), F.lit(section).alias("section"), "label",
                               F.lit(metric).alias("metric"), "value", "_order"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _lines(rows: DataFrame) -> DataFrame:
    """Report lines with a sort key: per section a name line, a header line, then the rows."""
    whole = F.col("section").isin("top_products", "daily_sales_quantity")
    value_text = F.when(whole, F.col("value").cast("bigint").cast("string")).otherwise(F.col("value").cast("string"))
    body = rows.select("section_no", F.lit(2).alias("_kind"), F.coalesce("_order", F.lit(0.0)).alias("_o"),
                       F.coalesce("label", F.lit("")).alias("_l"),
                       F.to_csv(F.struct(F.col("label"), value_text)).alias("line"))
    heads = []
    for i, (section, label_name, metric) in enumerate(SECTION_ORDER, start=1):
        heads += [(i, 0, section), (i, 1, f"{label_name},{metric}"), (i, 3, ""), (i, 4, "")]
    spark = rows.sparkSession
    head = spark.createDataFrame([h for h in heads if not (h[0] == len(SECTION_ORDER) and h[1] > 2)],
                                 "section_no int, _kind int, line string") \
        .select("section_no", "_kind", F.lit(0.0).alias("_o"), F.lit("").alias("_l"), "line")
    return body.unionByName(head)


PLACE = ["section_no", "_kind", "_o", "_l"]


def write_report(spark: SparkSession, rows: DataFrame, output_path: str, in_parts: bool = False) -> str:
    """Write the sectioned CSV report as one new UTF-8 file at ``output_path``.

    One task sorts and writes it.  ``in_parts`` is for reports with very many customers:
    ``output_path`` is then a folder, each task writes one range of the sorted lines, and
    the part files in the order of their names are the report.
    """
    if fs.exists(spark, output_path):
        raise FileExistsError(output_path)
    lines = _lines(rows)
    if in_parts:
        lines.orderBy(*PLACE).select("line").write.text(output_path)
        return output_path
    tmp = f"{output_path}.parts-{fresh_folder(spark, 'report').rsplit('/', 1)[-1]}"
    lines.repartition(1).sortWithinPartitions(*PLACE).select("line").write.text(tmp)
    part = [n for n in fs.list_names(spark, tmp) if n.startswith("part-")]
    if len(part) != 1:
        raise RuntimeError(f"expected one report part in {tmp}, found {part}")
    if not fs.rename(spark, f"{tmp}/{part[0]}", output_path):
        raise RuntimeError(f"could not move the report to {output_path}")
    fs.remove_own(spark, tmp)
    return output_path


def report_export(spark: SparkSession, tables_dir: str, start=None, end=None,
                  output_path: str | None = None, in_parts: bool = False) -> DataFrame:
    """Write the sectioned report for one range (see :func:`write_report`); returns its rows."""
    rows = report_rows(spark, tables_dir, start, end)
    path = output_path or f"{fresh_folder(spark, 'report')}/dashboard_report.csv"
    write_report(spark, rows, path, in_parts)
    return rows.orderBy("section_no", F.coalesce("_order", F.lit(0.0)), "label").drop("_order")


#: Example of a caller's SQL: how many sales each category has, and the largest of them.
DEFAULT_SQL = """
SELECT p.category, COUNT(*) AS n_sales, MAX(f.quantity) AS most_units
FROM fact_sales AS f JOIN dim_products AS p ON p.product_id = f.product_id
WHERE {date_range}
GROUP BY p.category"""


def sql_query(spark: SparkSession, tables_dir: str, query: str = DEFAULT_SQL, start=None, end=None) -> DataFrame:
    """Run caller SQL over the warehouse tables (registered as temporary views).

    ``{date_range}`` in the text becomes a ``BETWEEN`` on ``f.timestamp``
    with the two dates bound as named parameters (``:start_date``,
    ``:end_date``, each at midnight) when both are given, and ``TRUE``
    otherwise.
    """
    products, customers, fact = warehouse(spark, tables_dir)
    for name, df in (("wh_products", products), ("wh_customers", customers), ("wh_fact_sales", fact),
                     ("dim_products", products), ("dim_customers", customers), ("fact_sales", fact)):
        df.createOrReplaceTempView(name)
    lo, hi = normalize_bound(start), normalize_bound(end)
    if lo is not None and hi is not None:
        text = query.replace("{date_range}", "f.timestamp BETWEEN CAST(:start_date AS TIMESTAMP_NTZ) "
                                             "AND CAST(:end_date AS TIMESTAMP_NTZ)")
        return spark.sql(text, args={"start_date": lo.isoformat(), "end_date": hi.isoformat()})
    return spark.sql(query.replace("{date_range}", "TRUE"))
