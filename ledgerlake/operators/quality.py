"""Data-quality checks and key constraints.

Checks return rows in one layout,
``table_name, column_name, check_name, observed, threshold, passed``,
computed with a single aggregate per table (one scan), then unpivoted.
Only the handful of check rows ever reach the driver, in
:func:`raise_if_failed`.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHECK_COLUMNS = ["table_name", "column_name", "check_name", "observed", "threshold", "passed"]
INT32_MIN, INT32_MAX = -2147483648, 2147483647


LOG = logging.getLogger(__name__)


class CheckFailed(RuntimeError):
    """Raised when a check or constraint fails; carries the failed check rows."""

    def __init__(self, message: str, failed_rows):
        super().__init__(message)
        self.failed_rows = failed_rows


def _check_rows(df: DataFrame, specs: list[tuple[str, str, str, Column, float, str]]) -> DataFrame:
    """One aggregate over ``df``; each spec is (table, column, check, observed agg, threshold, rule).

    rule ``eq0``: passed when observed equals 0; rule ``geq``: passed when
    observed (a null read as 0) is at least the threshold.
    """
    aggs = [agg.cast("double").alias(f"_o{i}") for i, (_, _, _, agg, _, _) in enumerate(specs)]
    one = df.agg(*aggs)
    structs = []
    for i, (table, column, check, _, threshold, rule) in enumerate(specs):
        observed = F.col(f"_o{i}")
        if rule == "eq0":
            passed = F.coalesce(observed, F.lit(0.0)) == 0
        else:
            passed = F.coalesce(observed, F.lit(0.0)) >= F.lit(float(threshold))
        structs.append(F.struct(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.lit(check).alias("check_name"), observed.alias("observed"),
            F.lit(float(threshold)).alias("threshold"), passed.alias("passed")))
    return one.select(F.inline(F.array(*structs)))


def null_checks(df: DataFrame, table_name: str, columns) -> DataFrame:
    """Null count per column must be 0 (check ``null_check``)."""
    return _check_rows(df, [(table_name, c, "null_check", F.count_if(F.col(c).isNull()), 0.0, "eq0")
                            for c in columns])


def min_checks(df: DataFrame, table_name: str, thresholds: dict, check_name: str = "min") -> DataFrame:
    """Column minimum must reach a bound; a null minimum compares as 0."""
    return _check_rows(df, [(table_name, c, check_name, F.min(c), t, "geq") for c, t in thresholds.items()])


def warehouse_checks(products: DataFrame, customers: DataFrame, fact: DataFrame) -> DataFrame:
    """The fourteen column checks run on the warehouse after a load."""
    p = _check_rows(products, [
        *[("dim_products", c, "null_check", F.count_if(F.col(c).isNull()), 0.0, "eq0")
          for c in ("product_id", "product_name", "category", "price")],
        ("dim_products", "price", "min", F.min("price"), 0.0, "geq"),
    ])
    c = null_checks(customers, "dim_customers", ["customer_id"])
    f = _check_rows(fact, [
        *[("fact_sales", col, "null_check", F.count_if(F.col(col).isNull()), 0.0, "eq0")
          for col in ("transaction_id", "customer_id", "product_id", "quantity", "price", "timestamp")],
        ("fact_sales", "quantity", "min", F.min("quantity"), 1.0, "geq"),
        ("fact_sales", "price", "min", F.min("price"), 0.0, "geq"),
    ])
    return p.unionByName(c).unionByName(f)


def column_constraints(products: DataFrame, customers: DataFrame, fact: DataFrame) -> DataFrame:
    """Rows breaking the stored tables' column rules (required, length, 32-bit range).

    Lengths count characters.  Sixteen rows, each passing when no row offends.
    """
    def nn(t, c):
        return (t, c, "not_null", F.count_if(F.col(c).isNull()), 0.0, "eq0")

    def ln(t, c, n):
        return (t, c, f"max_length_{n}", F.count_if(F.length(c) > n), 0.0, "eq0")

    p = _check_rows(products, [nn("dim_products", c) for c in ("product_id", "product_name", "category", "price")]
                    + [ln("dim_products", "product_id", 50), ln("dim_products", "product_name", 255),
                       ln("dim_products", "category", 255)])
    c = _check_rows(customers, [nn("dim_customers", "customer_id"), ln("dim_customers", "customer_id", 50),
                                ln("dim_customers", "customer_name", 255)])
    q = F.col("quantity")
    f = _check_rows(fact, [nn("fact_sales", "transaction_id"), nn("fact_sales", "timestamp"),
                           ln("fact_sales", "transaction_id", 50), ln("fact_sales", "customer_id", 50),
                           ln("fact_sales", "product_id", 50),
                           ("fact_sales", "quantity", "int32_range",
                            F.count_if((q < INT32_MIN) | (q > INT32_MAX)), 0.0, "eq0")])
    return p.unionByName(c).unionByName(f)


def primary_key_violations(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Null or repeated key values: ``table_name, key_value, rows``."""
    counts = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
    return (counts.where(F.col("key_value").isNull() | (F.col("rows") > 1))
            .select(F.lit(table_name).alias("table_name"), "key_value", "rows"))


def foreign_key_violations(df: DataFrame, column: str, known: DataFrame) -> DataFrame:
    """Non-null values of ``column`` missing from ``known`` (one column of keys): ``column_name, key_value, rows``.

    Rows are counted per value first, so the anti join sees one row per
    distinct value.
    """
    counts = (df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("key_value"))
              .agg(F.count(F.lit(1)).alias("rows")))
    keys = known.select(F.col(known.columns[0]).alias("key_value")).distinct()
    return (counts.join(keys, "key_value", "left_anti")
            .select(F.lit(column).alias("column_name"), "key_value", "rows"))


def report(checks: DataFrame, what: str = "checks") -> list:
    """Collect and log all of the (few) check rows."""
    rows = checks.collect()
    for r in rows:
        LOG.log(logging.INFO if r["passed"] else logging.ERROR, "%s: %s.%s %s: %s, %s", what, r["table_name"], r["column_name"],
                r["check_name"], r["observed"], "passed" if r["passed"] else "failed")
    return rows


def raise_if_failed(checks: DataFrame, what: str = "checks") -> list:
    """Report all check rows, then raise :class:`CheckFailed` if any failed."""
    rows = report(checks, what)
    failed = [r for r in rows if not r["passed"]]
    if failed:
        names = ", ".join(f"{r['table_name']}.{r['column_name']}:{r['check_name']}={r['observed']}" for r in failed)
        raise CheckFailed(f"{what} failed: {names}", failed)
    return rows
