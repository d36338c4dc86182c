"""Reference SQL for the dashboard queries of :mod:`ledgerlake.plans.dashboard`.

Written directly over the stored tables (views ``wh_fact_sales``,
``wh_products``, ``wh_customers``, ``report_ranges``), each request or
range applied to the facts as the dashboard rules say, so that tests can
compare the pre-aggregated Spark plans with a plain statement.
"""

from ledgerlake.plans.sql_rules import amount_dec

_FACT = "transaction_id, customer_id, product_id, quantity, price, timestamp"

DATE_RANGE_FILTER = f"SELECT {_FACT} FROM wh_fact_sales"

SALES_WITH_PRODUCTS = f"""
SELECT f.transaction_id, f.customer_id, f.product_id, f.quantity, f.price, f.timestamp, p.product_name, p.category
FROM wh_fact_sales f JOIN wh_products p ON p.product_id = f.product_id"""

SALES_WITH_CUSTOMERS = f"""
SELECT {_FACT} FROM wh_fact_sales f WHERE customer_id IN (SELECT customer_id FROM wh_customers)"""

TOP_PRODUCTS = """
SELECT product_name, total_sold, CAST(row_number() OVER (ORDER BY total_sold DESC NULLS LAST, product_name) AS INTEGER) AS rank
FROM (SELECT p.product_name, CAST(sum(f.quantity) AS BIGINT) AS total_sold
      FROM wh_fact_sales f JOIN wh_products p ON p.product_id = f.product_id GROUP BY p.product_name) t
ORDER BY total_sold DESC NULLS LAST, product_name LIMIT 10"""

AVG_ORDER_VALUE = f"""
SELECT customer_id, CAST(CAST(sum({amount_dec()}) AS DECIMAL(38,18)) / count(price * quantity) AS DOUBLE) AS avg_order_value
FROM wh_fact_sales WHERE customer_id IN (SELECT customer_id FROM wh_customers)
GROUP BY customer_id"""

REVENUE_BY_CATEGORY = f"""
SELECT p.category, CAST(sum({amount_dec('f.price', 'f.quantity')}) AS DOUBLE) AS total_revenue
FROM wh_fact_sales f JOIN wh_products p ON p.product_id = f.product_id GROUP BY p.category"""

DAILY_SALES_QUANTITY = """
SELECT CAST(timestamp AS DATE) AS date, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM wh_fact_sales GROUP BY 1 ORDER BY 1"""

REVENUE_SHARE = f"""
WITH r AS ({REVENUE_BY_CATEGORY})
SELECT category, total_revenue,
       CASE WHEN sum(total_revenue) OVER () <> 0 THEN total_revenue / sum(total_revenue) OVER () END AS share
FROM r"""

_AOV_VALUES = """(SELECT CAST(CAST(sum(CAST(price AS DECIMAL(27,12)) * CAST(quantity AS DECIMAL(11,0)))
                   AS DECIMAL(38,18)) / count(price * quantity) AS DOUBLE) AS v
           FROM wh_fact_sales WHERE customer_id IN (SELECT customer_id FROM wh_customers) GROUP BY customer_id)"""

ORDER_VALUE_DISTRIBUTION = f"""
WITH v AS (SELECT v FROM {_AOV_VALUES} a WHERE v IS NOT NULL),
     s AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS i, count(*) OVER () AS n FROM v),
     h AS (SELECT DISTINCT n, p, least(greatest(n * p - 0.5, 0), n - 1) AS h
           FROM s, (VALUES (0.25), (0.5), (0.75)) q(p)),
     qv AS (SELECT h.p, min(CASE WHEN s.i = floor(h.h) THEN s.v END)
                        + (h.h - floor(h.h)) * (min(CASE WHEN s.i = ceil(h.h) THEN s.v END)
                                                - min(CASE WHEN s.i = floor(h.h) THEN s.v END)) AS q
            FROM h, s GROUP BY h.p, h.h),
     qs AS (SELECT max(CASE WHEN p = 0.25 THEN q END) AS q1, max(CASE WHEN p = 0.5 THEN q END) AS median,
                   max(CASE WHEN p = 0.75 THEN q END) AS q3 FROM qv)
SELECT count(*) AS n, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
       min(CASE WHEN v >= q1 - 1.5 * (q3 - q1) THEN v END) AS lower_whisker,
       max(CASE WHEN v <= q3 + 1.5 * (q3 - q1) THEN v END) AS upper_whisker,
       count(CASE WHEN v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1) THEN 1 END) AS outliers
FROM v, qs HAVING count(*) > 0"""

_CHECK = ("SELECT '{t}' AS table_name, '{c}' AS column_name, '{k}' AS check_name, CAST({o} AS DOUBLE) AS observed, "
          "{th} AS threshold, {p} AS passed FROM {src}")


def _null(t, src, c):
    return _CHECK.format(t=t, c=c, k="null_check", o=f"count(*) - count({c})", th="0.0",
                         p=f"count(*) - count({c}) = 0", src=src)


def _min(t, src, c, th):
    return _CHECK.format(t=t, c=c, k="min", o=f"min({c})", th=th, p=f"coalesce(min({c}), 0) >= {th}", src=src)


WAREHOUSE_CHECKS = "\nUNION ALL\n".join(
    [_null("dim_products", "wh_products", c) for c in ("product_id", "product_name", "category", "price")]
    + [_min("dim_products", "wh_products", "price", "0.0"), _null("dim_customers", "wh_customers", "customer_id")]
    + [_null("fact_sales", "wh_fact_sales", c)
       for c in ("transaction_id", "customer_id", "product_id", "quantity", "price", "timestamp")]
    + [_min("fact_sales", "wh_fact_sales", "quantity", "1.0"), _min("fact_sales", "wh_fact_sales", "price", "0.0")])

_BOUNDS = """
  SELECT request_id,
         CASE WHEN start_date IS NOT NULL THEN TRY_CAST(substr(start_date, 1, 10) AS DATE) END AS start_day,
         CASE WHEN end_date IS NOT NULL THEN TRY_CAST(substr(end_date, 1, 10) AS DATE) END AS end_day
  FROM report_ranges"""

_KEPT = """(NOT (b.start_day IS NOT NULL AND b.end_day IS NOT NULL)
            OR (f.timestamp >= CAST(b.start_day AS TIMESTAMP) AND f.timestamp <= CAST(b.end_day AS TIMESTAMP)))"""

REPORT_RANGE_BOUNDS = f"""
WITH b AS ({_BOUNDS})
SELECT b.request_id, b.start_day, b.end_day, (b.start_day IS NOT NULL AND b.end_day IS NOT NULL) AS filtered,
       count(f.transaction_id) AS facts_kept, CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS units_kept
FROM b LEFT JOIN wh_fact_sales f ON {_KEPT}
GROUP BY b.request_id, b.start_day, b.end_day"""

DASHBOARD_BUNDLE = f"""
WITH b AS ({_BOUNDS}),
     k AS (SELECT b.request_id, f.* FROM b JOIN wh_fact_sales f ON {_KEPT}),
     top AS (SELECT request_id, p.product_name, sum(k.quantity) AS total_sold,
                    row_number() OVER (PARTITION BY request_id ORDER BY sum(k.quantity) DESC NULLS LAST,
                                       p.product_name) AS rk
             FROM k JOIN wh_products p ON p.product_id = k.product_id GROUP BY request_id, p.product_name)
SELECT request_id, 'top_products' AS section, product_name AS label, CAST(total_sold AS DOUBLE) AS value,
       CAST(rk AS INTEGER) AS position FROM top WHERE rk <= 10
UNION ALL
SELECT request_id, 'avg_order_value', customer_id,
       CAST(CAST(sum({amount_dec()}) AS DECIMAL(38,18)) / count(price * quantity) AS DOUBLE), NULL
FROM k WHERE customer_id IN (SELECT customer_id FROM wh_customers) GROUP BY request_id, customer_id
UNION ALL
SELECT request_id, 'revenue_by_category', p.category, CAST(sum({amount_dec('k.price', 'k.quantity')}) AS DOUBLE), NULL
FROM k JOIN wh_products p ON p.product_id = k.product_id GROUP BY request_id, p.category
UNION ALL
SELECT request_id, 'daily_sales_quantity', strftime(CAST(timestamp AS DATE), '%Y-%m-%d'),
       CAST(sum(quantity) AS DOUBLE),
       CAST(row_number() OVER (PARTITION BY request_id ORDER BY CAST(timestamp AS DATE)) AS INTEGER)
FROM k GROUP BY request_id, CAST(timestamp AS DATE)"""

#: Query name -> reference SQL.
REFERENCE_SQL = {
    "date_range_filter": DATE_RANGE_FILTER,
    "sales_with_products": SALES_WITH_PRODUCTS,
    "sales_with_customers": SALES_WITH_CUSTOMERS,
    "top_products": TOP_PRODUCTS,
    "avg_order_value": AVG_ORDER_VALUE,
    "revenue_by_category": REVENUE_BY_CATEGORY,
    "daily_sales_quantity": DAILY_SALES_QUANTITY,
    "revenue_share": REVENUE_SHARE,
    "order_value_distribution": ORDER_VALUE_DISTRIBUTION,
    "warehouse_checks": WAREHOUSE_CHECKS,
    "report_range_bounds": REPORT_RANGE_BOUNDS,
    "dashboard_bundle": DASHBOARD_BUNDLE,
}
