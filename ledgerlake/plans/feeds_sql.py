"""Reference SQL for the feed queries of :mod:`ledgerlake.plans.feeds`.

Each constant states, over the raw tables registered as views under their
own names, what the query of the same name returns.  Tests compare the
Spark plans with these texts run by DuckDB.
"""

from ledgerlake.plans.sql_rules import amount_dec, num, qty, tok, ts

_TX = "transaction_id, customer_id, product_id, quantity, price, timestamp"
_TX_PRESENT = ("transaction_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL "
               "AND quantity IS NOT NULL AND price IS NOT NULL AND timestamp IS NOT NULL")

_CLEAN_PRODUCTS_ROWS = f"""
  SELECT product_id, product_name, category, price, feed_date FROM (
    SELECT {tok('product_id')} AS product_id, {tok('product_name')} AS product_name,
           {tok('category')} AS category, {num(tok('price'))} AS price, feed_date,
           {tok('price')} AS price_text
    FROM catalog_feed) s
  WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL
    AND price_text IS NOT NULL AND price IS NOT NULL AND price >= 0"""

_CLEAN_TX_ROWS = f"""
  SELECT transaction_id, customer_id, product_id, {qty('quantity')} AS quantity, {num('price')} AS price,
         {ts('timestamp')} AS timestamp, feed_date
  FROM transaction_feed
  WHERE {_TX_PRESENT} AND {qty('quantity')} IS NOT NULL AND {num('price')} >= 0"""

CSV_SCAN = f"""
SELECT {tok('product_id')} AS product_id, {tok('product_name')} AS product_name,
       {tok('category')} AS category, {tok('price')} AS price, feed_date
FROM catalog_feed"""

DROP_INCOMPLETE_ROWS = f"""
SELECT * FROM transaction_feed WHERE {_TX_PRESENT} AND feed_date IS NOT NULL"""

VALID_PRICE_ROWS = f"""
SELECT product_id, product_name, category, price, feed_date, {num('price')} AS price_value
FROM catalog_feed WHERE {num('price')} >= 0"""

DEDUP_FEED_ROWS = f"""
SELECT {_TX}, min(feed_date) AS first_feed_date, max(feed_date) AS last_feed_date, count(*) AS copies
FROM transaction_feed GROUP BY {_TX}"""

CLEAN_PRODUCTS = f"""
SELECT DISTINCT product_id, product_name, category, price FROM ({_CLEAN_PRODUCTS_ROWS}) c"""

CLEAN_TRANSACTIONS = f"""
SELECT DISTINCT {_TX} FROM ({_CLEAN_TX_ROWS}) c"""

CATALOG_REJECTS = f"""
SELECT * FROM (
  SELECT product_id, product_name, category, price, feed_date,
    CASE WHEN {tok('product_id')} IS NULL OR {tok('product_name')} IS NULL OR {tok('category')} IS NULL
              OR {tok('price')} IS NULL THEN 'missing_value'
         WHEN {num(tok('price'))} IS NULL THEN 'bad_price'
         WHEN {num(tok('price'))} < 0 THEN 'negative_price' END AS reason
  FROM catalog_feed) r
WHERE reason IS NOT NULL"""

TRANSACTION_REJECTS = f"""
SELECT * FROM (
  SELECT transaction_id, customer_id, product_id, quantity, price, timestamp, feed_date,
    CASE WHEN NOT ({_TX_PRESENT}) THEN 'missing_value'
         WHEN {qty('quantity')} IS NULL THEN 'bad_quantity'
         WHEN {num('price')} IS NULL THEN 'bad_price'
         WHEN {num('price')} < 0 THEN 'negative_price' END AS reason
  FROM transaction_feed) r
WHERE reason IS NOT NULL"""

KEY_CONFLICTS = f"""
SELECT 'catalog' AS source, feed_date, product_id AS key_value, count(*) AS versions
FROM (SELECT DISTINCT * FROM ({_CLEAN_PRODUCTS_ROWS}) a) c
GROUP BY feed_date, product_id HAVING count(*) > 1
UNION ALL
SELECT 'transactions' AS source, feed_date, transaction_id AS key_value, count(*) AS versions
FROM (SELECT DISTINCT * FROM ({_CLEAN_TX_ROWS}) b) t
GROUP BY feed_date, transaction_id HAVING count(*) > 1"""

PRICE_TEXT_PARSE = f"""
SELECT price_text, {num('price_text')} AS price_value FROM (
  SELECT price AS price_text FROM catalog_feed WHERE price IS NOT NULL
  UNION
  SELECT price AS price_text FROM transaction_feed WHERE price IS NOT NULL) t"""

QUANTITY_TEXT_PARSE = f"""
SELECT quantity_text, {qty('quantity_text')} AS quantity, {qty('quantity_text')} IS NOT NULL AS ok
FROM (SELECT DISTINCT quantity AS quantity_text FROM transaction_feed WHERE quantity IS NOT NULL) t"""

TIMESTAMP_TEXT_PARSE = f"""
SELECT timestamp_text, {ts('timestamp_text')} AS timestamp_value
FROM (SELECT DISTINCT timestamp AS timestamp_text FROM transaction_feed WHERE timestamp IS NOT NULL) t"""

CUSTOMER_DIMENSION = f"""
SELECT DISTINCT customer_id FROM ({_CLEAN_TX_ROWS}) c"""

_IN_FORCE = """(SELECT max(c.feed_date) FROM (SELECT DISTINCT feed_date FROM catalog_feed) c
                WHERE c.feed_date <= t.feed_date)"""

ENRICH_SALES = f"""
WITH tx AS (SELECT DISTINCT * FROM ({_CLEAN_TX_ROWS}) a),
     pr AS (SELECT DISTINCT * FROM ({_CLEAN_PRODUCTS_ROWS}) b),
     tf AS (SELECT t.*, {_IN_FORCE} AS catalogue_date FROM tx t)
SELECT tf.transaction_id, tf.customer_id, tf.product_id, tf.quantity, tf.price, tf.timestamp,
       pr.product_name, pr.category, tf.feed_date
FROM tf JOIN pr ON pr.feed_date = tf.catalogue_date AND pr.product_id = tf.product_id"""

REVENUE_BY_CATEGORY_FROM_RAW = f"""
WITH sales AS ({ENRICH_SALES})
SELECT category, CAST(sum({amount_dec()}) AS DOUBLE) AS total_revenue
FROM sales WHERE feed_date = (SELECT max(feed_date) FROM transaction_feed)
GROUP BY category"""

JOIN_INPUT_PREVIEW = f"""
SELECT * FROM (
  SELECT 'products' AS input, CAST(row_number() OVER (ORDER BY product_id, product_name, category, price) AS INTEGER)
         AS row_no, product_id AS key_value
  FROM ({CLEAN_PRODUCTS}) p
  UNION ALL
  SELECT 'transactions' AS input,
         CAST(row_number() OVER (ORDER BY transaction_id, customer_id, product_id, quantity, price,
                                 timestamp NULLS FIRST) AS INTEGER) AS row_no,
         transaction_id AS key_value
  FROM ({CLEAN_TRANSACTIONS}) t) x
WHERE row_no <= 5"""

_NULL_ROW = ("SELECT '{t}' AS table_name, '{c}' AS column_name, 'null_check' AS check_name, "
             "CAST(count(*) - count({c}) AS DOUBLE) AS observed, 0.0 AS threshold, "
             "count(*) - count({c}) = 0 AS passed FROM {t}")

NULL_CHECK = "\nUNION ALL\n".join(
    [_NULL_ROW.format(t="catalog_feed", c=c) for c in ("product_id", "product_name", "category", "price", "feed_date")]
    + [_NULL_ROW.format(t="transaction_feed", c=c) for c in
       ("transaction_id", "customer_id", "product_id", "quantity", "price", "timestamp", "feed_date")])

MIN_CHECK = f"""
WITH t AS ({CLEAN_TRANSACTIONS})
SELECT 'clean_transactions' AS table_name, 'quantity' AS column_name, 'min' AS check_name,
       CAST(min(quantity) AS DOUBLE) AS observed, 1.0 AS threshold, coalesce(min(quantity), 0) >= 1 AS passed FROM t
UNION ALL
SELECT 'clean_transactions', 'price', 'min', CAST(min(price) AS DOUBLE), 0.0, coalesce(min(price), 0) >= 0 FROM t"""

_PK = ("SELECT '{name}' AS table_name, {key} AS key_value, count(*) AS rows FROM {src} "
       "GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1")

PRIMARY_KEY_CHECK = "\nUNION ALL\n".join([
    _PK.format(name="wh_products", key="product_id", src="wh_products"),
    _PK.format(name="wh_customers", key="customer_id", src="wh_customers"),
    _PK.format(name="wh_fact_sales", key="transaction_id", src="wh_fact_sales"),
    _PK.format(name="clean_transactions", key="transaction_id", src=f"({CLEAN_TRANSACTIONS}) c"),
])

FOREIGN_KEY_CHECK = f"""
WITH t AS ({CLEAN_TRANSACTIONS})
SELECT 'product_id' AS column_name, product_id AS key_value, count(*) AS rows FROM t
WHERE product_id IS NOT NULL AND product_id NOT IN (
  SELECT product_id FROM wh_products WHERE product_id IS NOT NULL
  UNION SELECT product_id FROM ({CLEAN_PRODUCTS}) p)
GROUP BY product_id
UNION ALL
SELECT 'customer_id', customer_id, count(*) FROM t
WHERE customer_id IS NOT NULL AND customer_id NOT IN (
  SELECT customer_id FROM wh_customers WHERE customer_id IS NOT NULL UNION SELECT customer_id FROM t)
GROUP BY customer_id"""

SNAPSHOT_PATHS = """
SELECT d.feed_date AS run_date, n.table_name,
       n.table_name || '/' || strftime(d.feed_date, '%m-%d-%y') || '-' || n.table_name || '.csv' AS snapshot_name
FROM (SELECT DISTINCT feed_date FROM transaction_feed) d,
     (VALUES ('products'), ('transactions'), ('sales')) n(table_name)"""

#: Query name -> reference SQL.
REFERENCE_SQL = {
    "csv_scan": CSV_SCAN,
    "drop_incomplete_rows": DROP_INCOMPLETE_ROWS,
    "valid_price_rows": VALID_PRICE_ROWS,
    "dedup_feed_rows": DEDUP_FEED_ROWS,
    "clean_products": CLEAN_PRODUCTS,
    "clean_transactions": CLEAN_TRANSACTIONS,
    "catalog_rejects": CATALOG_REJECTS,
    "transaction_rejects": TRANSACTION_REJECTS,
    "key_conflicts": KEY_CONFLICTS,
    "price_text_parse": PRICE_TEXT_PARSE,
    "quantity_text_parse": QUANTITY_TEXT_PARSE,
    "timestamp_text_parse": TIMESTAMP_TEXT_PARSE,
    "customer_dimension": CUSTOMER_DIMENSION,
    "enrich_sales": ENRICH_SALES,
    "revenue_by_category_from_raw": REVENUE_BY_CATEGORY_FROM_RAW,
    "join_input_preview": JOIN_INPUT_PREVIEW,
    "null_check": NULL_CHECK,
    "min_check": MIN_CHECK,
    "primary_key_check": PRIMARY_KEY_CHECK,
    "foreign_key_check": FOREIGN_KEY_CHECK,
    "snapshot_paths": SNAPSHOT_PATHS,
}
