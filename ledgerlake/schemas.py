"""Schemas of the feeds as delivered and of the star schema.

Feeds are read with every data column as text; typing happens in the
cleaning step so that nothing is guessed by the reader (IDs such as
``007`` stay text, and bad numbers are judged by explicit rules).
"""

from pyspark.sql import types as T

S = T.StringType()
NTZ = T.TimestampNTZType()

#: Data columns of a catalogue row, in order.
PRODUCT_COLUMNS = ["product_id", "product_name", "category", "price"]
#: Data columns of a transaction record, in order.
TRANSACTION_COLUMNS = ["transaction_id", "customer_id", "product_id", "quantity", "price", "timestamp"]
#: Audit columns carried by every warehouse table.
AUDIT_COLUMNS = ["created_at", "updated_at", "deleted_at"]

CATALOG_FEED = T.StructType([T.StructField(c, S) for c in PRODUCT_COLUMNS]
                            + [T.StructField("feed_date", T.DateType())])
TRANSACTION_FEED = T.StructType([T.StructField(c, S) for c in TRANSACTION_COLUMNS]
                                + [T.StructField("feed_date", T.DateType())])
TRANSACTION_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("feed_date", T.DateType()),
    T.StructField("channel", S),
    T.StructField("payload", S),
])
REPORT_RANGES = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("start_date", S),
    T.StructField("end_date", S),
])

_AUDIT = [T.StructField(c, NTZ) for c in AUDIT_COLUMNS]

CLEAN_PRODUCTS = T.StructType([
    T.StructField("product_id", S), T.StructField("product_name", S),
    T.StructField("category", S), T.StructField("price", T.DoubleType()),
])
CLEAN_TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", S), T.StructField("customer_id", S),
    T.StructField("product_id", S), T.StructField("quantity", T.LongType()),
    T.StructField("price", T.DoubleType()), T.StructField("timestamp", NTZ),
])
DIM_PRODUCTS = T.StructType(list(CLEAN_PRODUCTS.fields) + _AUDIT)
DIM_CUSTOMERS = T.StructType([
    T.StructField("customer_id", S), T.StructField("customer_name", S),
    T.StructField("customer_address", S),
] + _AUDIT)
FACT_SALES = T.StructType([
    T.StructField("transaction_id", S), T.StructField("customer_id", S),
    T.StructField("product_id", S), T.StructField("quantity", T.IntegerType()),
    T.StructField("price", T.DoubleType()), T.StructField("timestamp", NTZ),
] + _AUDIT)

#: Feed and warehouse tables by name, with the schema each is read with.
TABLE_SCHEMAS = {
    "catalog_feed": CATALOG_FEED,
    "transaction_feed": TRANSACTION_FEED,
    "transaction_payloads": TRANSACTION_PAYLOADS,
    "report_ranges": REPORT_RANGES,
    "wh_products": DIM_PRODUCTS,
    "wh_customers": DIM_CUSTOMERS,
    "wh_fact_sales": FACT_SALES,
}

WAREHOUSE_SCHEMAS = {"dim_products": DIM_PRODUCTS, "dim_customers": DIM_CUSTOMERS, "fact_sales": FACT_SALES}
