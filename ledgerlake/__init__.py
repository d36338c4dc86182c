"""ledgerlake: a Spark-native retail sales ETL and reporting library.

The library reads a product catalogue and transaction feeds as delivered
(all text), cleans and deduplicates them, joins each day's sales to the
catalogue in force, writes dated lake snapshots, merges the day into a
star schema (products, customers, sale facts) behind a validation gate,
checks keys and data quality, and answers the dashboard questions (top
products, average order value, revenue by category, daily units) for
optional date ranges.  Every step is a DataFrame transformation, so the
work is planned by Catalyst and spread over the cluster by Spark.
"""

__all__ = ["config", "schemas"]
