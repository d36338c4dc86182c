"""Reading the feed and warehouse tables from a folder of Parquet files.

Each table is read with its declared schema (see :mod:`ledgerlake.schemas`),
so raw feed columns stay text and no type is inferred from the data.
Catalyst prunes columns and pushes filters (for instance on ``feed_date``)
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.config import fresh_folder
from ledgerlake.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named table (``catalog_feed``, ``wh_fact_sales``, ...)."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def register_views(spark: SparkSession, tables_dir: str, names=None) -> None:
    """Register tables as temporary views under their own names."""
    for name in names or TABLE_SCHEMAS:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)


def written(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows, written once to a fresh shared folder and read from there."""
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
