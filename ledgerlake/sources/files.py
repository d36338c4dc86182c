"""Reading delivered feed files and writing query results as CSV.

Feeds arrive as files: the catalogue as CSV with a header, transactions as
one JSON array of flat objects per file.  Both are read with an all-text
schema (no type guessing, so ``007`` stays ``007`` and ``1.50`` stays
``1.50``), then cleaned by :mod:`ledgerlake.operators.cleaning`.  Paths are
taken literally: glob characters such as the brackets in
``seeds[spring].csv`` are escaped.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.parsing import null_missing_tokens
from ledgerlake.schemas import PRODUCT_COLUMNS, TRANSACTION_COLUMNS

_GLOB_CHARS = re.compile(r"([\[\]{}*?\\])")


def literal_path(path: str) -> str:
    """Escape glob characters so that a file name is matched literally."""
    return _GLOB_CHARS.sub(r"\\\1", path)


def _text_schema(columns) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def read_catalogue_csv(spark: SparkSession, path: str, feed_date: dt.date | Column | None = None,
                       literal: bool = True) -> DataFrame:
    """A catalogue CSV file (or folder) as text rows, missing-value tokens nulled.

    Columns: the four catalogue columns and ``feed_date`` (the given day).
    Quoted fields may hold commas, quotes and line breaks; spaces are kept.
    """
    raw = (spark.read.schema(_text_schema(PRODUCT_COLUMNS))
           .options(header="true", quote='"', escape='"', multiLine="true", encoding="UTF-8",
                    ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
                    nullValue="", emptyValue="", mode="PERMISSIVE")
           .csv(literal_path(path) if literal else path))
    return raw.select(*[null_missing_tokens(c).alias(c) for c in PRODUCT_COLUMNS],
                      F.lit(feed_date).cast("date").alias("feed_date"))


def read_transactions_json(spark: SparkSession, path: str, feed_date: dt.date | Column | None = None,
                           literal: bool = True, json_lines: bool = False) -> DataFrame:
    """A transactions file holding one JSON array of objects, one row per object, as text.

    ``json_lines`` reads one object per line instead, which Spark can split
    across tasks; an array file is read whole by one task, so large feeds
    should arrive as many files or as JSON Lines.  JSON numbers come back
    as text.
    """
    raw = (spark.read.schema(_text_schema(TRANSACTION_COLUMNS))
           .options(multiLine="false" if json_lines else "true", mode="PERMISSIVE")
           .json(literal_path(path) if literal else path))
    return raw.select(*TRANSACTION_COLUMNS, F.lit(feed_date).cast("date").alias("feed_date"))


#: The last date in a file's path, which may be a folder's (``products/2024-08-01/part-0.csv``) or the file's own.
DATED_PATH = r".*([0-9]{4}-[0-9]{2}-[0-9]{2})"


def read_delivery(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Delivered files as text rows with the date in each file's path as ``feed_date``: (catalogue, transactions).

    Catalogue CSV files lie below ``root/products``, transaction JSON files below
    ``root/transactions``.
    """
    day = F.to_date(F.regexp_extract(F.col("_metadata.file_path"), DATED_PATH, 1))
    return (read_catalogue_csv(spark, f"{root.rstrip('/')}/products", day),
            read_transactions_json(spark, f"{root.rstrip('/')}/transactions", day))


def write_result_csv(df: DataFrame, path: str) -> str:
    """Write a query result as UTF-8 CSV with a header and no index column."""
    from ledgerlake.sources.lake import WRITE_OPTIONS
    df.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)
    return path
