"""Cleaning of the catalogue and transaction feeds, and their quarantines.

The rules act in a fixed order, each on the result of the one before:

* catalogue: missing-value tokens become null; rows with a null in any of
  the four data columns go; the price is read as a number and rows where
  it is unusable or below zero go; exact repeats collapse (price compared
  as a number, so ``5`` and ``5.0`` are one row).
* transactions: rows with a null in any of the six data columns go (an
  empty string is a value); the quantity is read as a whole number, and a
  bad one either drops the row or fails the job; the price is read as for
  the catalogue; the sale time is read without zone, and a failed read
  keeps the row with a null time; exact repeats of the typed row collapse.

Repeats are removed with ``dropDuplicates``, which Spark aggregates
map-side before the shuffle.  When a feed is cleaned "per file" or "per
day", ``feed_date`` takes part in the duplicate test, so one file's rows
never merge with another's.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.parsing import (
    null_missing_tokens, parse_number, parse_quantity, parse_timestamp,
)
from ledgerlake.schemas import PRODUCT_COLUMNS, TRANSACTION_COLUMNS

BAD_QUANTITY_MODES = ("drop", "raise")


def _all_present(columns) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def _any_missing(columns) -> Column:
    return ~_all_present(columns)


# --- selection of files and days -------------------------------------------------

def file_dates(df: DataFrame) -> list[dt.date]:
    """Distinct ``feed_date`` values of a feed (one per delivered file), sorted."""
    return sorted(r[0] for r in df.select("feed_date").distinct().collect() if r[0] is not None)


def catalogue_file_for(catalog: DataFrame, run_date: dt.date, dates: list[dt.date] | None = None) -> DataFrame:
    """Rows of the catalogue file in force on ``run_date`` (greatest date not after it)."""
    dates = file_dates(catalog) if dates is None else dates
    in_force = max((d for d in dates if d <= run_date), default=None)
    if in_force is None:
        return catalog.where(F.lit(False))
    return catalog.where(F.col("feed_date") == F.lit(in_force))


def feed_days(df: DataFrame, days) -> DataFrame:
    """Keep rows of the given feed dates (all rows when ``days`` is None)."""
    if days is None:
        return df
    if isinstance(days, (dt.date, str)):
        days = [days]
    return df.where(F.col("feed_date").isin([dt.date.fromisoformat(d) if isinstance(d, str) else d for d in days]))


# --- catalogue -----------------------------------------------------------------

def scan_catalog_text(catalog: DataFrame, tokens=None) -> DataFrame:
    """Catalogue rows with the missing-value tokens of the four data columns nulled."""
    return catalog.select(*[null_missing_tokens(c, tokens).alias(c) for c in PRODUCT_COLUMNS], "feed_date")


def valid_price_rows(catalog: DataFrame) -> DataFrame:
    """Raw catalogue rows whose price reads as a number of zero or more, plus that number."""
    return (catalog.withColumn("price_value", parse_number("price"))
            .where(F.col("price_value") >= 0))


def _typed_products(catalog: DataFrame) -> DataFrame:
    scanned = scan_catalog_text(catalog).where(_all_present(PRODUCT_COLUMNS))
    return (scanned.withColumn("price", parse_number("price"))
            .where(F.col("price").isNotNull() & (F.col("price") >= 0)))


def clean_products(catalog: DataFrame, by_file: bool = False, dealt: bool = False) -> DataFrame:
    """Clean catalogue rows (``product_id, product_name, category, price``).

    With ``by_file`` the result keeps ``feed_date`` and removes repeats only
    within one file; otherwise repeats across all given files collapse.
    ``dealt`` moves the rows by ``product_id`` first, which also serves later steps by that key.
    """
    typed = _typed_products(catalog)
    keys = PRODUCT_COLUMNS + (["feed_date"] if by_file else [])
    typed = typed.select(*keys)
    return (typed.repartition("product_id") if dealt else typed).dropDuplicates(keys)


def catalog_rejects(catalog: DataFrame) -> DataFrame:
    """Every catalogue row that cleaning drops (repeats aside) and the first rule it fails."""
    price = parse_number(null_missing_tokens("price"))
    missing = F.lit(False)
    for c in PRODUCT_COLUMNS:
        missing = missing | null_missing_tokens(c).isNull()
    reason = (F.when(missing, "missing_value")
              .when(price.isNull(), "bad_price")
              .when(price < 0, "negative_price"))
    return catalog.withColumn("reason", reason).where(F.col("reason").isNotNull())


# --- transactions ----------------------------------------------------------------

def drop_incomplete_rows(df: DataFrame, columns=None) -> DataFrame:
    """Rows with no null in the given columns (all columns by default)."""
    return df.where(_all_present(columns or df.columns))


def _typed_transactions(feed: DataFrame, on_bad_quantity: str, carry=("feed_date",)) -> DataFrame:
    if on_bad_quantity not in BAD_QUANTITY_MODES:
        raise ValueError(f"on_bad_quantity must be one of {BAD_QUANTITY_MODES}")
    quantity, ok = parse_quantity("quantity")
    present = feed.where(_all_present(TRANSACTION_COLUMNS))
    if on_bad_quantity == "raise":
        # The check sits in the first filter after the null rule, so a bad
        # quantity fails the job even when a later rule would drop the row.
        present = present.where(ok | F.raise_error(F.concat(
            F.lit("bad quantity text: "), F.coalesce(F.col("quantity"), F.lit("")))).isNull())
    else:
        present = present.where(ok)
    price = parse_number("price")
    typed = present.select(
        "transaction_id", "customer_id", "product_id",
        quantity.alias("quantity"), price.alias("price"),
        parse_timestamp("timestamp").alias("timestamp"), *carry)
    return typed.where(F.col("price").isNotNull() & (F.col("price") >= 0))


def typed_transactions(feed: DataFrame, on_bad_quantity: str = "drop", carry=("feed_date",)) -> DataFrame:
    """Cleaning rules applied record by record (no repeat removal), the columns ``carry`` kept.

    This is the form a stream uses: each record is judged on its own.
    """
    return _typed_transactions(feed, on_bad_quantity, carry)


def clean_transactions(feed: DataFrame, on_bad_quantity: str = "drop", by_day: bool = False,
                       extra_keys=None) -> DataFrame:
    """Clean transaction records with the six typed columns.

    With ``by_day`` the result keeps ``feed_date`` and removes repeats only
    within one day's file.  ``extra_keys`` are further columns carried along
    and taking part in the repeat test (such as the upload of a record).
    """
    extra = list(extra_keys or []) + (["feed_date"] if by_day and "feed_date" not in (extra_keys or []) else [])
    typed = _typed_transactions(feed, on_bad_quantity, carry=tuple(extra) if extra else ("feed_date",))
    keys = TRANSACTION_COLUMNS + extra
    return typed.select(*keys).dropDuplicates(keys)


def transaction_rejects(feed: DataFrame) -> DataFrame:
    """Every transaction record that cleaning (bad quantities dropped) removes, with its first failed rule."""
    _, ok = parse_quantity("quantity")
    price = parse_number("price")
    reason = (F.when(_any_missing(TRANSACTION_COLUMNS), "missing_value")
              .when(~ok, "bad_quantity")
              .when(price.isNull(), "bad_price")
              .when(price < 0, "negative_price"))
    return feed.withColumn("reason", reason).where(F.col("reason").isNotNull())


def dedup_feed_rows(feed: DataFrame) -> DataFrame:
    """One row per distinct raw record: first and last feed date and the number of copies."""
    return (feed.groupBy(*TRANSACTION_COLUMNS)
            .agg(F.min("feed_date").alias("first_feed_date"),
                 F.max("feed_date").alias("last_feed_date"),
                 F.count(F.lit(1)).alias("copies")))


def customer_dimension(clean_tx: DataFrame) -> DataFrame:
    """Distinct customer IDs of clean transactions."""
    return clean_tx.select("customer_id").distinct()


# --- text reading reports -----------------------------------------------------------

def _distinct_texts(frames_and_columns) -> DataFrame:
    parts = [df.select(F.col(c).alias("text")).where(F.col("text").isNotNull()).distinct()
             for df, c in frames_and_columns]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def price_text_parse(catalog: DataFrame, feed: DataFrame) -> DataFrame:
    """Each distinct price text of both feeds and the number it reads as."""
    texts = _distinct_texts([(catalog, "price"), (feed, "price")])
    return texts.select(F.col("text").alias("price_text"), parse_number("text").alias("price_value"))


def quantity_text_parse(feed: DataFrame) -> DataFrame:
    """Each distinct quantity text, the whole number it reads as and whether it is usable."""
    texts = _distinct_texts([(feed, "quantity")])
    quantity, ok = parse_quantity("text")
    return texts.select(F.col("text").alias("quantity_text"), quantity.alias("quantity"), ok.alias("ok"))


def timestamp_text_parse(feed: DataFrame) -> DataFrame:
    """Each distinct sale-time text and the wall-clock timestamp it reads as."""
    texts = _distinct_texts([(feed, "timestamp")])
    return texts.select(F.col("text").alias("timestamp_text"), parse_timestamp("text").alias("timestamp_value"))
