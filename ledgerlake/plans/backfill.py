"""Backfills: replay every feed file in date order into a warehouse table.

A replay of files ``D1 < D2 < ...`` into a keyed table, where each file's
accepted rows overwrite the keys they hold, has a simple closed form: a key
ends with its version from the latest file that accepted it, or its stored
version if no file did.  Whether a file accepts a row depends only on that
file (bad values and keys with two versions in the file are set aside), so
every file's accepted rows can be computed in one distributed pass.

The replay still commits file by file, in date order: each file's rows are
staged once (partitioned by ``feed_date``), then a small commit record per
file is written in ascending order.  The table "after file D" is the stored
table merged with the committed files up to D.  A stopped replay resumes
from the first file without a commit record; staged rows of a stopped run
that were never committed are ignored.

Layout under the work folder ``W``::

    W/runs/<run>/          staged rows of one run, with ``feed_date`` and
                           ``reason`` (null when accepted, else why set aside)
    W/commits/<D>@<run>    marker: file D is committed, its rows are in <run>
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.config import fresh_folder
from ledgerlake.operators import cleaning as ops
from ledgerlake.operators import enrich as join_ops
from ledgerlake.operators import quality
from ledgerlake.plans.common import feeds
from ledgerlake.schemas import PRODUCT_COLUMNS, TRANSACTION_COLUMNS
from ledgerlake.sources import fs
from ledgerlake.sources.tables import read_table


#: Reason of a sale whose product is not in the catalogue in force.
UNMATCHED = "unmatched"

#: Files replayed by one job; a stop costs one such group at most.
FILES_AT_ONCE = 120


class Replay:
    """File-by-file commits of staged rows under a work folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def committed(self) -> dict[dt.date, str]:
        """Committed file dates and the staged run holding each one's rows."""
        out = {}
        for name in fs.list_names(self.spark, f"{self.root}/commits"):
            day, sep, run = name.partition("@")
            if sep:
                out[dt.date.fromisoformat(day)] = run
        return out

    def stage(self, rows: DataFrame) -> str:
        """Write rows (with ``feed_date`` and ``reason``) of all pending files in one job.

        Rows are sorted by ``feed_date`` within each output file, so reading
        a subset of days skips row groups by their statistics.
        """
        run = uuid.uuid4().hex
        rows.sortWithinPartitions("feed_date").write.parquet(f"{self.root}/runs/{run}")
        return run

    def commit(self, day: dt.date, run: str) -> None:
        """Commit one file: a marker named after the day and the staged run."""
        fs.mark(self.spark, f"{self.root}/commits/{day.isoformat()}@{run}")

    def run(self, all_days: list[dt.date], build_rows, stop_after: dt.date | None = None, at_once: int = FILES_AT_ONCE) -> None:
        """Stage and commit, in ascending order, every file not yet committed, ``at_once`` files in one job."""
        done = self.committed()
        pending = [d for d in sorted(all_days) if d not in done and (stop_after is None or d <= stop_after)]
        for at in range(0, len(pending), at_once):
            group = pending[at:at + at_once]
            run = self.stage(build_rows(group))
            for day in group:
                self.commit(day, run)

    def rows(self) -> DataFrame | None:
        """All committed rows (accepted and set aside), with ``feed_date``."""
        by_run: dict[str, list[dt.date]] = {}
        for day, run in self.committed().items():
            by_run.setdefault(run, []).append(day)
        parts = [self.spark.read.parquet(f"{self.root}/runs/{run}").where(F.col("feed_date").isin(days))
                 for run, days in sorted(by_run.items())]
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def _versions(batch: DataFrame, key: str, counted: Column | None = None) -> Column:
    """Rows of the key in its file, of those that are ``counted`` (default: all)."""
    one = F.lit(1) if counted is None else F.when(counted, 1)
    return F.count(one).over(Window.partitionBy(key, "feed_date"))


def latest_versions(accepted: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Each key's accepted row of the latest file: ``key, *columns``."""
    latest = accepted.groupBy(key).agg(F.max_by(F.struct(*columns), F.col("feed_date")).alias("_v"))
    return latest.select(key, *[F.col(f"_v.{c}").alias(c) for c in columns])


def latest_by_key(stored: DataFrame, accepted: DataFrame | None, key: str, columns: list[str]) -> DataFrame:
    """Stored rows overwritten by each key's accepted row of the latest file."""
    stored = stored.select(key, *columns)
    if accepted is None:
        return stored
    latest = latest_versions(accepted, key, columns).select(key, *[F.col(c).alias(f"_n_{c}") for c in columns], F.lit(True).alias("_new"))
    joined = stored.join(latest, key, "full_outer")
    return joined.select(key, *[F.when(F.col("_new"), F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c)
                                for c in columns])


# --- facts ---------------------------------------------------------------------------------

FACT_VALUE_COLUMNS = TRANSACTION_COLUMNS[1:]


def with_fact_reasons(batch: DataFrame, sender: str | None = None) -> DataFrame:
    """The distinct rows of a fact batch with ``feed_date`` and the ``reason`` each is set aside for (null when accepted).

    Rows are dealt out by ``transaction_id`` once, which also serves the repeat test,
    the count of versions and later steps by that key, such as :func:`latest_versions`.
    With ``sender``, a column telling who sent a record, each row gets ``senders``,
    all who sent it that day.  Rows with a true ``unmatched``, if there is such a column,
    get :data:`UNMATCHED` as their reason and are no versions of a key.
    """
    batch = batch.repartition("transaction_id")
    if sender is None:
        batch = batch.distinct()
    else:
        batch = batch.groupBy(*[c for c in batch.columns if c != sender]).agg(F.collect_set(sender).alias("senders"))
    q = F.col("quantity")
    long_id = F.lit(False)
    for c in ("transaction_id", "customer_id", "product_id"):
        long_id = long_id | F.coalesce(F.length(c) > 50, F.lit(False))
    unmatched = F.col("unmatched") if "unmatched" in batch.columns else F.lit(False)
    reason = (F.when(unmatched, UNMATCHED)
              .when(_versions(batch, "transaction_id", ~unmatched) > 1, "key_conflict")
              .when(F.col("timestamp").isNull(), "null_timestamp")
              .when(long_id, "id_over_50")
              .when((q < quality.INT32_MIN) | (q > quality.INT32_MAX), "quantity_out_of_int32"))
    return batch.withColumn("reason", reason).drop("unmatched")


def fact_replay_rows(catalog: DataFrame, feed: DataFrame, days: list[dt.date] | None = None, products: DataFrame | None = None,
                     sender: str | None = None, unmatched: bool = False) -> DataFrame:
    """The fact batch of each of ``days`` (default: all) with the reason a row is set aside (null when accepted).

    Repeats of a record go after the join to the catalogue, together with those that the join makes.
    ``products`` are the clean rows of the catalogue files, if they are at hand; ``sender`` is as in :func:`with_fact_reasons`.
    ``unmatched`` keeps sales of products that the catalogue in force lacks, with :data:`UNMATCHED` as their reason.
    """
    more = [sender] if sender else []
    day_feed = ops.feed_days(feed, days)
    tx = ops.typed_transactions(day_feed, carry=["feed_date", *more])
    products = ops.clean_products(catalog, by_file=True) if products is None else products
    sales = join_ops.enrich_sales(tx, products, ops.file_dates(catalog), raw_feed=day_feed, carry=more, how="left" if unmatched else "inner")
    more += [F.col("product_name").isNull().alias("unmatched")] if unmatched else []
    return with_fact_reasons(sales.select(*TRANSACTION_COLUMNS, "feed_date", *more), sender)


def feed_backfill(spark: SparkSession, tables_dir: str, work_root: str | None = None,
                  stop_after: dt.date | None = None) -> DataFrame:
    """Replay every transaction feed day, in order, into the stored fact table."""
    replay = Replay(spark, work_root or fresh_folder(spark, "feed_backfill"))
    catalog, feed = feeds(spark, tables_dir)
    replay.run(ops.file_dates(feed), lambda days: fact_replay_rows(catalog, feed, days), stop_after)
    rows = replay.rows()
    accepted = rows.where(F.col("reason").isNull()) if rows is not None else None
    stored = read_table(spark, tables_dir, "wh_fact_sales")
    out = latest_by_key(stored, accepted, "transaction_id", FACT_VALUE_COLUMNS)
    return out.withColumn("quantity", F.col("quantity").cast("int"))


def set_aside_rows(spark: SparkSession, work_root: str) -> DataFrame | None:
    """Rows a backfill under ``work_root`` set aside, with ``feed_date`` and ``reason``."""
    rows = Replay(spark, work_root).rows()
    return rows.where(F.col("reason").isNotNull()) if rows is not None else None


def feed_backfill_set_aside(spark: SparkSession, tables_dir: str, work_root: str | None = None) -> DataFrame:
    """Run (or resume) the feed backfill and list the rows it set aside, with day and reason.

    Columns: the six fact columns, ``feed_date`` and ``reason`` (``key_conflict``,
    ``null_timestamp``, ``id_over_50`` or ``quantity_out_of_int32``).
    """
    root = work_root or fresh_folder(spark, "feed_backfill")
    feed_backfill(spark, tables_dir, root)
    rows = set_aside_rows(spark, root)
    if rows is None:
        return spark.createDataFrame([], fact_replay_rows(*feeds(spark, tables_dir), []).schema)
    return rows.select(*TRANSACTION_COLUMNS, "feed_date", "reason")


# --- products ------------------------------------------------------------------------------

PRODUCT_VALUE_COLUMNS = PRODUCT_COLUMNS[1:]


def product_replay_rows(catalog: DataFrame, days: list[dt.date] | None = None) -> DataFrame:
    """The clean rows of each of the given catalogue files (default: all) with the reason a row is set aside."""
    batch = ops.clean_products(ops.feed_days(catalog, days), by_file=True, dealt=True)
    too_long = (F.length("product_id") > 50) | (F.length("product_name") > 255) | (F.length("category") > 255)
    reason = (F.when(_versions(batch, "product_id") > 1, "key_conflict")
              .when(too_long, "value_too_long"))
    return batch.withColumn("reason", reason)


def product_dimension_backfill(spark: SparkSession, tables_dir: str, work_root: str | None = None,
                               stop_after: dt.date | None = None) -> DataFrame:
    """Replay every catalogue file, in order, into the stored product dimension."""
    replay = Replay(spark, work_root or fresh_folder(spark, "product_backfill"))
    catalog = read_table(spark, tables_dir, "catalog_feed")
    replay.run(ops.file_dates(catalog), lambda days: product_replay_rows(catalog, days), stop_after)
    rows = replay.rows()
    accepted = rows.where(F.col("reason").isNull()) if rows is not None else None
    return latest_by_key(read_table(spark, tables_dir, "wh_products"), accepted, "product_id", PRODUCT_VALUE_COLUMNS)
