"""The daily load: lake snapshots, validated star-schema merge, warehouse checks.

For run date ``D`` and run time ``T``:

1. Batches: the clean catalogue file in force on ``D``; the clean
   transactions of feed day ``D``; their customer IDs; the sales join of
   that day and the fact batch (its six transaction columns, distinct).
2. Lake: dated CSV snapshots of products, transactions and sales.
3. Gate: a batch key with two versions, a broken column rule or a null or
   repeated key in any would-be table stops the load before anything is
   written.
4. Load: the three merged tables are staged in fresh folders and
   published together by one commit record (all or nothing).
5. Checks: the fourteen warehouse checks run on the published tables and
   are logged.  Cleaning accepts quantities below 1, which the checks report,
   so a failed check stops the run only on request.

A load is idempotent per run date: when the warehouse already holds a
commit for ``D``, a rerun keeps it and reports the recorded outcome, so a
rerun after a completed load changes nothing, and a rerun after a stop
(which never commits) performs the load.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.config import fresh_folder
from ledgerlake.operators import cleaning as ops
from ledgerlake.operators import enrich as join_ops
from ledgerlake.operators import merge as merge_ops
from ledgerlake.operators import quality
from ledgerlake.plans.common import feeds, resolve_run
from ledgerlake.schemas import CLEAN_PRODUCTS, CLEAN_TRANSACTIONS, TRANSACTION_COLUMNS, WAREHOUSE_SCHEMAS
from ledgerlake.sources import lake
from ledgerlake.sources.tables import read_table
from ledgerlake.sources.warehouse import Warehouse, new_version

log = logging.getLogger(__name__)

SALES_SCHEMA_COLUMNS = TRANSACTION_COLUMNS + ["product_name", "category"]
SUMMARY_SCHEMA = "table_name string, batch_rows bigint, inserted bigint, updated bigint, written boolean"
MANIFEST_SCHEMA = "table_name string, path string, row_count bigint"


class LoadStopped(RuntimeError):
    """Raised by the ``stop_at`` hook to simulate an interrupted load."""


@dataclass
class DayBatches:
    products: DataFrame
    transactions: DataFrame
    customers: DataFrame
    sales: DataFrame
    facts: DataFrame
    persisted: list

    def release(self):
        for df in self.persisted:
            df.unpersist()


def day_batches(spark: SparkSession, tables_dir: str, run_date: dt.date,
                on_bad_quantity: str = "drop", persist: bool = True) -> DayBatches:
    """The run date's clean batches (products, transactions, customers, sales, facts).

    With ``persist`` the day's clean transactions and catalogue are kept
    (memory, spilling to disk) for the several steps that read them; lost
    blocks are recomputed from the feeds.
    """
    catalog, feed = feeds(spark, tables_dir)
    dates = ops.file_dates(catalog)
    in_force = ops.catalogue_file_for(catalog, run_date, dates)
    tx_day = ops.clean_transactions(ops.feed_days(feed, [run_date]), on_bad_quantity, by_day=True)
    products_by_file = ops.clean_products(in_force, by_file=True)
    kept = []
    if persist:
        tx_day = tx_day.persist(StorageLevel.MEMORY_AND_DISK)
        products_by_file = products_by_file.persist(StorageLevel.MEMORY_AND_DISK)
        kept = [tx_day, products_by_file]
    transactions = tx_day.select(*TRANSACTION_COLUMNS)
    sales = join_ops.enrich_sales(tx_day, products_by_file, dates)
    return DayBatches(
        products=products_by_file.select(*CLEAN_PRODUCTS.names),
        transactions=transactions,
        customers=ops.customer_dimension(transactions),
        sales=sales.select(*SALES_SCHEMA_COLUMNS),
        facts=sales.select(*TRANSACTION_COLUMNS).distinct(),
        persisted=kept,
    )


# --- lake --------------------------------------------------------------------------

def lake_backup(spark: SparkSession, batches: DayBatches, root: str, run_date: dt.date) -> DataFrame:
    """Write the three dated snapshots and return the manifest.

    Row counts are taken from the snapshots as written (read back), for
    all three tables in one job.
    """
    spark_schema = {"products": CLEAN_PRODUCTS, "transactions": CLEAN_TRANSACTIONS}
    paths, counts = {}, None
    for name, df in (("products", batches.products), ("transactions", batches.transactions),
                     ("sales", batches.sales)):
        paths[name] = lake.write_snapshot(df, root, name, run_date)
        back = lake.read_snapshot(spark, paths[name], spark_schema.get(name) or df.schema)
        part = back.select(F.lit(name).alias("table_name"))
        counts = part if counts is None else counts.unionByName(part)
    rows = {r["table_name"]: r["n"] for r in counts.groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    return spark.createDataFrame([(n, p, rows.get(n, 0)) for n, p in paths.items()], MANIFEST_SCHEMA)


def daily_lake_backup(spark: SparkSession, tables_dir: str, run_date=None, snapshot_root: str | None = None,
                      on_bad_quantity: str = "drop") -> DataFrame:
    """Snapshots of the day's clean products, transactions and sales, with a manifest."""
    day, _ = resolve_run(spark, tables_dir, run_date)
    root = snapshot_root or fresh_folder(spark, "lake")
    batches = day_batches(spark, tables_dir, day, on_bad_quantity)
    try:
        return lake_backup(spark, batches, root, day)
    finally:
        batches.release()


def dated_csv_snapshot(spark: SparkSession, tables_dir: str, run_date=None,
                       snapshot_root: str | None = None) -> DataFrame:
    """Write the clean catalogue in force on the run date as its dated snapshot; read it back."""
    day, _ = resolve_run(spark, tables_dir, run_date)
    root = snapshot_root or fresh_folder(spark, "lake")
    products = ops.clean_products(ops.catalogue_file_for(read_table(spark, tables_dir, "catalog_feed"), day))
    path = lake.write_snapshot(products, root, "products", day)
    return lake.read_snapshot(spark, path, CLEAN_PRODUCTS)


# --- warehouse merge ----------------------------------------------------------------------

def would_be_tables(current: dict[str, DataFrame], batches: DayBatches, run_time: dt.datetime) -> dict[str, DataFrame]:
    """The warehouse tables as they would be after merging the day's batches.

    The fact quantity stays 64-bit here so that the 32-bit rule can be checked.
    """
    fact = current["fact_sales"].withColumn("quantity", F.col("quantity").cast("bigint"))
    return {
        "dim_products": merge_ops.upsert(current["dim_products"], batches.products, "product_id", run_time),
        "dim_customers": merge_ops.insert_if_absent(current["dim_customers"], batches.customers,
                                                    "customer_id", run_time),
        "fact_sales": merge_ops.upsert(fact, batches.facts, "transaction_id", run_time),
    }


def batch_counts(current: dict[str, DataFrame], batches: DayBatches) -> list[tuple]:
    """Per table: (table, distinct batch rows, keys new to the target, keys present, has conflicts).

    One job for the three tables: batch rows are distinct, so a key has two
    versions exactly when there are more rows than distinct keys.
    """
    parts = None
    for table, batch, key in (("dim_products", batches.products, "product_id"),
                              ("dim_customers", batches.customers, "customer_id"),
                              ("fact_sales", batches.facts, "transaction_id")):
        stored = current[table].select(key).withColumn("_present", F.lit(True))
        agg = (batch.join(stored, key, "left")
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.count_distinct(F.when(F.col("_present").isNull(), F.col(key))).alias("new_keys"),
                    F.count_distinct(F.when(F.col("_present"), F.col(key))).alias("present_keys"),
                    F.count_distinct(key).alias("keys"))
               .withColumn("table_name", F.lit(table)))
        parts = agg if parts is None else parts.unionByName(agg)
    got = {r["table_name"]: r for r in parts.collect()}
    return [(t, got[t]["rows"], got[t]["new_keys"], got[t]["present_keys"], got[t]["rows"] > got[t]["keys"])
            for t in ("dim_products", "dim_customers", "fact_sales")]


def staged_violations(spark: SparkSession, staged: dict, batches: DayBatches) -> list[str]:
    """Reasons a staged load must not be published: broken column rules or bad keys.

    The folders this load wrote are scanned column-wise.  Fact months the
    load did not touch were audited when they were written and hold no batch
    key, so the rewritten months decide.  The 32-bit rule is checked on the
    batch, the only source of 64-bit quantities.
    """
    def load(table):
        path = staged[table]
        schema = WAREHOUSE_SCHEMAS[table]
        if isinstance(path, list):
            return spark.read.schema(schema).parquet(*path) if path else spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(path)

    tables = {t: load(t) for t in staged}
    wide = tables["fact_sales"].withColumn("quantity", F.lit(0))
    rules = quality.column_constraints(tables["dim_products"], tables["dim_customers"], wide)
    out_of_range = batches.facts.where((F.col("quantity") < quality.INT32_MIN)
                                       | (F.col("quantity") > quality.INT32_MAX)).count()
    reasons = [f"{r['table_name']}.{r['column_name']} {r['check_name']}: {int(r['observed'])}"
               for r in rules.collect() if not r["passed"]]
    if out_of_range:
        reasons.append(f"fact_sales.quantity int32_range: {out_of_range}")
    keys = None
    for table, key in (("dim_products", "product_id"), ("dim_customers", "customer_id"),
                       ("fact_sales", "transaction_id")):
        bad = quality.primary_key_violations(tables[table], table, key).select("table_name")
        keys = bad if keys is None else keys.unionByName(bad)
    for r in keys.groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect():
        reasons.append(f"{r['table_name']}: {r['n']} null or repeated key value(s)")
    return reasons


def _month_of(path: str) -> str:
    return path.rstrip("/").rsplit("=", 1)[-1]


def stage_facts(warehouse: Warehouse, current: DataFrame, batch: DataFrame, run_time: dt.datetime,
                version: str) -> tuple[list[str], list[str]]:
    """Write the facts merged with ``batch`` (one row per key); returns (month folders to publish, those written now).

    Only sale months that hold a batch key now or after the merge are written
    again.  A table that is not yet kept by month is written whole.
    """
    parts = warehouse.parts("fact_sales")
    reuse, base = [], current
    if parts is not None:
        month = F.date_format(F.col("timestamp"), "yyyy-MM").alias("m")
        old = current.join(batch.select("transaction_id"), "transaction_id", "left_semi").select(month)
        touched = {r["m"] for r in old.unionByName(batch.select(month)).distinct().collect()}
        reuse = [p for p in parts if _month_of(p) not in touched]
        affected = [p for p in parts if _month_of(p) in touched]
        schema, spark = WAREHOUSE_SCHEMAS["fact_sales"], warehouse.spark
        base = spark.read.schema(schema).parquet(*affected) if affected else spark.createDataFrame([], schema)
    merged = merge_ops.upsert(base.withColumn("quantity", F.col("quantity").cast("bigint")), batch, "transaction_id", run_time)
    return warehouse.stage_by_month("fact_sales", merged, version, reuse)


def stage_load(spark: SparkSession, warehouse: Warehouse, current: dict[str, DataFrame], batches: DayBatches,
               run_time: dt.datetime, version: str) -> tuple[dict, dict]:
    """Write the merged tables; returns (folders to publish, folders written by this load).

    Dimensions are rewritten whole.  The fact table is rewritten only in the
    sale months that hold a batch key now or after the merge; on the first
    load from the seed table every month is written.
    """
    would_be = would_be_tables(current, batches, run_time)
    staged = warehouse.stage({t: would_be[t] for t in ("dim_products", "dim_customers")}, version)
    all_parts, written = stage_facts(warehouse, current["fact_sales"], batches.facts, run_time, version)
    return {**staged, "fact_sales": all_parts}, {**staged, "fact_sales": written}


@dataclass
class LoadResult:
    summary: list[tuple]
    written: bool
    reasons: list[str]
    commit: dict | None


def load_star_schema(spark: SparkSession, tables_dir: str, warehouse: Warehouse, batches: DayBatches,
                     run_date: dt.date, run_time: dt.datetime, stop_at: str | None = None) -> LoadResult:
    """Validate and publish the day's merge (idempotent per run date).

    Write-audit-publish: the merged tables are written once to fresh
    folders that no reader follows, audited there, and published by the
    commit record only when every rule holds; otherwise the staged folders
    are removed and the warehouse stays as it was.
    """
    done = warehouse.committed_run(run_date)
    if done is not None:
        log.info("run date %s already loaded in commit %s; nothing to do", run_date, done["version"])
        return LoadResult([tuple(r) for r in done["summary"]], True, [], done)
    current = warehouse.read_all()
    counts = batch_counts(current, batches)
    rejected = [(t, r, i, u, False) for t, r, i, u, _ in counts]
    conflicts = [t for t, _, _, _, c in counts if c]
    if conflicts:
        reasons = [f"{t}: a batch key has two versions" for t in conflicts]
        log.warning("load for %s rejected: %s", run_date, "; ".join(reasons))
        return LoadResult(rejected, False, reasons, None)
    version = new_version(run_date)
    staged, own = stage_load(spark, warehouse, current, batches, run_time, version)
    reasons = staged_violations(spark, own, batches)
    if reasons:
        warehouse.discard(own)
        log.warning("load for %s rejected: %s", run_date, "; ".join(reasons))
        return LoadResult(rejected, False, reasons, None)
    if stop_at == "before_commit":
        raise LoadStopped("stopped after staging, before the commit")
    summary = [(t, r, i, u, True) for t, r, i, u, _ in counts]
    commit = warehouse.commit(staged, version, run_date, run_time, {"summary": [list(s) for s in summary]})
    return LoadResult(summary, True, [], commit)


def _warehouse_for(spark, tables_dir, warehouse_root):
    return Warehouse(spark, warehouse_root or fresh_folder(spark, "warehouse"), tables_dir)


def daily_etl_run(spark: SparkSession, tables_dir: str, run_date=None, run_time=None,
                  snapshot_root: str | None = None, warehouse_root: str | None = None,
                  on_bad_quantity: str = "drop", fail_on_check_failure: bool = False,
                  stop_at: str | None = None) -> DataFrame:
    """The whole daily load; returns ``table_name, batch_rows, inserted, updated, written``.

    ``fail_on_check_failure`` raises :class:`~ledgerlake.operators.quality.CheckFailed`
    when a warehouse check fails after the load was published.
    """
    day, ts = resolve_run(spark, tables_dir, run_date, run_time)
    wh = _warehouse_for(spark, tables_dir, warehouse_root)
    batches = day_batches(spark, tables_dir, day, on_bad_quantity)
    try:
        lake_backup(spark, batches, snapshot_root or fresh_folder(spark, "lake"), day)
        if stop_at == "after_snapshots":
            raise LoadStopped("stopped after the lake snapshots")
        result = load_star_schema(spark, tables_dir, wh, batches, day, ts, stop_at)
    finally:
        batches.release()
    if result.written:
        checks = quality.warehouse_checks(wh.read("dim_products"), wh.read("dim_customers"), wh.read("fact_sales"))
        (quality.raise_if_failed if fail_on_check_failure else quality.report)(checks, "warehouse checks")
    return spark.createDataFrame(result.summary, SUMMARY_SCHEMA)


def star_schema_load(spark: SparkSession, tables_dir: str, run_date=None, run_time=None,
                     warehouse_root: str | None = None, on_bad_quantity: str = "drop") -> DataFrame:
    """Validate and merge one day into the star schema; returns the resulting fact table."""
    day, ts = resolve_run(spark, tables_dir, run_date, run_time)
    wh = _warehouse_for(spark, tables_dir, warehouse_root)
    batches = day_batches(spark, tables_dir, day, on_bad_quantity)
    try:
        load_star_schema(spark, tables_dir, wh, batches, day, ts)
    finally:
        batches.release()
    return wh.read("fact_sales")


def daily_load_rerun(spark: SparkSession, tables_dir: str, run_date=None, first_run_time=None,
                     rerun_time=None, first_run_stops_at: str | None = None,
                     snapshot_root: str | None = None, warehouse_root: str | None = None) -> DataFrame:
    """Run the daily load, optionally stopped midway, then again; returns the fact table.

    ``first_run_stops_at`` is ``None`` (the first run completes),
    ``"after_snapshots"`` or ``"before_commit"``.
    """
    day, t1 = resolve_run(spark, tables_dir, run_date, first_run_time)
    t2 = rerun_time or (t1 + dt.timedelta(hours=1))
    if isinstance(t2, str):
        t2 = dt.datetime.fromisoformat(t2)
    lake_root = snapshot_root or fresh_folder(spark, "lake")
    wh_root = warehouse_root or fresh_folder(spark, "warehouse")
    try:
        daily_etl_run(spark, tables_dir, day, t1, lake_root, wh_root, fail_on_check_failure=False,
                      stop_at=first_run_stops_at)
    except LoadStopped as stop:
        log.info("first run stopped: %s", stop)
    daily_etl_run(spark, tables_dir, day, t2, lake_root, wh_root, fail_on_check_failure=False)
    return Warehouse(spark, wh_root, tables_dir).read("fact_sales")


# --- single-table merges -----------------------------------------------------------------

def upsert_dim_products(spark: SparkSession, tables_dir: str, feed_date=None, run_time=None,
                        warehouse_root: str | None = None) -> DataFrame:
    """Merge one catalogue file into the product dimension (refused on key conflicts)."""
    catalog = read_table(spark, tables_dir, "catalog_feed")
    dates = ops.file_dates(catalog)
    f = (dt.date.fromisoformat(str(feed_date)[:10]) if feed_date else (dates[-1] if dates else None))
    _, ts = resolve_run(spark, tables_dir, f, run_time)
    batch = ops.clean_products(catalog.where(F.col("feed_date") == F.lit(f)))
    wh = _warehouse_for(spark, tables_dir, warehouse_root)
    current = wh.read("dim_products")
    try:
        merge_ops.check_conflicts(batch, "product_id", "dim_products")
    except merge_ops.MergeConflict as conflict:
        log.warning("product merge refused: %s", conflict)
        return current
    version = new_version(f)
    staged = wh.stage({"dim_products": merge_ops.upsert(current, batch, "product_id", ts)}, version)
    wh.commit(staged, version, None, ts, {"kind": "upsert_dim_products", "feed_date": str(f)})
    return wh.read("dim_products")


def insert_new_customers(spark: SparkSession, tables_dir: str, run_date=None, run_time=None) -> DataFrame:
    """The customer dimension with the day's unseen customer IDs added."""
    day, ts = resolve_run(spark, tables_dir, run_date, run_time)
    tx = ops.clean_transactions(ops.feed_days(read_table(spark, tables_dir, "transaction_feed"), [day]))
    return merge_ops.insert_if_absent(read_table(spark, tables_dir, "wh_customers"),
                                      ops.customer_dimension(tx), "customer_id", ts)


def _fact_batch(spark, tables_dir, day):
    catalog, feed = feeds(spark, tables_dir)
    dates = ops.file_dates(catalog)
    day_feed = ops.feed_days(feed, [day])
    tx = ops.clean_transactions(day_feed, by_day=True)
    sales = join_ops.enrich_sales(tx, ops.clean_products(ops.catalogue_file_for(catalog, day, dates), by_file=True),
                                  dates, raw_feed=day_feed)
    return sales.select(*TRANSACTION_COLUMNS).distinct()


def upsert_fact_sales(spark: SparkSession, tables_dir: str, run_date=None, run_time=None,
                      warehouse_root: str | None = None) -> DataFrame:
    """Merge one day's sale facts into the fact table (refused on key conflicts)."""
    day, ts = resolve_run(spark, tables_dir, run_date, run_time)
    batch = _fact_batch(spark, tables_dir, day)
    wh = _warehouse_for(spark, tables_dir, warehouse_root)
    current = wh.read("fact_sales")
    try:
        merge_ops.check_conflicts(batch, "transaction_id", "fact_sales")
    except merge_ops.MergeConflict as conflict:
        log.warning("fact merge refused: %s", conflict)
        return current
    version = new_version(day)
    months, _ = stage_facts(wh, current, batch, ts, version)
    wh.commit({"fact_sales": months}, version, None, ts, {"kind": "upsert_fact_sales", "day": str(day)})
    return wh.read("fact_sales")


def fact_change_set(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    """What the day's fact merge does to each batch key: insert, update, same or conflict."""
    day, _ = resolve_run(spark, tables_dir, run_date)
    return merge_ops.change_set(read_table(spark, tables_dir, "wh_fact_sales"), _fact_batch(spark, tables_dir, day),
                                "transaction_id", TRANSACTION_COLUMNS[1:])


def column_constraints(spark: SparkSession, tables_dir: str, run_date=None, run_time=None) -> DataFrame:
    """Column-rule violations of the run date's would-be warehouse tables (16 check rows)."""
    day, ts = resolve_run(spark, tables_dir, run_date, run_time)
    batches = day_batches(spark, tables_dir, day, persist=False)
    current = {t: read_table(spark, tables_dir, s) for t, s in
               (("dim_products", "wh_products"), ("dim_customers", "wh_customers"), ("fact_sales", "wh_fact_sales"))}
    wb = would_be_tables(current, batches, ts)
    return quality.column_constraints(wb["dim_products"], wb["dim_customers"], wb["fact_sales"])


HISTORY_SCHEMA = ("run_date date, run_time timestamp_ntz, version string, table_name string, "
                  "batch_rows bigint, inserted bigint, updated bigint")


def load_history(spark: SparkSession, tables_dir: str, run_date=None, warehouse_root: str | None = None) -> DataFrame:
    """One row per table of every committed daily load of a warehouse, oldest first.

    Without a warehouse folder, the daily load for the run date is run into
    a fresh one first, so the history shows that load.
    """
    root = warehouse_root
    if root is None:
        root = fresh_folder(spark, "warehouse")
        daily_etl_run(spark, tables_dir, run_date, warehouse_root=root, fail_on_check_failure=False)
    rows = []
    for commit in Warehouse(spark, root, tables_dir).commits():
        if commit.get("run_date") is None:
            continue
        for table, batch_rows, inserted, updated, _ in commit.get("summary", []):
            rows.append((dt.date.fromisoformat(commit["run_date"]), dt.datetime.fromisoformat(commit["run_time"]),
                         commit["version"], table, batch_rows, inserted, updated))
    return spark.createDataFrame(rows, HISTORY_SCHEMA)
