"""A star schema kept as versioned Parquet tables with an atomic commit.

Layout under a warehouse root ``W``::

    W/tables/<table>/<version>/                    Parquet files of one table version
    W/tables/fact_sales/<version>/sale_month=M/    facts of one sale month, written by one load
    W/commits/<number>.json                        commit record naming the versions

The fact table is kept by sale month: a load rewrites only the months that
hold its batch's keys (before or after the merge) and publishes the other
months' folders again unchanged, so a day's load does not rewrite the
whole history.

A load writes the new version of every table it changes into fresh
folders, then publishes them together by writing one small commit record.
Readers only follow commit records, so a load that stops before its commit
leaves the visible warehouse exactly as it was, and the three tables of
one load always appear together.  Commit records are numbered and a number is
taken once, so of two loads that began from the same state only one can publish.  Nothing is overwritten in place; a
table is never written over the files it is read from.

With no commit yet, the warehouse is the seed tables it was started from
(the stored ``wh_`` tables).
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.schemas import WAREHOUSE_SCHEMAS
from ledgerlake.sources import fs
from ledgerlake.sources.tables import read_table

#: Folder-name column of the fact table's sale-month partitions.
MONTH_COLUMN = "sale_month"

#: Random transaction IDs take a third less space than with Spark's default.
COMPRESSION = "zstd"

#: Seed table names of the warehouse tables.
SEED_NAMES = {"dim_products": "wh_products", "dim_customers": "wh_customers", "fact_sales": "wh_fact_sales"}


def empty_star_schema(spark: SparkSession) -> dict[str, DataFrame]:
    """The three star-schema tables with their declared types and no rows (a first load's target)."""
    return {t: spark.createDataFrame([], schema) for t, schema in WAREHOUSE_SCHEMAS.items()}


def new_version(run_date: dt.date | None = None) -> str:
    """A version name that sorts by creation time."""
    day = run_date.strftime("%Y%m%d") if run_date else "nodate"
    return f"{time.time_ns():020d}-{day}-{uuid.uuid4().hex[:8]}"


class Warehouse:
    """Versioned star schema under ``root``, seeded from ``seed_dir``."""

    def __init__(self, spark: SparkSession, root: str, seed_dir: str | None = None):
        self.spark, self.root, self.seed_dir = spark, root.rstrip("/"), seed_dir
        self.read_first = ...  # newest version when a table was first read since the last commit

    def table_path(self, table: str, version: str) -> str:
        return f"{self.root}/tables/{table}/{version}"

    def commits(self) -> list[dict]:
        """Commit records, oldest first."""
        names = [n for n in fs.list_names(self.spark, f"{self.root}/commits") if n.endswith(".json")]
        return [json.loads(fs.read_text(self.spark, f"{self.root}/commits/{n}")) for n in sorted(names)]

    def latest_commit(self) -> dict | None:
        names = [n for n in fs.list_names(self.spark, f"{self.root}/commits") if n.endswith(".json")]
        return json.loads(fs.read_text(self.spark, f"{self.root}/commits/{max(names)}")) if names else None

    def committed_run(self, run_date: dt.date) -> dict | None:
        """The latest commit made by a load for ``run_date``."""
        hits = [c for c in self.commits() if c.get("run_date") == run_date.isoformat()]
        return hits[-1] if hits else None

    def parts(self, table: str) -> list[str] | None:
        """Month folders of a table kept by sale month, or None when it is one folder or the seed."""
        commit = self.latest_commit()
        entry = commit["tables"].get(table) if commit else None
        return list(entry) if isinstance(entry, list) else None

    def read(self, table: str) -> DataFrame:
        """Current committed version of a table (the seed table before any commit)."""
        commit = self.latest_commit()
        if self.read_first is ...:
            self.read_first = commit and commit["version"]
        schema = WAREHOUSE_SCHEMAS[table]
        if commit and table in commit["tables"]:
            entry = commit["tables"][table]
            if isinstance(entry, list):
                if not entry:
                    return self.spark.createDataFrame([], schema)
                return self.spark.read.schema(schema).parquet(*entry)
            return self.spark.read.schema(schema).parquet(entry)
        if self.seed_dir is None:
            return self.spark.createDataFrame([], schema)
        return read_table(self.spark, self.seed_dir, SEED_NAMES[table])

    def read_all(self) -> dict[str, DataFrame]:
        return {t: self.read(t) for t in WAREHOUSE_SCHEMAS}

    def stage(self, tables: dict[str, DataFrame], version: str) -> dict[str, str]:
        """Write new table versions to fresh folders (not yet visible)."""
        paths = {}
        for table, df in tables.items():
            path = self.table_path(table, version)
            schema = WAREHOUSE_SCHEMAS[table]
            # try_cast: a 64-bit quantity outside the 32-bit range is staged as
            # null and rejected by the audit before anything is published.
            df.select(*[df[f.name].try_cast(f.dataType).alias(f.name) for f in schema.fields]) \
                .write.mode("errorifexists").option("compression", COMPRESSION).parquet(path)
            paths[table] = path
        return paths

    def stage_by_month(self, table: str, df: DataFrame, version: str, reuse: list[str]) -> tuple[list[str], list[str]]:
        """Write rows partitioned by sale month; returns (all month folders, newly written ones).

        ``reuse`` are month folders of the current version that the load does
        not touch; they are published again as they are.
        """
        path = self.table_path(table, version)
        schema = WAREHOUSE_SCHEMAS[table]
        cols = [df[f.name].try_cast(f.dataType).alias(f.name) for f in schema.fields]
        month = F.date_format(F.col("timestamp"), "yyyy-MM")
        (df.select(*cols).withColumn(MONTH_COLUMN, month).hint("rebalance", MONTH_COLUMN)
         .write.mode("errorifexists").option("compression", COMPRESSION).partitionBy(MONTH_COLUMN).parquet(path))
        written = [f"{path}/{n}" for n in fs.list_names(self.spark, path) if n.startswith(f"{MONTH_COLUMN}=")]
        return sorted(reuse) + written, written

    def discard(self, paths: dict) -> None:
        """Remove staged folders of a load that will not be committed (only this load's own)."""
        for path in paths.values():
            for p in (path if isinstance(path, list) else [path]):
                fs.remove_own(self.spark, p)

    def commit(self, paths: dict[str, str], version: str, run_date: dt.date | None,
               run_time: dt.datetime | None, extra: dict | None = None) -> dict:
        """Publish staged tables together; tables not named keep their current version.

        Fails if another load has committed since this one first read a table:
        its rows would be lost.  The load can then be run again.
        """
        names = [n for n in fs.list_names(self.spark, f"{self.root}/commits") if n.endswith(".json")]
        current = json.loads(fs.read_text(self.spark, f"{self.root}/commits/{max(names)}")) if names else None
        if self.read_first not in (..., current and current["version"]):
            raise RuntimeError(f"another load has committed {current['version']} since this one began; run it again")
        self.read_first = ...
        tables = dict(current["tables"]) if current else {}
        if not current and self.seed_dir is not None:
            tables = {}
        tables.update(paths)
        record = {
            "version": version,
            "run_date": run_date.isoformat() if run_date else None,
            "run_time": run_time.isoformat() if run_time else None,
            "tables": tables,
            **(extra or {}),
        }
        if current is None and self.seed_dir is not None:
            record["seed_dir"] = self.seed_dir
        tmp = f"{self.root}/commits/_{version}.tmp"
        fs.write_text(self.spark, tmp, json.dumps(record, sort_keys=True))
        if not fs.publish(self.spark, tmp, f"{self.root}/commits/{len(names) + 1:012d}.json"):
            raise RuntimeError("another load has committed at the same moment; run this one again")
        return record
