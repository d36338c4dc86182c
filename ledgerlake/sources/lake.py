"""Dated CSV snapshots in the lake.

A snapshot of table ``N`` for run date ``D`` lives at
``<root>/N/<MM-DD-YY>-N.csv``.  It is written by the executors in parallel
as a folder of CSV parts (each part starts with the header line), in
UTF-8, with every value quoted as needed so that commas, quotes, line
breaks, surrounding spaces and non-ASCII text survive; doubles are written
at full precision and timestamps with microseconds.  A rerun for the same
day overwrites that day's snapshot and leaves other days alone.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.dates import snapshot_name
from ledgerlake.sources import fs

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "",
    "multiLine": "true",
}
#: Writing quotes an empty string and leaves a null as an unquoted empty field.
WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""'}
#: Reading maps the unquoted empty field to null through a marker text that
#: never occurs in data, so that a quoted empty string stays an empty string.
READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\ue000null\ue001", "emptyValue": ""}


class SnapshotWriteError(RuntimeError):
    """A snapshot could not be written; the run must fail."""


def snapshot_path(root: str, table_name: str, run_date: dt.date) -> str:
    return f"{root.rstrip('/')}/{snapshot_name(table_name, run_date)}"


def write_snapshot(df: DataFrame, root: str, table_name: str, run_date: dt.date) -> str:
    """Write ``df`` as the dated CSV snapshot of ``table_name``; returns its path."""
    path = snapshot_path(root, table_name, run_date)
    try:
        df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)
    except Exception as exc:
        raise SnapshotWriteError(f"cannot write snapshot {path}: {exc}") from exc
    return path


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType, more: dict | None = None) -> DataFrame:
    """Read a snapshot back as text and restore the column types of ``schema``; ``more`` are further columns by name."""
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = spark.read.schema(text_schema).options(**READ_OPTIONS).csv(path)
    return raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) if f.dataType != T.StringType()
                        else F.col(f.name) for f in schema.fields], *[c.alias(name) for name, c in (more or {}).items()])


def write_daily_snapshots(df: DataFrame, root: str, table_name: str, days: list[dt.date]) -> list[str]:
    """Write the rows of each ``feed_date`` in ``days`` as that day's snapshot, all days in one job; returns the paths.

    The column itself is left out.  A day without rows gets an empty snapshot.  A
    snapshot that exists already is an error.
    """
    spark, staging = df.sparkSession, f"{root.rstrip('/')}/_staging/{uuid.uuid4().hex}"
    paths = {day: snapshot_path(root, table_name, day) for day in days}
    taken = [p for p in paths.values() if fs.exists(spark, p)]
    if taken:
        raise SnapshotWriteError(f"{len(taken)} snapshot(s) exist already, such as {taken[0]}")
    (df.where(F.col("feed_date").isin(days)).withColumnRenamed("feed_date", "_day").hint("rebalance", "_day")
     .write.partitionBy("_day").options(**WRITE_OPTIONS).csv(staging))
    filled = set(fs.list_names(spark, staging))
    for day, path in paths.items():
        if f"_day={day.isoformat()}" not in filled:
            fs.mark(spark, path)
        elif not fs.rename(spark, f"{staging}/_day={day.isoformat()}", path):
            raise SnapshotWriteError(f"cannot move a snapshot to {path}")
    return list(paths.values())


def read_all_snapshots(spark: SparkSession, root: str, table_name: str, schema: T.StructType) -> DataFrame:
    """Every dated snapshot of a table, with the date in its name as ``feed_date`` (years 2000 to 2099)."""
    named = F.regexp_extract(F.col("_metadata.file_path"), f"([0-9]{{2}}-[0-9]{{2}}-)([0-9]{{2}})-{table_name}[.]csv", 0)
    day = F.to_date(F.concat(F.substring(named, 1, 6), F.lit("20"), F.substring(named, 7, 2)), "MM-dd-yyyy")
    folder = f"{root.rstrip('/')}/{table_name}"
    if not fs.list_names(spark, folder):
        return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("feed_date", T.DateType())]))
    return read_snapshot(spark, f"{folder}/*", schema, {"feed_date": day})
