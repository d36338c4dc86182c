"""Session helpers: recommended settings and the shared work folder.

Jobs that write (snapshots, warehouse versions, stream checkpoints) place
their output under a folder that every executor can reach.  That folder
comes from the session's ``spark.checkpoint.dir``; a local session without
one gets a fresh temporary folder, a cluster session without one is an
error, since a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings a caller can apply when building a session for these jobs.
#: AQE re-plans joins from real shuffle sizes (broadcast only when the
#: measured side is small) and splits skewed partitions, which the hot
#: product and hot customers of retail feeds need.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", app_name: str = "ledgerlake",
                  extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false", **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session, set up if it is missing.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only
    a local-mode session without one gets a new temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="ledgerlake-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared root for one run of one job."""
    return f"{checkpoint_root(spark)}/ledgerlake/{purpose}/{uuid.uuid4().hex}"
