"""Joins that stay balanced when one key holds a large share of the rows.

A hash join sends every row of a key to one task; if one product holds a
third of all sales, that task holds a third of the data.  ``salted_join``
finds such hot keys with one aggregate (combined map-side), marks them with
a broadcast of the hot-key list (at most ``1 / hot_fraction`` keys, since
each holds more than that fraction of the rows), spreads the hot keys' rows
of the large side over ``buckets`` salt values derived from the row itself
(so a recomputed task gets the same salt), and copies the small side's rows
for hot keys once per salt value.  Other keys join as usual with salt 0.
A small side whose row count is below a limit is broadcast instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, keys: list[str], hot_fraction: float = 0.01) -> DataFrame | None:
    """Keys holding more than ``hot_fraction`` of the rows, as a small DataFrame (or None)."""
    total = df.count()
    if total == 0:
        return None
    threshold = max(int(total * hot_fraction), 1)
    limit = int(1 / hot_fraction) + 1
    rows = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > threshold)
            .select(*keys).limit(limit).collect())
    if not rows:
        return None
    schema = df.select(*keys).schema
    return df.sparkSession.createDataFrame(rows, schema).withColumn("_hot", F.lit(True))


def salted_join(big: DataFrame, small: DataFrame, keys: list[str], how: str = "inner",
                buckets: int = 32, hot_fraction: float = 0.01, salt_columns: list[str] | None = None,
                key_sample: DataFrame | None = None, broadcast_rows: int = 200_000) -> DataFrame:
    """``big.join(small, keys, how)`` with hot keys of ``big`` spread over ``buckets`` tasks.

    ``how`` must keep the large side's rows independent of each other
    (``inner`` or ``left``).  ``salt_columns`` (default: all of ``big``'s
    columns) decide each hot row's salt.  ``key_sample`` is a cheaper frame
    with the same key distribution (for instance the raw key columns before
    cleaning) used to find hot keys; any choice of hot keys gives the same
    rows, only the balance differs.

    When the small side has at most ``broadcast_rows`` rows (counted, so the
    bound is checked, not estimated) it is broadcast instead: a broadcast
    join has no skew to fix.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    if broadcast_rows and small.count() <= broadcast_rows:
        return big.join(F.broadcast(small), keys, how)
    hot = hot_keys(key_sample if key_sample is not None else big.select(*keys), keys, hot_fraction)
    if hot is None:
        return big.join(small, keys, how)
    marker = F.broadcast(hot)
    salt_from = [F.col(c) for c in (salt_columns or big.columns)]
    b = (big.join(marker, keys, "left")
         .withColumn("_salt", F.when(F.col("_hot"), F.pmod(F.xxhash64(*salt_from), F.lit(buckets)))
                     .otherwise(F.lit(0)).cast("int"))
         .drop("_hot"))
    s = (small.join(marker, keys, "left")
         .withColumn("_salt", F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1)))
                                         .otherwise(F.array(F.lit(0)))))
         .drop("_hot"))
    return b.join(s, [*keys, "_salt"], how).drop("_salt")
