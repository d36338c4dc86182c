"""Salted joins give exactly the plain join's rows, hot keys included."""

from pyspark.sql import functions as F

from ledgerlake.operators.skew import hot_keys, salted_join


def test_salted_join_matches_plain_join(spark):
    # Made-up rows: one key holds most of the large side, one small-side key has two rows.
    big = spark.createDataFrame([(i, "hot" if i % 3 else f"k{i % 7}") for i in range(3000)], "id long, k string")
    small = spark.createDataFrame([("hot", 1), ("hot", 2), ("k0", 3), ("k3", 4), ("zz", 5)], "k string, v int")
    assert "hot" in {r.k for r in hot_keys(big, ["k"]).collect()}
    assert {r.k for r in hot_keys(big, ["k"], hot_fraction=0.2).collect()} == {"hot"}
    for how in ("inner", "left"):
        salted = sorted(tuple(r) for r in salted_join(big, small, ["k"], how, buckets=8, broadcast_rows=0).collect())
        plain = sorted(tuple(r) for r in big.join(small, ["k"], how).collect())
        assert salted == plain


def test_salt_spreads_hot_rows(spark):
    big = spark.createDataFrame([(i, "hot") for i in range(4000)], "id long, k string")
    small = spark.createDataFrame([("hot", 1)], "k string, v int")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        per_task = salted_join(big, small, ["k"], buckets=32, broadcast_rows=0).select(F.spark_partition_id().alias("task")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(per_task) == 4000
    assert len({r.task for r in per_task}) >= 5


def test_small_side_is_broadcast(spark):
    big = spark.createDataFrame([(i, "hot") for i in range(100)], "id long, k string")
    small = spark.createDataFrame([("hot", 1)], "k string, v int")
    joined = salted_join(big, small, ["k"])
    assert "Broadcast" in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == 100
