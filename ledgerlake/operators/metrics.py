"""Dashboard measures over the sale facts.

Money is summed exactly: each line amount ``price * quantity`` is taken as
a decimal (the double price read as its shortest decimal text), summed as
a decimal and only the total is turned into a double, so results do not
drift with partitioning or summation order.  Amounts without a decimal form,
infinite or beyond all money, are summed as doubles by themselves and added last.

Every measure accepts extra grouping columns (``by``), so the same code
serves one date range or many report requests at once.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import normalize_bound

#: Decimal types of a price, of its whole part and of a quantity.  Whole and
#: fractional parts are summed apart, so both keep all their digits.
PRICE_DECIMAL, WHOLE_DECIMAL, QUANTITY_DECIMAL = "decimal(38,18)", "decimal(20,0)", "decimal(17,0)"
#: Decimal in which whole and fractional sums meet again, and the sums too large for it.
TOTAL_DECIMAL, LARGE = "decimal(38,18)", 1e19


def line_amount(price="price", quantity="quantity") -> Column:
    """Double line amount ``price * quantity``."""
    p = F.col(price) if isinstance(price, str) else price
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    return p * q.cast("double")


def finite(price: str = "price") -> Column:
    """The price, or null if it is infinite or not a number."""
    return F.when(F.abs(price) < float("inf"), F.col(price))


def exact_sum_parts(price="price", quantity="quantity", prefix="_amt") -> list[Column]:
    """Partial aggregates from which an exact total (and mean) is rebuilt.

    ``inexact`` counts amounts without a decimal form, and ``far`` sums them: infinite
    ones, and prices of 1e20 or quantities of 1e17 and more.
    """
    p = F.col(price) if isinstance(price, str) else price
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    amount, exact, units = line_amount(p, q), p.try_cast(PRICE_DECIMAL), q.try_cast(QUANTITY_DECIMAL)
    whole = F.when(exact < 0, F.ceil(exact)).otherwise(F.floor(exact)).cast(WHOLE_DECIMAL)
    formless = amount.isNotNull() & (exact.isNull() | units.isNull())
    return [
        F.try_sum(whole * units).alias(f"{prefix}_whole"),
        F.try_sum((exact % F.lit(1)) * units).alias(f"{prefix}_part"),
        F.sum(amount).alias(f"{prefix}_dbl"),
        F.count(amount).alias(f"{prefix}_n"),
        F.count_if(formless).alias(f"{prefix}_inexact"),
        F.sum(F.when(formless, amount)).alias(f"{prefix}_far"),
    ]


def merge_sum_parts(prefix="_amt") -> list[Column]:
    """Re-aggregate partial parts (for a second level of grouping)."""
    return [(F.try_sum if k in ("whole", "part") else F.sum)(f"{prefix}_{k}").alias(f"{prefix}_{k}") for k in SUM_PARTS]


SUM_PARTS = ("whole", "part", "dbl", "n", "inexact", "far")


def _quotient(total: Column, n: Column) -> Column:
    """An exact total by a count, rounded to double once.

    A decimal quotient keeps a fixed number of places, too few for small ones.  So a
    small total is multiplied by a power of ten first, which the exponent of the
    quotient's text takes back.
    """
    size = F.abs(total)
    scaled = lambda fits, tens: F.concat((total.cast(fits) * F.lit(10 ** tens).cast(f"decimal({tens + 1},0)") / n).cast("string"), F.lit(f"E-{tens}"))
    text = F.when(size < 1, scaled("decimal(19,18)", 18)).when(size < 10 ** 9, scaled("decimal(27,18)", 9))
    return F.coalesce(text.try_cast("double"), (total / n).cast("double"))


def _from_parts(prefix: str, divided_by: Column | None) -> Column:
    """The total, or its ratio to a count, rounded to double once."""
    whole, part, amount, n, inexact, far = (F.col(f"{prefix}_{k}") for k in SUM_PARTS)
    ratio = lambda x: x if divided_by is None else x / divided_by
    overflown = (whole.isNull() | part.isNull()) & (n > inexact)
    whole, part = (F.coalesce(x, F.lit(0)) for x in (whole, part))
    large = (F.abs(whole.cast("double")) >= LARGE) | (F.abs(part.cast("double")) >= LARGE)
    total = whole.try_cast(TOTAL_DECIMAL) + part.try_cast(TOTAL_DECIMAL)
    near = F.when(large, whole.cast("double") + part.cast("double")).otherwise(total.cast("double"))
    return (F.when(n == 0, F.lit(None).cast("double"))
            .when(overflown, ratio(amount))
            .when(inexact > 0, ratio(near + far))
            .when(large, ratio(near))
            .otherwise(near if divided_by is None else _quotient(total, divided_by)))


def exact_total(prefix="_amt") -> Column:
    """Exact sum rounded to double from the parts (null when no amount)."""
    return _from_parts(prefix, None)


def exact_mean(prefix="_amt") -> Column:
    """Exact mean rounded to double from the parts (null when no amount)."""
    return _from_parts(prefix, F.col(f"{prefix}_n").cast("decimal(20,0)"))


def _drop_parts(df: DataFrame, prefix="_amt") -> DataFrame:
    return df.drop(*[f"{prefix}_{k}" for k in SUM_PARTS])


# --- date range ------------------------------------------------------------------

def date_range_filter(fact: DataFrame, start=None, end=None, whole_end_day: bool = False,
                      ts: str = "timestamp") -> DataFrame:
    """Facts within ``[start 00:00, end 00:00]`` (or before the day after ``end``).

    Bounds keep only their calendar date.  When either is absent nothing
    is filtered; reversed bounds keep nothing.  The condition is a plain
    range on the stored timestamp, so it reaches the Parquet scan.
    """
    lo, hi = normalize_bound(start), normalize_bound(end)
    if lo is None or hi is None:
        return fact
    lo_ts = F.lit(lo).cast("timestamp_ntz")
    hi_ts = F.lit(hi).cast("timestamp_ntz")
    if whole_end_day:
        return fact.where((F.col(ts) >= lo_ts) & (F.col(ts) < F.date_add(F.lit(hi), 1).cast("timestamp_ntz")))
    return fact.where((F.col(ts) >= lo_ts) & (F.col(ts) <= hi_ts))


# --- the four dashboard measures -----------------------------------------------------

def units_by_name(sales: DataFrame, by=()) -> DataFrame:
    """Units sold per product name (``total_sold``)."""
    return sales.groupBy(*by, "product_name").agg(F.sum("quantity").cast("bigint").alias("total_sold"))


def rank_top(df: DataFrame, k: int = 10, by=(), metric="total_sold", label="product_name") -> DataFrame:
    """Rows ranked by metric (highest first, ties to the smaller label), first ``k`` kept, with ``rank``.

    With ``by`` columns the ranking is per group; Spark applies the limit
    per partition before the window's shuffle (a group limit).
    """
    order = [F.col(metric).desc_nulls_last(), F.col(label).asc_nulls_last()]
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    top = df.orderBy(*order).limit(k)
    # The window runs over at most k rows.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_products(fact: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` product names with most units sold: ``product_name, total_sold, rank``.

    Units are summed per product first (partial aggregation on the map
    side absorbs a hot product), so the join with the dimension sees one
    row per product instead of one per sale.
    """
    per_product = fact.groupBy("product_id").agg(F.sum("quantity").alias("_q"))
    named = per_product.join(products.select("product_id", "product_name"), "product_id", "inner")
    units = named.groupBy("product_name").agg(F.sum("_q").cast("bigint").alias("total_sold"))
    return rank_top(units, k).select("product_name", "total_sold", "rank")


def avg_order_value(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Mean line value per known customer: ``customer_id, avg_order_value``.

    Amounts are aggregated per customer before the semi join with the
    dimension, so a hot customer is combined map-side.
    """
    per_customer = fact.groupBy("customer_id").agg(*exact_sum_parts())
    known = per_customer.join(customers.select("customer_id"), "customer_id", "left_semi")
    return known.select("customer_id", exact_mean().alias("avg_order_value"))


def revenue_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per category at the prices paid: ``category, total_revenue``.

    Exact partial sums per product are joined to the dimension and merged
    per category.
    """
    per_product = fact.groupBy("product_id").agg(*exact_sum_parts())
    sales = per_product.join(products.select("product_id", "category"), "product_id", "inner")
    agg = sales.groupBy("category").agg(*merge_sum_parts())
    return agg.select("category", exact_total().alias("total_revenue"))


def daily_sales_quantity(fact: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Units per calendar day of the sale time, ascending: ``date, total_quantity``."""
    return (fact.groupBy(F.to_date(F.col(ts)).alias("date"))
            .agg(F.sum("quantity").cast("bigint").alias("total_quantity"))
            .orderBy("date"))


def revenue_share(revenue: DataFrame) -> DataFrame:
    """Each category's fraction of all revenue: ``category, total_revenue, share``.

    The input has one row per category, so the total is a window over that
    small table.
    """
    total = F.sum("total_revenue").over(Window.partitionBy())
    return revenue.select("category", "total_revenue",
                          F.when(total != 0, F.col("total_revenue") / total).alias("share"))


# --- distribution of the per-customer average ---------------------------------------------

QUARTILES = (0.25, 0.5, 0.75)


def _box_positions(n: int) -> dict[float, float]:
    """Interpolation position ``h = n*p - 0.5`` clamped to ``[0, n-1]``, per quartile."""
    return {p: min(max(n * p - 0.5, 0.0), float(n - 1)) for p in QUARTILES}


def value_ranks(values: DataFrame, col: str, buckets: int = 64) -> tuple[DataFrame, int, DataFrame]:
    """Distinct values of ``col`` with the 0-based rank range each covers, the count,
    and the persisted per-value counts (for the caller to ``unpersist``).

    Equal values are counted together, so a value shared by many rows is
    one record.  Distinct values are cut into ``buckets`` value ranges at
    approximate quantiles; each range is ranked in its own task with a
    running count, and the ranges' offsets come from their totals (at most
    ``buckets`` rows, broadcast).  Two jobs: the cuts and the range totals.
    """
    spark = values.sparkSession
    present = values.where(F.col(col).isNotNull())
    cuts = sorted(set(present.approxQuantile(col, [i / buckets for i in range(1, buckets)], 1.0 / buckets)))
    bucket = F.lit(0)
    for c in cuts:
        bucket = bucket + F.when(F.col(col) > F.lit(float(c)), 1).otherwise(0)
    counted = (present.groupBy(bucket.alias("_b"), F.col(col)).agg(F.count(F.lit(1)).alias("_c"))
               .persist(StorageLevel.MEMORY_AND_DISK))
    totals = sorted((r["_b"], r["_t"]) for r in counted.groupBy("_b").agg(F.sum("_c").alias("_t")).collect())
    offsets, running = [], 0
    for b, t in totals:
        offsets.append((b, running))
        running += t
    off = F.broadcast(spark.createDataFrame(offsets, "_b int, _off bigint"))
    w = Window.partitionBy("_b").orderBy(col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (counted.join(off, "_b").withColumn("_end", F.col("_off") + F.sum("_c").over(w) - 1)
              .withColumn("_start", F.col("_end") - F.col("_c") + 1))
    return ranked, running, counted


def order_statistics(values: DataFrame, col: str, ranks: list[int], buckets: int = 64) -> dict[int, float]:
    """Exact values at 0-based ranks of the sorted non-null ``col`` (see :func:`value_ranks`).

    Only the rows covering the asked ranks reach the driver.
    """
    ranked, _, counted = value_ranks(values, col, buckets)
    try:
        return _values_at(ranked, col, ranks)
    finally:
        counted.unpersist()


def _values_at(ranked: DataFrame, col: str, ranks) -> dict[int, float]:
    want = sorted(set(ranks))
    hit = F.lit(False)
    for r in want:
        hit = hit | ((F.col("_start") <= r) & (F.col("_end") >= r))
    found = ranked.where(hit).select(col, "_start", "_end").collect()
    out = {}
    for r in want:
        for row in found:
            if row["_start"] <= r <= row["_end"]:
                out[r] = float(row[col])
    return out


def order_value_distribution(aov: DataFrame, col: str = "avg_order_value") -> DataFrame:
    """Box-plot figures of per-customer averages: quartiles, whiskers, outlier count.

    Quartiles interpolate at position ``n*p - 0.5`` of the sorted values
    (clamped), as box charts draw them.  The order statistics come from
    :func:`order_statistics`; the whiskers and outliers are one aggregate
    over the values with the fences as literals.  Empty input gives no row.
    """
    spark = aov.sparkSession
    schema = ("n bigint, q1 double, median double, q3 double, lower_whisker double, "
              "upper_whisker double, outliers bigint")
    # The per-customer values are read by several passes; keep them once
    # (spilling to disk) instead of recomputing them from the facts.
    values = aov.select(F.col(col).alias("v")).where(F.col("v").isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    counted = None
    try:
        ranked, n, counted = value_ranks(values, "v")
        if n == 0:
            return spark.createDataFrame([], schema)
        pos = _box_positions(n)
        ranks = sorted({int(math.floor(h)) for h in pos.values()} | {int(math.ceil(h)) for h in pos.values()})
        stats = _values_at(ranked, "v", ranks)

        def interp(h):
            lo, hi = int(math.floor(h)), int(math.ceil(h))
            return stats[lo] + (h - lo) * (stats[hi] - stats[lo])

        q1, med, q3 = (interp(pos[p]) for p in QUARTILES)
        iqr = q3 - q1
        lo_f, hi_f = q1 - 1.5 * iqr, q3 + 1.5 * iqr
        v, c = F.col("v"), F.col("_c")
        row = ranked.agg(
            F.min(F.when(v >= F.lit(lo_f), v)).alias("lower_whisker"),
            F.max(F.when(v <= F.lit(hi_f), v)).alias("upper_whisker"),
            F.sum(F.when((v < F.lit(lo_f)) | (v > F.lit(hi_f)), c).otherwise(0)).alias("outliers"),
        ).first()
    finally:
        values.unpersist()
        if counted is not None:
            counted.unpersist()
    # One summary row, built from the scalars computed above.
    return spark.createDataFrame([(n, q1, med, q3, row["lower_whisker"], row["upper_whisker"], row["outliers"])],
                                 schema)


def approx_quartiles(aov: DataFrame, col: str = "avg_order_value", accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles (``p, value``) from one mergeable sketch aggregate.

    ``percentile_approx`` returns input values whose rank is within
    ``n / accuracy`` of ``p * n``; its memory depends on ``accuracy`` only.
    """
    qs = list(QUARTILES)
    agg = aov.where(F.col(col).isNotNull()).agg(
        F.percentile_approx(col, qs, accuracy).alias("_q"), F.count(F.lit(1)).alias("_n"))
    return (agg.where(F.col("_n") > 0)
            .select(F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in qs]).alias("p"),
                                          F.col("_q").alias("value")))))
