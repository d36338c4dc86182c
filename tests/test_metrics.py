"""Dashboard measures on the small sample and edge cases, against hand results."""

import datetime as dt
import random
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import cleaning as ops
from ledgerlake.operators import enrich as join_ops
from ledgerlake.operators import metrics
from ledgerlake.schemas import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES
from tests import golden

T0 = dt.datetime(2023, 1, 1)


def _warehouse(spark, sales=golden.SALES, products=None):
    products = products or [("G10", "Rake", "Tools", 12.5), ("G11", "Hose", "Water", 8.0), ("G15", "Basil", "Seeds", 2.25)]
    dim_p = spark.createDataFrame([(*p, T0, T0, None) for p in products], DIM_PRODUCTS)
    dim_c = spark.createDataFrame([(c, None, None, T0, T0, None) for c in ("K7", "K8", "K9", "C001")], DIM_CUSTOMERS)
    fact = spark.createDataFrame([(t, c, p, int(q), float(pr), dt.datetime.fromisoformat(ts), T0, T0, None)
                                  for t, c, p, q, pr, ts in sales], FACT_SALES)
    return dim_p, dim_c, fact


def test_golden_dashboard(spark):
    dim_p, dim_c, fact = _warehouse(spark)
    top = [tuple(r) for r in metrics.top_products(fact, dim_p).collect()]
    assert top == [("Basil", 4, 1), ("Hose", 4, 2), ("Rake", 2, 3)]
    aov = {r.customer_id: r.avg_order_value for r in metrics.avg_order_value(fact, dim_c).collect()}
    assert aov == {"K7": 17.0, "K8": 8.0, "K9": 22.5}
    revenue = metrics.revenue_by_category(fact, dim_p)
    assert dict(map(tuple, revenue.collect())) == {"Tools": 25.0, "Water": 30.5, "Seeds": 9.0}
    daily = [(r.date.isoformat(), r.total_quantity) for r in metrics.daily_sales_quantity(fact).collect()]
    assert daily == [("2024-05-01", 3), ("2024-05-03", 4), ("2024-05-20", 3)]
    share = {r.category: r.share for r in metrics.revenue_share(revenue).collect()}
    assert share == pytest.approx({"Tools": 25 / 64.5, "Water": 30.5 / 64.5, "Seeds": 9 / 64.5})


def test_golden_minimum_slice(spark):
    tx = ops.clean_transactions(golden.feed(spark), by_day=True)
    sales = join_ops.enrich_sales(tx, ops.clean_products(golden.catalog(spark), by_file=True), [golden.FEED_DAY])
    agg = sales.groupBy("category").agg(*metrics.exact_sum_parts())
    rev = {r.category: r.total_revenue for r in agg.select("category", metrics.exact_total().alias("total_revenue")).collect()}
    assert rev == {"Tools": 25.0, "Water": 30.5, "Seeds": 9.0}


@pytest.mark.parametrize("start,end,whole,expected", [
    ("2024-05-01", "2024-05-03", False, {"s1", "s2"}),
    ("2024-05-01", "2024-05-03", True, {"s1", "s2", "s3"}),
    ("2024-05-01", None, False, {"s1", "s2", "s3", "s4"}),
    ("2024-05-20T10:00:00", "2024-05-01", False, set()),
])
def test_date_range_rules(spark, start, end, whole, expected):
    _, _, fact = _warehouse(spark)
    kept = metrics.date_range_filter(fact, start, end, whole_end_day=whole)
    assert {r.transaction_id for r in kept.collect()} == expected


def test_range_keeps_sale_at_end_midnight(spark):
    sales = [("m", "K7", "G10", "1", "1.0", "2024-03-12T00:00:00"), ("n", "K7", "G10", "1", "1.0", "2024-03-12T00:00:01")]
    _, _, fact = _warehouse(spark, sales)
    assert {r.transaction_id for r in metrics.date_range_filter(fact, "2024-03-01", "2024-03-12").collect()} == {"m"}


def test_exact_money(spark):
    sales = [(f"x{i}", "K7", "G10", "1", "0.1", "2024-01-01T00:00:00") for i in range(10)]
    dim_p, dim_c, fact = _warehouse(spark, sales)
    assert metrics.revenue_by_category(fact, dim_p).first().total_revenue == 1.0
    assert metrics.avg_order_value(fact, dim_c).first().avg_order_value == 0.1


@pytest.mark.parametrize("lines", [
    [("0.1234567890123", 1)], [("0.0000000000001", 1)] * 3, [("1000000000000000.5", 1), ("0.01", 3), ("0.02", 1)],
    [("50000000000000000000", 3), ("1.5", 1)], [("12345678901234567", 2_000_000_000), ("0.1", 7)],
])
def test_totals_and_means_are_exact_at_every_size(spark, lines):
    total = sum(Decimal(repr(float(p))) * q for p, q in lines)
    sales = [(f"x{i}", "K7", "G10", str(q), p, "2024-01-01T00:00:00") for i, (p, q) in enumerate(lines)]
    dim_p, dim_c, fact = _warehouse(spark, sales)
    assert metrics.revenue_by_category(fact, dim_p).first().total_revenue == float(total)
    assert metrics.avg_order_value(fact, dim_c).first().avg_order_value == pytest.approx(float(total / len(lines)), rel=1e-15)


def test_small_means_are_rounded_once(spark):
    """Means of random small prices equal the exact fraction, without tolerance."""
    rng = random.Random(11)
    sales, want = [], {}
    for c in range(300):
        lines = [(f"{rng.uniform(0, 10 ** rng.choice([-4, -1, 1, 6])):.{rng.randrange(2, 9)}f}", rng.randrange(1, 9)) for _ in range(rng.choice([1, 3, 7, 60]))]
        want[f"c{c}"] = float(sum(Fraction(repr(float(p))) * q for p, q in lines) / len(lines))
        sales += [(f"{c}-{i}", f"c{c}", "G10", float(p), q) for i, (p, q) in enumerate(lines)]
    fact = spark.createDataFrame(sales, "transaction_id string, customer_id string, product_id string, price double, quantity int")
    customers = spark.createDataFrame([(c,) for c in want], "customer_id string")
    assert {r.customer_id: r.avg_order_value for r in metrics.avg_order_value(fact, customers).collect()} == want


def test_huge_amounts_do_not_swallow_others(spark):
    sales = [("a", "K7", "G10", "1", "1e20", "2024-01-01T00:00:00"), ("b", "K7", "G10", "5", "1", "2024-01-01T00:00:00"),
             ("c", "K7", "G10", "-1", "1e20", "2024-01-01T00:00:00"), ("d", "K7", "G11", "1", "inf", "2024-01-01T00:00:00")]
    dim_p, _, fact = _warehouse(spark, sales)
    assert dict(map(tuple, metrics.revenue_by_category(fact, dim_p).collect())) == {"Tools": 5.0, "Water": float("inf")}


def test_unreadable_bound_is_an_error(spark):
    _, _, fact = _warehouse(spark)
    with pytest.raises(ValueError, match="08/03/2024"):
        metrics.date_range_filter(fact, "08/03/2024", "2024-08-04")


def test_ties_and_shared_names(spark):
    products = [(f"P{i:03d}", f"name{i:02d}", "c", 1.0) for i in range(12)] + [("P900", "name00", "c", 1.0)]
    sales = [(f"s{i}", "C001", f"P{i:03d}", "5", "1.0", "2024-01-01T00:00:00") for i in range(12)]
    sales.append(("s900", "C001", "P900", "5", "1.0", "2024-01-01T00:00:00"))
    dim_p, _, fact = _warehouse(spark, sales, products)
    top = [tuple(r) for r in metrics.top_products(fact, dim_p).collect()]
    assert top[0] == ("name00", 10, 1)
    assert [r[0] for r in top[1:]] == [f"name{i:02d}" for i in range(1, 10)]


def _box_reference(values):
    xs = sorted(values)
    n = len(xs)

    def q(p):
        h = min(max(n * p - 0.5, 0), n - 1)
        lo, hi = int(np.floor(h)), int(np.ceil(h))
        return xs[lo] + (h - lo) * (xs[hi] - xs[lo])
    q1, med, q3 = q(0.25), q(0.5), q(0.75)
    lo_f, hi_f = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    inside = [x for x in xs if lo_f <= x <= hi_f]
    return (n, q1, med, q3, min(inside), max(inside), sum(1 for x in xs if x < lo_f or x > hi_f))


@pytest.mark.parametrize("values", [
    [600.0, 600.0, 700.0], [5.0], [1.0, 2.0], [float(i % 7) for i in range(50)] + [1000.0, -500.0],
    [random.Random(3).lognormvariate(3, 1) for _ in range(2000)],
])
def test_order_value_distribution(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "avg_order_value double")
    got = tuple(metrics.order_value_distribution(df).first())
    want = _box_reference(values)
    assert got[0] == want[0] and got[-1] == want[-1]
    assert np.allclose(got[1:-1], want[1:-1], rtol=1e-12, atol=1e-9)


def test_order_value_distribution_empty(spark):
    assert metrics.order_value_distribution(spark.createDataFrame([], "avg_order_value double")).count() == 0


def test_approx_quartiles_within_rank_bound(spark):
    rng = random.Random(7)
    values = [round(rng.uniform(0, 1000), 2) for _ in range(5000)] + [42.0] * 2000
    df = spark.createDataFrame([(v,) for v in values], "avg_order_value double").repartition(7)
    xs = sorted(values)
    n = len(xs)
    rows = metrics.approx_quartiles(df).orderBy("p").collect()
    assert [r.p for r in rows] == [0.25, 0.5, 0.75]
    for r in rows:
        first = xs.index(r.value) + 1
        last = n - xs[::-1].index(r.value)
        assert first - 0.01 * n <= r.p * n <= last + 0.01 * n
    assert rows[0].value <= rows[1].value <= rows[2].value
