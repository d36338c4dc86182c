"""Property checks: text rules against a plain Python statement of them, and
results that must not depend on how the data is split."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlake.functions.parsing import parse_number, parse_quantity
from ledgerlake.plans import dashboard
from ledgerlake.sources.tables import read_table
from ledgerlake.operators import metrics

NUMBER = re.compile(r" *[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity)) *")


def python_number(text):
    if text is None or not NUMBER.fullmatch(text):
        return None
    return float(text.strip(" "))


texts = st.lists(st.text(alphabet=list("0123456789+-.eEinfINFty $,d \t"), max_size=12), min_size=50, max_size=200)


@settings(max_examples=3, deadline=None)
@given(texts)
def test_number_rule_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    q, ok = parse_quantity(F.col("t"))
    got = df.select("t", parse_number(F.col("t")).alias("n"), q.alias("q"), ok.alias("ok")).collect()
    for row in got:
        want = python_number(row.t)
        assert (row.n is None and want is None) or row.n == want, row.t
        fits = want is not None and math.isfinite(want) and -2 ** 63 <= want < 2 ** 63
        assert row.ok == fits, row.t
        if fits:
            assert row.q == int(want), row.t


def test_results_do_not_depend_on_partitioning(spark, sf01):
    products = read_table(spark, sf01, "wh_products")
    customers = read_table(spark, sf01, "wh_customers")
    fact = read_table(spark, sf01, "wh_fact_sales")
    shuffled = fact.repartition(13, "customer_id").sortWithinPartitions(F.rand(5))
    for measure in (lambda f: metrics.revenue_by_category(f, products),
                    lambda f: metrics.avg_order_value(f, customers),
                    lambda f: metrics.top_products(f, products)):
        assert sorted(map(tuple, measure(fact).collect())) == sorted(map(tuple, measure(shuffled).collect()))


def test_category_revenue_adds_up(spark, sf01):
    total = sum(r.total_revenue for r in dashboard.revenue_by_category(spark, sf01).collect())
    joined = dashboard.sales_with_products(spark, sf01)
    direct = joined.agg(F.sum(F.col("price") * F.col("quantity"))).first()[0]
    assert math.isclose(total, direct, rel_tol=1e-12)
    shares = [r.share for r in dashboard.revenue_share(spark, sf01).collect()]
    assert math.isclose(sum(shares), 1.0, rel_tol=1e-12)
