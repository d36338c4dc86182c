"""Product versions, discounts and retention against plain loops."""

import datetime as dt
from collections import defaultdict
from fractions import Fraction

import pytest

from ledgerlake.plans import backfill, history

D = dt.date


def test_versions_by_hand(spark):
    stored = spark.createDataFrame([("A", "Rake", "Tools", 5.0), ("B", "Hose", "Water", 1.0)], "product_id string, product_name string, category string, price double")
    files = [("A", "Rake", "Tools", 5.0, D(2024, 1, 1)), ("A", "Rake", "Tools", 6.0, D(2024, 2, 1)), ("A", "Rake", "Tools", 6.0, D(2024, 3, 1)),
             ("A", "Rake", "Tools", 5.0, D(2024, 5, 1)), ("C", "Pot", "Clay", 2.0, D(2024, 2, 1)), ("C", "pot ", "Clay", 2.0, D(2024, 3, 1))]
    accepted = spark.createDataFrame(files, "product_id string, product_name string, category string, price double, feed_date date")
    assert sorted(tuple(r) for r in history.product_versions(stored, accepted).collect()) == [
        ("A", 1, "Rake", "Tools", 5.0, None, D(2024, 2, 1)), ("A", 2, "Rake", "Tools", 6.0, D(2024, 2, 1), D(2024, 5, 1)),
        ("A", 3, "Rake", "Tools", 5.0, D(2024, 5, 1), None), ("B", 1, "Hose", "Water", 1.0, None, None),
        ("C", 1, "Pot", "Clay", 2.0, D(2024, 2, 1), D(2024, 3, 1)), ("C", 2, "pot ", "Clay", 2.0, D(2024, 3, 1), None)]


@pytest.fixture(scope="module")
def facts(spark, sf001):
    return backfill.feed_backfill(spark, sf001).collect()


def test_last_versions_are_the_current_products(spark, sf001):
    last = history.product_history(spark, sf001).where("valid_to is null").select("product_id", "product_name", "category", "price")
    assert sorted(last.collect()) == sorted(backfill.product_dimension_backfill(spark, sf001).collect())


def test_discounts_equal_a_loop_over_sales(spark, sf001, facts):
    versions = defaultdict(list)
    for v in history.product_history(spark, sf001).collect():
        versions[v.product_id].append(v)
    sums = defaultdict(lambda: [0, Fraction(0), Fraction(0)])
    for f in facts:
        day = f.timestamp.date()
        for v in versions[f.product_id]:
            if (v.valid_from is None or v.valid_from <= day) and (v.valid_to is None or day < v.valid_to):
                if None in (f.price, f.quantity) or float("inf") in (f.price, v.price):
                    continue
                s = sums[day.replace(day=1), v.category]
                s[0] += f.quantity
                s[1] += f.quantity * Fraction(repr(v.price))
                s[2] += f.quantity * Fraction(repr(f.price))
    want = {k: (u, float(a), float(b), float(b) / float(a) if a else None) for k, (u, a, b) in sums.items()}
    assert {(r.month, r.category): tuple(r)[2:] for r in history.discount_by_category(spark, sf001).collect()} == want


def test_retention_equals_a_loop_over_customers(spark, sf001, facts):
    months = defaultdict(set)
    for f in facts:
        if f.customer_id is not None:
            months[f.customer_id].add(f.timestamp.year * 12 + f.timestamp.month - 1)
    sizes, counts = defaultdict(int), defaultdict(int)
    for seen in months.values():
        sizes[min(seen)] += 1
        for m in seen:
            counts[min(seen), m - min(seen)] += 1
    want = sorted((D(c // 12, c % 12 + 1, 1), since, n, sizes[c], n / sizes[c]) for (c, since), n in counts.items())
    got = sorted(tuple(r) for r in history.customer_retention(spark, sf001).collect())
    assert got == want
    assert sum(r[3] for r in got if r[1] == 0) == len(months)


SALES = "transaction_id string, customer_id string, product_id string, quantity bigint, price double, timestamp timestamp_ntz"


def scores(values):
    return {k: 1 + 5 * sum(w < v for w in values.values()) // len(values) for k, v in values.items()}


def test_segments_equal_a_loop_over_customers(spark, facts):
    odd = [("t1", "", "p", None, 2.0, dt.datetime(2024, 5, 1)), ("t2", "only infinite", "p", 1, float("inf"), dt.datetime(2024, 5, 1)),
           ("t3", None, "p", 1, 1.0, dt.datetime(2025, 5, 1)), ("t4", " c", "p", -3, 0.1, dt.datetime(2022, 5, 1, 23, 59))]
    rows = [tuple(f) for f in facts] + odd
    last, count, money = {}, defaultdict(int), defaultdict(Fraction)
    for _, customer, _, quantity, price, time in rows:
        if customer is not None:
            last[customer] = max(last.get(customer, D.min), time.date())
            count[customer] += 1
            money[customer] += 0 if None in (quantity, price) or price == float("inf") else quantity * Fraction(repr(price))
    money = {k: float(v) for k, v in money.items()}
    by_date, by_count, by_money = scores(last), scores(count), scores(money)
    want = {c: (last[c], count[c], money[c], by_date[c], by_count[c], by_money[c]) for c in last}
    assert {r[0]: tuple(r)[1:] for r in history.segments(spark.createDataFrame(rows, SALES)).collect()} == want
    few = history.segments(spark.createDataFrame(odd[:2], SALES)).collect()
    assert sorted((r.customer_id, r.recency_score, r.money_score) for r in few) == [("", 1, 1), ("only infinite", 1, 1)]
    assert history.segments(spark.createDataFrame([], SALES)).count() == 0


def test_closes_by_hand(spark):
    jan, feb = dt.datetime(2024, 1, 9), dt.datetime(2024, 2, 3)
    stored = spark.createDataFrame([("a", "c", "p", 1, 0.1, jan), ("b", "c", "p", None, 5.0, jan)], SALES)
    accepted = spark.createDataFrame([
        ("a", "c", "p", 9, 0.1, jan, D(2024, 2, 1)), ("a", "c", "p", 3, 0.1, jan, D(2024, 2, 5)),  # corrected twice in a month
        ("n", "c", "p", 2, float("inf"), feb, D(2024, 2, 5)), ("a", "c", "p", 3, 0.1, feb, D(2024, 4, 2))], SALES + ", feed_date date")
    found = history.month_closes(stored, accepted, [D(2024, m, 1) for m in (1, 2, 3, 4)])
    one, two = D(2024, 1, 1), D(2024, 2, 1)
    after = [(one, 2, 3, 0.3), (two, 1, 2, 0.0)]
    want = {one: [(one, 2, 1, 0.1)], two: after, D(2024, 3, 1): after, D(2024, 4, 1): [(one, 1, 0, 0.0), (two, 2, 5, 0.3)]}
    assert sorted(map(tuple, found.collect())) == [(close, *row) for close, rows in want.items() for row in rows]


def test_last_close_is_the_loaded_table(spark, sf001, facts):
    found = history.month_close_report(spark, sf001).collect()
    want = defaultdict(lambda: [0, 0, Fraction(0)])
    for f in facts:
        month = want[f.timestamp.date().replace(day=1)]
        month[0] += 1
        month[1] += f.quantity or 0
        month[2] += 0 if None in (f.quantity, f.price) or f.price == float("inf") else f.quantity * Fraction(repr(f.price))
    last = max(r.close_month for r in found)
    assert {r.sale_month: (r.sales, r.units, r.revenue) for r in found if r.close_month == last} == {m: (n, u, float(x)) for m, (n, u, x) in want.items()}
