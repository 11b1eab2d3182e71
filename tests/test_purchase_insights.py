"""Withdrawn days, late revenue, copied reviews, fair ratings and repurchases, on rows
made up for the tests."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.operators import analytics, merge, rings
from basketry.plans import loads, purchases
from basketry.schemas import FACT_SCHEMA, LINE_SCHEMA
from tests.oracle import assert_same, duck, rows_of_spark

D1, D2, D3, D4 = (dt.date(2024, 1, day) for day in (1, 2, 3, 4))

SQL_CASES = [
    (loads.withdraw_landed_day, loads.WITHDRAW_LANDED_DAY_SQL),
    (purchases.late_revenue_estimate, purchases.LATE_REVENUE_ESTIMATE_SQL),
    (purchases.review_copy_rings, purchases.REVIEW_COPY_RINGS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_dir, odd_dir, job, sql, which):
    folder = small_dir if which == "small" else odd_dir
    assert_same(job(spark, folder), duck(folder), sql)


def line(landed, customer, product=1, date="01-01-2024", price=None, review=None, n=1, file="f"):
    price = None if price is None else Decimal(price)
    return (file, n, landed, customer, product, date, 1, None, price, None, review)


def lines(spark, rows):
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_withdrawing_equals_never_loading(spark):
    rows = [
        line(D1, 1), line(D2, 1, product=2), line(D3, 1, product=3),  # overwritten after the day
        line(D1, 2), line(D2, 2, product=2),  # gets its first load back
        line(D2, 3),  # gets back what was stored before, twice
        line(D2, 4),  # disappears
        line(D1, 5, n=1), line(D1, 5, product=9, n=2), line(D2, 5),  # stored twice, stays twice
        line(D2, 6, date="no date"), line(D2, None), line(D2, 7, product=None),  # never loaded
    ]
    at = dt.datetime(2023, 1, 1)
    old = [(c, p, None, 1, None, None, None, None, "old", at) for c, p in [(3, 7), (3, 8), (5, 5), (5, 6), (6, 6), (None, 1)]]
    stored, landed = spark.createDataFrame(old, FACT_SCHEMA), lines(spark, rows)

    def load(days):
        db = loads.open_warehouse(spark, stored, buckets=2)
        for day in days:
            loads.daily_load(spark, db, landed, day, loads.morning_after(day))
        return spark.table(f"{db}.transactions")

    everything, without = load([D1, D2, D3]), load([D1, D3])
    assert rows_of_spark(merge.merge_upsert(stored, merge.latest_loads(landed))) == rows_of_spark(everything)
    once = merge.withdraw_day(everything, landed, stored, D2).checkpoint()
    assert rows_of_spark(once) == rows_of_spark(without)
    assert {(r.customer_id, r.product_id) for r in once.collect()} == {
        (1, 3), (2, 1), (3, 7), (3, 8), (5, 9), (6, 6), (None, 1)
    }
    assert rows_of_spark(merge.withdraw_day(once, landed, stored, D2)) == rows_of_spark(without)


def test_withdrawing_sorts_only_for_the_merge(spark):
    rows = [
        line(D2, 1), line(None, 1, product=2),  # a line without a landing day brings nothing back
        line(D1, 2, product=5), line(D1, 2, product=5), line(D2, 2), line(D2, 2),  # lines come twice
        line(D2, None), line(D1, 3),
    ]
    at = dt.datetime(2024, 2, 1)
    stored = spark.createDataFrame([(c, 1, None, 1, None, None, None, None, "made up", at) for c in (1, 2, 3, None)], FACT_SCHEMA)
    with_broadcasts = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Small test tables are joined like large ones.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = merge.withdraw_day(stored, lines(spark, rows), stored.where("customer_id is null"), D2)
        plan = left._jdf.queryExecution().executedPlan().toString()
        found = sorted(((r.customer_id, r.product_id) for r in left.collect()), key=str)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", with_broadcasts)
    assert plan.count("SortMergeJoin") == 1, plan
    assert found == [(2, 5), (3, 1), (None, 1)]


def test_a_day_without_lines_cannot_be_withdrawn(spark, small_dir):
    with pytest.raises(FileNotFoundError):
        loads.withdraw_landed_day(spark, small_dir, dt.date(1999, 1, 1))


def test_late_revenue(spark):
    last = dt.date(2024, 7, 1)
    rows = [
        # Settled: 30 of 100 landed within a day, 80 within 10 days; the last part after 180 days.
        line(D2, 1, date="01-01-2024", price=30),
        line(D2 + dt.timedelta(days=40), 1, date="01-01-2024", price=30),  # a copy sent again later
        line(D1 + dt.timedelta(days=10), 2, date="01-01-2024", price=50),
        line(D1 + dt.timedelta(days=180), 3, date="01-01-2024", price=20),
        line(D1 + dt.timedelta(days=181), 4, date="01-01-2024", price=900),
        # Recent: one day old, ten days old, and too new or too old for an estimate.
        line(last, 5, date="06-30-2024", price=3),
        line(last, 6, date="06-21-2024", price=None),
        line(last, 7, date="06-21-2024", price=8, product=2),
        line(last, 8, date="07-01-2024", price=1),
        line(last, 9, date="03-01-2024", price=1),
    ]
    found = analytics.late_revenue_estimate(lines(spark, rows), last, D1).collect()
    got = {(r.product_category, r.purchase_date): (r.revenue, r.completeness, r.expected_revenue) for r in found}
    assert got == {
        ("Mobile phones", dt.date(2024, 6, 30)): (Decimal("3.00"), 0.3, pytest.approx(10)),
        ("Mobile phones", dt.date(2024, 6, 21)): (Decimal("0.00"), 0.8, 0.0),
        ("Game consoles", dt.date(2024, 6, 21)): (Decimal("8.00"), 0.8, pytest.approx(10)),
    }


def test_rings_of_copied_reviews(spark):
    texts = {name: name * 200 for name in "abcdefgé"}
    sent = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (3, "b"), (4, "c"), (5, "d"), (6, "d"), (7, "d"), (7, "é"), (5, "é")]
    rows = [line(D1, customer, review=texts[name], n=i) for i, (customer, name) in enumerate(sent)]
    rows += [line(D1, c, review="too short") for c in (8, 9)]
    rows += [line(D1, c, review=texts["a"].upper()) for c in (rings.WALK_IN, None, 4)]
    found = {tuple(r) for r in rings.review_copy_rings(lines(spark, rows)).collect()}
    assert found == {(1, 1, 3, 1), (2, 1, 3, 2), (3, 1, 3, 1), (5, 5, 3, 2), (6, 5, 3, 1), (7, 5, 3, 2)}
    assert rings.review_copy_rings(lines(spark, rows[:1])).count() == 0


def test_long_rings_and_reviews_that_many_sent(spark):
    rows = [line(D1, c, review=f"{c // 2:200}", n=c) for c in range(60)]
    rows += [line(D1, c, review=f"{(c + 1) // 2 + 1000:200}", n=c) for c in range(60)]
    rows += [line(D1, c, review="x" * 200, n=c) for c in range(100, 400)]
    found = rings.review_copy_rings(lines(spark, rows)).groupBy("ring_id", "ring_customers").count().collect()
    assert {tuple(r) for r in found} == {(0, 60, 60), (100, 300, 300)}


def rated(spark, rows):
    table = spark.createDataFrame(rows, "customer_id long, product_id long, rating double")
    return table.withColumn("rating", F.col("rating").cast("decimal(38,2)"))
