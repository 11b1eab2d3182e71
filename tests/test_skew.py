"""Hot keys: one key or one value holding a third of all rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from basketry.operators import analytics
from basketry.operators.approx import approx_frequent_values
from basketry.operators.merge import winning_rows
from basketry.operators.ranking import ntile_of_rank, rank_rows


def test_rank_rows_is_exact_with_a_hot_tie(spark):
    # Made-up values: a third of the rows share one value in group "a".
    rows = [("a", 7) for _ in range(300)] + [("a", i) for i in range(300)] + [("b", i % 50) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, v long").repartition(5)
    ranked = rank_rows(df, [F.col("v").asc()], groups=["g"], num_partitions=7, rank_col="r").collect()
    for group in ("a", "b"):
        got = sorted((r.r, r.v) for r in ranked if r.g == group)
        assert [r for r, _ in got] == list(range(1, len(got) + 1))
        values = [v for _, v in got]
        assert values == sorted(values)


def test_ntile_matches_definition(spark):
    for total in (1, 4, 5, 6, 17, 101):
        df = spark.range(1, total + 1).select(F.col("id").alias("r"))
        got = [row.t for row in df.select(ntile_of_rank(F.col("r"), F.lit(total), 5).alias("t")).orderBy("r").collect()]
        q, extra = divmod(total, 5)
        want = []
        for tile in range(1, 6):
            want += [tile] * (q + (1 if tile <= extra else 0))
        assert got == want


def test_frequent_values_with_a_dominant_value(spark):
    # Made-up reviews: one text is a third of all rows, a few are common, the rest unique.
    texts = ["same text"] * 3000 + [f"common {i % 5}" for i in range(1000)] + [f"unique {i}" for i in range(5000)]
    df = spark.createDataFrame([(t,) for t in texts], "review string").repartition(6)
    got = {r.review: r.count_estimate for r in approx_frequent_values(df, "review", 0.005).collect()}
    assert got == {"same text": 3000.0, **{f"common {i}": 200.0 for i in range(5)}}


def test_hot_customer_keeps_its_latest_line(spark):
    day = dt.date(2023, 5, 1)
    # Made-up landed lines: one walk-in account sends most of the day's lines.
    rows = [
        (f"landing/run_date={day}/feed-{f}.csv", n, day, 9999999999, 1 + n % 10, "04-30-2023", 1,
         Decimal("1.00"), Decimal(f"{n}.00"), None, None)
        for f in range(3) for n in range(2, 400)
    ] + [(f"landing/run_date={day}/feed-0.csv", 1000, day, 42, 2, "", 1, Decimal("3.00"), Decimal("3.00"), None, "x")]
    schema = (
        "source_file string, line_no long, run_date date, customer_id long, product_id long, purchase_date string, "
        "quantity long, product_price decimal(38,2), total_price decimal(38,2), rating decimal(38,2), review string"
    )
    lines = spark.createDataFrame(rows, schema).repartition(8)
    winners, rejected = winning_rows(lines, dt.datetime(2023, 5, 2))
    got = {r.customer_id: r for r in winners.collect()}
    assert got[9999999999].total_price == Decimal("399.00")
    assert got[9999999999].product_id == 1 + 399 % 10
    assert got[42].purchase_date is None and got[42].review == "x"
    assert rejected.count() == 0


@pytest.mark.parametrize("customers", [0, 1, 3, 12])
def test_quintiles_rank_a_measure_and_the_customer_only(spark, monkeypatch, customers):
    # Made-up purchases: many customers tie, one purchase has no customer and some no price.
    day = dt.date(2024, 1, 1)
    rows = [(None, day, Decimal("9.00"))] + [
        (c, day + dt.timedelta(days=c % 3), None if c % 4 == 0 else Decimal(c // 3))
        for c in range(customers)
        for _ in range(1 + c % 2)
    ]
    purchases = spark.createDataFrame(rows, "customer_id bigint, purchase_day date, total_price decimal(38,2)")
    ranked = []
    monkeypatch.setattr(
        analytics, "rank_rows", lambda df, *args, **kw: ranked.append(df.columns) or rank_rows(df, *args, **kw)
    )
    got = analytics.rfm_segments(purchases).collect()
    assert len(got) == customers
    for measure, score, sign in (("recency_days", "r_score", -1), ("frequency", "f_score", 1), ("monetary", "m_score", 1)):
        order = sorted(got, key=lambda r: (sign * r[measure], r.customer_id))
        large, rest = customers // 5 + 1, customers % 5
        sizes = [large] * rest + [large - 1] * (5 - rest)
        assert [r[score] for r in order] == [k + 1 for k, n in enumerate(sizes) for _ in range(n)]
    assert ranked == [["last_day", "customer_id"], ["frequency", "customer_id"], ["monetary", "customer_id"]]
