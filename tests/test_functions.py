import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketry.functions import DAY_FIRST, MONTH_FIRST, date_problem, half_up_ratio, parse_date_text, product_category
from basketry.functions.categories import PRODUCT_CATEGORIES


def test_category_labels(spark):
    ids = list(range(0, 13)) + [None]
    df = spark.createDataFrame([(i,) for i in ids], "product_id long")
    got = {r.product_id: r.c for r in df.select("product_id", product_category("product_id").alias("c")).collect()}
    for i in ids:
        assert got[i] == PRODUCT_CATEGORIES.get(i, "Others")


DATE_CASES = [
    ("01-13-2022", dt.date(2022, 1, 13), None),
    (" 03-14-2022 ", dt.date(2022, 3, 14), None),
    ("02-30-2022", None, "no_such_day"),
    ("13-01-2023", None, "no_such_day"),
    ("2-7-2022", None, "bad_format"),
    ("03/14/2022", None, "bad_format"),
    ("2022-03-14", None, "bad_format"),
    ("TBD", None, "bad_format"),
    ("\t03-14-2022", None, "bad_format"),
    ("01-01-20222", None, "bad_format"),
    ("", None, None),
    ("   ", None, None),
    (None, None, None),
]


def test_month_first_dates_and_reasons(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in DATE_CASES], "t string")
    rows = df.select("t", parse_date_text("t", MONTH_FIRST).alias("d"), date_problem("t", MONTH_FIRST).alias("r")).collect()
    got = {r.t: (r.d, r.r) for r in rows}
    for text, day, reason in DATE_CASES:
        assert got[text] == (day, reason), text


def test_day_first_reads_day_first(spark):
    df = spark.createDataFrame([("03-04-2022",), ("05-31-2022",), ("31-05-2022",)], "t string")
    got = [r.d for r in df.select(parse_date_text("t", DAY_FIRST).alias("d")).collect()]
    assert got == [dt.date(2022, 4, 3), None, dt.date(2022, 5, 31)]


def test_raise_mode_fails_on_bad_text(spark):
    df = spark.createDataFrame([("02-30-2022",)], "t string")
    with pytest.raises(Exception):
        df.select(parse_date_text("t", MONTH_FIRST, on_error="raise")).collect()
    ok = spark.createDataFrame([("",), ("01-02-2022",)], "t string")
    assert [r[0] for r in ok.select(parse_date_text("t", MONTH_FIRST, on_error="raise")).collect()] == [None, dt.date(2022, 1, 2)]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(-10**6, 10**6)), min_size=1, max_size=30))
def test_half_up_ratio_is_exact(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.q for r in df.select(half_up_ratio(F.col("n"), F.col("d")).alias("q")).collect()]
    for (n, d), q in zip(pairs, got):
        if d == 0:
            assert q is None
        else:
            mag = (2 * abs(n) + abs(d)) // (2 * abs(d))
            assert q == (mag if (n < 0) == (d < 0) else -mag)
