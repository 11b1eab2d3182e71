"""Accuracy guarantees of the estimating queries, checked against exact
answers computed with DuckDB or plain Python."""

import math
import unicodedata
import re

import pytest

from basketry.plans import facts, purchases, quality
from basketry.sources.tables import purchase_facts
from tests.oracle import duck

FOLDERS = ["small", "odd"]


def _folder(which, small_dir, odd_dir):
    return small_dir if which == "small" else odd_dir


@pytest.mark.parametrize("which", FOLDERS)
def test_distinct_customers_within_five_percent(spark, small_dir, odd_dir, which):
    folder = _folder(which, small_dir, odd_dir)
    got = {r.run_date: r.customers_estimate for r in quality.approx_distinct_customers_per_day(spark, folder).collect()}
    exact = dict(duck(folder).sql("SELECT run_date, count(DISTINCT customer_id) FROM purchase_lines GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


@pytest.mark.parametrize("which", FOLDERS)
def test_rating_quartiles_rank_error(spark, small_dir, odd_dir, which):
    folder = _folder(which, small_dir, odd_dir)
    got = {r.product_category: r for r in purchases.approx_rating_quantiles(spark, folder).collect()}
    sql = f"WITH {purchases.PURCHASES_CTE} SELECT product_category, list(rating ORDER BY rating) FROM purchases WHERE rating IS NOT NULL GROUP BY 1"
    exact = dict(duck(folder).sql(sql).fetchall())
    assert set(got) == set(exact)
    for cat, values in exact.items():
        n = len(values)
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = getattr(got[cat], col)
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{cat} {col}={v} is not a rating of the category"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n


@pytest.mark.parametrize("which", FOLDERS)
def test_frequent_reviews_guarantees(spark, small_dir, odd_dir, which):
    folder = _folder(which, small_dir, odd_dir)
    got = {r.review: r.count_estimate for r in quality.approx_frequent_reviews(spark, folder).collect()}
    con = duck(folder)
    total = con.sql("SELECT count(review) FROM purchase_lines").fetchall()[0][0]
    exact = dict(con.sql("SELECT review, count(*) FROM purchase_lines WHERE review IS NOT NULL GROUP BY 1").fetchall())
    for text, n in exact.items():
        if n >= 0.005 * total:
            assert text in got
    for text, est in got.items():
        assert exact[text] >= 0.004 * total
        assert abs(est - exact[text]) <= 0.001 * total


@pytest.mark.parametrize("which", FOLDERS)
def test_stratified_sample_sizes(spark, small_dir, odd_dir, which):
    folder = _folder(which, small_dir, odd_dir)
    sample = quality.stratified_sample_per_category(spark, folder)
    rows = sample.collect()
    assert len(rows) == len({(r.source_file, r.line_no) for r in rows})
    sizes = {}
    for r in rows:
        sizes[r.product_category] = sizes.get(r.product_category, 0) + 1
    from basketry.functions.categories import category_case_sql

    exact = dict(duck(folder).sql(f"SELECT {category_case_sql()}, count(*) FROM purchase_lines GROUP BY 1").fetchall())
    for cat, n in exact.items():
        k = sizes.get(cat, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2


def _fold(text):
    return re.sub(r"\s+", " ", unicodedata.normalize("NFKC", text).casefold())


@pytest.mark.parametrize("which", FOLDERS)
def test_normalised_sentiment_matches_python(spark, small_dir, odd_dir, which):
    folder = _folder(which, small_dir, odd_dir)
    pdf = purchase_facts(spark, folder).select("product_category", "review").toPandas()
    want = {}
    for cat, review in zip(pdf.product_category, pdf.review):
        n, p, q = want.get(cat, (0, 0, 0))
        if review is not None:
            folded = _fold(review)
            n, p, q = n + 1, p + ("good" in folded), q + ("bad" in folded)
        want[cat] = (n, p, q)
    got = {r.product_category: (r.reviews, r.positive, r.negative) for r in facts.review_sentiment_normalised(spark, folder).collect()}
    assert got == want


def test_full_width_and_case_fold(spark):
    # Made-up reviews exercising width, case and spacing.
    rows = [("c", "ＧＯＯＤ"), ("c", "Ba d"), ("c", "BAD\tday"), ("c", None), ("c", "straße")]
    df = spark.createDataFrame(rows, "product_category string, review string")
    from basketry.operators.reports import review_sentiment_normalised

    (row,) = review_sentiment_normalised(df).collect()
    assert (row.reviews, row.positive, row.negative) == (4, 1, 1)
