"""Golden results on a hand-made fixture covering the cases the sample data
lacks: duplicates, NULL ids and dates, unknown products, same-day ratings,
half-up rounding and substring sentiment."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from basketry.operators import cleaning, lake, reports
from basketry.sources.csv_files import read_raw_csv

# Invented raw lines for the test; an empty field is NULL.
EDGE_CSV = """CustomerID,ProductID,Purchase Date,Quantity,Product Price,Total Price,Rating,Review
101,1,12-31-2021,3,10.00,30.00,1.00,GOOD buy
101,1,12-31-2021,3,10.00,30.00,1.00,GOOD buy
102,1,01-02-2022,2,10.00,20.00,1.01,"good box, bad lid"
103,1,01-13-2022,1,10.00,10.00,4.00,
104,1,01-13-2022,1,10.00,10.00,2.00,nice badge
105,1,01-12-2023,1,10.00,10.00,,not good
106,1,,1,10.00,10.00,5.00,très good
107,,01-13-2022,1,99.00,99.00,3.00,good
108,3,01-13-2022,1,25.50,25.50,,
109,42,01-03-2022,1,7.25,,3.00,größe ok
"""


@pytest.fixture(scope="module")
def facts(spark):
    folder = tempfile.mkdtemp(prefix="edge-")
    path = os.path.join(folder, "edge.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(EDGE_CSV)
    raw = read_raw_csv(spark, path)
    cleaned = cleaning.filter_invalid_data(raw)
    enriched = cleaning.parse_date_month_first(cleaning.derive_product_category(cleaned))
    return cleaning.add_audit_timestamp(enriched, dt.datetime(2024, 1, 1)).cache()


def test_cleaning_keeps_eight_rows(facts):
    assert facts.count() == 8


def test_review_ratings(facts):
    got = {r.product_category: tuple(r)[1:] for r in reports.review_ratings(facts).collect()}
    assert got == {"Mobile phones": (6, 5, 4, 2), "Household furniture": (1, 0, 0, 0), "Others": (1, 1, 0, 0)}


def test_satisfactory_score_rounds_half_up(facts):
    rows = [tuple(r) for r in reports.satisfactory_score(reports.review_ratings(facts)).collect()]
    assert rows == [("Mobile phones", 6, 5, 67)]


def test_rolling_average(facts):
    rows = reports.rolling_avg_rating(facts).collect()
    by_key = {(r.product_category, r.purchase_date, r.rating): r.rolling_avg_rating for r in rows}
    d = dt.date
    assert by_key[("Mobile phones", d(2021, 12, 31), Decimal("1.00"))] == Decimal("1.00")
    assert by_key[("Mobile phones", d(2022, 1, 2), Decimal("1.01"))] == Decimal("1.01")
    assert by_key[("Mobile phones", d(2022, 1, 13), Decimal("4.00"))] == Decimal("2.00")
    assert by_key[("Mobile phones", d(2022, 1, 13), Decimal("2.00"))] == Decimal("2.00")
    assert by_key[("Mobile phones", d(2023, 1, 12), None)] == Decimal("2.00")
    assert by_key[("Mobile phones", None, Decimal("5.00"))] == Decimal("2.60")
    assert by_key[("Household furniture", d(2022, 1, 13), None)] is None
    assert by_key[("Others", d(2022, 1, 3), Decimal("3.00"))] == Decimal("3.00")


def test_top_k_views(facts):
    popular = [r.product_category for r in reports.most_popular_categories(facts).collect()]
    assert popular == ["Mobile phones", "Household furniture", "Others"]
    assert [tuple(r) for r in reports.most_profitable_week(facts).collect()] == [(2, 4, Decimal("55.50"))]
    by_year = [tuple(r) for r in reports.most_profitable_week(facts, by_year=True).collect()]
    assert by_year == [(2021, 52, 2, Decimal("50.00"))]


def test_lake_reports(spark, facts):
    export = facts.withColumn("rating", facts.rating.cast("double")).withColumn(
        "total_price", facts.total_price.cast("double")
    )
    avg = {r.product_category: (r.avg_rating, r.total_orders) for r in lake.average_ratings(export).collect()}
    assert avg["Mobile phones"] == (Decimal("2.60"), 6)
    assert avg["Household furniture"] == (None, 1)
    revenue = {r.product_category: r.total_revenue for r in lake.revenue_per_category(export).collect()}
    assert revenue == {"Mobile phones": 90.0, "Household furniture": 25.5, "Others": None}


def test_filter_product_quantity(facts):
    assert [r.customer_id for r in cleaning.filter_product_quantity(facts).collect()] == [101]


def test_headers_that_collide_are_rejected(spark):
    df = spark.createDataFrame([(1, 2)], "CustomerID long, customer_id long")
    with pytest.raises(ValueError):
        cleaning.normalize_headers(df)
