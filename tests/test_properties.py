"""Cross-checks between reports that must agree."""

from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from basketry.operators import reports
from basketry.plans import facts, purchases
from basketry.sources.tables import purchase_facts


@pytest.mark.parametrize("which", ["small", "odd"])
def test_revenue_totals_agree(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    by_day = facts.sales_per_product_date(spark, folder).agg(F.sum("total_sales")).first()[0]
    by_week = facts.weekly_sales(spark, folder).agg(F.sum("total_price")).first()[0]
    by_iso = facts.weekly_sales_by_iso_year(spark, folder).agg(F.sum("total_price")).first()[0]
    assert by_day == by_week == by_iso
    rollup = purchases.category_revenue_rollup(spark, folder)
    grand = rollup.where("product_category IS NULL AND purchase_month IS NULL").first().revenue
    cats = rollup.where("product_category IS NOT NULL AND purchase_month IS NULL").agg(F.sum("revenue")).first()[0]
    running = purchases.category_running_revenue(spark, folder)
    last = running.withColumn("_r", F.row_number().over(Window.partitionBy("product_category").orderBy(F.col("purchase_date").desc())))
    running_total = last.where("_r = 1").agg(F.sum("running_revenue")).first()[0]
    assert grand == cats == running_total


@pytest.mark.parametrize("which", ["small", "odd"])
def test_scalable_rolling_average_equals_plain_window(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    rows = purchase_facts(spark, folder)
    w = Window.partitionBy("product_category").orderBy(F.col("purchase_date").asc_nulls_last()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    plain = rows.select(
        "product_category", "purchase_date", "rating",
        F.sum((F.col("rating") * 100).cast("bigint")).over(w).alias("s"),
        F.count("rating").over(w).alias("n"),
    )
    got = {}
    for r in reports.rolling_avg_rating(rows).collect():
        got.setdefault((r.product_category, r.purchase_date), set()).add(r.rolling_avg_rating)
    for r in plain.collect():
        want = None if not r.n else (Decimal((2 * r.s + r.n) // (2 * r.n)) / 100).quantize(Decimal("0.01"))
        assert got[(r.product_category, r.purchase_date)] == {want}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_last_rolling_value_is_the_category_mean(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    rows = purchase_facts(spark, folder)
    rolled = reports.rolling_avg_rating(rows)
    order = Window.partitionBy("product_category").orderBy(F.col("purchase_date").desc_nulls_first())
    last = {r.product_category: r.rolling_avg_rating for r in rolled.withColumn("_r", F.row_number().over(order)).where("_r = 1").collect()}
    means = rows.groupBy("product_category").agg(
        F.sum((F.col("rating") * 100).cast("bigint")).alias("s"), F.count("rating").alias("n")
    ).collect()
    for r in means:
        want = None if not r.n else (Decimal((2 * r.s + r.n) // (2 * r.n)) / 100).quantize(Decimal("0.01"))
        assert last[r.product_category] == want
