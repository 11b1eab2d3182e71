"""Physical-plan checks: work stays in the JVM, filters and projections
reach the Parquet scan, and hot keys are reduced before windows."""

import contextlib
import io

import pytest

from basketry.plans import facts, landing, lake, purchases, quality


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


JOBS = [
    facts.review_ratings, facts.rolling_avg_rating, facts.weekly_sales, facts.most_profitable_week,
    lake.average_ratings, lake.revenue_per_category, landing.filter_invalid_data,
    purchases.review_sentiment_by_day, purchases.customer_lifetime_summary, purchases.purchase_streaks,
    quality.file_quality_summary, quality.duplicate_line_report,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plan(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_columns_are_pruned_at_the_scan(spark, small_dir):
    text = plan_text(facts.review_ratings(spark, small_dir))
    assert "ReadSchema: struct<product_id:bigint,review:string,product_category:string>" in text


def test_product_filter_reaches_the_scan(spark, small_dir):
    text = plan_text(purchases.review_sentiment_by_day(spark, small_dir))
    assert "PushedFilters: [IsNotNull(product_id)]" in text


def test_top_k_is_not_a_full_sort(spark, small_dir):
    text = plan_text(facts.most_popular_categories(spark, small_dir))
    assert "TakeOrderedAndProject" in text


def test_rolling_average_reduces_before_the_window(spark, small_dir):
    text = plan_text(facts.rolling_avg_rating(spark, small_dir))
    # The window runs on the per-(category, day) aggregate, whose partial
    # aggregate precedes it; the fact rows themselves are never sorted.
    assert text.index("Window") < text.rindex("HashAggregate")
    assert "SortMergeJoin" not in text or "BroadcastHashJoin" in text


def test_daily_merge_reads_the_fact_table_in_buckets(spark, small_dir):
    from basketry.operators import merge
    from basketry.plans import loads
    from basketry.sources.tables import purchase_facts, purchase_lines

    db = loads.open_warehouse(spark, purchase_facts(spark, small_dir))
    lines = purchase_lines(spark, small_dir)
    day = loads.latest_run_date(lines)
    winners, _ = merge.winning_rows(lines.where(lines.run_date == day), loads.morning_after(day))
    text = plan_text(merge.merge_upsert(spark.table(f"{db}.transactions"), winners))
    scan = [line for line in text.splitlines() if "Scan parquet" in line and "transactions" in line]
    assert scan
    assert "Bucketed: true" in text
