import pytest

from basketry.plans import lake, landing, purchases, quality
from tests.oracle import assert_same, duck

CASES = [
    (lake.revenue_per_category, lake.REVENUE_PER_CATEGORY_SQL),
    (lake.orders_per_category, lake.ORDERS_PER_CATEGORY_SQL),
    (lake.rating_stats, lake.RATING_STATS_SQL),
    (lake.average_ratings, lake.AVERAGE_RATINGS_SQL),
    (lake.filter_product_quantity, lake.FILTER_PRODUCT_QUANTITY_SQL),
    (lake.distinct_product_ids, lake.DISTINCT_PRODUCT_IDS_SQL),
    (lake.parse_dates_day_first, lake.PARSE_DATES_DAY_FIRST_SQL),
    (lake.cast_purchase_date, lake.CAST_PURCHASE_DATE_SQL),
    (landing.filter_not_null_product, landing.FILTER_NOT_NULL_PRODUCT_SQL),
    (landing.distinct_raw_rows, landing.DISTINCT_RAW_ROWS_SQL),
    (landing.filter_invalid_data, landing.FILTER_INVALID_DATA_SQL),
    (landing.derive_product_category, landing.DERIVE_PRODUCT_CATEGORY_SQL),
    (landing.parse_dates_month_first, landing.PARSE_DATES_MONTH_FIRST_SQL),
    (landing.quarantine_bad_dates, landing.QUARANTINE_BAD_DATES_SQL),
    (purchases.review_sentiment_by_day, purchases.REVIEW_SENTIMENT_BY_DAY_SQL),
    (purchases.category_revenue_rollup, purchases.CATEGORY_REVENUE_ROLLUP_SQL),
    (purchases.category_monthly_revenue_share, purchases.CATEGORY_MONTHLY_REVENUE_SHARE_SQL),
    (purchases.category_running_revenue, purchases.CATEGORY_RUNNING_REVENUE_SQL),
    (purchases.revenue_anomaly_days, purchases.REVENUE_ANOMALY_DAYS_SQL),
    (purchases.customer_lifetime_summary, purchases.CUSTOMER_LIFETIME_SUMMARY_SQL),
    (purchases.repeat_buyer_rate, purchases.REPEAT_BUYER_RATE_SQL),
    (purchases.first_purchase_cohorts, purchases.FIRST_PURCHASE_COHORTS_SQL),
    (purchases.purchase_streaks, purchases.PURCHASE_STREAKS_SQL),
    (purchases.price_changes_per_product, purchases.PRICE_CHANGES_PER_PRODUCT_SQL),
    (purchases.category_affinity_pairs, purchases.CATEGORY_AFFINITY_PAIRS_SQL),
    (purchases.rfm_segments, purchases.RFM_SEGMENTS_SQL),
    (purchases.basket_value_quantiles, purchases.BASKET_VALUE_QUANTILES_SQL),
    (purchases.top_customers_by_spend, purchases.TOP_CUSTOMERS_BY_SPEND_SQL),
    (purchases.rating_histogram_per_category, purchases.RATING_HISTOGRAM_PER_CATEGORY_SQL),
    (quality.file_quality_summary, quality.FILE_QUALITY_SUMMARY_SQL),
    (quality.late_arrival_report, quality.LATE_ARRIVAL_REPORT_SQL),
    (quality.unknown_product_ids, quality.UNKNOWN_PRODUCT_IDS_SQL),
    (quality.price_consistency_check, quality.PRICE_CONSISTENCY_CHECK_SQL),
    (quality.duplicate_line_report, quality.DUPLICATE_LINE_REPORT_SQL),
    (quality.landing_gaps, quality.LANDING_GAPS_SQL),
    (quality.load_attempts_summary, quality.LOAD_ATTEMPTS_SUMMARY_SQL),
    (quality.unloaded_files, quality.UNLOADED_FILES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__module__.split(".")[-1] + "." + c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_dir, odd_dir, job, sql, which):
    folder = small_dir if which == "small" else odd_dir
    assert_same(job(spark, folder), duck(folder), sql)
