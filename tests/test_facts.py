import pytest

from basketry.plans import facts
from tests.oracle import assert_same, duck

CASES = [
    (facts.sales_per_product_date, facts.SALES_PER_PRODUCT_DATE_SQL),
    (facts.review_ratings, facts.REVIEW_RATINGS_SQL),
    (facts.satisfactory_score, facts.SATISFACTORY_SCORE_SQL),
    (facts.most_popular_categories, facts.MOST_POPULAR_CATEGORIES_SQL),
    (facts.weekly_sales, facts.WEEKLY_SALES_SQL),
    (facts.weekly_sales_by_iso_year, facts.WEEKLY_SALES_BY_ISO_YEAR_SQL),
    (facts.most_profitable_week, facts.MOST_PROFITABLE_WEEK_SQL),
    (facts.rolling_avg_rating, facts.ROLLING_AVG_RATING_SQL),
    (facts.preview_recent_purchases, facts.PREVIEW_RECENT_PURCHASES_SQL),
    (facts.review_length_stats, facts.REVIEW_LENGTH_STATS_SQL),
    (facts.rating_vs_sentiment_pivot, facts.RATING_VS_SENTIMENT_PIVOT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_dir, odd_dir, job, sql, which):
    folder = small_dir if which == "small" else odd_dir
    assert_same(job(spark, folder), duck(folder), sql)
