"""Reports over the stored fact table (``purchase_facts``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import reports, similarity
from basketry.sources.tables import purchase_facts, rated_purchases


def sales_per_product_date(spark: SparkSession, folder: str) -> DataFrame:
    """Total sales per stored category and purchase day."""
    return reports.sales_per_product_date(purchase_facts(spark, folder))


SALES_PER_PRODUCT_DATE_SQL = """
SELECT product_category, purchase_date, CAST(sum(total_price) AS DECIMAL(38,2)) AS total_sales
FROM purchase_facts GROUP BY 1, 2
"""


def review_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, reviews and positive / negative reviews per stored category."""
    return reports.review_ratings(purchase_facts(spark, folder))


REVIEW_RATINGS_SQL = """
SELECT product_category,
       count(product_id) AS total_orders,
       count(review) AS total_reviews,
       count(*) FILTER (WHERE contains(lower(review), 'good')) AS total_positive_reviews,
       count(*) FILTER (WHERE contains(lower(review), 'bad')) AS total_negative_reviews
FROM purchase_facts GROUP BY 1
"""


def satisfactory_score(spark: SparkSession, folder: str) -> DataFrame:
    """The three categories (of four or more orders) with the highest share
    of positive reviews among orders."""
    return reports.satisfactory_score(reports.review_ratings(purchase_facts(spark, folder)))


SATISFACTORY_SCORE_SQL = f"""
WITH rr AS ({REVIEW_RATINGS_SQL})
SELECT product_category, total_orders, total_reviews,
       CAST((200 * total_positive_reviews + total_orders) // (2 * total_orders) AS BIGINT) AS satisfactory_score
FROM rr WHERE total_orders > 3
ORDER BY satisfactory_score DESC, total_orders DESC, product_category ASC
LIMIT 3
"""


def most_popular_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The three stored categories with the most purchases."""
    return reports.most_popular_categories(purchase_facts(spark, folder))


MOST_POPULAR_CATEGORIES_SQL = """
SELECT product_category, count(*) AS total_orders
FROM purchase_facts GROUP BY 1
ORDER BY total_orders DESC, product_category ASC NULLS LAST
LIMIT 3
"""


def weekly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases and revenue per ISO week, pooled across years."""
    return reports.weekly_sales(purchase_facts(spark, folder))


WEEKLY_SALES_SQL = """
SELECT CAST(weekofyear(purchase_date) AS BIGINT) AS week_number,
       count(*) AS total_purchases,
       CAST(sum(total_price) AS DECIMAL(38,2)) AS total_price
FROM purchase_facts GROUP BY 1
"""


def weekly_sales_by_iso_year(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases and revenue per ISO year and week."""
    return reports.weekly_sales(purchase_facts(spark, folder), by_year=True)


WEEKLY_SALES_BY_ISO_YEAR_SQL = """
SELECT CAST(isoyear(purchase_date) AS BIGINT) AS week_year,
       CAST(weekofyear(purchase_date) AS BIGINT) AS week_number,
       count(*) AS total_purchases,
       CAST(sum(total_price) AS DECIMAL(38,2)) AS total_price
FROM purchase_facts GROUP BY 1, 2
"""


def most_profitable_week(spark: SparkSession, folder: str) -> DataFrame:
    """The week of the year with the highest revenue."""
    return reports.most_profitable_week(purchase_facts(spark, folder))


MOST_PROFITABLE_WEEK_SQL = f"""
SELECT * FROM ({WEEKLY_SALES_SQL})
ORDER BY total_price DESC NULLS LAST, week_number ASC NULLS LAST
LIMIT 1
"""


def rolling_avg_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative mean rating per category by purchase date, per fact row."""
    return reports.rolling_avg_rating(purchase_facts(spark, folder))


ROLLING_AVG_RATING_SQL = """
WITH f AS (
  SELECT product_category, purchase_date, rating,
         sum(CAST(rating * 100 AS BIGINT)) OVER w AS s,
         count(rating) OVER w AS n
  FROM purchase_facts
  WINDOW w AS (PARTITION BY product_category ORDER BY purchase_date ASC NULLS LAST
               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT product_category, purchase_date, CAST(rating AS DECIMAL(38,2)) AS rating,
       CASE WHEN n = 0 THEN NULL
            ELSE CAST(CAST((2 * s + n) // (2 * n) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) END
         AS rolling_avg_rating
FROM f
"""


def sort_by_purchase_date(spark: SparkSession, folder: str) -> DataFrame:
    """The rolling average ratings in order of purchase date, undated purchases last."""
    rows = reports.rolling_avg_rating(purchase_facts(spark, folder))
    return reports.sort_by_purchase_date(rows, then=["product_category", "rating"])


SORT_BY_PURCHASE_DATE_SQL = f"SELECT * FROM ({ROLLING_AVG_RATING_SQL}) ORDER BY purchase_date ASC NULLS LAST"


def review_word_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Number and average rating of the reviews with each word, to choose the words
    that tell good reviews from bad ones."""
    return reports.word_ratings(rated_purchases(spark, folder))


REVIEW_WORD_RATINGS_SQL = """
WITH words AS (
  SELECT rating, unnest(list_distinct(list_transform(regexp_extract_all(review, '\\p{L}+'), lambda w: lower(w)))) AS word
  FROM rated_purchases WHERE review IS NOT NULL AND rating IS NOT NULL
)
SELECT word, count(*) AS reviews, CAST(sum(rating) AS DOUBLE) / count(*) AS avg_rating FROM words GROUP BY word
"""


def preview_recent_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most recent stored purchases."""
    return reports.preview_recent_purchases(purchase_facts(spark, folder), 10)


PREVIEW_RECENT_PURCHASES_SQL = """
SELECT * FROM purchase_facts
ORDER BY purchase_date DESC NULLS LAST, customer_id ASC NULLS LAST, product_id ASC NULLS LAST,
         quantity ASC NULLS LAST, product_price ASC NULLS LAST, total_price ASC NULLS LAST,
         rating ASC NULLS LAST, review ASC NULLS LAST, product_category ASC NULLS LAST,
         updated_at ASC NULLS LAST
LIMIT 10
"""


def review_length_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Review length statistics per stored category."""
    return reports.review_length_stats(purchase_facts(spark, folder))


REVIEW_LENGTH_STATS_SQL = """
SELECT product_category,
       count(*) AS reviews,
       avg(length(review))::DOUBLE AS mean_length,
       CAST(max(length(review)) AS BIGINT) AS max_length,
       count(*) FILTER (WHERE length(review) = 0) AS empty_reviews,
       count(*) FILTER (WHERE length(review) > 1000) AS long_reviews
FROM purchase_facts WHERE review IS NOT NULL GROUP BY 1
"""


def rating_vs_sentiment_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-star ratings against review sentiment."""
    return reports.rating_vs_sentiment_pivot(purchase_facts(spark, folder))


RATING_VS_SENTIMENT_PIVOT_SQL = """
WITH t AS (
  SELECT CAST(trunc(rating) AS BIGINT) AS stars, review,
         contains(lower(review), 'good') AS pos, contains(lower(review), 'bad') AS neg
  FROM purchase_facts
)
SELECT stars,
       count(*) FILTER (WHERE review IS NOT NULL AND pos AND NOT neg) AS positive_only,
       count(*) FILTER (WHERE review IS NOT NULL AND neg AND NOT pos) AS negative_only,
       count(*) FILTER (WHERE review IS NOT NULL AND pos AND neg) AS both,
       count(*) FILTER (WHERE review IS NOT NULL AND NOT pos AND NOT neg) AS neither,
       count(*) FILTER (WHERE review IS NULL) AS no_review
FROM t GROUP BY 1
"""


def review_sentiment_normalised(spark: SparkSession, folder: str) -> DataFrame:
    """Review sentiment per stored category after Unicode folding."""
    return reports.review_sentiment_normalised(purchase_facts(spark, folder))


def near_duplicate_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of long distinct reviews whose word content almost coincides."""
    return similarity.near_duplicate_reviews(purchase_facts(spark, folder))
