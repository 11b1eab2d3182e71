"""The lake job's reports over the warehouse export (``lake_export``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.functions.categories import category_case_sql
from basketry.operators import cleaning, lake
from basketry.sources.tables import lake_export

_CATEGORY = category_case_sql("product_id")
_DAY_FIRST = (
    "CASE WHEN regexp_full_match(trim(purchase_date), '[0-9]{2}-[0-9]{2}-[0-9]{4}') "
    "THEN CAST(try_strptime(trim(purchase_date), '%d-%m-%Y') AS DATE) END"
)
_ISO = (
    "CASE WHEN regexp_full_match(trim(purchase_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(trim(purchase_date), '%Y-%m-%d') AS DATE) END"
)


def revenue_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Total revenue per category (re-derived from product id)."""
    return lake.revenue_per_category(lake.enrich_export(lake_export(spark, folder)))


REVENUE_PER_CATEGORY_SQL = f"""
SELECT {_CATEGORY} AS product_category, CAST(sum(CAST(total_price AS DECIMAL(38,10))) AS DOUBLE) AS total_revenue
FROM lake_export GROUP BY 1
"""


def orders_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases with a readable day-first date per category."""
    return lake.orders_per_category(lake.enrich_export(lake_export(spark, folder)))


ORDERS_PER_CATEGORY_SQL = f"""
SELECT {_CATEGORY} AS product_category, count({_DAY_FIRST}) AS total_orders
FROM lake_export GROUP BY 1
"""


def rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """count, mean, stddev, min and max of the export's ratings."""
    return lake.rating_stats(lake_export(spark, folder))


RATING_STATS_SQL = """
WITH s AS (
  SELECT CAST(count(rating) AS DOUBLE) AS c,
         CAST(sum(CAST(rating AS DECIMAL(38,10))) AS DOUBLE) / count(rating) AS m, stddev_samp(rating) AS sd,
         CAST(min(rating) AS DOUBLE) AS lo, CAST(max(rating) AS DOUBLE) AS hi
  FROM lake_export
)
SELECT 'count' AS summary, c AS value FROM s
UNION ALL SELECT 'mean', m FROM s
UNION ALL SELECT 'stddev', sd FROM s
UNION ALL SELECT 'min', lo FROM s
UNION ALL SELECT 'max', hi FROM s
"""


def average_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating (two places, half up) and row count per category."""
    return lake.average_ratings(lake.enrich_export(lake_export(spark, folder)))


AVERAGE_RATINGS_SQL = f"""
WITH c AS (
  SELECT {_CATEGORY} AS product_category, CAST(round(rating * 100) AS BIGINT) AS cents
  FROM lake_export
), g AS (
  SELECT product_category, sum(cents) AS s, count(cents) AS n, count(*) AS total_orders
  FROM c GROUP BY 1
)
SELECT product_category,
       CASE WHEN n = 0 THEN NULL
            ELSE CAST(CAST((2 * s + n) // (2 * n) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) END AS avg_rating,
       total_orders
FROM g
"""


def filter_product_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Exported purchases of product 1 with more than two units."""
    return cleaning.filter_product_quantity(lake_export(spark, folder), product_id=1, quantity_above=2)


FILTER_PRODUCT_QUANTITY_SQL = "SELECT * FROM lake_export WHERE product_id = 1 AND quantity > 2"


def distinct_product_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct product ids of the export, NULL included."""
    return cleaning.distinct_product_ids(lake_export(spark, folder))


DISTINCT_PRODUCT_IDS_SQL = "SELECT DISTINCT product_id FROM lake_export"


def parse_dates_day_first(spark: SparkSession, folder: str) -> DataFrame:
    """The export's day-first date text read as dates."""
    return lake.parse_dates_day_first(lake_export(spark, folder))


PARSE_DATES_DAY_FIRST_SQL = f"""
SELECT customer_id, purchase_date AS date_text, {_DAY_FIRST} AS purchase_date FROM lake_export
"""


def cast_purchase_date(spark: SparkSession, folder: str) -> DataFrame:
    """The export's date text read as plain ISO dates."""
    return lake.cast_purchase_date(lake_export(spark, folder))


CAST_PURCHASE_DATE_SQL = f"SELECT purchase_date AS date_text, {_ISO} AS purchase_date FROM lake_export"
