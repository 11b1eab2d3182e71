"""Analytics over landed purchases.

"Purchases" are landed lines with a product id and a real ``MM-dd-yyyy``
purchase day, each distinct set of the eight raw values counted once
(``cleaning.valid_purchases``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.categories import category_case_sql
from basketry.operators import analytics, approx, cleaning, models, rings
from basketry.plans.loads import latest_run_date
from basketry.sources.tables import purchase_facts, purchase_lines, rated_purchases

_CATEGORY = category_case_sql("product_id")

# The purchases as a DuckDB common table expression.
PURCHASES_CTE = f"""
purchases AS (
  SELECT *, {_CATEGORY} AS product_category FROM (
    SELECT DISTINCT customer_id, product_id, purchase_date, quantity, product_price, total_price, rating, review,
           CAST(try_strptime(trim(purchase_date), '%m-%d-%Y') AS DATE) AS purchase_day
    FROM purchase_lines
    WHERE product_id IS NOT NULL
      AND regexp_full_match(trim(purchase_date), '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')
      AND try_strptime(trim(purchase_date), '%m-%d-%Y') IS NOT NULL
  )
)
"""


def _purchases(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.valid_purchases(purchase_lines(spark, folder))


def review_sentiment_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily purchases, reviews and positive / negative reviews per category."""
    return analytics.review_sentiment_by_day(_purchases(spark, folder))


REVIEW_SENTIMENT_BY_DAY_SQL = f"""
WITH {PURCHASES_CTE}
SELECT product_category, purchase_day AS purchase_date, count(*) AS purchases, count(review) AS reviews,
       count(*) FILTER (WHERE contains(lower(review), 'good')) AS positive,
       count(*) FILTER (WHERE contains(lower(review), 'bad')) AS negative
FROM purchases GROUP BY 1, 2
"""


def category_revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by category and month with subtotals and a grand total."""
    return analytics.category_revenue_rollup(_purchases(spark, folder))


CATEGORY_REVENUE_ROLLUP_SQL = f"""
WITH {PURCHASES_CTE}
SELECT product_category, strftime(purchase_day, '%Y-%m') AS purchase_month,
       CAST(sum(total_price) AS DECIMAL(38,2)) AS revenue, count(*) AS purchases
FROM purchases GROUP BY ROLLUP (product_category, strftime(purchase_day, '%Y-%m'))
"""


def category_monthly_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's share of each month's revenue."""
    return analytics.category_monthly_revenue_share(_purchases(spark, folder))


CATEGORY_MONTHLY_REVENUE_SHARE_SQL = f"""
WITH {PURCHASES_CTE},
m AS (
  SELECT strftime(purchase_day, '%Y-%m') AS purchase_month, product_category,
         CAST(sum(total_price) AS DECIMAL(38,2)) AS revenue
  FROM purchases GROUP BY 1, 2
)
SELECT purchase_month, product_category, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY purchase_month) IS NULL
              OR sum(revenue) OVER (PARTITION BY purchase_month) = 0 THEN NULL
            ELSE CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY purchase_month) AS DOUBLE) END AS share
FROM m
"""


def category_running_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue and its running total per category."""
    return analytics.category_running_revenue(_purchases(spark, folder))


CATEGORY_RUNNING_REVENUE_SQL = f"""
WITH {PURCHASES_CTE},
d AS (
  SELECT product_category, purchase_day AS purchase_date,
         CAST(coalesce(sum(total_price), 0) AS DECIMAL(38,2)) AS revenue
  FROM purchases GROUP BY 1, 2
)
SELECT product_category, purchase_date, revenue,
       CAST(sum(revenue) OVER (PARTITION BY product_category ORDER BY purchase_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_revenue
FROM d
"""


def revenue_anomaly_days(spark: SparkSession, folder: str) -> DataFrame:
    """Category days whose revenue jumps far above the previous four weeks."""
    return analytics.revenue_anomaly_days(_purchases(spark, folder))


REVENUE_ANOMALY_DAYS_SQL = f"""
WITH {PURCHASES_CTE},
d AS (
  SELECT product_category, purchase_day AS purchase_date, coalesce(sum(total_price), 0) AS revenue
  FROM purchases GROUP BY 1, 2
),
span AS (SELECT product_category, min(purchase_date) AS first_day, max(purchase_date) AS last_day FROM d GROUP BY 1),
cal AS (
  SELECT s.product_category, s.first_day, CAST(g.day AS DATE) AS purchase_date
  FROM span s, LATERAL (SELECT unnest(generate_series(s.first_day, s.last_day, INTERVAL 1 DAY)) AS day) g
),
f AS (
  SELECT c.product_category, c.purchase_date, c.first_day, d.revenue IS NOT NULL AS has_purchases,
         CAST(coalesce(d.revenue, 0) AS DOUBLE) AS revenue
  FROM cal c LEFT JOIN d USING (product_category, purchase_date)
),
w AS (
  SELECT *, avg(revenue) OVER win AS baseline_mean, stddev_samp(revenue) OVER win AS baseline_stddev
  FROM f
  WINDOW win AS (PARTITION BY product_category ORDER BY purchase_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT product_category, purchase_date, revenue, baseline_mean, baseline_stddev
FROM w
WHERE has_purchases AND purchase_date - first_day >= 28 AND revenue > baseline_mean + 3 * baseline_stddev
"""


def late_revenue_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of the latest 60 purchase days as it stands and as it will be once late
    purchases have landed."""
    lines = purchase_lines(spark, folder)
    first, last = lines.agg(F.min("run_date"), F.max("run_date")).first()
    return analytics.late_revenue_estimate(lines, last, first)


LATE_REVENUE_ESTIMATE_SQL = f"""
WITH bounds AS (SELECT min(run_date) AS first_day, max(run_date) AS last_day FROM purchase_lines),
p AS (
  SELECT {_CATEGORY} AS product_category, day, coalesce(total_price, 0) AS price, date_diff('day', day, landed) AS lag,
         date_diff('day', day, last_day) AS age, day >= first_day AS in_range
  FROM (
    SELECT customer_id, product_id, purchase_date, quantity, product_price, total_price, rating, review,
           CAST(try_strptime(trim(purchase_date), '%m-%d-%Y') AS DATE) AS day, min(run_date) AS landed
    FROM purchase_lines
    WHERE product_id IS NOT NULL AND regexp_full_match(trim(purchase_date), '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')
      AND try_strptime(trim(purchase_date), '%m-%d-%Y') IS NOT NULL
    GROUP BY ALL
  ), bounds
),
c AS (
  SELECT a.age, CAST(sum(price) FILTER (WHERE lag <= a.age) AS DOUBLE)
                / nullif(CAST(sum(price) FILTER (WHERE lag <= 180) AS DOUBLE), 0) AS completeness
  FROM p, range(1, 61) a(age) WHERE p.age >= 180 AND in_range GROUP BY a.age
),
r AS (SELECT product_category, day, age, sum(price) AS revenue FROM p WHERE age BETWEEN 1 AND 60 GROUP BY ALL)
SELECT product_category, day AS purchase_date, CAST(revenue AS DECIMAL(38,2)) AS revenue, completeness,
       CASE WHEN completeness > 0 THEN CAST(revenue AS DOUBLE) / completeness END AS expected_revenue
FROM r LEFT JOIN c USING (age)
"""


def review_copy_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Rings of customers who sent the same long reviews, directly or through others."""
    return rings.review_copy_rings(purchase_lines(spark, folder))


REVIEW_COPY_RINGS_SQL = """
WITH RECURSIVE sent AS (
  SELECT DISTINCT customer_id, review FROM purchase_lines
  WHERE length(review) >= 200 AND customer_id IS NOT NULL AND customer_id <> 9999999999
),
shared AS (SELECT * FROM sent WHERE review IN (SELECT review FROM sent GROUP BY 1 HAVING count(*) > 1)),
reached(customer_id, other) AS (
  SELECT customer_id, customer_id FROM shared
  UNION
  SELECT r.customer_id, b.customer_id
  FROM reached r JOIN shared a ON r.other = a.customer_id JOIN shared b ON a.review = b.review
),
ring AS (SELECT customer_id, min(other) AS ring_id, count(*) AS ring_customers FROM reached GROUP BY 1)
SELECT customer_id, ring_id, ring_customers, count(*) AS shared_reviews FROM ring JOIN shared USING (customer_id) GROUP BY ALL
"""


def customer_lifetime_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: purchases, spend, first and last day, categories."""
    return analytics.customer_lifetime_summary(_purchases(spark, folder))


CUSTOMER_LIFETIME_SUMMARY_SQL = f"""
WITH {PURCHASES_CTE}
SELECT customer_id, count(*) AS purchases, CAST(sum(total_price) AS DECIMAL(38,2)) AS total_spend,
       min(purchase_day) AS first_purchase, max(purchase_day) AS last_purchase,
       count(DISTINCT product_category) AS categories
FROM purchases WHERE customer_id IS NOT NULL GROUP BY 1
"""


def repeat_buyer_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per category, the share of buyers who bought on two or more days."""
    return analytics.repeat_buyer_rate(_purchases(spark, folder))


REPEAT_BUYER_RATE_SQL = f"""
WITH {PURCHASES_CTE},
b AS (
  SELECT product_category, customer_id, count(DISTINCT purchase_day) >= 2 AS rep
  FROM purchases WHERE customer_id IS NOT NULL GROUP BY 1, 2
)
SELECT product_category, count(*) AS buyers, count(*) FILTER (WHERE rep) AS repeat_buyers,
       CAST(count(*) FILTER (WHERE rep) AS DOUBLE) / count(*) AS repeat_rate
FROM b GROUP BY 1
"""


def first_purchase_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly retention by month of first purchase."""
    return analytics.first_purchase_cohorts(_purchases(spark, folder))


FIRST_PURCHASE_COHORTS_SQL = f"""
WITH {PURCHASES_CTE},
a AS (
  SELECT DISTINCT customer_id, year(purchase_day) * 12 + month(purchase_day) - 1 AS m
  FROM purchases WHERE customer_id IS NOT NULL
),
c AS (SELECT customer_id, m, min(m) OVER (PARTITION BY customer_id) AS c0 FROM a)
SELECT printf('%04d-%02d', c0 // 12, c0 % 12 + 1) AS cohort_month, CAST(m - c0 AS INTEGER) AS months_since,
       count(*) AS customers
FROM c GROUP BY 1, 2
"""


def purchase_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's purchase days split into streaks with gaps of at
    most a week."""
    return analytics.purchase_streaks(_purchases(spark, folder))


PURCHASE_STREAKS_SQL = f"""
WITH {PURCHASES_CTE},
d AS (
  SELECT customer_id, purchase_day, count(*) AS n FROM purchases WHERE customer_id IS NOT NULL GROUP BY 1, 2
),
f AS (
  SELECT *, CASE WHEN lag(purchase_day) OVER w IS NULL OR purchase_day - lag(purchase_day) OVER w > 7
                 THEN 1 ELSE 0 END AS new_streak
  FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY purchase_day)
),
s AS (
  SELECT *, sum(new_streak) OVER (PARTITION BY customer_id ORDER BY purchase_day
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM f
)
SELECT customer_id, min(purchase_day) AS streak_start, max(purchase_day) AS streak_end,
       count(*) AS days, CAST(sum(n) AS BIGINT) AS purchases
FROM s GROUP BY customer_id, sid
"""


def price_changes_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """Changes of each product's lowest daily unit price."""
    return analytics.price_changes_per_product(_purchases(spark, folder))


PRICE_CHANGES_PER_PRODUCT_SQL = f"""
WITH {PURCHASES_CTE},
d AS (
  SELECT product_id, purchase_day AS purchase_date, min(product_price) AS price
  FROM purchases WHERE product_price IS NOT NULL GROUP BY 1, 2
),
l AS (
  SELECT product_id, purchase_date, lag(purchase_date) OVER w AS previous_date,
         lag(price) OVER w AS previous_price, price
  FROM d WINDOW w AS (PARTITION BY product_id ORDER BY purchase_date)
)
SELECT product_id, purchase_date, previous_date, previous_price, price,
       CASE WHEN previous_price = 0 THEN NULL
            ELSE 100.0 * CAST(price - previous_price AS DOUBLE) / CAST(previous_price AS DOUBLE) END AS change_pct
FROM l WHERE previous_date IS NOT NULL AND price <> previous_price
"""


def category_affinity_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Customers who bought from both categories of each pair."""
    return analytics.category_affinity_pairs(_purchases(spark, folder))


CATEGORY_AFFINITY_PAIRS_SQL = f"""
WITH {PURCHASES_CTE},
cc AS (SELECT DISTINCT customer_id, product_category FROM purchases WHERE customer_id IS NOT NULL),
b AS (SELECT product_category, count(*) AS n FROM cc GROUP BY 1),
p AS (
  SELECT x.product_category AS category_a, y.product_category AS category_b, count(*) AS both_buyers
  FROM cc x JOIN cc y ON x.customer_id = y.customer_id AND x.product_category < y.product_category
  GROUP BY 1, 2
)
SELECT p.category_a, p.category_b, p.both_buyers,
       CAST(p.both_buyers AS DOUBLE) / (ba.n + bb.n - p.both_buyers) AS jaccard
FROM p JOIN b ba ON ba.product_category = p.category_a JOIN b bb ON bb.product_category = p.category_b
"""


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and spend quintile scores per customer."""
    return analytics.rfm_segments(_purchases(spark, folder))


RFM_SEGMENTS_SQL = f"""
WITH {PURCHASES_CTE},
c AS (
  SELECT customer_id, max(purchase_day) AS last_day, count(*) AS frequency,
         CAST(coalesce(sum(total_price), 0) AS DECIMAL(38,2)) AS monetary
  FROM purchases WHERE customer_id IS NOT NULL GROUP BY 1
),
m AS (SELECT *, CAST((SELECT max(last_day) FROM c) - last_day AS INTEGER) AS recency_days FROM c)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_id ASC) AS INTEGER) AS r_score,
       CAST(ntile(5) OVER (ORDER BY frequency ASC, customer_id ASC) AS INTEGER) AS f_score,
       CAST(ntile(5) OVER (ORDER BY monetary ASC, customer_id ASC) AS INTEGER) AS m_score
FROM m
"""


def basket_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median, 90th and 99th percentile of purchase amount per category."""
    return analytics.basket_value_quantiles(_purchases(spark, folder))


BASKET_VALUE_QUANTILES_SQL = f"""
WITH {PURCHASES_CTE}
SELECT product_category, count(total_price) AS purchases,
       CAST(quantile_disc(total_price, 0.5) AS DECIMAL(38,2)) AS p50,
       CAST(quantile_disc(total_price, 0.9) AS DECIMAL(38,2)) AS p90,
       CAST(quantile_disc(total_price, 0.99) AS DECIMAL(38,2)) AS p99
FROM purchases WHERE total_price IS NOT NULL GROUP BY 1
"""


def top_customers_by_spend(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred customers with the highest total spend."""
    return analytics.top_customers_by_spend(_purchases(spark, folder))


TOP_CUSTOMERS_BY_SPEND_SQL = f"""
WITH {PURCHASES_CTE}
SELECT customer_id, CAST(sum(total_price) AS DECIMAL(38,2)) AS total_spend, count(*) AS purchases
FROM purchases WHERE customer_id IS NOT NULL GROUP BY 1
ORDER BY total_spend DESC NULLS LAST, customer_id ASC LIMIT 100
"""


def rating_histogram_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases per whole-star rating per category."""
    return analytics.rating_histogram_per_category(_purchases(spark, folder))


RATING_HISTOGRAM_PER_CATEGORY_SQL = f"""
WITH {PURCHASES_CTE}
SELECT product_category, CAST(round(rating, 0) AS BIGINT) AS stars, count(*) AS purchases
FROM purchases GROUP BY 1, 2
"""


def approx_rating_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate rating quartiles per category."""
    return approx.approx_rating_quantiles(_purchases(spark, folder))


def customer_kmeans_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Customer segments by recency, frequency, spend and category mix."""
    return models.customer_segments(_purchases(spark, folder))


def category_sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next four weeks' revenue per category from a linear trend."""
    last_day = latest_run_date(purchase_lines(spark, folder))
    return models.category_sales_forecast(_purchases(spark, folder), last_day)


def rating_recommender(spark: SparkSession, folder: str) -> DataFrame:
    """Five unrated products per customer from an ALS model of ratings."""
    return models.recommend_products(_purchases(spark, folder))


def review_rating_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train on stored facts' reviews and ratings; score landed lines whose
    review has no rating."""
    model = models.high_rating_classifier(purchase_facts(spark, folder))
    unrated = purchase_lines(spark, folder).where(F.col("rating").isNull() & F.col("review").isNotNull())
    return models.score_reviews(model, unrated.select("source_file", "line_no", "review"))


def fair_product_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Product ratings without their customers' habits of rating kindly or harshly."""
    return models.fair_ratings(rated_purchases(spark, folder))


def repurchase_prediction(spark: SparkSession, folder: str, horizon: int = 90) -> DataFrame:
    """Chance of each customer to buy again within 90 days, with what the latest 90 days
    showed."""
    lines = purchase_lines(spark, folder)
    return models.repurchase_prediction(cleaning.landed_purchases(lines), latest_run_date(lines), horizon)
