"""Checks on landed files and on the load log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import approx, quality
from basketry.schemas import RAW_COLUMNS
from basketry.sources.tables import loaded_files, purchase_lines

_RAW = ", ".join(RAW_COLUMNS)
_VALID = (
    "(regexp_full_match(trim(purchase_date), '[0-9]{2}-[0-9]{2}-[0-9]{4}') "
    "AND try_strptime(trim(purchase_date), '%m-%d-%Y') IS NOT NULL)"
)
_DAY = f"CASE WHEN {_VALID} THEN CAST(try_strptime(trim(purchase_date), '%m-%d-%Y') AS DATE) END"


def file_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: lines and counts of bad values."""
    return quality.file_quality_summary(purchase_lines(spark, folder))


FILE_QUALITY_SUMMARY_SQL = f"""
WITH d AS (
  SELECT source_file, count(*) AS n FROM (SELECT DISTINCT source_file, {_RAW} FROM purchase_lines) GROUP BY 1
)
SELECT l.source_file, any_value(l.run_date) AS run_date, count(*) AS line_count,
       count(*) FILTER (WHERE product_id IS NULL) AS null_product_ids,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_customer_ids,
       count(*) FILTER (WHERE coalesce(trim(purchase_date), '') <> '' AND NOT {_VALID}) AS invalid_dates,
       count(*) FILTER (WHERE coalesce(trim(purchase_date), '') = '') AS missing_dates,
       count(*) - any_value(d.n) AS repeated_lines
FROM purchase_lines l JOIN d USING (source_file) GROUP BY 1
"""


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing day: late and future-dated purchases."""
    return quality.late_arrival_report(purchase_lines(spark, folder))


LATE_ARRIVAL_REPORT_SQL = f"""
WITH t AS (SELECT run_date, CAST(run_date - ({_DAY}) AS BIGINT) AS lag FROM purchase_lines)
SELECT run_date, count(lag) AS valid_rows, count(*) FILTER (WHERE lag > 7) AS late_rows,
       count(*) FILTER (WHERE lag < 0) AS future_rows, CAST(max(lag) AS INTEGER) AS max_lag_days
FROM t GROUP BY 1
"""


def unknown_product_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Product ids outside the category list."""
    return quality.unknown_product_ids(purchase_lines(spark, folder))


UNKNOWN_PRODUCT_IDS_SQL = """
SELECT product_id, count(*) AS rows, min(run_date) AS first_run_date, max(run_date) AS last_run_date
FROM purchase_lines WHERE product_id IS NOT NULL AND product_id NOT BETWEEN 1 AND 10 GROUP BY 1
"""


def price_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose total differs from quantity times unit price."""
    return quality.price_consistency_check(purchase_lines(spark, folder))


PRICE_CONSISTENCY_CHECK_SQL = """
SELECT source_file, line_no, quantity, product_price, total_price,
       CAST(quantity * product_price AS DECIMAL(38,2)) AS expected_total,
       CAST(total_price - quantity * product_price AS DECIMAL(38,2)) AS difference
FROM purchase_lines
WHERE quantity IS NOT NULL AND product_price IS NOT NULL AND total_price IS NOT NULL
  AND total_price <> quantity * product_price
"""


def duplicate_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing day: repeats within the day and re-sends of earlier days."""
    return quality.duplicate_line_report(purchase_lines(spark, folder))


DUPLICATE_LINE_REPORT_SQL = f"""
WITH v AS (SELECT {_RAW}, run_date, count(*) AS c FROM purchase_lines GROUP BY ALL),
f AS (SELECT *, min(run_date) OVER (PARTITION BY {_RAW}) AS first_day FROM v)
SELECT run_date, CAST(sum(c) AS BIGINT) AS lines, count(*) AS distinct_rows,
       CAST(sum(c) - count(*) AS BIGINT) AS repeats_within_day,
       count(*) FILTER (WHERE first_day < run_date) AS seen_before
FROM f GROUP BY 1
"""


def landing_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Days without any landed file between the first and last landing day."""
    return quality.landing_gaps(purchase_lines(spark, folder))


LANDING_GAPS_SQL = """
WITH s AS (SELECT min(run_date) AS lo, max(run_date) AS hi FROM purchase_lines),
c AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS missing_date FROM s)
SELECT missing_date FROM c WHERE missing_date NOT IN (SELECT run_date FROM purchase_lines WHERE run_date IS NOT NULL)
"""


def load_attempts_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per logged file: attempts, failures and load delay."""
    return quality.load_attempts_summary(loaded_files(spark, folder))


LOAD_ATTEMPTS_SUMMARY_SQL = """
SELECT source_file, count(*) AS attempts, count(*) FILTER (WHERE status = 'failed') AS failures,
       min(loaded_at) FILTER (WHERE status = 'done') AS first_done_at,
       (epoch_us(min(loaded_at) FILTER (WHERE status = 'done'))
        - epoch_us(CAST(min(run_date) AS TIMESTAMP))) / 3600000000.0 AS hours_after_landing
FROM loaded_files GROUP BY 1
"""


def unloaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files that still need loading."""
    return quality.unloaded_files(purchase_lines(spark, folder), loaded_files(spark, folder))


UNLOADED_FILES_SQL = """
SELECT source_file, run_date, count(*) AS line_count FROM purchase_lines
WHERE source_file NOT IN (SELECT source_file FROM loaded_files WHERE status = 'done')
GROUP BY 1, 2
"""


def approx_distinct_customers_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buying customers per landing day."""
    return approx.approx_distinct_customers_per_day(purchase_lines(spark, folder))


def approx_frequent_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Review texts making up at least half a percent of landed reviews."""
    return approx.approx_frequent_values(purchase_lines(spark, folder), "review", 0.005)


def stratified_sample_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """A one percent random sample of landed lines within each category."""
    return approx.stratified_sample(purchase_lines(spark, folder), 0.01)
