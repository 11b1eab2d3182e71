"""Cleaning steps over the landed raw lines (``purchase_lines``) and the headers of
landed uploads (``csv_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.categories import category_case_sql
from basketry.operators import cleaning, csv_text
from basketry.schemas import RAW_COLUMNS
from basketry.sources.tables import csv_lines, purchase_lines

_RAW = ", ".join(RAW_COLUMNS)
_CATEGORY = category_case_sql("product_id")
_MONTH_FIRST = (
    "CASE WHEN regexp_full_match(trim(purchase_date), '[0-9]{2}-[0-9]{2}-[0-9]{4}') "
    "THEN CAST(try_strptime(trim(purchase_date), '%m-%d-%Y') AS DATE) END"
)


def filter_not_null_product(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows that name a product."""
    return cleaning.filter_not_null(purchase_lines(spark, folder), ["product_id"])


FILTER_NOT_NULL_PRODUCT_SQL = "SELECT * FROM purchase_lines WHERE product_id IS NOT NULL"


def distinct_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-row duplicates of the eight raw columns removed."""
    return cleaning.distinct_rows(cleaning.project_columns(purchase_lines(spark, folder)))


DISTINCT_RAW_ROWS_SQL = f"SELECT DISTINCT {_RAW} FROM purchase_lines"


def filter_invalid_data(spark: SparkSession, folder: str) -> DataFrame:
    """The daily load's cleaning: product id required, duplicates removed."""
    return cleaning.filter_invalid_data(purchase_lines(spark, folder))


FILTER_INVALID_DATA_SQL = f"SELECT DISTINCT {_RAW} FROM purchase_lines WHERE product_id IS NOT NULL"


def derive_product_category(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed row with its category label."""
    return cleaning.derive_product_category(purchase_lines(spark, folder))


DERIVE_PRODUCT_CATEGORY_SQL = f"SELECT *, {_CATEGORY} AS product_category FROM purchase_lines"


def parse_dates_month_first(spark: SparkSession, folder: str) -> DataFrame:
    """Landed month-first date text read as dates."""
    lines = purchase_lines(spark, folder)
    return cleaning.with_purchase_day(lines.withColumnRenamed("purchase_date", "date_text"), "date_text").select(
        "source_file", "line_no", "date_text", F.col("purchase_day").alias("purchase_date")
    )


PARSE_DATES_MONTH_FIRST_SQL = f"""
SELECT source_file, line_no, purchase_date AS date_text, {_MONTH_FIRST} AS purchase_date FROM purchase_lines
"""


def quarantine_bad_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows whose date text cannot be read, with a reason."""
    return cleaning.quarantine_bad_dates(purchase_lines(spark, folder))


QUARANTINE_BAD_DATES_SQL = f"""
SELECT source_file, line_no, run_date, purchase_date AS date_text,
       CASE WHEN regexp_full_match(trim(purchase_date), '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')
            THEN 'no_such_day' ELSE 'bad_format' END AS reason
FROM purchase_lines
WHERE trim(purchase_date) <> '' AND ({_MONTH_FIRST}) IS NULL
"""


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Which load column each header field of the landed uploads names, and whether
    its file can be loaded."""
    return csv_text.header_columns(csv_lines(spark, folder))
