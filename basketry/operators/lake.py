"""The lake job's enrichment and category reports over the warehouse export.

The export is read with inferred types (doubles for money and ratings) and is
not cleaned: repeats count and NULL product ids fall into 'Others'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions import DAY_FIRST, ISO_DATE, half_up_ratio, parse_date_text, product_category


def enrich_export(export: DataFrame) -> DataFrame:
    """Category re-derived from ``product_id`` (the exported label is not
    trusted) and day-first date text parsed to a date."""
    return export.withColumn("product_category", product_category("product_id")).withColumn(
        "purchase_date", parse_date_text("purchase_date", DAY_FIRST)
    )


def revenue_per_category(enriched: DataFrame) -> DataFrame:
    """Sum of total_price per category; NULL when every value is NULL.

    The doubles are summed as exact decimals and rounded once, so the result
    does not depend on the order in which partitions are added up.
    """
    exact = F.col("total_price").cast("decimal(38,10)")
    return enriched.groupBy("product_category").agg(F.sum(exact).cast("double").alias("total_revenue"))


def orders_per_category(enriched: DataFrame) -> DataFrame:
    """Rows with a readable purchase date per category; every category
    present appears, possibly with 0."""
    return enriched.groupBy("product_category").agg(F.count("purchase_date").alias("total_orders"))


def rating_stats(df: DataFrame, column: str = "rating") -> DataFrame:
    """count, mean, sample stddev, min and max of one column, as five
    (summary, value) rows; NULLs are ignored."""
    c = F.col(column).cast("double")
    one_row = df.agg(
        F.count(c).cast("double").alias("count"),
        F.try_divide(F.sum(F.col(column).cast("decimal(38,10)")).cast("double"), F.count(c).cast("double")).alias("mean"),
        F.stddev_samp(c).alias("stddev"),
        F.min(c).alias("min"),
        F.max(c).alias("max"),
    )
    return one_row.unpivot([], ["count", "mean", "stddev", "min", "max"], "summary", "value")


def average_ratings(enriched: DataFrame) -> DataFrame:
    """Per category: exact mean rating (each rating taken at two places)
    rounded half up to two places, and the row count."""
    cents = F.round(F.col("rating").cast("double") * 100).cast("bigint")
    grouped = enriched.groupBy("product_category").agg(
        F.sum(cents).alias("_cents"),
        F.count(cents).alias("_n"),
        F.count(F.lit(1)).alias("total_orders"),
    )
    mean = (half_up_ratio(F.col("_cents"), F.col("_n")).cast("decimal(38,0)") / 100).cast("decimal(38,2)")
    return grouped.select("product_category", mean.alias("avg_rating"), "total_orders")


def parse_dates_day_first(export: DataFrame) -> DataFrame:
    """customer_id, the date text, and the day-first date it names."""
    return export.select(
        "customer_id",
        F.col("purchase_date").alias("date_text"),
        parse_date_text("purchase_date", DAY_FIRST).alias("purchase_date"),
    )


def cast_purchase_date(export: DataFrame) -> DataFrame:
    """The date text and its plain ISO (yyyy-MM-dd) reading; anything else,
    day-first text included, reads as NULL instead of failing."""
    return export.select(
        F.col("purchase_date").alias("date_text"),
        parse_date_text("purchase_date", ISO_DATE).alias("purchase_date"),
    )
