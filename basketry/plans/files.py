"""Jobs that write and read files: CSV exports, the landing folders and the
lake job.  Output goes to new folders under the session's shared checkpoint
folder; each job returns what it reads back, so the round trip is checked
rather than assumed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.categories import category_case_sql
from basketry.operators import cleaning, csv_text, lake
from basketry.plans.lake import AVERAGE_RATINGS_SQL
from basketry.plans.loads import latest_run_date
from basketry.schemas import FACT_SCHEMA, RAW_COLUMNS
from basketry.session import new_work_dir
from basketry.sources import csv_files
from basketry.sources.tables import csv_lines, lake_export, purchase_facts, purchase_lines


def export_csv_single_file(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact table as exactly one headed CSV file (a rewrite
    replaces the folder) and read it back with the fact table's types.

    One file means one writer task: the scan stays parallel and only the
    final write is serial (``repartition(1)``, not ``coalesce(1)``).  Several
    tasks read the file back, unless a text holds a line break.
    """
    facts = purchase_facts(spark, folder)
    path = new_work_dir(spark, "facts-csv")
    csv_files.csv_sink_overwrite(facts, path, num_files=1)
    return csv_files.csv_scan(spark, path, FACT_SCHEMA, line_breaks=csv_files.has_line_breaks(facts))


EXPORT_CSV_SINGLE_FILE_SQL = "SELECT * FROM purchase_facts"


def export_facts_to_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the fact table to the lake's raw CSV form, dates as dd-MM-yyyy
    text; written in parallel, one file per task."""
    path = new_work_dir(spark, "lake-raw")
    csv_files.export_table_to_raw(purchase_facts(spark, folder), path)
    return csv_files.csv_scan(spark, path, _raw_export_schema())


def _raw_export_schema() -> T.StructType:
    return T.StructType(
        [T.StructField(f.name, T.StringType() if f.name == "purchase_date" else f.dataType) for f in FACT_SCHEMA.fields]
    )


EXPORT_FACTS_TO_RAW_SQL = """
SELECT customer_id, product_id, strftime(purchase_date, '%d-%m-%Y') AS purchase_date, quantity, product_price,
       total_price, rating, review, product_category, updated_at
FROM purchase_facts
"""


def exported_csv_sql_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Export the average-ratings report as a headed CSV folder and query
    the folder with SQL by header names (all values as text)."""
    report = lake.average_ratings(lake.enrich_export(lake_export(spark, folder)))
    path = new_work_dir(spark, "average-ratings")
    csv_files.csv_sink_overwrite(report, path, num_files=1)
    view = f"average_ratings_{path.rsplit('-', 1)[-1]}"
    csv_files.csv_glob_scan(spark, path, view=view)
    return spark.sql(f"SELECT product_category, avg_rating, total_orders FROM {view}")


EXPORTED_CSV_SQL_SCAN_SQL = f"""
WITH r AS ({AVERAGE_RATINGS_SQL})
SELECT product_category, CAST(avg_rating AS VARCHAR) AS avg_rating, CAST(total_orders AS VARCHAR) AS total_orders
FROM r
"""


def load_daily_partition(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """One landing day's raw rows as a typed table, by default the latest
    day's; a day without landed lines is an error."""
    lines = purchase_lines(spark, folder)
    day = run_date or latest_run_date(lines)
    rows = lines.where(F.col("run_date") == F.lit(day))
    if rows.isEmpty():
        raise FileNotFoundError(f"no landed lines for run_date {day}")
    return cleaning.project_columns(rows)


LOAD_DAILY_PARTITION_SQL = f"""
SELECT {", ".join(RAW_COLUMNS)} FROM purchase_lines WHERE run_date = (SELECT max(run_date) FROM purchase_lines)
"""


LAKE_REPORTS = {
    "revenue_per_category": lake.revenue_per_category,
    "orders_per_category": lake.orders_per_category,
    "average_ratings": lake.average_ratings,
}


def write_lake(export: DataFrame, root: str) -> DataFrame:
    """Enrich a warehouse export and write it below ``root``: the detail rows as a headed
    CSV dataset (in parallel), the four category reports as one file each.  Existing
    folders are replaced.  Returns the enriched rows.

    The reports re-scan the export (only the columns each needs) instead of caching
    the whole enriched table.
    """
    enriched = lake.enrich_export(export)
    csv_files.csv_sink_overwrite(enriched, f"{root}/transactions", num_files=None)
    for name, report in LAKE_REPORTS.items():
        csv_files.csv_sink_overwrite(report(enriched), f"{root}/{name}", num_files=1)
    csv_files.csv_sink_overwrite(lake.rating_stats(export), f"{root}/rating_stats", num_files=1)
    return enriched


def lake_report_export(spark: SparkSession, folder: str) -> DataFrame:
    """The lake job: enrich the warehouse export, write its rows and reports, then read
    the detail rows back."""
    root = new_work_dir(spark, "lake")
    enriched = write_lake(lake_export(spark, folder), root)
    return csv_files.csv_scan(spark, f"{root}/transactions", enriched.schema)


# One line per category from the written report files, whose values are all text.
CATEGORY_OVERVIEW_SQL = """
SELECT product_category,
       CAST(revenue.total_revenue AS DOUBLE) AS total_revenue,
       CAST(orders.total_orders AS BIGINT) AS total_orders,
       CAST(ratings.avg_rating AS DECIMAL(38,2)) AS avg_rating,
       CAST(ratings.total_orders AS BIGINT) AS total_rows
FROM {revenue} revenue
JOIN {orders} orders USING (product_category)
JOIN {ratings} ratings USING (product_category)
"""


def refresh_lake(facts: DataFrame, root: str) -> DataFrame:
    """Export the fact table to ``root/raw``, build the lake's datasets from those files
    below ``root`` and return an overview read from the written reports.

    Each step reads the files of the step before.  A rerun replaces every folder.
    """
    spark = facts.sparkSession
    csv_files.export_table_to_raw(facts, f"{root}/raw")
    write_lake(csv_files.csv_scan(spark, f"{root}/raw", _raw_export_schema()), root)
    revenue, orders, ratings = (csv_files.csv_glob_scan(spark, f"{root}/{name}") for name in LAKE_REPORTS)
    return spark.sql(CATEGORY_OVERVIEW_SQL, revenue=revenue, orders=orders, ratings=ratings)


def lake_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the lake from the stored fact table in one run; returns revenue, orders
    and ratings per category, read from the written reports."""
    return refresh_lake(purchase_facts(spark, folder), new_work_dir(spark, "lake"))


LAKE_REFRESH_SQL = f"""
SELECT {category_case_sql("product_id")} AS product_category, CAST(sum(total_price) AS DOUBLE) AS total_revenue,
       count(purchase_date) AS total_orders,
       CAST((CAST(200 * sum(rating) AS BIGINT) + count(rating)) // (2 * count(rating)) / 100 AS DECIMAL(38,2)) AS avg_rating,
       count(*) AS total_rows
FROM purchase_facts GROUP BY 1
"""


_CATEGORY = category_case_sql("product_id")
LAKE_REPORT_EXPORT_SQL = f"""
SELECT customer_id, product_id,
       CASE WHEN regexp_full_match(trim(purchase_date), '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')
            THEN CAST(try_strptime(trim(purchase_date), '%d-%m-%Y') AS DATE) END AS purchase_date,
       quantity, product_price, total_price, rating, review, {_CATEGORY} AS product_category, updated_at
FROM lake_export
"""


def csv_landing_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Parse newly landed CSV text into typed raw rows; rejected files and
    lines go to a quarantine, accepted rows are landed by run_date."""
    text = csv_lines(spark, folder)
    root = new_work_dir(spark, "csv-landing")
    # Parse once; the quarantine, the landed rows and the result all read
    # the parsed lines back instead of parsing the text again.
    csv_text.tag_landed_csv(text).write.mode("overwrite").parquet(f"{root}/parsed")
    accepted, quarantined = csv_text.split_tagged(spark.read.parquet(f"{root}/parsed"), text)
    quarantined.write.mode("overwrite").parquet(f"{root}/quarantine")
    csv_files.land_daily_partition(
        accepted.withColumn("run_date", csv_text.run_date_of_path(F.col("file_path"))), f"{root}/landing"
    )
    return accepted

