"""The daily warehouse load and the jobs around it.

``daily_load`` is the core: one landing day's lines are cleaned, the latest
line per customer wins, and the winners are upserted into the stored fact
table, which is then swapped in atomically; the three report tables are
rebuilt from the merged table.

The ``(spark, folder)`` jobs run against a fresh warehouse under the
session's shared checkpoint folder, bootstrapped from ``purchase_facts`` (the
fact table as stored before the next load).  Unless given, the run date is
the latest landing day and ``as_of`` is midnight (UTC) after it, so reruns
give identical tables.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.categories import category_case_sql
from basketry.operators import merge, reports
from basketry.schemas import FACT_SCHEMA, LINE_SCHEMA, SALES_PER_PRODUCT_SCHEMA, ddl
from basketry.session import new_work_dir, tasks_for
from basketry.sources import warehouse
from basketry.sources.partitions import replace_days
from basketry.sources.tables import purchase_facts, purchase_lines

FACTS = "transactions"
SURPLUS = "surplus_transactions"
REPORT_TABLES = ("sales_per_product", "review_ratings", "rolling_avg_rating_per_product")
VIEWS = ("satisfactory_score", "most_popular_categories", "most_profitable_week")


def latest_run_date(lines: DataFrame) -> dt.date:
    """The latest landing day (one scalar)."""
    value = lines.agg(F.max("run_date")).first()[0]
    if value is None:
        raise ValueError("no landed lines")
    return value


def morning_after(run_date: dt.date) -> dt.datetime:
    """Midnight UTC after a landing day: the default load time (a
    zone-aware instant, so it means the same in any session time zone)."""
    return dt.datetime.combine(run_date + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)


def open_warehouse(
    spark: SparkSession, facts: DataFrame, root: str | None = None, buckets: int | None = None
) -> str:
    """A new warehouse database holding ``facts`` as its fact table, plus
    empty report tables and the views.  Returns the database name.

    Merges run in as many tasks as the fact table has ``buckets``, by default
    the session's number of shuffle partitions."""
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    db = f"basketry_{uuid.uuid4().hex[:12]}"
    root = root or new_work_dir(spark, "warehouse")
    warehouse.create_tables(spark, db, root, buckets=buckets)
    warehouse.replace_table(spark, facts, f"{db}.{FACTS}")
    warehouse.create_views(spark, db)
    return db


def _quarantine(spark: SparkSession, db: str, rows: DataFrame, run_date: dt.date) -> None:
    """Store a landing day's rejected lines; rerunning the day replaces them, also
    when it rejects none any more."""
    replace_days(rows, f"{warehouse.database_root(spark, db)}/quarantine", "run_date", [run_date])


QUARANTINE_SCHEMA = T.StructType([*LINE_SCHEMA.fields, T.StructField("reason", T.StringType())])


def read_quarantine(spark: SparkSession, db: str) -> DataFrame:
    """Lines the loads of ``db`` rejected, with their reason; empty when no
    load has rejected anything yet."""
    path = f"{warehouse.database_root(spark, db)}/quarantine"
    try:
        return spark.read.schema(QUARANTINE_SCHEMA).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], QUARANTINE_SCHEMA)


def rebuild_reports(spark: SparkSession, db: str) -> None:
    """Replace the three report tables from the stored fact table, each
    swapped in whole, and refresh the views."""
    facts = spark.table(f"{db}.{FACTS}")
    warehouse.replace_table(spark, reports.sales_per_product_date(facts), f"{db}.sales_per_product")
    warehouse.replace_table(spark, reports.review_ratings(facts), f"{db}.review_ratings")
    warehouse.replace_table(spark, reports.rolling_avg_rating(facts), f"{db}.rolling_avg_rating_per_product")
    warehouse.create_views(spark, db)


def daily_load(
    spark: SparkSession,
    db: str,
    lines: DataFrame,
    run_date: dt.date,
    as_of: dt.datetime,
    keys: Sequence[str] = ("customer_id",),
) -> DataFrame:
    """Load one landing day into the warehouse ``db`` and rebuild reports.

    Raises when the day has no landed lines.  Rerunning a day gives the same
    tables: the winners and ``as_of`` are the same, so the merge rewrites the
    same values.
    """
    day = lines.where(F.col("run_date") == F.lit(run_date))
    if day.isEmpty():
        raise FileNotFoundError(f"no landed lines for run_date {run_date}")
    null_safe = ("purchase_date",) if "purchase_date" in keys else ()
    winners, rejected = merge.winning_rows(day, as_of, keys=keys)
    _quarantine(spark, db, rejected, run_date)
    merged = merge.merge_upsert(spark.table(f"{db}.{FACTS}"), winners, keys=keys, null_safe=null_safe)
    warehouse.replace_table(spark, merged, f"{db}.{FACTS}")
    rebuild_reports(spark, db)
    return spark.table(f"{db}.{FACTS}")


def warehouse_daily_load(
    spark: SparkSession, folder: str, run_date: dt.date | None = None, as_of: dt.datetime | None = None
) -> DataFrame:
    """Load one landing day, by default the latest, upserting by customer; returns the fact
    table afterwards."""
    lines = purchase_lines(spark, folder)
    run_date = run_date or latest_run_date(lines)
    db = open_warehouse(spark, purchase_facts(spark, folder))
    return daily_load(spark, db, lines, run_date, as_of or morning_after(run_date))


def upsert_by_purchase_key(
    spark: SparkSession, folder: str, run_date: dt.date | None = None, as_of: dt.datetime | None = None
) -> DataFrame:
    """Load one landing day, by default the latest keyed by (customer, product, purchase
    date), so repeat purchases are kept; returns the fact table afterwards."""
    lines = purchase_lines(spark, folder)
    run_date = run_date or latest_run_date(lines)
    db = open_warehouse(spark, purchase_facts(spark, folder))
    return daily_load(
        spark, db, lines, run_date, as_of or morning_after(run_date), keys=("customer_id", "product_id", "purchase_date")
    )


def merge_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """What loading the latest landing day would drop, quarantine, update,
    insert and keep -- computed without writing anything."""
    lines = purchase_lines(spark, folder)
    run_date = latest_run_date(lines)
    day = lines.where(F.col("run_date") == F.lit(run_date))
    winners, rejected = merge.winning_rows(day, morning_after(run_date))
    outcomes = merge.merge_outcomes(purchase_facts(spark, folder), winners)
    dropped = day.where(F.col("product_id").isNull()).select(F.lit("dropped").alias("outcome"))
    quarantined = rejected.select(F.lit("quarantined").alias("outcome"))
    tagged = outcomes.unionByName(dropped).unionByName(quarantined)
    return tagged.agg(
        *[F.count_if(F.col("outcome") == k).alias(k) for k in ("dropped", "quarantined", "updated", "inserted", "kept")]
    )


def report_changes_after_load(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """Category days of the sales report that loading one landing day, by default the
    latest, changes.  A load by customer overwrites earlier purchases, so past
    sales can shrink."""
    lines = purchase_lines(spark, folder)
    run_date = run_date or latest_run_date(lines)
    winners, _ = merge.winning_rows(lines.where(F.col("run_date") == F.lit(run_date)), morning_after(run_date))
    return reports.sales_changes(purchase_facts(spark, folder), winners)


def withdraw_landed_day(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    """Take one landing day, by default the last but one, back out of a fact table into
    which all days were loaded, and rebuild the reports; returns the fact table."""
    lines, stored = purchase_lines(spark, folder), purchase_facts(spark, folder)
    if day is None:
        day = lines.where(F.col("run_date") < F.lit(latest_run_date(lines))).agg(F.max("run_date")).first()[0]
    if day is None or lines.where(F.col("run_date") == F.lit(day)).isEmpty():
        raise FileNotFoundError(f"no landed lines for run_date {day}")
    with tasks_for(spark, lines.count() + stored.count()):
        db = open_warehouse(spark, merge.merge_upsert(stored, merge.latest_loads(lines)))
        name = f"{db}.{FACTS}"
        warehouse.replace_table(spark, merge.withdraw_day(spark.table(name), lines, stored, day), name)
        rebuild_reports(spark, db)
    return spark.table(name)


def repair_keys(spark: SparkSession, db: str) -> DataFrame:
    """Leave one row per customer in the fact table of ``db`` and move the others to its
    table ``surplus_transactions``; returns the fact table.

    Surplus rows are filed under the copy of the fact table they came from.  A run that
    stopped before the fact table was switched files the same rows there again, so
    none is lost or stored twice.
    """
    name, surplus_name = f"{db}.{FACTS}", f"{db}.{SURPLUS}"
    kept, surplus = merge.split_repeated_keys(spark.table(name))
    version = warehouse.table_location(spark, name).rsplit("/", 1)[-1]
    root = f"{warehouse.database_root(spark, db)}/{SURPLUS}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {surplus_name} ({ddl(FACT_SCHEMA)}, taken_from string) "
        f"USING parquet PARTITIONED BY (taken_from) LOCATION '{root}'"
    )
    columns = ", ".join(FACT_SCHEMA.names)
    spark.sql(
        f"INSERT OVERWRITE {surplus_name} PARTITION (taken_from = '{version}') SELECT {columns} FROM {{surplus}}",
        surplus=surplus,
    )
    warehouse.replace_table(spark, kept, name)
    return spark.table(name)


def repair_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Leave one stored row per customer, the latest written, in the fact table, as
    merging by customer needs; returns the fact table afterwards."""
    return repair_keys(spark, open_warehouse(spark, purchase_facts(spark, folder)))


def truncate_reports(spark: SparkSession, db: str) -> DataFrame:
    """Empty the report tables of ``db``: rows before and after, and the columns that
    stay."""
    found = []
    for table in REPORT_TABLES:
        name = f"{db}.{table}"
        before = spark.table(name).count()
        warehouse.truncate_table(spark, name)
        emptied = spark.table(name)
        found.append((table, before, emptied.count(), ",".join(emptied.columns)))
    return spark.createDataFrame(found, "name string, rows_before bigint, rows_after bigint, column_names string")


def truncate_report_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Fill the three report tables from the stored fact table, then empty them; they
    keep their columns and take new rows."""
    db = open_warehouse(spark, purchase_facts(spark, folder))
    rebuild_reports(spark, db)
    return truncate_reports(spark, db)


def purchase_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each customer's latest purchase across landing days."""
    return merge.purchase_history_scd2(purchase_lines(spark, folder))


def reports_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the report tables and views from the stored fact table;
    returns each table's and view's row count as read afterwards."""
    db = open_warehouse(spark, purchase_facts(spark, folder))
    rebuild_reports(spark, db)
    counts = [
        spark.table(f"{db}.{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("name"), "row_count"
        )
        for name in (*REPORT_TABLES, *VIEWS)
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def append_report_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Store the sales report, then append the same rows once more (no
    deduplication); returns the table afterwards."""
    db = f"basketry_{uuid.uuid4().hex[:12]}"
    root = new_work_dir(spark, "reports")
    warehouse.create_tables(spark, db, root, tables={"sales_per_product": SALES_PER_PRODUCT_SCHEMA})
    name = f"{db}.sales_per_product"
    rows = reports.sales_per_product_date(purchase_facts(spark, folder))
    warehouse.replace_table(spark, rows, name)
    warehouse.append_table(spark, rows, name)
    return spark.table(name)


# ---- DuckDB statements of the same results -------------------------------

_CATEGORY = category_case_sql("product_id")
_VALID = (
    "(regexp_full_match(trim(purchase_date), '[0-9]{2}-[0-9]{2}-[0-9]{4}') "
    "AND try_strptime(trim(purchase_date), '%m-%d-%Y') IS NOT NULL)"
)
_DAY = f"CASE WHEN {_VALID} THEN CAST(try_strptime(trim(purchase_date), '%m-%d-%Y') AS DATE) END"
_ACCEPTED = f"""
  SELECT l.*, {_DAY} AS day FROM purchase_lines l
  WHERE product_id IS NOT NULL AND customer_id IS NOT NULL
    AND (coalesce(trim(purchase_date), '') = '' OR {_VALID})
"""
_FACT_COLS = "customer_id, product_id, purchase_date, quantity, product_price, total_price, rating, review, product_category, updated_at"


def _source_sql(partition_by: str) -> str:
    return f"""
rd AS (SELECT max(run_date) AS rd FROM purchase_lines),
acc AS ({_ACCEPTED}),
win AS (
  SELECT acc.* FROM acc, rd WHERE acc.run_date = rd.rd
  QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY source_file DESC, line_no DESC) = 1
),
src AS (
  SELECT customer_id, product_id, day AS purchase_date, quantity, product_price, total_price, rating, review,
         {_CATEGORY} AS product_category,
         CAST(CAST(rd.rd + INTERVAL 1 DAY AS TIMESTAMP) AS TIMESTAMPTZ) AS updated_at
  FROM win, rd
)"""


WAREHOUSE_DAILY_LOAD_SQL = f"""
WITH {_source_sql("customer_id")}
SELECT {_FACT_COLS} FROM purchase_facts
WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM src)
UNION ALL
SELECT s.customer_id, s.product_id, s.purchase_date, s.quantity, s.product_price, s.total_price, s.rating,
       s.review, s.product_category, s.updated_at
FROM purchase_facts t JOIN src s ON t.customer_id = s.customer_id
UNION ALL
SELECT {_FACT_COLS} FROM src
WHERE customer_id NOT IN (SELECT customer_id FROM purchase_facts WHERE customer_id IS NOT NULL)
"""

_PK_MATCH = "t.customer_id = s.customer_id AND t.product_id = s.product_id AND t.purchase_date IS NOT DISTINCT FROM s.purchase_date"

UPSERT_BY_PURCHASE_KEY_SQL = f"""
WITH {_source_sql("customer_id, product_id, day")}
SELECT {_FACT_COLS} FROM purchase_facts t
WHERE NOT EXISTS (SELECT 1 FROM src s WHERE {_PK_MATCH})
UNION ALL
SELECT s.customer_id, s.product_id, s.purchase_date, s.quantity, s.product_price, s.total_price, s.rating,
       s.review, s.product_category, s.updated_at
FROM purchase_facts t JOIN src s ON {_PK_MATCH}
UNION ALL
SELECT {_FACT_COLS} FROM src s
WHERE NOT EXISTS (SELECT 1 FROM purchase_facts t WHERE {_PK_MATCH})
"""

MERGE_CHANGE_SUMMARY_SQL = f"""
WITH {_source_sql("customer_id")},
day AS (SELECT l.* FROM purchase_lines l, rd WHERE l.run_date = rd.rd)
SELECT
  (SELECT count(*) FROM day WHERE product_id IS NULL) AS dropped,
  (SELECT count(*) FROM day WHERE product_id IS NOT NULL AND (customer_id IS NULL OR NOT
      (coalesce(trim(purchase_date), '') = '' OR {_VALID}))) AS quarantined,
  (SELECT count(*) FROM purchase_facts WHERE customer_id IN (SELECT customer_id FROM src)) AS updated,
  (SELECT count(*) FROM src WHERE customer_id NOT IN
      (SELECT customer_id FROM purchase_facts WHERE customer_id IS NOT NULL)) AS inserted,
  (SELECT count(*) FROM purchase_facts WHERE customer_id IS NULL
      OR customer_id NOT IN (SELECT customer_id FROM src)) AS kept
"""

PURCHASE_HISTORY_SCD2_SQL = f"""
WITH acc AS ({_ACCEPTED}),
win AS (
  SELECT * FROM acc
  QUALIFY row_number() OVER (PARTITION BY customer_id, run_date ORDER BY source_file DESC, line_no DESC) = 1
),
v AS (
  SELECT customer_id, run_date AS valid_from, product_id, day AS purchase_date, quantity, product_price,
         total_price, rating, review,
         lag(run_date) OVER w IS NULL
         OR product_id IS DISTINCT FROM lag(product_id) OVER w
         OR day IS DISTINCT FROM lag(day) OVER w
         OR quantity IS DISTINCT FROM lag(quantity) OVER w
         OR product_price IS DISTINCT FROM lag(product_price) OVER w
         OR total_price IS DISTINCT FROM lag(total_price) OVER w
         OR rating IS DISTINCT FROM lag(rating) OVER w
         OR review IS DISTINCT FROM lag(review) OVER w AS opens
  FROM win WINDOW w AS (PARTITION BY customer_id ORDER BY run_date)
),
o AS (
  SELECT customer_id, valid_from, product_id, purchase_date, quantity, product_price, total_price, rating, review,
         {_CATEGORY} AS product_category,
         lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to
  FROM v WHERE opens
)
SELECT *, valid_to IS NULL AS is_current FROM o
"""

REPORT_CHANGES_AFTER_LOAD_SQL = f"""
WITH after_load AS ({WAREHOUSE_DAILY_LOAD_SQL}),
before AS (
  SELECT product_category, purchase_date, count(*) AS orders, coalesce(sum(total_price), 0) AS sales
  FROM purchase_facts GROUP BY ALL
),
after AS (
  SELECT product_category, purchase_date, count(*) AS orders, coalesce(sum(total_price), 0) AS sales
  FROM after_load GROUP BY ALL
)
SELECT coalesce(b.product_category, a.product_category) AS product_category,
       coalesce(b.purchase_date, a.purchase_date) AS purchase_date,
       coalesce(b.orders, 0) AS orders_before, coalesce(a.orders, 0) AS orders_after,
       CAST(coalesce(b.sales, 0) AS DECIMAL(38,2)) AS sales_before,
       CAST(coalesce(a.sales, 0) AS DECIMAL(38,2)) AS sales_after
FROM before b FULL JOIN after a
  ON b.product_category IS NOT DISTINCT FROM a.product_category AND b.purchase_date IS NOT DISTINCT FROM a.purchase_date
WHERE coalesce(b.orders, 0) <> coalesce(a.orders, 0) OR coalesce(b.sales, 0) <> coalesce(a.sales, 0)
"""

WITHDRAW_LANDED_DAY_SQL = f"""
WITH acc AS ({_ACCEPTED}),
days AS (SELECT DISTINCT run_date FROM purchase_lines ORDER BY 1 DESC LIMIT 2),
win AS (
  SELECT * FROM acc WHERE run_date <> (SELECT min(run_date) FROM days)
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY run_date DESC, source_file DESC, line_no DESC) = 1
),
src AS (
  SELECT customer_id, product_id, day AS purchase_date, quantity, product_price, total_price, rating, review,
         {_CATEGORY} AS product_category,
         CAST(CAST(run_date + INTERVAL 1 DAY AS TIMESTAMP) AS TIMESTAMPTZ) AS updated_at
  FROM win
)
SELECT {_FACT_COLS} FROM purchase_facts
WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM src)
UNION ALL SELECT s.* FROM purchase_facts t JOIN src s ON t.customer_id = s.customer_id
UNION ALL SELECT * FROM src WHERE customer_id NOT IN (SELECT customer_id FROM purchase_facts WHERE customer_id IS NOT NULL)
"""

REPAIR_FACT_KEYS_SQL = f"""
SELECT {_FACT_COLS} FROM purchase_facts
QUALIFY customer_id IS NULL OR row_number() OVER (
  PARTITION BY customer_id
  ORDER BY {', '.join(f'{c} DESC NULLS LAST' for c in merge.KEEP_ORDER)}
) = 1
"""

TRUNCATE_REPORT_TABLES_SQL = """
SELECT 'sales_per_product' AS name,
       (SELECT count(*) FROM (SELECT DISTINCT product_category, purchase_date FROM purchase_facts)) AS rows_before,
       0 AS rows_after, 'product_category,purchase_date,total_sales' AS column_names
UNION ALL SELECT 'review_ratings', (SELECT count(*) FROM (SELECT DISTINCT product_category FROM purchase_facts)), 0,
       'product_category,total_orders,total_reviews,total_positive_reviews,total_negative_reviews'
UNION ALL SELECT 'rolling_avg_rating_per_product', (SELECT count(*) FROM purchase_facts), 0,
       'product_category,purchase_date,rating,rolling_avg_rating'
"""

APPEND_REPORT_ROWS_SQL = """
WITH s AS (
  SELECT product_category, purchase_date, CAST(sum(total_price) AS DECIMAL(38,2)) AS total_sales
  FROM purchase_facts GROUP BY 1, 2
)
SELECT * FROM s UNION ALL SELECT * FROM s
"""

REPORTS_REBUILD_SQL = """
SELECT 'sales_per_product' AS name,
       (SELECT count(*) FROM (SELECT DISTINCT product_category, purchase_date FROM purchase_facts)) AS row_count
UNION ALL SELECT 'review_ratings', (SELECT count(DISTINCT product_category) FROM purchase_facts)
UNION ALL SELECT 'rolling_avg_rating_per_product', (SELECT count(*) FROM purchase_facts)
UNION ALL SELECT 'satisfactory_score',
       (SELECT least(3, count(*)) FROM (SELECT product_category FROM purchase_facts GROUP BY 1
                                         HAVING count(product_id) > 3))
UNION ALL SELECT 'most_popular_categories', (SELECT least(3, count(DISTINCT product_category)) FROM purchase_facts)
UNION ALL SELECT 'most_profitable_week', (SELECT least(1, count(*)) FROM purchase_facts)
"""


def daily_load_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing day, what loading every day in ascending order into the
    stored fact table drops, quarantines, updates, inserts and keeps."""
    return merge.daily_load_history(purchase_lines(spark, folder), purchase_facts(spark, folder))


DAILY_LOAD_HISTORY_SQL = f"""
WITH acc AS ({_ACCEPTED}),
keys AS (SELECT DISTINCT customer_id, run_date FROM acc),
stored AS (SELECT customer_id, count(*) AS stored_rows FROM purchase_facts WHERE customer_id IS NOT NULL GROUP BY 1),
pk AS (
  SELECT k.run_date, s.stored_rows, k.run_date = min(k.run_date) OVER (PARTITION BY k.customer_id) AS first_win
  FROM keys k LEFT JOIN stored s USING (customer_id)
),
m AS (
  SELECT run_date, count(*) AS winners,
         CAST(sum(coalesce(stored_rows, CASE WHEN first_win THEN 0 ELSE 1 END)) AS BIGINT) AS updated,
         count(*) FILTER (WHERE stored_rows IS NULL AND first_win) AS inserted
  FROM pk GROUP BY 1
),
d AS (SELECT run_date, count(*) FILTER (WHERE product_id IS NULL) AS dropped FROM purchase_lines GROUP BY 1),
q AS (
  SELECT run_date, count(*) AS quarantined FROM purchase_lines
  WHERE product_id IS NOT NULL AND (customer_id IS NULL OR NOT (coalesce(trim(purchase_date), '') = '' OR {_VALID}))
  GROUP BY 1
),
j AS (
  SELECT d.run_date, d.dropped, coalesce(q.quarantined, 0) AS quarantined, coalesce(m.winners, 0) AS winners,
         coalesce(m.updated, 0) AS updated, coalesce(m.inserted, 0) AS inserted
  FROM d LEFT JOIN q USING (run_date) LEFT JOIN m USING (run_date)
),
r AS (
  SELECT *, (SELECT count(*) FROM purchase_facts)
            + sum(inserted) OVER (ORDER BY run_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS after
  FROM j
)
SELECT run_date, dropped, quarantined, winners, CAST(updated AS BIGINT) AS updated, inserted,
       CAST(after - inserted - updated AS BIGINT) AS kept, CAST(after AS BIGINT) AS rows_after
FROM r
"""
