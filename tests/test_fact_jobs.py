"""Jobs on the stored fact table, on rows written by hand; all rows are made up."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from basketry.operators import merge, reports
from basketry.plans import facts as fact_jobs
from basketry.plans import files, loads, sql_steps
from basketry.schemas import FACT_SCHEMA, LINE_SCHEMA
from basketry.session import new_work_dir
from basketry.sources import csv_files
from tests.oracle import assert_same, duck, rows_of_spark

DAY = dt.date(2024, 3, 1)
OLD, NEW = dt.datetime(2023, 1, 1), dt.datetime(2023, 2, 1)


def fact(customer, product=1, day=DAY, price=1, rating=None, review=None, category="Mobile phones", at=OLD, quantity=1):
    money = [None if x is None else Decimal(x) for x in (None, price, rating)]
    return (customer, product, day, quantity, *money, review, category, at)


def table(spark, rows):
    return spark.createDataFrame(rows, FACT_SCHEMA)


SQL_CASES = [
    (loads.report_changes_after_load, loads.REPORT_CHANGES_AFTER_LOAD_SQL),
    (loads.repair_fact_keys, loads.REPAIR_FACT_KEYS_SQL),
    (loads.truncate_report_tables, loads.TRUNCATE_REPORT_TABLES_SQL),
    (sql_steps.sql_step_chain, sql_steps.SQL_STEP_CHAIN_SQL),
    (fact_jobs.sort_by_purchase_date, fact_jobs.SORT_BY_PURCHASE_DATE_SQL),
    (fact_jobs.review_word_ratings, fact_jobs.REVIEW_WORD_RATINGS_SQL),
    (files.lake_refresh, files.LAKE_REFRESH_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_dir, odd_dir, job, sql, which):
    folder = small_dir if which == "small" else odd_dir
    assert_same(job(spark, folder), duck(folder), sql)


def test_sales_changes(spark):
    stored = [
        fact(1, price=10),
        fact(1, price=10),
        fact(2, price=5, day=None, category=None),
        fact(3, price=None),
        fact(4, price=7, category="Clothing"),
        fact(None, price=100),
        fact(5, price=1),
    ]
    winners = [
        fact(1, price=3, category="Beauty"),  # overwrites both stored rows
        fact(2, price=5, day=None, category=None),  # the same again: no change
        fact(3, price=2),  # a missing price arrives
        fact(4, price=7, category="Clothing", review="new text"),  # nothing that counts
        fact(8, price=None, category="Yard Games"),  # a new customer without a price
        fact(None, price=9),  # no customer, so it matches none
    ]
    found = {tuple(r) for r in reports.sales_changes(table(spark, stored), table(spark, winners)).collect()}
    money = Decimal("0.00")
    assert found == {
        ("Mobile phones", DAY, 5, 4, Decimal("121.00"), Decimal("112.00")),
        ("Beauty", DAY, 0, 2, money, Decimal("6.00")),
        ("Yard Games", DAY, 0, 1, money, money),
    }


KEYS = [
    fact(1, at=OLD, review="z"),
    fact(1, at=NEW, review=None),
    fact(1, at=NEW, review=""),
    fact(1, at=NEW, review="é"),
    fact(1, at=NEW, review="z"),
    fact(1, at=None, review="zz"),
    fact(2, day=None, at=NEW),
    fact(2, day=dt.date(1999, 1, 1), at=NEW),
    fact(3),
    fact(3),
    fact(3),
    fact(4),
    fact(None),
    fact(None),
]


def test_one_row_per_customer_stays(spark):
    kept, surplus = merge.split_repeated_keys(table(spark, KEYS))
    expected = [KEYS[3], KEYS[7], fact(3), fact(4), fact(None), fact(None)]
    assert rows_of_spark(kept) == rows_of_spark(table(spark, expected))
    assert rows_of_spark(kept.unionAll(surplus)) == rows_of_spark(table(spark, KEYS))


def test_key_repair_files_surplus_rows_once(spark):
    db = loads.open_warehouse(spark, table(spark, KEYS), buckets=2)
    first = rows_of_spark(loads.repair_keys(spark, db))
    surplus = spark.table(f"{db}.surplus_transactions").drop("taken_from")
    assert len(first) == 6 and surplus.count() == 8
    assert rows_of_spark(loads.repair_keys(spark, db)) == first
    spark.catalog.refreshTable(f"{db}.surplus_transactions")
    both = spark.table(f"{db}.transactions").unionAll(spark.table(f"{db}.surplus_transactions").drop("taken_from"))
    assert rows_of_spark(both) == rows_of_spark(table(spark, KEYS))


def test_emptied_report_tables_take_new_rows(spark):
    db = loads.open_warehouse(spark, table(spark, KEYS), buckets=2)
    loads.rebuild_reports(spark, db)
    types = {name: spark.table(f"{db}.{name}").schema for name in loads.REPORT_TABLES}
    assert {r.name: (r.rows_before, r.rows_after) for r in loads.truncate_reports(spark, db).collect()} == {
        "sales_per_product": (3, 0),
        "review_ratings": (1, 0),
        "rolling_avg_rating_per_product": (14, 0),
    }
    assert {name: spark.table(f"{db}.{name}").schema for name in loads.REPORT_TABLES} == types
    loads.rebuild_reports(spark, db)
    assert spark.table(f"{db}.sales_per_product").count() == 3


def test_rows_come_in_date_order_across_partitions(spark):
    days = [None, *(DAY + dt.timedelta(days=i * 37 % 101) for i in range(101))]
    rows = [fact(i, day=days[i % 102], rating=i % 5 + 1) for i in range(2000)]
    ordered = reports.sort_by_purchase_date(reports.rolling_avg_rating(table(spark, rows)), then=["rating"])
    with_part = ordered.select("purchase_date", F.spark_partition_id().alias("part")).collect()
    found = [r.purchase_date for r in with_part]
    assert found == sorted(found, key=lambda day: day or dt.date.max) and len(found) == 2000


def test_word_ratings(spark):
    reviews = [
        ("Good good GOOD", 5),
        ("good,bad", 2),
        ("it's über-gut 2day", 4),
        ("ÜBER 👍", 1),
        ("", 3),
        ("good", None),
        (None, 5),
        ("éa", 3),
    ]
    rows = spark.createDataFrame(reviews, "review string, rating int").withColumn("rating", F.col("rating").cast("decimal(38,2)"))
    found = {r.word: (r.reviews, r.avg_rating) for r in reports.word_ratings(rows).collect()}
    assert found == {
        "good": (2, 3.5),
        "bad": (1, 2.0),
        "it": (1, 4.0),
        "s": (1, 4.0),
        "über": (2, 2.5),
        "gut": (1, 4.0),
        "day": (1, 4.0),
        "e": (1, 3.0),
        "a": (1, 3.0),
    }


def lines(spark, *dates):
    rows = [("f", i, DAY, 1, 1, date, 20 + i % 2, None, None, None, None) for i, date in enumerate(dates)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_sql_steps(spark):
    rows = lines(spark, "01-02-2024", None, "01-02-2024", " 01-02-2024 ", "2024-01-02")
    before = {t.name for t in spark.catalog.listTables()}
    as_of = dt.datetime(2024, 5, 5, tzinfo=dt.timezone.utc)
    steps = {"large": "SELECT * FROM {input_table} WHERE quantity > 20", **sql_steps.LOAD_STEPS, "count": "SELECT count(*) AS n FROM {input_table}"}
    found = sql_steps.run_load_steps(rows, as_of).collect()
    # Equal rows go in the first step, rows that only the dates make equal stay.
    assert sorted(str(r.purchase_date) for r in found) == ["2024-01-02", "2024-01-02", "None", "None"]
    assert {(r.product_category, r.quantity) for r in found} == {("Mobile phones", 20), ("Mobile phones", 21)}
    assert sql_steps.run_load_steps(rows, as_of, steps).first().n == 2
    assert {t.name for t in spark.catalog.listTables()} == before
    with pytest.raises(AnalysisException) as error:
        sql_steps.run_load_steps(rows, as_of, {**sql_steps.LOAD_STEPS, "broken": "SELECT nothing FROM {input_table}"})
    assert "broken" in error.value.__notes__[0]


def test_lake_refresh_replaces_every_folder(spark):
    root = new_work_dir(spark, "lake-test")
    first = [fact(i, product=i % 3, price=i, rating=i % 5, review='say "hi",\nthere') for i in range(20)]
    assert files.refresh_lake(table(spark, first), root).count() == 3
    second = [fact(1, product=1, price=None, rating=None), fact(1, product=1, price=None, rating=None), fact(2, product=2, price="2.50", rating=4, day=None)]
    found = {tuple(r) for r in files.refresh_lake(table(spark, second), root).collect()}
    assert found == {("Mobile phones", None, 2, None, 2), ("Game consoles", 2.5, 0, Decimal("4.00"), 1)}
    details = csv_files.csv_scan(spark, f"{root}/transactions", FACT_SCHEMA)
    assert rows_of_spark(details.select("customer_id", "purchase_date")) == rows_of_spark(
        table(spark, second).select("customer_id", "purchase_date")
    )


def test_a_day_landed_again_without_rows_is_empty(spark):
    root = new_work_dir(spark, "landing-test")
    rows = lines(spark, "01-02-2024").unionAll(lines(spark, "x").withColumn("run_date", F.lit(dt.date(2024, 3, 2))))
    csv_files.land_daily_partition(rows, root)
    csv_files.land_daily_partition(rows.limit(0), root, days=[DAY])
    assert csv_files.load_daily_partition(spark, root, "2024-03-01").count() == 0
    assert [r.purchase_date for r in csv_files.read_landing(spark, root).collect()] == ["x"]


def test_a_day_loaded_again_without_bad_lines_has_no_quarantine(spark):
    db = loads.open_warehouse(spark, table(spark, KEYS), buckets=2)
    as_of = dt.datetime(2024, 5, 5)
    loads.daily_load(spark, db, lines(spark, "01-02-2024", "nonsense"), DAY, as_of)
    assert loads.read_quarantine(spark, db).count() == 1
    loads.daily_load(spark, db, lines(spark, "01-02-2024"), DAY, as_of)
    assert loads.read_quarantine(spark, db).count() == 0
