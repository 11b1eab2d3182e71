"""Loading landed CSV uploads; all file contents are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from basketry.plans import csv_loads, landing, loads
from basketry.schemas import FACT_SCHEMA
from tests.oracle import rows_of_spark

UTC = dt.timezone.utc
HEADER = "CustomerID,ProductID,Purchase Date,Quantity,Product Price,Total Price,Rating,Review"
TURNED = "﻿REVIEW,RATING,TOTAL_PRICE,PRODUCT_PRICE,QUANTITY,PURCHASE_DATE,PRODUCT_ID,CUSTOMER_ID,extra\r"

FILES = {
    "landing/run_date=2024-01-01/upload-1.csv": [
        HEADER,
        "1,1,01-01-2024,1,2.50,2.50,4,fine",
        "2,2,01-01-2024,1,2.50,2.50,4,first",
        "2,3,01-01-2024,1,2.50,2.50,4,later line of the same file",
        ",3,01-01-2024,1,2.50,2.50,4,nobody",
        "3,,01-01-2024,1,2.50,2.50,4,no product",
        "4,4,13-40-2024,1,2.50,2.50,4,no such day",
        "5,5,01-01-2024,many,2.50,2.50,4,no number",
    ],
    "landing/run_date=2024-01-02/upload-1.csv": [TURNED, '"good, ""very""",5,3.00,1.50,2,,10,2,x\r', "bad,5,3,1,2,01-02-2024,11,6,x"],
    "landing/run_date=2024-01-02/upload-2.csv": ["customer_id,customer_id", "7,7"],
    "landing/run_date=2024-01-05/upload-1.csv": [HEADER, "1,6,01-05-2024,1,9,9,1,last"],
    "uploads/stray.csv": [HEADER, "8,1,01-01-2024,1,1,1,1,no landing day"],
}
STORED = [
    (1, 9, dt.date(2023, 5, 5), 1, None, Decimal("7.00"), None, None, "Make-up", dt.datetime(2023, 6, 1)),
    (1, 8, None, 1, None, Decimal("8.00"), None, None, "Yard Games", dt.datetime(2023, 6, 1)),
    (9, 9, None, 1, None, None, None, None, "Make-up", dt.datetime(2023, 6, 1)),
    (None, 9, None, 1, None, None, None, None, "Make-up", dt.datetime(2023, 6, 1)),
]


@pytest.fixture
def text(spark):
    lines = [(path, i + 1, line) for path, content in FILES.items() for i, line in enumerate(content)]
    return spark.createDataFrame(lines, "file_path string, line_no long, line string")


@pytest.fixture
def db(spark):
    return loads.open_warehouse(spark, spark.createDataFrame(STORED, FACT_SCHEMA), buckets=2)


def short(facts):
    return sorted(
        ((r.customer_id or 0, r.product_id, r.purchase_date, r.review, r.product_category) for r in facts.collect()), key=str
    )


def test_range_load(spark, db, text):
    as_of = dt.datetime(2024, 1, 9, tzinfo=UTC)
    facts = csv_loads.load_landed_csv(spark, db, text, dt.date(2024, 1, 1), dt.date(2024, 1, 5), as_of)
    last = (1, 6, dt.date(2024, 1, 5), "last", "Snow Sports")
    assert short(facts) == sorted(
        [
            (0, 9, None, None, "Make-up"),
            last,
            last,  # stored twice before, so still twice
            (2, 10, None, 'good, "very"', "Beauty"),
            (6, 11, dt.date(2024, 1, 2), "bad", "Others"),
            (9, 9, None, None, "Make-up"),
        ],
        key=str,
    )
    assert facts.where(F.col("updated_at") == F.lit(as_of)).count() == 4
    reasons = {(r.run_date, r.line_no, r.reason) for r in csv_loads.read_rejected(spark, db).collect()}
    first, second = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    assert {(d, n) for d, n, _ in reasons} == {(first, 5), (first, 7), (first, 8), (second, 1), (second, 2), (None, 1), (None, 2)}
    assert {r for d, _, r in reasons if d is None} == {"no landing day"}
    assert {r for d, n, r in reasons if d == first} == {"null_customer_id", "invalid_purchase_date", "bad number"}
    # The reports follow the merged table.
    assert spark.table(f"{db}.review_ratings").count() == 4


def test_range_equals_days_in_order_and_rerun_changes_nothing(spark, db, text):
    as_of = dt.datetime(2024, 1, 9, tzinfo=UTC)
    for day in (1, 2, 5):
        csv_loads.load_landed_csv(spark, db, text, dt.date(2024, 1, day), dt.date(2024, 1, day), as_of)
    one_by_one = rows_of_spark(spark.table(f"{db}.transactions"))
    other = loads.open_warehouse(spark, spark.createDataFrame(STORED, FACT_SCHEMA), buckets=2)
    for _ in range(2):
        csv_loads.load_landed_csv(spark, other, text, dt.date(2024, 1, 1), dt.date(2024, 1, 5), as_of)
        assert rows_of_spark(spark.table(f"{other}.transactions")) == one_by_one
        assert rows_of_spark(csv_loads.read_rejected(spark, other)) == rows_of_spark(csv_loads.read_rejected(spark, db))


def test_corrected_files_clear_what_was_rejected(spark, db, text):
    day, as_of = dt.date(2024, 1, 1), dt.datetime(2024, 1, 9, tzinfo=UTC)
    csv_loads.load_landed_csv(spark, db, text, day, day, as_of)
    assert csv_loads.read_rejected(spark, db).where(F.col("run_date") == F.lit(day)).count() == 3
    corrected = text.where("line_no < 5")
    csv_loads.load_landed_csv(spark, db, corrected, day, day, as_of)
    assert csv_loads.read_rejected(spark, db).where(F.col("run_date") == F.lit(day)).count() == 0


def test_range_without_files_fails(spark, db, text):
    with pytest.raises(FileNotFoundError):
        csv_loads.load_landed_csv(spark, db, text, dt.date(2024, 1, 3), dt.date(2024, 1, 4), dt.datetime(2024, 1, 9))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_whole_table_load_keeps_every_other_row(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    facts = csv_loads.landed_csv_load(spark, folder)
    before = spark.read.parquet(f"{folder}/purchase_facts.parquet")
    stamp = facts.agg(F.max("updated_at")).first()[0]
    loaded = facts.where(F.col("updated_at") == F.lit(stamp))
    untouched = before.join(loaded.select("customer_id").distinct(), "customer_id", "left_anti")
    assert facts.where(F.col("updated_at") < F.lit(stamp)).exceptAll(untouched.select(*facts.columns)).count() == 0
    assert facts.count() == untouched.count() + loaded.count()


def test_header_columns(spark, tmp_path):
    headers = {
        "a.csv": HEADER,
        "b.csv": TURNED,
        "c.csv": "customer_id,Customer ID",
        "d.csv": "",
        "e.csv": '"Product ID", rating ,"say ""hi"", all"',
    }
    rows = [(path, 1, line) for path, line in headers.items()] + [("a.csv", 2, "1,2")]
    path = str(tmp_path / "csv_lines.parquet")
    spark.createDataFrame(rows, "file_path string, line_no long, line string").write.parquet(path)
    found = {}
    for r in sorted(landing.normalize_headers(spark, str(tmp_path)).collect()):
        found.setdefault((r.file_path, r.file_usable), []).append((r.position, r.header_text, r.column_name))
    columns = ["customer_id", "product_id", "purchase_date", "quantity", "product_price", "total_price", "rating", "review"]
    assert found.keys() == {("a.csv", True), ("b.csv", True), ("c.csv", False), ("d.csv", False), ("e.csv", False)}
    assert [c for _, _, c in found["a.csv", True]] == columns
    assert [c for _, _, c in found["b.csv", True]] == [*columns[::-1], None]
    assert found["b.csv", True][0] == (1, "REVIEW", "review") and found["b.csv", True][8] == (9, "extra", None)
    assert [c for _, _, c in found["c.csv", False]] == ["customer_id", "customer_id"]
    assert found["d.csv", False] == [(1, "", None)]
    assert found["e.csv", False] == [(1, "Product ID", "product_id"), (2, " rating ", "rating"), (3, 'say "hi", all', None)]
