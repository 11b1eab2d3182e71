"""Header and line rules of landed CSV text, on made-up files."""

from decimal import Decimal

from pyspark.sql import functions as F

from basketry.operators import csv_text
from basketry.operators.csv_text import file_headers, parse_landed_csv, run_date_of_path

# Made-up landed files for the test.
FILES = {
    "landing/run_date=2024-01-02/a.csv": [
        "\ufeffCustomerID,ProductID,Purchase Date,Quantity,Product Price,Total Price,Rating,Review\r",
        '1,2,01-01-2024,3,1.50,4.50,5.00,"said ""good"", really"\r',
        "",
        " 7 ,2,01-01-2024, 1 ,1.5,1.5,,",
        "8,2,01-01-2024,x,1.5,1.5,,bad number",
        "9,2,01-01-2024,1,1.5",
    ],
    "landing/run_date=2024-01-03/b.csv": [
        "product_id,customer_id,purchase_date,quantity,total_price,product_price,rating,review,channel",
        "5,10,02-30-2024,1,9.99,9.99,3.00,  padded  ,web",
    ],
    "landing/run_date=2024-01-04/c.csv": [
        "CustomerID,Customer ID,ProductID,Purchase Date,Quantity,Product Price,Total Price,Rating,Review",
        "1,1,1,01-01-2024,1,1,1,1,x",
    ],
    "landing/run_date=2024-01-05/d.csv": ["customer_id,product_id,purchase_date,quantity,product_price,total_price,rating,review"],
}


def _lines(spark):
    rows = [(path, i + 1, text) for path, texts in FILES.items() for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "file_path string, line_no long, line string")


def test_headers(spark):
    got = {r.file_path: r for r in file_headers(_lines(spark)).collect()}
    a, b, c, d = (got[p] for p in FILES)
    assert (a.n_fields, a.pos_customer_id, a.pos_review, a.header_problem) == (8, 1, 8, None)
    assert (b.n_fields, b.pos_customer_id, b.pos_product_id, b.pos_total_price, b.header_problem) == (9, 2, 1, 5, None)
    assert c.header_problem == "repeated customer_id"
    assert d.header_problem is None


def test_lines(spark):
    accepted, quarantined = parse_landed_csv(_lines(spark))
    got = {(r.file_path[-5:], r.line_no): r for r in accepted.collect()}
    assert set(got) == {("a.csv", 2), ("a.csv", 4), ("b.csv", 2)}
    first = got[("a.csv", 2)]
    assert (first.customer_id, first.quantity, first.total_price, first.review) == (1, 3, Decimal("4.50"), 'said "good", really')
    padded = got[("a.csv", 4)]
    assert (padded.customer_id, padded.quantity, padded.rating, padded.review) == (7, 1, None, None)
    moved = got[("b.csv", 2)]
    assert (moved.customer_id, moved.product_id, moved.purchase_date, moved.review) == (10, 5, "02-30-2024", "  padded  ")
    reasons = {(r.file_path[-5:], r.line_no): r.reason for r in quarantined.collect()}
    assert reasons[("a.csv", 5)] == "bad number"
    assert reasons[("a.csv", 6)] == "field count"
    assert reasons[("c.csv", 1)].startswith("bad header") and reasons[("c.csv", 2)].startswith("bad header")
    assert ("a.csv", 3) not in reasons


def test_run_date_from_path(spark):
    df = spark.createDataFrame([("landing/run_date=2024-01-02/a.csv",), ("elsewhere/a.csv",)], "p string")
    got = [r[0] for r in df.select(run_date_of_path(df.p)).collect()]
    assert str(got[0]) == "2024-01-02" and got[1] is None


def test_stray_and_many_quotes(spark):
    # Made-up lines: a lone quote at the end, and twenty thousand doubled ones.
    lines = ['1,2,a 5" cup', '1,"' + '""' * 20_000 + ',x",3']
    rows = spark.createDataFrame([(x,) for x in lines], "line string")
    fields = [r[0] for r in rows.select(csv_text.split_fields(F.col("line"))).collect()]
    assert [len(f) for f in fields] == [3, 3]
