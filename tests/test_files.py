import csv
import datetime as dt
import glob
import os
import re
from decimal import Decimal, InvalidOperation

import pytest

from basketry.plans import files
from basketry.schemas import FACT_SCHEMA, RAW_COLUMNS
from basketry.session import new_work_dir
from basketry.sources import csv_files
from basketry.sources.tables import csv_lines
from tests.oracle import assert_same, duck, rows_of_spark

CASES = [
    (files.export_csv_single_file, files.EXPORT_CSV_SINGLE_FILE_SQL),
    (files.export_facts_to_raw, files.EXPORT_FACTS_TO_RAW_SQL),
    (files.exported_csv_sql_scan, files.EXPORTED_CSV_SQL_SCAN_SQL),
    (files.load_daily_partition, files.LOAD_DAILY_PARTITION_SQL),
    (files.lake_report_export, files.LAKE_REPORT_EXPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_dir, odd_dir, job, sql, which):
    folder = small_dir if which == "small" else odd_dir
    assert_same(job(spark, folder), duck(folder), sql)


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_single_file_sink_writes_one_file_and_replaces(spark):
    rows = spark.createDataFrame([(1, "a"), (2, None), (3, "")], "id long, t string").repartition(3)
    path = new_work_dir(spark, "sink")
    csv_files.csv_sink_overwrite(rows, path, num_files=1)
    csv_files.csv_sink_overwrite(rows.where("id > 1"), path, num_files=1)
    data = glob.glob(os.path.join(_local(path), "*.csv"))
    assert len(data) == 1
    with open(data[0], encoding="utf-8") as fh:
        assert fh.readline().strip() == "id,t"
    back = csv_files.csv_scan(spark, path, rows.schema)
    assert sorted(back.collect(), key=lambda r: r.id) == [(2, None), (3, "")]


@pytest.mark.parametrize("review", ['good, "really" ', "good\nbut late", "good\rbut late"])
def test_single_file_is_read_by_several_tasks_unless_a_text_breaks_lines(spark, tmp_path, review):
    # Made-up purchases for the test.
    at = dt.datetime(2024, 1, 2, 3, 4, 5, 678901)
    price = Decimal("2.50")
    rows = [(i, 1, dt.date(2024, 1, 1), 1, price, price, None, text, "toys", at) for i in range(500) for text in (review, "", None)]
    facts = spark.createDataFrame(rows, FACT_SCHEMA)
    facts.write.parquet(f"{tmp_path}/purchase_facts.parquet")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        back = files.export_csv_single_file(spark, str(tmp_path))
        assert len(back.inputFiles()) == 1
        assert (back.rdd.getNumPartitions() > 1) == ("\n" not in review and "\r" not in review)
        assert back.exceptAll(facts).isEmpty() and facts.exceptAll(back).isEmpty()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_relanding_a_day_spares_other_days(spark):
    schema = "run_date date, " + ", ".join(
        f"{c} {t}" for c, t in zip(RAW_COLUMNS, ["long", "long", "string", "long"] + ["decimal(38,2)"] * 3 + ["string"])
    )
    d1, d2 = dt.date(2022, 1, 1), dt.date(2022, 1, 2)
    # Made-up raw lines for the test, with padding, quotes and an empty review.
    day_rows = [
        (d1, 1, 1, "01-01-2022", 1, Decimal("1.00"), Decimal("1.00"), Decimal("5.00"), '  "quoted", padded '),
        (d1, 2, 2, None, 1, None, None, None, ""),
        (d2, 3, 3, "01-02-2022", 2, Decimal("2.50"), Decimal("5.00"), Decimal("1.00"), "très bien"),
    ]
    root = new_work_dir(spark, "landing")
    csv_files.land_daily_partition(spark.createDataFrame(day_rows, schema), root)
    csv_files.land_daily_partition(spark.createDataFrame(day_rows[2:], schema).where("false"), root)
    relanded = [(d2, 4, 4, "01-02-2022", 1, Decimal("3.00"), Decimal("3.00"), None, None)]
    csv_files.land_daily_partition(spark.createDataFrame(relanded, schema), root)
    back = csv_files.read_landing(spark, root).select("run_date", *RAW_COLUMNS)
    got = sorted(tuple(r) for r in back.collect())
    assert got == sorted(day_rows[:2] + relanded)
    one_day = csv_files.load_daily_partition(spark, root, "2022-01-01")
    assert one_day.count() == 2
    with pytest.raises(FileNotFoundError):
        csv_files.load_daily_partition(spark, root, "2022-01-05")


# ---- brute-force CSV text parsing, line by line in Python ------------------

_NAMES = {
    "customerid": "customer_id",
    "productid": "product_id",
    "purchasedate": "purchase_date",
    "quantity": "quantity",
    "productprice": "product_price",
    "totalprice": "total_price",
    "rating": "rating",
    "review": "review",
}


def _parse_by_hand(pdf):
    out = []
    for path, group in pdf.groupby("file_path"):
        group = group.sort_values("line_no")
        head = group[group.line_no == 1]
        if head.empty:
            continue
        text = head.line.iloc[0].lstrip("\ufeff")
        text = text[:-1] if text.endswith("\r") else text
        names = [re.sub("[ _]", "", n.strip().lower()) for n in next(csv.reader([text]))]
        if any(names.count(n) != 1 for n in _NAMES):
            continue
        pos = {col: names.index(n) for n, col in _NAMES.items()}
        for _, row in group[group.line_no > 1].iterrows():
            line = row.line[:-1] if row.line.endswith("\r") else row.line
            if line.strip() == "":
                continue
            fields = next(csv.reader([line]))
            if len(fields) != len(names):
                continue
            vals = {c: (fields[i] if fields[i] != "" else None) for c, i in pos.items()}
            ok = True
            typed = {}
            for c in ("customer_id", "product_id", "quantity"):
                v = vals[c]
                if v is not None:
                    if not re.fullmatch(r"[+-]?[0-9]+", v.strip()):
                        ok = False
                    else:
                        typed[c] = int(v.strip())
                else:
                    typed[c] = None
            for c in ("product_price", "total_price", "rating"):
                v = vals[c]
                if v is not None:
                    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", v.strip()):
                        ok = False
                    else:
                        try:
                            typed[c] = Decimal(v.strip()).quantize(Decimal("0.01"))
                        except InvalidOperation:
                            ok = False
                else:
                    typed[c] = None
            if not ok:
                continue
            out.append((path, int(row.line_no), typed["customer_id"], typed["product_id"], vals["purchase_date"],
                        typed["quantity"], typed["product_price"], typed["total_price"], typed["rating"], vals["review"]))
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_csv_landing_validation_matches_hand_parser(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    got = rows_of_spark(files.csv_landing_validation(spark, folder))
    want = sorted(
        [tuple(str(v) if isinstance(v, Decimal) else v for v in r) for r in _parse_by_hand(csv_lines(spark, folder).toPandas())],
        key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r),
    )
    assert len(got) == len(want)
    assert got == want
