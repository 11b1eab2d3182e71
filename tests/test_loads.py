import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketry.plans import loads
from basketry.session import tasks_for
from basketry.sources import warehouse
from basketry.sources.tables import purchase_facts, purchase_lines
from tests.oracle import assert_same, duck, rows_of_spark

CASES = [
    (loads.warehouse_daily_load, loads.WAREHOUSE_DAILY_LOAD_SQL),
    (loads.upsert_by_purchase_key, loads.UPSERT_BY_PURCHASE_KEY_SQL),
    (loads.merge_change_summary, loads.MERGE_CHANGE_SUMMARY_SQL),
    (loads.purchase_history_scd2, loads.PURCHASE_HISTORY_SCD2_SQL),
    (loads.append_report_rows, loads.APPEND_REPORT_ROWS_SQL),
    (loads.reports_rebuild, loads.REPORTS_REBUILD_SQL),
    (loads.daily_load_history, loads.DAILY_LOAD_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_dir, odd_dir, job, sql, which):
    folder = small_dir if which == "small" else odd_dir
    assert_same(job(spark, folder), duck(folder), sql)


def test_rerun_of_a_day_gives_the_same_table(spark, odd_dir):
    lines = purchase_lines(spark, odd_dir)
    day = loads.latest_run_date(lines)
    db = loads.open_warehouse(spark, purchase_facts(spark, odd_dir))
    first = rows_of_spark(loads.daily_load(spark, db, lines, day, loads.morning_after(day)))
    second = rows_of_spark(loads.daily_load(spark, db, lines, day, loads.morning_after(day)))
    assert first == second


def test_day_without_files_fails(spark, small_dir):
    lines = purchase_lines(spark, small_dir)
    db = loads.open_warehouse(spark, purchase_facts(spark, small_dir))
    with pytest.raises(FileNotFoundError):
        loads.daily_load(spark, db, lines, dt.date(1999, 1, 1), dt.datetime(1999, 1, 2))


def test_failed_replace_keeps_previous_rows(spark, small_dir):
    db = loads.open_warehouse(spark, purchase_facts(spark, small_dir))
    name = f"{db}.transactions"
    before = spark.table(name).count()
    broken = spark.table(name).withColumn("quantity", F.assert_true(F.lit(False)).cast("bigint"))
    with pytest.raises(Exception):
        warehouse.replace_table(spark, broken, name)
    assert spark.table(name).count() == before


def test_history_equals_running_the_loads(spark):
    from decimal import Decimal

    from basketry.operators.merge import daily_load_history
    from basketry.schemas import FACT_SCHEMA

    d1, d2, d3 = dt.date(2023, 3, 1), dt.date(2023, 3, 2), dt.date(2023, 3, 3)
    schema = (
        "source_file string, line_no long, run_date date, customer_id long, product_id long, purchase_date string, "
        "quantity long, product_price decimal(38,2), total_price decimal(38,2), rating decimal(38,2), review string"
    )

    def line(day, n, cust, prod, text):
        return (f"landing/run_date={day}/f.csv", n, day, cust, prod, text, 1, Decimal("1.00"), Decimal("1.00"), None, None)

    # Made-up lines: a stored customer twice, a new customer on two days,
    # a NULL product, a NULL customer and a bad date.
    lines = spark.createDataFrame(
        [
            line(d1, 2, 1, 1, "03-01-2023"), line(d1, 3, 50, 2, ""), line(d1, 4, 60, None, "03-01-2023"),
            line(d2, 2, 50, 3, "03-02-2023"), line(d2, 3, None, 3, "03-02-2023"), line(d2, 4, 1, 4, "02-30-2023"),
            line(d3, 2, 1, 5, "03-03-2023"), line(d3, 3, 70, 6, "03-03-2023"), line(d3, 4, 50, 7, "03-03-2023"),
        ],
        schema,
    )
    stored = [
        (1, 9, None, 1, None, None, None, None, "Make-up", dt.datetime(2022, 1, 1)),
        (1, 9, None, 1, None, None, None, None, "Make-up", dt.datetime(2022, 1, 1)),
        (None, 9, None, 1, None, None, None, None, "Make-up", dt.datetime(2022, 1, 1)),
        (2, 9, None, 1, None, None, None, None, "Make-up", dt.datetime(2022, 1, 1)),
    ]
    facts = spark.createDataFrame(stored, FACT_SCHEMA)
    got = {r.run_date: r for r in daily_load_history(lines, facts).collect()}

    db = loads.open_warehouse(spark, facts)
    before = facts.count()
    for i, day in enumerate((d1, d2, d3)):
        as_of = dt.datetime(2024, 1, 1 + i)
        table = loads.daily_load(spark, db, lines, day, as_of)
        after = table.count()
        touched = table.where(F.col("updated_at") == F.lit(as_of)).count()
        inserted = after - before
        row = got[day]
        assert (row.inserted, row.updated, row.kept, row.rows_after) == (inserted, touched - inserted, after - touched, after)
        before = after
    assert (got[d1].dropped, got[d2].quarantined) == (1, 2)


def test_quarantine_holds_the_rejected_lines(spark, odd_dir):
    lines = purchase_lines(spark, odd_dir)
    day = loads.latest_run_date(lines)
    db = loads.open_warehouse(spark, purchase_facts(spark, odd_dir))
    loads.daily_load(spark, db, lines, day, loads.morning_after(day))
    stored = loads.read_quarantine(spark, db)
    reasons = {r.reason for r in stored.select("reason").distinct().collect()}
    assert reasons <= {"null_customer_id", "invalid_purchase_date"}
    summary = loads.merge_change_summary(spark, odd_dir).first()
    assert stored.where(F.col("run_date") == F.lit(day)).count() == summary.quarantined


def test_tasks_grow_with_the_rows(spark):
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    with tasks_for(spark, 1_000_001, rows_of_a_task=10_000):
        assert spark.range(10).repartition("id").count() == 10
        assert spark.conf.get(name) == "101"
    with tasks_for(spark, 5):
        assert spark.conf.get(name) == before
    assert spark.conf.get(name) == before
