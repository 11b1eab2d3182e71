"""Streaming jobs against brute force, including a stop and restart."""

import datetime as dt
import glob
import os
from decimal import Decimal

import pytest

from basketry.plans import loads
from basketry.schemas import FACT_SCHEMA
from basketry.session import new_work_dir
from basketry.streaming import ingest, jobs
from basketry.streaming.landed import LANDED_LINE_SCHEMA

D1, D2, D3 = dt.date(2023, 3, 1), dt.date(2023, 3, 2), dt.date(2023, 3, 20)


def _dec(v):
    return None if v is None else Decimal(v)


def _line(day, f, n, cust, prod, date, qty, price, total, rating, review):
    dec = _dec
    return (f"landing/run_date={day}/feed-{f}.csv", n, cust, prod, date, qty, dec(price), dec(total), dec(rating), review, day)


# Made-up landed lines: repeats within and across days, NULL ids, bad and
# late dates, a walk-in account with several lines.
LINES = [
    _line(D1, 0, 2, 7, 1, "02-28-2023", 1, "10.00", "10.00", "5.00", "good"),
    _line(D1, 0, 3, 7, 1, "02-28-2023", 1, "10.00", "10.00", "5.00", "good"),
    _line(D1, 0, 4, 8, None, "02-28-2023", 1, "3.00", "3.00", None, None),
    _line(D1, 1, 2, None, 2, "02-30-2023", 2, "4.00", "8.00", "1.00", "bad"),
    _line(D1, 1, 3, 9999999999, 5, "01-15-2023", 1, "2.00", "2.00", "3.00", "Bad GOOD"),
    _line(D2, 0, 2, 7, 1, "02-28-2023", 1, "10.00", "10.00", "5.00", "good"),
    _line(D2, 0, 3, 9999999999, 5, "03-01-2023", 3, "2.00", "6.00", None, ""),
    _line(D2, 0, 4, 11, 42, " 03-01-2023 ", 1, "9.99", None, "4.50", "ok"),
    _line(D3, 0, 2, 7, 3, "03-19-2023", 1, "50.00", "50.00", "4.00", "badge"),
    _line(D3, 0, 3, 12, 4, "", 1, "5.00", "5.00", "2.00", None),
    _line(D3, 0, 4, 9999999999, 5, "03-01-2023", 3, "2.00", "6.00", None, ""),
    _line(D3, 1, 2, 13, 6, "2023-03-19", 1, "1.00", "1.00", "1.00", "good"),
]


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def land(spark, rows, root):
    df = spark.createDataFrame(rows, LANDED_LINE_SCHEMA)
    df.repartition("run_date").write.mode("append").partitionBy("run_date").parquet(root)
    for folder in glob.glob(os.path.join(_local(root), "run_date=*")):
        day = dt.date.fromisoformat(folder.rsplit("=", 1)[1])
        stamp = dt.datetime(2000, 1, 1).timestamp() + (day - dt.date(2000, 1, 1)).days * 86400
        for f in glob.glob(os.path.join(folder, "*.parquet")):
            os.utime(f, (stamp, stamp))


def _valid_date(text):
    if text is None:
        return None
    t = text.strip(" ")
    try:
        if len(t) == 10 and t[2] == "-" and t[5] == "-":
            return dt.datetime.strptime(t, "%m-%d-%Y").date()
    except ValueError:
        return None
    return None


def _order(row):
    return tuple((x is None, str(x)) for x in row)


def _raw(row):
    return row[2:10]


def test_dedup_survives_restart(spark):
    root, out = new_work_dir(spark, "landing"), new_work_dir(spark, "dedup")
    land(spark, [r for r in LINES if r[-1] != D3], root)
    jobs.dedup_lines(spark, root, out, files_per_trigger=1)
    land(spark, [r for r in LINES if r[-1] == D3], root)
    got = sorted((tuple(r) for r in jobs.dedup_lines(spark, root, out, files_per_trigger=1).collect()), key=_order)
    first = {}
    for r in LINES:
        key = _raw(r)
        if key not in first or (r[-1], r[0], r[1]) < (first[key][-1], first[key][0], first[key][1]):
            first[key] = r
    want = sorted(((r[0], r[1], r[-1], *_raw(r)) for r in first.values()), key=_order)
    assert got == want


def test_daily_revenue_survives_restart(spark):
    root, out = new_work_dir(spark, "landing"), new_work_dir(spark, "daily")
    land(spark, [r for r in LINES if r[-1] == D1], root)
    jobs.daily_revenue(spark, root, out, files_per_trigger=1)
    land(spark, [r for r in LINES if r[-1] != D1], root)
    got = {(r.product_category, r.purchase_date): (r.purchases, r.revenue) for r in jobs.daily_revenue(spark, root, out).collect()}
    from basketry.functions.categories import PRODUCT_CATEGORIES

    want = {}
    for key in {_raw(r) for r in LINES}:
        cust, prod, text, qty, price, total, rating, review = key
        day = _valid_date(text)
        if prod is None or day is None:
            continue
        k = (PRODUCT_CATEGORIES.get(prod, "Others"), day)
        n, s = want.get(k, (0, None))
        want[k] = (n + 1, s if total is None else (total if s is None else s + total))
    assert got == want


def test_weekly_revenue_ignores_late_rows(spark):
    root, out = new_work_dir(spark, "landing"), new_work_dir(spark, "weekly")
    land(spark, LINES, root)
    got = {(r.week_start, r.product_category): (r.purchases, r.revenue) for r in jobs.weekly_revenue(spark, root, out, files_per_trigger=1).collect()}
    # 01-15-2023 lands 45 days late on D1 and is ignored; everything else counts.
    assert (dt.date(2023, 1, 9), "Clothing") not in got
    assert got[(dt.date(2023, 2, 27), "Mobile phones")] == (3, Decimal("30.00"))
    assert got[(dt.date(2023, 2, 27), "Clothing")] == (2, Decimal("12.00"))
    assert got[(dt.date(2023, 2, 27), "Others")] == (1, None)
    assert got[(dt.date(2023, 3, 13), "Household furniture")] == (1, Decimal("50.00"))


def test_incremental_ingest_equals_day_by_day_loads(spark):
    # Made-up stored facts: one matching customer, one NULL key, one other.
    facts_rows = [
        (7, 9, dt.date(2022, 5, 1), 1, Decimal("1.00"), Decimal("1.00"), None, "old", "Make-up", dt.datetime(2022, 5, 2)),
        (None, 2, None, 1, None, None, None, None, "Game consoles", dt.datetime(2022, 5, 2)),
        (55, 10, dt.date(2022, 6, 1), 2, Decimal("3.00"), Decimal("6.00"), Decimal("2.00"), "fine", "Beauty", dt.datetime(2022, 6, 2)),
    ]
    facts = spark.createDataFrame(facts_rows, FACT_SCHEMA)
    lines = spark.createDataFrame(LINES, LANDED_LINE_SCHEMA)
    as_of = dt.datetime(2023, 4, 1)

    db_seq = loads.open_warehouse(spark, facts)
    for day in (D1, D2, D3):
        loads.daily_load(spark, db_seq, lines, day, as_of)
    want = sorted((tuple(r) for r in spark.table(f"{db_seq}.transactions").collect()), key=_order)

    root, out, log_root = new_work_dir(spark, "landing"), new_work_dir(spark, "ingest"), new_work_dir(spark, "log")
    # D1's second file is already loaded, as the log says.
    done = spark.createDataFrame(
        [(LINES[3][0], D1, dt.datetime(2023, 3, 1, 6), "done")], "source_file string, run_date date, loaded_at timestamp, status string"
    )
    ingest.start_load_log(done, log_root)
    db = loads.open_warehouse(spark, facts)
    land(spark, [r for r in LINES if r[-1] == D1], root)
    ingest.incremental_ingest(spark, root, db, log_root, out, as_of, files_per_trigger=1)
    land(spark, [r for r in LINES if r[-1] != D1], root)
    got_df = ingest.incremental_ingest(spark, root, db, log_root, out, as_of, files_per_trigger=1, rebuild=loads.rebuild_reports)
    got = sorted((tuple(r) for r in got_df.collect()), key=_order)
    # The already-loaded file only held a quarantined row, so both paths agree.
    assert got == want
    logged = {r.source_file for r in ingest.read_load_log(spark, log_root).where("status = 'done'").collect()}
    assert logged == {r[0] for r in LINES}


@pytest.mark.parametrize("stop", ["replace_table", "log"])
def test_ingest_is_the_same_for_any_batch_size_and_after_a_stop(spark, monkeypatch, stop):
    as_of = dt.datetime(2023, 4, 1)
    no_log = spark.createDataFrame([], "source_file string, run_date date, loaded_at timestamp, status string")

    def state(files_per_trigger, fail=False):
        root, out, log = new_work_dir(spark, "landing"), new_work_dir(spark, "ingest"), new_work_dir(spark, "log")
        # Each line lands as a file of its own, so days are split over batches.
        for line in LINES:
            frame = spark.createDataFrame([line], LANDED_LINE_SCHEMA)
            frame.write.mode("append").partitionBy("run_date").parquet(root)
        ingest.start_load_log(no_log, log)
        db = loads.open_warehouse(spark, spark.createDataFrame([], FACT_SCHEMA))
        run = lambda: ingest.incremental_ingest(spark, root, db, log, out, as_of, files_per_trigger)
        if fail:
            with monkeypatch.context() as patch:
                if stop == "log":
                    patch.setattr(ingest.uuid, "uuid5", lambda *_: 1 / 0)
                else:
                    patch.setattr(ingest.warehouse, "replace_table", lambda *_: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    run()
        facts = sorted((tuple(r) for r in run().collect()), key=_order)
        logged = sorted(r.source_file for r in ingest.read_load_log(spark, log).collect())
        rejected = spark.read.parquet(f"{out}/quarantine").count()
        return facts, sorted(set(logged)), rejected

    assert state(1) == state(100) == state(3, fail=True)


def test_streams_over_an_empty_landing_root(spark):
    empty = new_work_dir(spark, "empty-landing")
    # A landing root with one day folder but no data files of interest yet.
    spark.createDataFrame([], LANDED_LINE_SCHEMA).write.partitionBy("run_date").parquet(empty)
    assert jobs.daily_revenue(spark, empty, new_work_dir(spark, "daily")).count() == 0
    assert jobs.dedup_lines(spark, empty, new_work_dir(spark, "dedup")).count() == 0
    assert jobs.category_sentiment(spark, empty, new_work_dir(spark, "sentiment")).count() == 0
