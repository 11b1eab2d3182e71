import pytest

from basketry.__main__ import jobs, main
from basketry.session import new_work_dir


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    names = [line.split("  ")[0].strip() for line in capsys.readouterr().out.split("\n")]
    assert "review_ratings" in names and "stream dedup_lines" in names
    loads = {"warehouse_daily_load", "upsert_by_purchase_key", "load_daily_partition", "landed_csv_load"}
    assert set(jobs()) >= {"lake_report_export", "satisfactory_score", *loads}
    assert not set(jobs()) & {"latest_run_date", "open_warehouse", "daily_load", "refresh_lake", "landing_days"}


def test_runs_a_job_to_parquet(spark, small_dir):
    out = new_work_dir(spark, "cli")
    assert main(["satisfactory_score", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 3


def test_a_load_takes_its_day(spark, small_dir):
    out = new_work_dir(spark, "cli")
    day = spark.read.parquet(f"{small_dir}/purchase_lines.parquet").selectExpr("min(run_date)").first()[0]
    assert main(["load_daily_partition", small_dir, "--run-date", str(day), "--out", out]) == 0
    lines = spark.read.parquet(f"{small_dir}/purchase_lines.parquet")
    assert spark.read.parquet(out).count() == lines.where(f"run_date = date '{day}'").count()
    with pytest.raises(SystemExit):
        main(["satisfactory_score", small_dir, "--run-date", str(day)])
