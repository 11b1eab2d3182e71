"""Checks on landed files and the load log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions import MONTH_FIRST, is_blank, parse_date_text
from basketry.schemas import RAW_COLUMNS


def file_quality_summary(lines: DataFrame) -> DataFrame:
    """Per landed file: lines, NULL ids, invalid and missing dates, and lines
    repeating another line of the same file.

    Lines are first reduced to distinct (file, value set) with a count, so
    repeated copies collapse before the per-file step.
    """
    per_value = lines.groupBy("source_file", "run_date", *RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_c"))
    blank = is_blank("purchase_date")
    invalid = ~blank & parse_date_text("purchase_date", MONTH_FIRST).isNull()

    def weighted(cond):
        return F.sum(F.when(cond, F.col("_c")).otherwise(F.lit(0))).cast("bigint")

    return per_value.groupBy("source_file", "run_date").agg(
        F.sum("_c").cast("bigint").alias("line_count"),
        weighted(F.col("product_id").isNull()).alias("null_product_ids"),
        weighted(F.col("customer_id").isNull()).alias("null_customer_ids"),
        weighted(invalid).alias("invalid_dates"),
        weighted(blank).alias("missing_dates"),
        (F.sum("_c") - F.count(F.lit(1))).cast("bigint").alias("repeated_lines"),
    )


def late_arrival_report(lines: DataFrame, late_days: int = 7) -> DataFrame:
    """Per landing day: rows with a valid date, rows more than ``late_days``
    late, rows dated after the landing day, and the largest lag."""
    lag = F.datediff("run_date", parse_date_text("purchase_date", MONTH_FIRST))
    return lines.select("run_date", lag.alias("lag")).groupBy("run_date").agg(
        F.count("lag").alias("valid_rows"),
        F.count_if(F.col("lag") > late_days).alias("late_rows"),
        F.count_if(F.col("lag") < 0).alias("future_rows"),
        F.max("lag").cast("int").alias("max_lag_days"),
    )


def unknown_product_ids(lines: DataFrame, known=range(1, 11)) -> DataFrame:
    """Product ids outside the category list, with rows and first/last
    landing day."""
    ids = list(known)
    return (
        lines.where(F.col("product_id").isNotNull() & ~F.col("product_id").isin(*ids))
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("run_date").alias("first_run_date"),
            F.max("run_date").alias("last_run_date"),
        )
    )


def price_consistency_check(lines: DataFrame) -> DataFrame:
    """Lines whose total differs from quantity x unit price (exact decimal
    arithmetic); reported, not corrected."""
    expected = (F.col("quantity").cast("decimal(20,0)") * F.col("product_price")).cast("decimal(38,2)")
    return (
        lines.where(F.col("quantity").isNotNull() & F.col("product_price").isNotNull() & F.col("total_price").isNotNull())
        .select("source_file", "line_no", "quantity", "product_price", "total_price", expected.alias("expected_total"))
        .where(F.col("total_price") != F.col("expected_total"))
        .withColumn("difference", (F.col("total_price") - F.col("expected_total")).cast("decimal(38,2)"))
    )


def duplicate_line_report(lines: DataFrame) -> DataFrame:
    """Per landing day: lines, distinct value sets, repeats within the day,
    and value sets already landed on an earlier day.

    Lines are reduced to distinct (value set, day) first, so each value
    set's group in the window holds at most one row per landing day.
    """
    per_day = lines.groupBy(*RAW_COLUMNS, "run_date").agg(F.count(F.lit(1)).alias("_c"))
    first_day = F.min("run_date").over(Window.partitionBy(*RAW_COLUMNS))
    tagged = per_day.select("run_date", "_c", (first_day < F.col("run_date")).alias("_seen"))
    return tagged.groupBy("run_date").agg(
        F.sum("_c").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.sum("_c") - F.count(F.lit(1))).cast("bigint").alias("repeats_within_day"),
        F.count_if("_seen").alias("seen_before"),
    )


def landing_gaps(lines: DataFrame) -> DataFrame:
    """Calendar days strictly between the first and last landing day with no
    landed rows.  The calendar is bounded by the date span."""
    days = lines.select("run_date").where(F.col("run_date").isNotNull()).distinct()
    span = days.agg(F.min("run_date").alias("lo"), F.max("run_date").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("missing_date"))
    return calendar.join(days, calendar["missing_date"] == days["run_date"], "left_anti")


def load_attempts_summary(log: DataFrame) -> DataFrame:
    """Per logged file: attempts, failures, first successful load and its
    delay after the landing day's midnight (UTC), in hours."""
    first_done = F.min(F.when(F.col("status") == "done", F.col("loaded_at")))
    summary = log.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == "failed").alias("failures"),
        first_done.alias("first_done_at"),
        F.min("run_date").alias("_run_date"),
    )
    # Midnight UTC of the landing day, independent of the session time zone.
    midnight = F.unix_date(F.col("_run_date")).cast("bigint") * F.lit(86_400_000_000)
    hours = (F.unix_micros("first_done_at") - midnight).cast("double") / F.lit(3_600_000_000.0)
    return summary.select("source_file", "attempts", "failures", "first_done_at", hours.alias("hours_after_landing"))


def done_files(log: DataFrame) -> DataFrame:
    """Files with at least one successful load."""
    return log.where(F.col("status") == "done").select("source_file").distinct()


def unloaded_files(lines: DataFrame, log: DataFrame) -> DataFrame:
    """Landed files without a successful load, with their line counts."""
    files = lines.groupBy("source_file", "run_date").agg(F.count(F.lit(1)).alias("line_count"))
    return files.join(done_files(log), "source_file", "left_anti")
