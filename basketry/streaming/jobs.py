"""Streaming reports over landed lines.

Each job takes the landing root and an output root; the checkpoint lives at
``out/checkpoint`` and results at ``out/changes`` (aggregates) or
``out/rows`` (deduplicated lines).  Calling a job again with the same output
root resumes it: files already processed are skipped and state is restored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions import MONTH_FIRST, NEGATIVE_WORD, POSITIVE_WORD, mentions, parse_date_text, product_category
from basketry.schemas import MONEY, RAW_COLUMNS
from basketry.streaming.landed import (
    LANDED_LINE_SCHEMA,
    changelog_writer,
    landed_lines_stream,
    latest_per_key,
    read_or_empty,
    run_available,
    use_rocksdb_state,
)


def _valid_purchase_rows(stream: DataFrame) -> DataFrame:
    return stream.where(F.col("product_id").isNotNull()).withColumn(
        "purchase_day", parse_date_text("purchase_date", MONTH_FIRST)
    ).where(F.col("purchase_day").isNotNull())


SENTIMENT_SCHEMA = T.StructType(
    [
        T.StructField("product_category", T.StringType()),
        T.StructField("total_orders", T.LongType()),
        T.StructField("total_reviews", T.LongType()),
        T.StructField("total_positive_reviews", T.LongType()),
        T.StructField("total_negative_reviews", T.LongType()),
    ]
)


def category_sentiment(spark: SparkSession, landing_root: str, out_root: str, files_per_trigger: int = 64) -> DataFrame:
    """Review-ratings counts per category kept current as files land; rows
    without a product id are ignored, repeats count.  State is one row per
    category."""
    stream = landed_lines_stream(spark, landing_root, files_per_trigger).where(F.col("product_id").isNotNull())
    counts = stream.groupBy(product_category("product_id").alias("product_category")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count("review").alias("total_reviews"),
        F.count_if(mentions("review", POSITIVE_WORD)).alias("total_positive_reviews"),
        F.count_if(mentions("review", NEGATIVE_WORD)).alias("total_negative_reviews"),
    )
    run_available(counts.writeStream.outputMode("update").foreachBatch(changelog_writer(f"{out_root}/changes")),
                  f"{out_root}/checkpoint")
    return latest_per_key(spark, f"{out_root}/changes", ["product_category"], SENTIMENT_SCHEMA)


DAILY_REVENUE_SCHEMA = T.StructType(
    [
        T.StructField("product_category", T.StringType()),
        T.StructField("purchase_date", T.DateType()),
        T.StructField("purchases", T.LongType()),
        T.StructField("revenue", MONEY),
    ]
)


def daily_revenue(spark: SparkSession, landing_root: str, out_root: str, files_per_trigger: int = 64) -> DataFrame:
    """Per-category daily revenue kept current as files land; late rows
    update past days, and a line whose eight raw values arrived before is
    ignored.

    Distinct lines are found with a streaming aggregate keyed by the raw
    values: it is partially aggregated before the shuffle, so a value set
    re-sent a million times moves as one row per task, and it marks the
    micro-batch in which each value set was first seen.  Each batch writes
    the revenue of its new lines as increments per (category, day) to its
    own folder (a replay rewrites that folder); the result adds them up.
    """
    use_rocksdb_state(spark)
    rows = _valid_purchase_rows(landed_lines_stream(spark, landing_root, files_per_trigger)).withColumn(
        "_batch_ts", F.current_timestamp()
    )
    seen = rows.groupBy(*RAW_COLUMNS).agg(
        F.max("purchase_day").alias("purchase_day"),
        F.min("_batch_ts").alias("_first_seen"),
        F.max("_batch_ts").alias("_last_seen"),
    )
    out = f"{out_root}/increments"

    def write_increments(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("_first_seen") == F.col("_last_seen"))
        increments = new.groupBy(
            product_category("product_id").alias("product_category"), F.col("purchase_day").alias("purchase_date")
        ).agg(F.count(F.lit(1)).alias("purchases"), F.sum("total_price").cast("decimal(38,2)").alias("revenue"))
        increments.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    run_available(seen.writeStream.outputMode("update").foreachBatch(write_increments), f"{out_root}/checkpoint")
    schema = T.StructType([*DAILY_REVENUE_SCHEMA.fields, T.StructField("batch_id", T.LongType())])
    return (
        read_or_empty(spark, out, schema)
        .groupBy("product_category", "purchase_date")
        .agg(
            F.sum("purchases").cast("bigint").alias("purchases"),
            F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        )
    )


WEEKLY_REVENUE_SCHEMA = T.StructType(
    [
        T.StructField("week_start", T.DateType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("purchases", T.LongType()),
        T.StructField("revenue", MONEY),
    ]
)


def weekly_revenue(spark: SparkSession, landing_root: str, out_root: str, max_late_days: int = 28,
                   files_per_trigger: int = 64) -> DataFrame:
    """Weekly (Monday-start) revenue per category, counting only rows dated
    within ``max_late_days`` before their landing day (and not after it).

    Event times are the purchase days' midnights in UTC and week starts are
    read back the same way, so results do not depend on the session time
    zone.  The event-time watermark trails the newest purchase day by the same
    ``max_late_days``, so a week's state is dropped once no countable row
    can reach it any more; state stays bounded by a few weeks.
    """
    rows = _valid_purchase_rows(landed_lines_stream(spark, landing_root, files_per_trigger))
    timely = rows.where(
        (F.col("purchase_day") <= F.col("run_date"))
        & (F.col("purchase_day") >= F.date_sub(F.col("run_date"), max_late_days))
    ).withColumn("event_time", F.timestamp_seconds(F.unix_date("purchase_day").cast("bigint") * 86400))
    weekly = (
        timely.withWatermark("event_time", f"{max_late_days} days")
        .groupBy(
            F.window("event_time", "7 days", "7 days", "4 days").alias("week"),
            product_category("product_id").alias("product_category"),
        )
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("total_price").cast("decimal(38,2)").alias("revenue"))
        .select(
            F.date_from_unix_date(F.floor(F.unix_seconds(F.col("week.start")) / 86400).cast("int")).alias("week_start"),
            "product_category",
            "purchases",
            "revenue",
        )
    )
    run_available(weekly.writeStream.outputMode("update").foreachBatch(changelog_writer(f"{out_root}/changes")),
                  f"{out_root}/checkpoint")
    return latest_per_key(spark, f"{out_root}/changes", ["week_start", "product_category"], WEEKLY_REVENUE_SCHEMA)


def dedup_lines(spark: SparkSession, landing_root: str, out_root: str, files_per_trigger: int = 64) -> DataFrame:
    """Pass each distinct raw line on once, as its first arrival: the
    smallest (run_date, source_file, line_no) among its copies.

    The state keeps, per distinct value set, its first arrival and the
    timestamps of the first and latest micro-batch that saw it.  A value
    set is new in a batch exactly when both timestamps are that batch's, so
    only those rows are written -- each once, however often copies are
    re-sent.  Batch timestamps are stored in the checkpoint, so a replayed
    batch writes the same rows to the same folder.
    """
    use_rocksdb_state(spark)
    stream = landed_lines_stream(spark, landing_root, files_per_trigger).withColumn("_batch_ts", F.current_timestamp())
    firsts = stream.groupBy(*RAW_COLUMNS).agg(
        F.min(F.struct("run_date", "source_file", "line_no")).alias("first"),
        F.min("_batch_ts").alias("_first_seen"),
        F.max("_batch_ts").alias("_last_seen"),
    )

    out = f"{out_root}/rows"

    def write_new(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("_first_seen") == F.col("_last_seen")).select(
            "first.source_file", "first.line_no", "first.run_date", *RAW_COLUMNS
        )
        new.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    run_available(firsts.writeStream.outputMode("update").foreachBatch(write_new), f"{out_root}/checkpoint")
    schema = T.StructType(
        [LANDED_LINE_SCHEMA["source_file"], LANDED_LINE_SCHEMA["line_no"], LANDED_LINE_SCHEMA["run_date"],
         *[LANDED_LINE_SCHEMA[c] for c in RAW_COLUMNS], T.StructField("batch_id", T.LongType())]
    )
    return read_or_empty(spark, out, schema).drop("batch_id")
