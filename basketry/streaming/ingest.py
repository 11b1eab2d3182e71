"""Incremental ingest: apply every landed file not yet loaded to the fact
table, surviving stops and restarts without applying a file twice.

The landed files are read as a stream (oldest first) and joined against the
load log to skip files already loaded.  Each micro-batch only stages rows, in
folders named by its id: per customer the line with the greatest
(run_date, source_file, line_no), the rejected lines and the names of its
files.  Once all files are staged, the greatest line per customer over all
batches is merged into the fact table.  So neither the size of a batch nor a
day split over two of them changes the result, and the fact table is
rewritten once per run.

Durability: the fact table is swapped in atomically, then the files are logged
as done, then the batches are marked as applied.  A run that was stopped
anywhere stages the same rows or merges the same winners again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.operators import merge
from basketry.sources import warehouse
from basketry.streaming.landed import LANDED_LINE_SCHEMA, landed_lines_stream, read_or_empty, run_available

FACTS = "transactions"

_BATCH = T.StructField("batch_id", T.LongType())
_STAGED = T.StructType([*LANDED_LINE_SCHEMA.fields, _BATCH])
_FILES = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("run_date", T.DateType()), _BATCH])
_APPLIED = T.StructType([T.StructField("last_batch", T.LongType())])


def read_load_log(spark: SparkSession, log_root: str) -> DataFrame:
    """The load log: source_file, run_date, loaded_at, status."""
    return spark.read.parquet(log_root).select("source_file", "run_date", "loaded_at", "status")


def start_load_log(log: DataFrame, log_root: str) -> None:
    """Seed a load log folder with existing log rows."""
    log.select("source_file", "run_date", "loaded_at", "status").write.mode("overwrite").parquet(
        f"{log_root}/part=seed"
    )


def incremental_ingest(
    spark: SparkSession,
    landing_root: str,
    db: str,
    log_root: str,
    out_root: str,
    as_of: dt.datetime,
    files_per_trigger: int = 64,
    rebuild=None,
) -> DataFrame:
    """Apply all landed files not logged as done to ``db.transactions``;
    returns the fact table afterwards.  ``rebuild(spark, db)`` runs after the
    last batch (the report-table rebuild)."""
    done = read_load_log(spark, log_root).where(F.col("status") == "done").select("source_file").distinct()
    pending = landed_lines_stream(spark, landing_root, files_per_trigger).join(done, "source_file", "left_anti")
    facts_name = f"{db}.{FACTS}"
    position = F.struct("run_date", "source_file", "line_no")

    def stage(batch: DataFrame, batch_id: int) -> None:
        def write(rows: DataFrame, name: str) -> None:
            rows.write.mode("overwrite").parquet(f"{out_root}/{name}/batch_id={batch_id}")

        batch = batch.select(*LANDED_LINE_SCHEMA.names).persist()
        try:
            accepted, rejected = merge.split_load_rows(batch)
            best = accepted.groupBy("customer_id").agg(F.max(position).alias("_best")).select("_best.*")
            write(batch.join(best, ["run_date", "source_file", "line_no"], "left_semi"), "winners")
            write(rejected, "quarantine")
            write(batch.select("source_file", "run_date").distinct(), "files")
        finally:
            batch.unpersist()

    run_available(pending.writeStream.foreachBatch(stage), f"{out_root}/checkpoint")

    files = read_or_empty(spark, f"{out_root}/files", _FILES)
    applied = read_or_empty(spark, f"{out_root}/applied", _APPLIED).agg(F.max("last_batch")).first()[0]
    new_files = files.where(F.col("batch_id") > (-1 if applied is None else applied))
    last = new_files.agg(F.max("batch_id")).first()[0]
    if last is not None:
        staged = read_or_empty(spark, f"{out_root}/winners", _STAGED)
        best = staged.groupBy("customer_id").agg(F.max_by(F.struct(*staged.columns), position).alias("_best"))
        fresh = best.select("_best.*").where(F.col("batch_id") > (-1 if applied is None else applied))
        winners, _ = merge.winning_rows(fresh, as_of, order=("run_date", "source_file", "line_no"))
        warehouse.replace_table(spark, merge.merge_upsert(spark.table(facts_name), winners), facts_name)
        logged = new_files.select(
            "source_file", "run_date", F.lit(as_of).cast("timestamp").alias("loaded_at"), F.lit("done").alias("status")
        )
        run = uuid.uuid5(uuid.NAMESPACE_URL, out_root).hex[:12]
        logged.write.mode("overwrite").parquet(f"{log_root}/part=ingest-{run}-{last:09d}")
        mark = spark.createDataFrame([(last,)], _APPLIED)
        mark.write.mode("overwrite").parquet(f"{out_root}/applied/mark={last}")
    if rebuild is not None:
        rebuild(spark, db)
    return spark.table(facts_name)
