"""Stream source, changelog sink and runner shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.schemas import RAW_SCHEMA

# Landed lines as stored per day: where each line came from, the raw values,
# and the landing day taken from the folder name.
LANDED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        *RAW_SCHEMA.fields,
        T.StructField("run_date", T.DateType()),
    ]
)

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def landed_lines_stream(spark: SparkSession, root: str, files_per_trigger: int = 64) -> DataFrame:
    """Landed Parquet lines as a stream, oldest files first, at most
    ``files_per_trigger`` files per micro-batch."""
    return (
        spark.readStream.schema(LANDED_LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .parquet(root)
    )


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep operator state in RocksDB (off-heap, spills to local disk, and
    checkpoints incrementally) unless the session already chose a store."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, STATE_STORE)


def changelog_writer(root: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch's rows to
    ``root/batch_id=N``; a replayed batch overwrites its own folder only."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")

    return write


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet under ``path`` with ``schema``; an empty table when nothing
    has been written there yet (a stream that has seen no files)."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def latest_per_key(spark: SparkSession, root: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """The current result of a changelog: per key, the row of the latest
    batch.  NULL keys are keys like any other."""
    changes = read_or_empty(spark, root, T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())]))
    newest = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return (
        changes.withColumn("_rank", F.row_number().over(newest))
        .where(F.col("_rank") == 1)
        .drop("_rank", "batch_id")
    )


def run_available(writer, checkpoint: str) -> None:
    """Process every file available now, in as many micro-batches as the
    source limits allow, then stop; progress and state go to
    ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
