"""Loading landed CSV uploads into the warehouse.

Uploads arrive as text, some of it unusable.  A load takes every file of a range of
landing days at once: the text is parsed, the latest line per customer wins over
all days, and the winners are merged into the stored fact table in one pass.
That gives the rows that loading the days one by one would give, but rewrites
the fact table once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.operators import csv_text, merge
from basketry.plans.loads import FACTS, morning_after, open_warehouse, rebuild_reports
from basketry.session import new_work_dir
from basketry.sources import warehouse
from basketry.sources.partitions import replace_days
from basketry.sources.tables import csv_lines, purchase_facts

REJECTED_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("run_date", T.DateType()),
    ]
)


def landing_days(text: DataFrame) -> tuple[dt.date, dt.date]:
    """First and last landing day that a file path of ``text`` names."""
    day = csv_text.run_date_of_path(F.col("file_path"))
    first, last = text.select(day.alias("day")).agg(F.min("day"), F.max("day")).first()
    if first is None:
        raise FileNotFoundError("no landed file names its landing day")
    return first, last


def rejected_path(spark: SparkSession, db: str) -> str:
    return f"{warehouse.database_root(spark, db)}/rejected_uploads"


def read_rejected(spark: SparkSession, db: str) -> DataFrame:
    """Upload lines that loads of ``db`` rejected, with their reason.  The header line
    stands for a rejected file; files that name no landing day have a NULL one."""
    try:
        return spark.read.schema(REJECTED_SCHEMA).parquet(rejected_path(spark, db))
    except AnalysisException:
        return spark.createDataFrame([], REJECTED_SCHEMA)


def load_landed_csv(
    spark: SparkSession, db: str, text: DataFrame, first_day: dt.date, last_day: dt.date, as_of: dt.datetime
) -> DataFrame:
    """Load the files that landed from ``first_day`` to ``last_day`` into the warehouse
    ``db``, rebuild its reports and return the fact table.

    Raises when no file landed in the range.  Rejected files and lines are stored
    with a reason, per landing day; loading a day again replaces what it had
    rejected.  Rerunning a range gives the same tables.
    """
    dated = text.withColumn("run_date", csv_text.run_date_of_path(F.col("file_path")))
    in_range = F.col("run_date").between(F.lit(first_day), F.lit(last_day))
    chosen = dated.where(in_range)
    days = [r.run_date for r in chosen.select("run_date").distinct().collect()]
    if not days:
        raise FileNotFoundError(f"no file landed from {first_day} to {last_day}")

    # The text is parsed once; the merge and the rejected lines read the result.
    parsed_path = new_work_dir(spark, "parsed-uploads")
    csv_text.tag_landed_csv(chosen).write.parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path).withColumn("run_date", csv_text.run_date_of_path(F.col("file_path")))
    usable = parsed.where(F.col("reason").isNull()).drop("reason")
    winners, unloadable = merge.winning_rows(usable, as_of, order=("run_date", "file_path", "line_no"))

    rejected = [
        parsed.where(F.col("reason").isNotNull()),
        csv_text.bad_header_lines(chosen).withColumn("run_date", csv_text.run_date_of_path(F.col("file_path"))),
        unloadable,
        dated.where(F.col("run_date").isNull()).withColumn("reason", F.lit("no landing day")),
    ]
    stored = rejected[0].select(*REJECTED_SCHEMA.names)
    for part in rejected[1:]:
        stored = stored.unionByName(part.select(*REJECTED_SCHEMA.names))
    replace_days(stored, rejected_path(spark, db), "run_date", days)

    name = f"{db}.{FACTS}"
    warehouse.replace_table(spark, merge.merge_upsert(spark.table(name), winners), name)
    rebuild_reports(spark, db)
    return spark.table(name)


def landed_csv_load(
    spark: SparkSession,
    folder: str,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """Load landed CSV uploads, by default of all landing days, into the fact table;
    returns the fact table afterwards."""
    text = csv_lines(spark, folder)
    if first_day is None or last_day is None:
        first, last = landing_days(text)
        first_day, last_day = first_day or first, last_day or last
    db = open_warehouse(spark, purchase_facts(spark, folder))
    return load_landed_csv(spark, db, text, first_day, last_day, as_of or morning_after(last_day))
