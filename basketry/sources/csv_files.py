"""Headed CSV files: landing folders, exports and SQL over exported folders.

Writes are lossless: NULL is an unquoted empty field, an empty string is
``""``, white space is never trimmed, quotes are doubled and timestamps keep
microseconds.  Reads take an explicit schema (no inference pass), treat only
unquoted empty fields as NULL and accept quoted line breaks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.schemas import RAW_COLUMNS, RAW_SCHEMA
from basketry.sources.partitions import replace_days

TIMESTAMP_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_TEXT,
    "dateFormat": "yyyy-MM-dd",
}

# On read only an unquoted empty field is NULL: the NUL sentinel never
# matches real text, so a quoted "" stays an empty string.
READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "\u0000",
    "timestampFormat": TIMESTAMP_TEXT,
    "dateFormat": "yyyy-MM-dd",
}


def csv_scan_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read headed CSV and let the reader infer column types (an extra pass
    over the data; use an explicit schema in production)."""
    return spark.read.options(**READ_OPTIONS).option("inferSchema", "true").csv(path)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType, line_breaks: bool = True) -> DataFrame:
    """Read headed CSV with a fixed schema.

    One task reads a whole file, since a value may hold line breaks.  When none does,
    ``line_breaks=False`` lets several tasks share a large file.
    """
    return spark.read.schema(schema).options(**READ_OPTIONS).option("multiLine", line_breaks).csv(path)


def has_line_breaks(df: DataFrame) -> bool:
    """Whether any text value holds a line break."""
    texts = [F.col(f"`{name}`") for name, kind in df.dtypes if kind == "string"]
    found = [F.coalesce(F.bool_or(text.contains("\n") | text.contains("\r")), F.lit(False)) for text in texts]
    return any(df.select(*found).first()) if found else False


def csv_glob_scan(spark: SparkSession, folder: str, view: str | None = None) -> DataFrame:
    """Every ``*.csv`` file of a folder, columns named by the header, all
    values as text; optionally registered as a temporary view for SQL."""
    df = spark.read.options(**READ_OPTIONS).csv(f"{folder.rstrip('/')}/*.csv")
    if view:
        df.createOrReplaceTempView(view)
    return df


def csv_sink_overwrite(df: DataFrame, path: str, num_files: int | None = 1) -> None:
    """Replace ``path`` with headed CSV.  ``num_files=1`` gives exactly one
    data file (one writer task, so keep it for small reports); ``None``
    writes one file per partition in parallel."""
    out = df if num_files is None else df.repartition(num_files)
    out.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def land_daily_partition(
    df: DataFrame, root: str, run_date_col: str = "run_date", days: Iterable[dt.date] = ()
) -> None:
    """Store raw rows as headed CSV, one folder per landing day
    (``root/run_date=YYYY-MM-DD``).

    Dynamic partition overwrite replaces exactly the days present in ``df``:
    relanding one day leaves every other day's folder untouched.  ``days`` are
    replaced as well when ``df`` has no rows of them; such a day then reads as
    empty.  Rows are clustered by day; adaptive execution splits a large day over
    several tasks and so into several files.
    """
    rows = df.select(run_date_col, *RAW_COLUMNS)
    replace_days(rows.hint("rebalance", run_date_col), root, run_date_col, days, "csv", WRITE_OPTIONS)


LANDED_SCHEMA = T.StructType([*RAW_SCHEMA.fields, T.StructField("run_date", T.DateType())])


def read_landing(spark: SparkSession, root: str) -> DataFrame:
    """All landed days with ``run_date`` taken from the folder names."""
    return csv_scan(spark, root, LANDED_SCHEMA)


def load_daily_partition(spark: SparkSession, root: str, run_date: str) -> DataFrame:
    """One landing day's raw files as a typed table.

    A day without a landed folder is an error, not an empty table: a missed
    upload must stop the load rather than look like a quiet day.
    """
    path = f"{root.rstrip('/')}/run_date={run_date}"
    try:
        return csv_scan(spark, path, RAW_SCHEMA)
    except AnalysisException as err:
        raise FileNotFoundError(f"no landed files for run_date {run_date} under {root}") from err


def day_first_text(column: str = "purchase_date") -> F.Column:
    """A date as ``dd-MM-yyyy`` text; NULL stays NULL."""
    return F.date_format(F.col(column), "dd-MM-yyyy")


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """A landed raw CSV with any of the known header spellings
    ('CustomerID', 'customer_id', 'CUSTOMER_ID', ...), typed as raw rows.

    Columns are matched by normalised header name, never by position, and
    read as text first so a reordered header cannot shift values.
    """
    from basketry.operators.cleaning import normalize_headers

    text = normalize_headers(spark.read.options(**READ_OPTIONS).csv(path))
    missing = [c for c in RAW_COLUMNS if c not in text.columns]
    if missing:
        raise ValueError(f"{path}: missing columns {missing}")
    return text.select(
        *[
            (F.trim(F.col(f.name)) if not isinstance(f.dataType, T.StringType) else F.col(f.name)).cast(f.dataType).alias(f.name)
            for f in RAW_SCHEMA.fields
        ]
    )


def export_table_to_raw(df: DataFrame, path: str, date_column: str = "purchase_date") -> None:
    """Copy a fact-shaped table to the lake's raw form: headed CSV files
    written in parallel, the date as ``dd-MM-yyyy`` text."""
    csv_sink_overwrite(df.withColumn(date_column, day_first_text(date_column)), path, num_files=None)
