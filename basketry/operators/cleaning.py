"""Cleaning and enrichment of raw purchase rows.

All steps are plain projections, filters and one DISTINCT, so Catalyst fuses
them into one stage and pushes the NULL filter into the Parquet scan.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions import (
    DAY_FIRST,
    ISO_DATE,
    MONTH_FIRST,
    date_problem,
    is_blank,
    parse_date_text,
    product_category,
)
from basketry.schemas import RAW_COLUMNS


def _snake(name: str) -> str:
    name = name.lstrip("\ufeff").strip()
    name = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name)
    name = re.sub(r"[^0-9A-Za-z]+", "_", name)
    return name.strip("_").lower()


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename columns to lower snake case: 'CustomerID' -> 'customer_id',
    'Purchase Date' -> 'purchase_date', 'PRODUCT_ID' -> 'product_id'.

    Raises when two columns would get the same name.
    """
    names = [_snake(c) for c in df.columns]
    seen: dict[str, str] = {}
    for original, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {original!r} both normalise to {new!r}")
        seen[new] = original
    return df.toDF(*names)


def project_columns(df: DataFrame, columns: Sequence[str] = tuple(RAW_COLUMNS)) -> DataFrame:
    """Keep the named columns, in the given order."""
    return df.select(*columns)


def filter_not_null(df: DataFrame, columns: Iterable[str] = ("product_id",)) -> DataFrame:
    """Drop rows where any of ``columns`` is NULL."""
    cond: Column | None = None
    for c in columns:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.where(cond)


def filter_product_quantity(df: DataFrame, product_id: int = 1, quantity_above: int = 2) -> DataFrame:
    """Rows of one product with strictly more than ``quantity_above`` units.

    NULL product ids or quantities never pass (three-valued logic).
    """
    return df.where((F.col("product_id") == F.lit(product_id)) & (F.col("quantity") > F.lit(quantity_above)))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row duplicates removed; NULLs compare equal.

    Planned as a partial aggregate before the shuffle, so many copies of one
    row collapse on the map side and cannot skew a reducer.
    """
    return df.distinct()


def filter_invalid_data(df: DataFrame) -> DataFrame:
    """The daily load's cleaning step: the eight raw columns, rows without a
    product id dropped, whole-row duplicates removed.  Other NULLs survive."""
    return distinct_rows(filter_not_null(project_columns(df, RAW_COLUMNS), ["product_id"]))


def distinct_product_ids(df: DataFrame) -> DataFrame:
    """Distinct product ids, NULL included as one row when present."""
    return df.select("product_id").distinct()


def derive_product_category(df: DataFrame, column: str = "product_category") -> DataFrame:
    """Add (or replace) the category label derived from ``product_id``."""
    return df.withColumn(column, product_category("product_id"))


def add_audit_timestamp(df: DataFrame, as_of=None, column: str = "updated_at") -> DataFrame:
    """Add the load time: ``as_of`` when given (reruns stay identical),
    otherwise the statement's current timestamp."""
    value = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    return df.withColumn(column, value)


def parse_date_month_first(df: DataFrame, column: str = "purchase_date", on_error: str = "null") -> DataFrame:
    """Replace month-first date text (``MM-dd-yyyy``) by a date; invalid text
    becomes NULL."""
    return df.withColumn(column, parse_date_text(column, MONTH_FIRST, on_error))


def parse_date_day_first(df: DataFrame, column: str = "purchase_date", on_error: str = "null") -> DataFrame:
    """Replace day-first date text (``dd-MM-yyyy``) by a date; invalid text
    becomes NULL."""
    return df.withColumn(column, parse_date_text(column, DAY_FIRST, on_error))


def cast_to_date(df: DataFrame, column: str = "purchase_date", on_error: str = "null") -> DataFrame:
    """Read date text with no explicit format: plain ISO ``yyyy-MM-dd``
    after trimming.  Anything else becomes NULL (or fails the query with
    ``on_error="raise"``)."""
    return df.withColumn(column, parse_date_text(column, ISO_DATE, on_error))


def with_purchase_day(df: DataFrame, text_column: str = "purchase_date", out: str = "purchase_day",
                      layout: str = MONTH_FIRST) -> DataFrame:
    """Add the parsed date next to its text."""
    return df.withColumn(out, parse_date_text(text_column, layout))


def valid_purchases(lines: DataFrame) -> DataFrame:
    """Landed purchases that reports count.

    Rows with a product id whose date text is a real ``MM-dd-yyyy`` day, each
    distinct set of the eight raw values counted once.  Output: the eight raw
    columns plus ``purchase_day`` (date) and ``product_category``.

    The date is parsed before the DISTINCT and carried in the key: it is a
    function of the text, so the result is the same, and it is parsed once.
    """
    dated = with_purchase_day(filter_not_null(project_columns(lines, RAW_COLUMNS), ["product_id"]))
    return (
        dated.where(F.col("purchase_day").isNotNull())
        .distinct()
        .withColumn("product_category", product_category("product_id"))
    )


def landed_purchases(lines: DataFrame) -> DataFrame:
    """The rows of ``valid_purchases`` with ``landed``, the first landing day of their
    copies."""
    dated = with_purchase_day(filter_not_null(lines, ["product_id"])).where(F.col("purchase_day").isNotNull())
    found = dated.groupBy(*RAW_COLUMNS, "purchase_day").agg(F.min("run_date").alias("landed"))
    return found.withColumn("product_category", product_category("product_id"))


def quarantine_bad_dates(lines: DataFrame, layout: str = MONTH_FIRST) -> DataFrame:
    """Rows whose date text is non-blank and unreadable, with a reason.

    Columns: source_file, line_no, run_date, date_text, reason.
    """
    return lines.select(
        "source_file",
        "line_no",
        "run_date",
        F.col("purchase_date").alias("date_text"),
        date_problem("purchase_date", layout).alias("reason"),
    ).where(F.col("reason").isNotNull())


def split_load_rows(day_lines: DataFrame, layout: str = MONTH_FIRST) -> tuple[DataFrame, DataFrame]:
    """The daily load's source rules, as (accepted, quarantined).

    Rows without a product id are dropped.  Rows without a customer id or
    with non-blank date text that names no real day are quarantined with a
    reason.  Accepted rows carry the parsed date as ``purchase_day`` (NULL for
    blank text).
    """
    rows = filter_not_null(day_lines, ["product_id"]).withColumn("purchase_day", parse_date_text("purchase_date", layout))
    bad_date = ~is_blank("purchase_date") & F.col("purchase_day").isNull()
    reason = (
        F.when(F.col("customer_id").isNull(), F.lit("null_customer_id"))
        .when(bad_date, F.lit("invalid_purchase_date"))
    )
    tagged = rows.withColumn("reason", reason)
    accepted = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.where(F.col("reason").isNotNull()).drop("purchase_day")
    return accepted, quarantined


def latest_per_key(rows: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key: the values of the row with the greatest ``order``.

    ``max(struct(order..., values...))`` is a declarative aggregate, so it is
    computed partially before the shuffle: a hot key (one account sending a
    third of the lines) collapses on the map side.  ``order`` must be unique
    within a key for the winner to be deterministic.
    """
    packed = F.struct(*order, *[c for c in values if c not in order]).alias("w")
    return rows.groupBy(*keys).agg(F.max(packed).alias("w")).select(
        *keys, *[F.col(f"w.{c}").alias(c) for c in values]
    )
