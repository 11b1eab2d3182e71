"""Datasets kept in one folder per day, of which a write replaces some."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replace_days(
    rows: DataFrame,
    root: str,
    day_column: str,
    days: Iterable[dt.date] = (),
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> None:
    """Write ``rows`` below ``root``, one folder per day, replacing the folders of their
    days and of ``days``.

    A day of ``days`` without rows gets a folder without rows, so what stood there
    before is gone.  Other days keep their folders.
    """
    options = dict(options or {})
    empty = set(days)
    if empty:
        found = rows.select(day_column).where(F.col(day_column).isin(sorted(empty))).distinct()
        empty -= {r[0] for r in found.collect()}
    for day in sorted(empty):
        nothing = rows.limit(0).drop(day_column).coalesce(1)
        nothing.write.mode("overwrite").format(file_format).options(**options).save(f"{root}/{day_column}={day}")
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**options)
    writer.partitionBy(day_column).format(file_format).save(root)
