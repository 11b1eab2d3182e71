"""Access to the stored tables of a data folder.

A data folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``:
``purchase_lines`` (landed raw lines), ``purchase_facts`` (the fact table
before the next load), ``lake_export`` (the warehouse export read by the lake
job), ``csv_lines`` (raw text of landed CSV uploads), ``loaded_files`` (the load
log) and ``rated_purchases`` (purchases with the ratings and reviews that models
learn from).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily scan one stored table; filters and projections reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def purchase_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "purchase_lines")


def purchase_facts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "purchase_facts")


def lake_export(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lake_export")


def csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "csv_lines")


def loaded_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "loaded_files")


def rated_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rated_purchases")


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table or view by bare or qualified name."""
    return spark.table(name)
