"""The warehouse: a catalog database of Parquet tables and SQL views.

Plain Parquet has no transactions, so a table is replaced by writing its new
rows to a fresh folder and then pointing the catalog at that folder with
``ALTER TABLE ... SET LOCATION``.  A failed write leaves the table on its old
folder, so readers never see it empty or half written, and views follow the
switch at once.  Old folders are left in place for readers that are still
scanning them.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.schemas import TABLE_BUCKET_COLUMNS, WAREHOUSE_TABLES, ddl

# Buckets of a bucketed table unless the caller sizes it.
DEFAULT_BUCKETS = 16


def _qualified(db: str, name: str) -> str:
    return f"{db}.{name}"


def database_root(spark: SparkSession, db: str) -> str:
    return spark.catalog.getDatabase(db).locationUri.rstrip("/")


def create_tables(spark: SparkSession, db: str, root: str, replace: bool = False,
                  tables: dict[str, T.StructType] = WAREHOUSE_TABLES,
                  buckets: int = DEFAULT_BUCKETS) -> None:
    """Create the database at ``root`` and its typed, empty tables.

    Tables listed in ``TABLE_BUCKET_COLUMNS`` are bucketed and sorted by
    their key into ``buckets`` buckets; size it so a bucket file of the full
    table is a few hundred MB.  Existing tables are kept unless ``replace``
    (then dropped and created empty again).
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{root}'")
    for name, schema in tables.items():
        if replace:
            spark.sql(f"DROP TABLE IF EXISTS {_qualified(db, name)}")
        location = f"{root.rstrip('/')}/{name}/v-{uuid.uuid4().hex[:12]}"
        keys = TABLE_BUCKET_COLUMNS.get(name)
        clustered = ""
        if keys:
            cols = ", ".join(keys)
            clustered = f" CLUSTERED BY ({cols}) SORTED BY ({cols}) INTO {buckets} BUCKETS"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_qualified(db, name)} ({ddl(schema)}) USING parquet"
            f"{clustered} LOCATION '{location}'"
        )


def bucket_spec(spark: SparkSession, name: str) -> tuple[int, list[str], list[str]] | None:
    """(buckets, bucket columns, sort columns) of a table, or None."""
    info = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    if "Num Buckets" not in info:
        return None

    def names(text: str | None) -> list[str]:
        return [c.strip().strip("`") for c in (text or "").strip("[]").split(",") if c.strip()]

    return int(info["Num Buckets"]), names(info.get("Bucket Columns")), names(info.get("Sort Columns"))


def table_location(spark: SparkSession, name: str) -> str:
    """The folder that holds a table's rows."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()
    return described.data_type.rstrip("/")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select a table's columns by name, in table order, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def replace_table(spark: SparkSession, df: DataFrame, name: str) -> str:
    """Replace all rows of table ``name`` (``db.table``) with ``df``.

    The new rows are written to a new folder first -- bucketed like the
    table when it is bucketed -- and only a complete write switches the
    table.  ``df`` may read the table itself.  Returns the new folder.
    """
    db, table = name.split(".", 1)
    schema = spark.table(name).schema
    location = f"{database_root(spark, db)}/{table}/v-{uuid.uuid4().hex[:12]}"
    rows = conform(df, schema)
    spec = bucket_spec(spark, name)
    if spec is None:
        rows.write.parquet(location)
    else:
        buckets, keys, sort_keys = spec
        staging = f"{db}.staging_{table}_{uuid.uuid4().hex[:12]}"
        writer = rows.write.format("parquet").option("path", location).bucketBy(buckets, *keys)
        if sort_keys:
            writer = writer.sortBy(*sort_keys)
        writer.saveAsTable(staging)
        # The staging entry only names the written folder; dropping it keeps the files.
        spark.sql(f"DROP TABLE {staging}")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    spark.catalog.refreshTable(name)
    return location


def truncate_table(spark: SparkSession, name: str) -> None:
    """Remove every row and keep the schema (switches to an empty folder)."""
    replace_table(spark, spark.table(name).limit(0), name)


def append_table(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Add rows without removing duplicates; values take the table's types."""
    conform(df, spark.table(name).schema).write.insertInto(name)


def create_views(spark: SparkSession, db: str) -> None:
    """The three top-k views, defined over the stored tables so that they
    follow every table switch."""
    spark.sql(
        f"""
        CREATE OR REPLACE VIEW {db}.satisfactory_score AS
        SELECT product_category, total_orders, total_reviews,
               CAST((200 * total_positive_reviews + total_orders) div (2 * total_orders) AS BIGINT)
                 AS satisfactory_score
        FROM {db}.review_ratings
        WHERE total_orders > 3
        ORDER BY satisfactory_score DESC, total_orders DESC, product_category ASC
        LIMIT 3
        """
    )
    spark.sql(
        f"""
        CREATE OR REPLACE VIEW {db}.most_popular_categories AS
        SELECT product_category, count(*) AS total_orders
        FROM {db}.transactions
        GROUP BY product_category
        ORDER BY total_orders DESC, product_category ASC NULLS LAST
        LIMIT 3
        """
    )
    spark.sql(
        f"""
        CREATE OR REPLACE VIEW {db}.most_profitable_week AS
        SELECT CAST(weekofyear(purchase_date) AS BIGINT) AS week_number,
               count(*) AS total_purchases,
               CAST(sum(total_price) AS DECIMAL(38,2)) AS total_price
        FROM {db}.transactions
        GROUP BY 1
        ORDER BY total_price DESC NULLS LAST, week_number ASC NULLS LAST
        LIMIT 1
        """
    )


def sql_over_view(df: DataFrame, name: str, query: str) -> DataFrame:
    """Run SQL that reads ``df`` by ``name``.  The name exists only while the query
    is analysed, so no view is left behind."""
    df.createOrReplaceTempView(name)
    try:
        return df.sparkSession.sql(query)
    finally:
        df.sparkSession.catalog.dropTempView(name)


def sql_transform(df: DataFrame, query: str, args: Mapping[str, Any] | None = None, **tables: DataFrame) -> DataFrame:
    """A table-in, table-out SQL step: ``{input_table}`` in ``query`` names ``df``,
    other ``{name}`` references name DataFrames passed as ``tables``, and ``:name``
    stands for a value of ``args``."""
    return df.sparkSession.sql(query, args=dict(args or {}), input_table=df, **tables)


def sql_steps(df: DataFrame, steps: Mapping[str, str], args: Mapping[str, Any] | None = None) -> DataFrame:
    """Run SQL steps in order, each over the result of the one before.

    ``steps`` maps a step's name to its query over ``{input_table}``.  Steps know
    nothing of each other, so one can be added or left out alone.  An error names
    the step it arose in.
    """
    for name, query in steps.items():
        try:
            df = sql_transform(df, query, args)
        except AnalysisException as error:
            error.add_note(f"in SQL step {name!r}")
            raise
    return df
