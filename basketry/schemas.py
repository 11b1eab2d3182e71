"""Typed schemas of the raw rows, the fact table and the report tables."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(38, 2)

# The eight raw columns of a landed purchase line, in file order.
RAW_COLUMNS = [
    "customer_id",
    "product_id",
    "purchase_date",
    "quantity",
    "product_price",
    "total_price",
    "rating",
    "review",
]

RAW_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("purchase_date", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("product_price", MONEY),
        T.StructField("total_price", MONEY),
        T.StructField("rating", MONEY),
        T.StructField("review", T.StringType()),
    ]
)

# Landed lines keep where they came from.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("run_date", T.DateType()),
        *RAW_SCHEMA.fields,
    ]
)

FACT_COLUMNS = [
    "customer_id",
    "product_id",
    "purchase_date",
    "quantity",
    "product_price",
    "total_price",
    "rating",
    "review",
    "product_category",
    "updated_at",
]

FACT_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("purchase_date", T.DateType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("product_price", MONEY),
        T.StructField("total_price", MONEY),
        T.StructField("rating", MONEY),
        T.StructField("review", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

SALES_PER_PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("product_category", T.StringType()),
        T.StructField("purchase_date", T.DateType()),
        T.StructField("total_sales", MONEY),
    ]
)

REVIEW_RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("product_category", T.StringType()),
        T.StructField("total_orders", T.LongType()),
        T.StructField("total_reviews", T.LongType()),
        T.StructField("total_positive_reviews", T.LongType()),
        T.StructField("total_negative_reviews", T.LongType()),
    ]
)

ROLLING_AVG_SCHEMA = T.StructType(
    [
        T.StructField("product_category", T.StringType()),
        T.StructField("purchase_date", T.DateType()),
        T.StructField("rating", MONEY),
        T.StructField("rolling_avg_rating", MONEY),
    ]
)

# Stored table name -> schema, for the warehouse catalog.
WAREHOUSE_TABLES = {
    "transactions": FACT_SCHEMA,
    "sales_per_product": SALES_PER_PRODUCT_SCHEMA,
    "review_ratings": REVIEW_RATINGS_SCHEMA,
    "rolling_avg_rating_per_product": ROLLING_AVG_SCHEMA,
}


# Stored tables bucketed (and sorted) by a key: the daily merge joins the
# fact table on customer_id, so with matching buckets the fact table is
# joined in place and only the day's rows are shuffled.
TABLE_BUCKET_COLUMNS = {"transactions": ("customer_id",)}


def ddl(schema: T.StructType) -> str:
    """Column list of a schema as DDL text."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
