"""The daily load's transformations as a chain of SQL steps.

Each step is one statement over ``{input_table}``, the result of the step before.
The steps add or replace columns and keep all others, so a step can be put in
anywhere without a change to the rest:

    steps = {**LOAD_STEPS, "large_orders": "SELECT * FROM {input_table} WHERE quantity > 10"}
    run_load_steps(lines, as_of, steps)
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from basketry.functions.categories import category_case_sql
from basketry.plans.loads import latest_run_date, morning_after
from basketry.schemas import FACT_COLUMNS, RAW_COLUMNS
from basketry.sources import warehouse
from basketry.sources.tables import purchase_lines

LOAD_STEPS = {
    "filter_invalid_data": f"SELECT DISTINCT {', '.join(RAW_COLUMNS)} FROM {{input_table}} WHERE product_id IS NOT NULL",
    "derive_product_category": f"FROM {{input_table}} |> EXTEND {category_case_sql('product_id')} AS product_category",
    "add_load_time": "FROM {input_table} |> EXTEND CAST(:as_of AS TIMESTAMP) AS updated_at",
    # Braces are doubled because single ones name tables.
    "parse_purchase_date": """
        FROM {input_table}
        |> SET purchase_date = CASE
             WHEN trim(purchase_date) RLIKE '^[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}$'
             THEN try_to_date(trim(purchase_date), 'MM-dd-yyyy')
           END
    """,
}


def run_load_steps(lines: DataFrame, as_of: dt.datetime, steps: Mapping[str, str] = LOAD_STEPS) -> DataFrame:
    """``lines`` after all ``steps``, in their order."""
    return warehouse.sql_steps(lines, steps, {"as_of": as_of})


def sql_step_chain(spark: SparkSession, folder: str, as_of: dt.datetime | None = None) -> DataFrame:
    """All landed lines cleaned, labelled, stamped and dated by the load's SQL steps."""
    lines = purchase_lines(spark, folder)
    as_of = as_of or morning_after(latest_run_date(lines))
    return run_load_steps(lines, as_of).select(*FACT_COLUMNS)


SQL_STEP_CHAIN_SQL = f"""
WITH clean AS (SELECT DISTINCT {', '.join(RAW_COLUMNS)} FROM purchase_lines WHERE product_id IS NOT NULL)
SELECT customer_id, product_id,
       CASE WHEN regexp_full_match(trim(purchase_date), '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')
            THEN CAST(try_strptime(trim(purchase_date), '%m-%d-%Y') AS DATE) END AS purchase_date,
       quantity, product_price, total_price, rating, review, {category_case_sql('product_id')} AS product_category,
       (SELECT CAST(CAST(max(run_date) + INTERVAL 1 DAY AS TIMESTAMP) AS TIMESTAMPTZ) FROM purchase_lines) AS updated_at
FROM clean
"""
