"""Product id -> product category labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The fixed product-id to category labels of the business, ids 1 to 10 in order.
# Labels must match exactly, including case, spaces and '&'.
PRODUCT_CATEGORIES: dict[int, str] = {
    1: "Mobile phones",
    2: "Game consoles",
    3: "Household furniture",
    4: "Home appliances",
    5: "Clothing",
    6: "Snow Sports",
    7: "Camping & Hiking",
    8: "Yard Games",
    9: "Make-up",
    10: "Beauty",
}

# Label for every other product id, NULL included.
DEFAULT_CATEGORY = "Others"


def product_category(
    product_id: Column | str = "product_id",
    mapping: Mapping[int, str] = PRODUCT_CATEGORIES,
    default: str = DEFAULT_CATEGORY,
) -> Column:
    """Category label of a product id; unknown and NULL ids get ``default``.

    Built as one CASE WHEN so it stays inside whole-stage codegen.
    """
    pid = F.col(product_id) if isinstance(product_id, str) else product_id
    expr = None
    for key, label in mapping.items():
        expr = F.when(pid == F.lit(key), F.lit(label)) if expr is None else expr.when(pid == F.lit(key), F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def category_case_sql(column: str = "product_id", mapping: Mapping[int, str] = PRODUCT_CATEGORIES,
                      default: str = DEFAULT_CATEGORY) -> str:
    """The same mapping as a SQL CASE expression, for SQL-first users and tests."""
    arms = " ".join(f"WHEN {column} = {k} THEN '{v}'" for k, v in mapping.items())
    return f"CASE {arms} ELSE '{default}' END"
