"""Column expressions shared across the jobs; all run inside the JVM."""

from basketry.functions.categories import (
    DEFAULT_CATEGORY,
    PRODUCT_CATEGORIES,
    product_category,
)
from basketry.functions.dates import (
    DAY_FIRST,
    ISO_DATE,
    MONTH_FIRST,
    date_problem,
    is_blank,
    parse_date_text,
)
from basketry.functions.numbers import half_up_ratio, mean_half_up_2dp, unscaled_cents
from basketry.functions.sentiment import (
    NEGATIVE_WORD,
    POSITIVE_WORD,
    mentions,
    normalise_review,
)

__all__ = [
    "DAY_FIRST",
    "DEFAULT_CATEGORY",
    "ISO_DATE",
    "MONTH_FIRST",
    "NEGATIVE_WORD",
    "POSITIVE_WORD",
    "PRODUCT_CATEGORIES",
    "date_problem",
    "half_up_ratio",
    "is_blank",
    "mean_half_up_2dp",
    "mentions",
    "normalise_review",
    "parse_date_text",
    "product_category",
    "unscaled_cents",
]
