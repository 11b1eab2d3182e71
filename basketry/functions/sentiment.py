"""Review sentiment by keyword.

A review is positive when it contains the positive word and negative when it
contains the negative word, ignoring case.  Plain substrings count, so
'not good' is positive, 'badge' negative, and one review can be both.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Keywords of the review-sentiment reports.
POSITIVE_WORD = "good"
NEGATIVE_WORD = "bad"


def mentions(review: Column | str, word: str) -> Column:
    """True when ``review`` contains ``word`` after simple lower-casing.

    NULL for a NULL review, so ``count_if``/``count(when(...))`` skip it.
    Catalyst turns this into a codegen'd ``Contains(lower(x))``.
    """
    c = F.col(review) if isinstance(review, str) else review
    return F.lower(c).contains(F.lit(word.lower()))


_WHITESPACE = re.compile(r"\s+")


def _normalise_text(text: str | None) -> str | None:
    if text is None:
        return None
    folded = unicodedata.normalize("NFKC", text).casefold()
    return _WHITESPACE.sub(" ", folded)


@F.pandas_udf(T.StringType())
def normalise_review(reviews: pd.Series) -> pd.Series:
    """NFKC compatibility composition, full case folding, and every run of
    white space replaced by one space, so visually equal words compare equal
    ('ＧＯＯＤ' becomes 'good').

    Spark SQL has no Unicode normalisation built in, so this one small helper
    runs as an Arrow-batched pandas UDF.
    """
    return reviews.map(_normalise_text, na_action="ignore")
