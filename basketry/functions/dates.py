"""Strict parsing of purchase-date text.

Landed files carry dates as text.  A text is valid when, after trimming
spaces, it has exactly the shape ``dd-dd-dddd`` and names a real calendar day
in the expected field order.  Invalid text never raises: it becomes NULL so a
bad line cannot fail a whole load, and ``date_problem`` explains why.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date text layouts used by the landed files and the lake export.
MONTH_FIRST = "MM-dd-yyyy"
DAY_FIRST = "dd-MM-yyyy"
ISO_DATE = "yyyy-MM-dd"

# Shape of the two-digit, two-digit, four-digit forms above (ASCII digits only).
_DMY_SHAPE = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"
_ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

_SHAPES = {MONTH_FIRST: _DMY_SHAPE, DAY_FIRST: _DMY_SHAPE, ISO_DATE: _ISO_SHAPE}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_text(text: Column | str, layout: str = MONTH_FIRST, on_error: str = "null") -> Column:
    """Date named by ``text`` in ``layout``; NULL for any other text.

    The shape check keeps the parser from accepting one-digit fields or long
    years; ``try_to_date`` rejects days that do not exist (02-30-2022).
    With ``on_error="raise"`` non-blank text that is not a valid date fails
    the query instead (blank text still gives NULL).
    """
    t = F.trim(_col(text))
    shape = _SHAPES.get(layout)
    parsed = F.try_to_date(t, layout)
    if shape is not None:
        parsed = F.when(t.rlike(shape), parsed)
    if on_error == "raise":
        message = F.concat(F.lit(f"not a {layout} date: "), _col(text))
        return F.when(is_blank(text), F.lit(None).cast("date")).when(parsed.isNotNull(), parsed).otherwise(
            F.raise_error(message).cast("date")
        )
    if on_error != "null":
        raise ValueError("on_error must be 'null' or 'raise'")
    return parsed


def is_blank(text: Column | str) -> Column:
    """True for NULL text and text that is empty after trimming."""
    c = _col(text)
    return c.isNull() | (F.trim(c) == F.lit(""))


def date_problem(text: Column | str, layout: str = MONTH_FIRST) -> Column:
    """Why a date text cannot be read, or NULL when it is valid or blank.

    'no_such_day' when the text has the right shape but names no real day,
    'bad_format' for everything else.
    """
    t = F.trim(_col(text))
    shape = _SHAPES.get(layout, _DMY_SHAPE)
    return (
        F.when(is_blank(text), F.lit(None).cast("string"))
        .when(parse_date_text(text, layout).isNotNull(), F.lit(None).cast("string"))
        .when(t.rlike(shape), F.lit("no_such_day"))
        .otherwise(F.lit("bad_format"))
    )
