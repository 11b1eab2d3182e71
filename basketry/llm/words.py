"""Column expressions on the words of a text.

A word is a longest run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of ``text`` in order; no words for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def word_count(text: Column) -> Column:
    """Number of words as a long; 0 for NULL."""
    return F.size(words(text)).cast("long")


def count_matches(text: Column, pattern: str) -> Column:
    """How often ``pattern``, which never matches an empty string, occurs.

    The pieces between matches are counted: for a rare pattern that copies
    less than extracting every match.
    """
    return F.size(F.split(text, pattern)) - 1


def bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Inside a lambda an expression is evaluated for every element.  Binding it
    to a lambda variable keeps work on long arrays linear.
    """
    return F.element_at(F.transform(F.array(value), body), 1)
