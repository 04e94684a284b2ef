"""Predicates and tokenization for free-text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablemill.functions.columns import ColumnOrName, to_column


def has_letter_or_digit(text: ColumnOrName) -> Column:
    """Check whether the text contains a Unicode letter or digit; false for null."""
    return F.coalesce(to_column(text).rlike(r"[\p{L}\p{N}]"), F.lit(False))


def is_not_blank(text: ColumnOrName) -> Column:
    """Check whether the text contains anything other than spaces; false for null."""
    return F.coalesce(F.trim(to_column(text)) != "", F.lit(False))


def words(text: ColumnOrName) -> Column:
    """Split text on spaces into non-empty words, preserving order and case."""
    return F.array_remove(F.split(to_column(text), " "), "")
