"""Strict parsers for numbers and dates in exported text. Malformed values become null.

A plain cast is too permissive for dirty exports: it accepts ``NaN``, ``1e3``, ``12d`` or a bare year.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablemill.functions.columns import ColumnOrName, to_column

# Strings that exports use for missing values, matched against the whole field.
NULL_PLACEHOLDERS = ("", "None", "NULL", "null")

_DECIMAL = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+) *\z"
_INTEGER = r"\A *[+-]?[0-9]+ *\z"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_MONTH_FIRST_TIME = (
    r"([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4}) (?:[01]?[0-9]|2[0-3]):[0-5][0-9]"
)


def _cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    text = to_column(text)
    return F.when(text.rlike(pattern), text.try_cast(data_type))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse ASCII digits with an optional sign and decimal point as a double, ignoring surrounding spaces."""
    return _cast_if_matches(text, _DECIMAL, "double")


def parse_integer(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional sign, returning null if the value overflows ``data_type``."""
    return _cast_if_matches(text, _INTEGER, data_type)


def parse_currency(text: ColumnOrName) -> Column:
    """Parse a currency amount such as ``$1,250.00``."""
    return parse_decimal(F.replace(F.replace(to_column(text), F.lit("$")), F.lit(",")))


def extract_first_integer(text: ColumnOrName) -> Column:
    """Extract the first sequence of ASCII digits as an integer, such as 536379 from ``C536379``."""
    return F.regexp_substr(to_column(text), F.lit("[0-9]+")).try_cast("bigint")


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a valid calendar date in yyyy-mm-dd format."""
    return _cast_if_matches(text, _ISO_DATE, "date")


def parse_month_first_date(text: ColumnOrName) -> Column:
    """The day of a time written like ``3/7/2024 9:05``, whatever the session's time zone."""
    # Any other format matches the second alternative and becomes "--", which casts to null.
    reordered = F.regexp_replace(
        to_column(text), rf"(?s)\A(?:{_MONTH_FIRST_TIME}|.*)\z", "$3-$1-$2"
    )
    return reordered.try_cast("date")


def parse_as(text: ColumnOrName, data_type: str) -> Column:
    """Parse a string as the given SQL type, using that type's strict parser if there is one."""
    if data_type in ("tinyint", "smallint", "int", "bigint"):
        return parse_integer(text, data_type)
    if data_type in ("float", "double"):
        return _cast_if_matches(text, _DECIMAL, data_type)
    if data_type == "date":
        return parse_iso_date(text)
    return to_column(text).try_cast(data_type)


def nullify_placeholders(
    text: ColumnOrName, placeholders: Collection[str] = NULL_PLACEHOLDERS
) -> Column:
    """Replace strings that exactly match a placeholder with null."""
    text = to_column(text)
    return F.when(~text.isin(*placeholders), text)
