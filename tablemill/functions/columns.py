"""Helpers for selecting columns by name or type and building small expressions."""

from __future__ import annotations

import json
import operator
from collections.abc import Collection, Iterable
from datetime import datetime
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Return a Column unchanged, or resolve a column name literally, even if it contains dots or spaces."""
    return value if isinstance(value, Column) else F.expr(quote_name(value))


def quote_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def columns_of_type(
    df: DataFrame,
    types: type[DataType] | tuple[type[DataType], ...],
    exclude: Collection[str] = (),
) -> list[str]:
    """Return the names of the columns of the given types, in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, types) and field.name not in exclude
    ]


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    return columns_of_type(df, NumericType, exclude)


def text_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    return columns_of_type(df, StringType, exclude)


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Fail fast if ``df`` is missing any of the given columns."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"the input lacks the columns {missing}")


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def all_not_null(names: Iterable[str]) -> Column:
    """Check whether all of the named columns are non-null."""
    return F.expr(
        " AND ".join(f"{quote_name(name)} IS NOT NULL" for name in names) or "true"
    )


def sum_columns(terms: Iterable[ColumnOrName]) -> Column:
    """Return the row-wise sum, or null if any term is null. Uses a balanced tree to limit expression depth."""
    terms = list(terms)
    if len(terms) <= 1:
        return to_column(terms[0]) if terms else F.lit(0)
    middle = len(terms) // 2
    return sum_columns(terms[:middle]) + sum_columns(terms[middle:])


def row_mean(columns: Collection[ColumnOrName]) -> Column:
    """Return the row-wise mean of the columns, or null if any is null."""
    return sum_columns(to_column(column).cast("double") for column in columns) / len(
        columns
    )


def total(value: ColumnOrName) -> Column:
    """Return the aggregate sum, or 0 if the input is empty or all null."""
    return F.coalesce(F.sum(value), F.lit(0))


def has_multiple_values(value: ColumnOrName) -> Column:
    """Return an aggregate that checks for at least two distinct values.

    Variance is unreliable here: merging partial aggregates leaves a constant column's variance slightly above 0.
    """
    return F.min(value) < F.max(value)


def join_with_commas(items: ColumnOrName) -> Column:
    """Join an array of any primitive type into a comma-separated string, preserving order."""
    return F.array_join(to_column(items).cast("array<string>"), ",")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal, avoiding the time zone conversion that ``lit`` applies."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def current_utc_timestamp() -> Column:
    """Return the query start time in UTC as a ``timestamp_ntz``, regardless of the session time zone."""
    return F.expr(
        "timestampadd(MICROSECOND, unix_micros(current_timestamp()), TIMESTAMP_NTZ'1970-01-01')"
    )


def constant(value: Any, data_type: str) -> Column:
    """Build a single literal from a list or dict, whereas ``lit`` would build one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
