"""Cleaning steps for raw exports: types, placeholders, outliers, sparse data and duplicates."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tablemill.functions.columns import (
    sum_columns,
    all_not_null,
    columns_of_type,
    text_columns,
    to_column,
)
from tablemill.functions.parsing import (
    NULL_PLACEHOLDERS,
    parse_as,
    nullify_placeholders,
)
from tablemill.functions.shares import min_count_for_ratio, ratio_at_least


def normalize_nulls(
    df: DataFrame,
    placeholders: Collection[str] = NULL_PLACEHOLDERS,
    exclude: Collection[str] = (),
) -> DataFrame:
    """Replace values that consist entirely of a placeholder with null, in all string columns except ``exclude``."""
    return df.withColumns(
        {
            name: nullify_placeholders(name, placeholders)
            for name in text_columns(df, exclude)
        }
    )


def coerce_types(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given SQL types. Strings are parsed strictly, and invalid values become null."""
    string_cols = text_columns(df)
    return df.withColumns(
        {
            name: (
                parse_as(name, data_type)
                if name in string_cols
                else to_column(name).try_cast(data_type)
            )
            for name, data_type in column_types.items()
        }
    )


def filter_by_range(
    df: DataFrame,
    column: str,
    above: float | None = None,
    up_to: float | None = None,
    keep_null: bool = False,
) -> DataFrame:
    """Remove outliers by keeping only rows where ``above < value <= up_to``."""
    value = to_column(column)
    in_range = value.isNotNull()
    if above is not None:
        in_range &= value > above
    if up_to is not None:
        in_range &= value <= up_to
    return df.filter(in_range | value.isNull() if keep_null else in_range)


def drop_rare_categories(
    df: DataFrame,
    column: str,
    measure_col: str,
    rarest: int,
    max_share: float,
    max_mean: float,
) -> DataFrame:
    """Drop rows in rare, low-value categories. Rows with a null category are always kept.

    The candidates are the ``rarest`` least frequent categories, with ties broken by ascending value. A candidate is
    dropped if its fraction of all rows is below ``max_share`` and its mean ``measure_col`` is below ``max_mean``.
    """
    stats_df = df.groupBy(column).agg(
        F.count("*").alias("_rows"), F.avg(measure_col).alias("_mean")
    )
    candidates_df = (
        stats_df.filter(F.col(column).isNotNull())
        .orderBy("_rows", column)
        .limit(rarest)
    )
    is_rare = ~ratio_at_least("_rows", df.agg(F.count("*")).scalar(), max_share)
    categories_to_drop = [
        row[column]
        for row in candidates_df.filter(is_rare & (F.col("_mean") < max_mean)).collect()
    ]
    return df.filter(F.col(column).isNull() | ~F.col(column).isin(categories_to_drop))


def find_sparse_columns(
    df: DataFrame, share: float | None = None, nulls: int | None = None
) -> list[str]:
    """Return the columns whose null ratio is at least ``share``, or whose null count is at least ``nulls``."""
    if (share is None) == (nulls is None):
        raise ValueError("give either a share or a number of nulls")
    row_count, *non_null_counts = df.agg(
        F.count("*"), *(F.count(to_column(name)) for name in df.columns)
    ).first()
    null_threshold = (
        nulls if share is None else max(1, min_count_for_ratio(share, row_count))
    )
    return [
        name
        for name, count in zip(df.columns, non_null_counts)
        if row_count - count >= null_threshold
    ]


def drop_sparse_rows(df: DataFrame, min_non_null_ratio: float = 1.0) -> DataFrame:
    """Keep rows where at least ``min_non_null_ratio`` of the columns are non-null; by default, only complete rows."""
    if min_non_null_ratio == 1:
        # Per-column predicates are pushed down to the scan. The single multi-column predicate of ``dropna`` is not,
        # and it makes the optimizer's constraint inference take exponential time once the columns are renamed.
        return df.filter(all_not_null(df.columns))
    non_null_count = sum_columns(
        to_column(name).isNotNull().cast("int") for name in df.columns
    )
    return df.filter(
        non_null_count >= min_count_for_ratio(min_non_null_ratio, len(df.columns))
    )


def fill_nulls(df: DataFrame, fill_values: Mapping[str, Any]) -> DataFrame:
    """Replace nulls with per-column fill values. Columns mapped to ``None`` keep their nulls."""
    return df.withColumns(
        {
            name: F.coalesce(to_column(name), F.lit(value))
            for name, value in fill_values.items()
        }
    )


def fill_by_type(
    df: DataFrame, defaults: Mapping[type[DataType], Any], exclude: Collection[str] = ()
) -> DataFrame:
    """Replace nulls with a default per data type, such as ``{StringType: "No", BooleanType: False}``."""
    return fill_nulls(
        df,
        {
            name: value
            for data_type, value in defaults.items()
            for name in columns_of_type(df, data_type, exclude)
        },
    )


def flag_missing(
    df: DataFrame, columns: Sequence[str], suffix: str = "_na"
) -> DataFrame:
    """Add a ``<column>_na`` missing indicator (1.0 if null, otherwise 0.0) so a model can identify imputed values."""
    return df.withColumns(
        {name + suffix: to_column(name).isNull().cast("double") for name in columns}
    )


def deduplicate(
    df: DataFrame, keys: Mapping[str, Column], count_col: str = "copies"
) -> DataFrame:
    """Deduplicate on the named key expressions, recording each key's original row count in ``count_col``.

    Non-key values all come from the row that sorts first when compared in column order. Unlike ``dropDuplicates``,
    this is deterministic.
    """
    value_cols = [name for name in df.columns if name not in keys]
    grouped = df.groupBy(*(expression.alias(name) for name, expression in keys.items()))
    deduped_df = grouped.agg(
        F.min(F.struct(*map(to_column, value_cols))).alias("_kept"),
        F.count("*").alias(count_col),
    )
    return deduped_df.select(*keys, "_kept.*", count_col)
