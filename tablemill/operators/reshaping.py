"""Reshape DataFrames between wide and long formats."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tablemill.functions.columns import columns_of_type, to_column


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    data_type: str,
    id_cols: Sequence[str] = (),
    name_col: str = "column_name",
    value: str = "value",
) -> DataFrame:
    """Unpivot to one row per input row and column, with the column's name and its value cast to ``data_type``."""
    if not columns:
        null_cols = [
            F.lit(None).cast("string").alias(name_col),
            F.lit(None).cast(data_type).alias(value),
        ]
        return df.select(*id_cols, *null_cols).filter(F.lit(False))
    # Adding zero normalizes -0.0 to 0.0; otherwise the two would be cast to different strings.
    float_cols = (
        columns_of_type(df, (FloatType, DoubleType)) if data_type == "string" else []
    )
    values = [
        (to_column(c) + 0 if c in float_cols else to_column(c)).cast(data_type).alias(c)
        for c in columns
    ]
    return df.unpivot(list(id_cols), values, name_col, value)


def stack_aggregates(
    df: DataFrame | GroupedData,
    aggregates: Mapping[str, Mapping[str, Column]],
    name_col: str = "column_name",
) -> DataFrame:
    """Compute sets of aggregates with matching field names in one pass, returning one row per set (and group)."""
    structs = [
        F.struct(
            F.lit(label).alias(name_col),
            *(expr.alias(field) for field, expr in exprs.items()),
        )
        for label, exprs in aggregates.items()
    ]
    return df.agg(F.array(*structs).alias("rows")).select(F.inline("rows"))


def pivot_table(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    value_aliases: Mapping[Any, str],
    aggregate: Column,
) -> DataFrame:
    """Pivot to one row per group and one column per key of ``value_aliases``. Cells with no matching rows are null.

    Explicit pivot values keep the schema stable and avoid an extra scan to find the distinct values.
    """
    return (
        df.groupBy(*by)
        .pivot(column, list(value_aliases))
        .agg(aggregate)
        .toDF(*by, *value_aliases.values())
    )


def explode_maps(
    df: DataFrame, id_cols: Sequence[str], map_cols: Sequence[str]
) -> DataFrame:
    """Explode several map columns into one row per entry in a single scan, dropping null and NaN values.

    ``section`` holds the map column's name and ``entry_key`` the key. The value is in ``text_value`` for
    string-valued maps and in ``number_value`` otherwise.
    """

    def build_entries(map_col: str) -> Column:
        is_string = df.schema[map_col].dataType.valueType.typeName() == "string"
        entries = F.transform(
            F.map_entries(map_col),
            lambda entry: F.struct(
                F.lit(map_col).alias("section"),
                entry["key"].alias("entry_key"),
                (entry["value"] if is_string else F.lit(None))
                .cast("string")
                .alias("text_value"),
                (F.lit(None) if is_string else entry["value"])
                .cast("double")
                .alias("number_value"),
            ),
        )
        return F.coalesce(entries, F.array())

    exploded = df.select(*id_cols, F.inline(F.concat(*map(build_entries, map_cols))))
    return exploded.dropna(how="all", subset=["text_value", "number_value"])
