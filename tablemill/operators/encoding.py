"""Categorical encodings stored as lookup tables, so they scale to any cardinality.

Fit a lookup table on the training data, persist it if it will be reused, and join it onto any DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.operators.joins import broadcast_if_small, null_safe_join
from tablemill.operators.ordering import add_row_number
from tablemill.workspace import materialize


def fit_ordinal_encoding(
    df: DataFrame, column: str, by_frequency: bool = False
) -> DataFrame:
    """Assign each non-null value a zero-based ``code``, ordered by value, or by descending frequency then value."""
    counts_df = (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("_rows"))
    )
    order_by = [F.desc("_rows"), column] if by_frequency else [column]
    return add_row_number(counts_df, order_by, "code", start=0).select(
        column, F.col("code").cast("int")
    )


def _join_lookup(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    # Categorical keys tend to be skewed, so avoid a shuffle by broadcasting the lookup if its measured size is small.
    return null_safe_join(df, broadcast_if_small(lookup_df), [join_key], "left")


def apply_ordinal_encoding(
    df: DataFrame, codes_df: DataFrame, output_col: str, unknown: int | None = None
) -> DataFrame:
    """Add each row's ordinal code as ``output_col``. Null and unseen values are encoded as ``unknown``."""
    encoded_df = _join_lookup(
        df, codes_df.withColumnRenamed("code", output_col), codes_df.columns[0]
    )
    return encoded_df.withColumn(output_col, F.coalesce(output_col, F.lit(unknown)))


def fit_target_encoding(train_df: DataFrame, column: str, target_col: str) -> DataFrame:
    """Compute the labelled row count (``train_rows``) and target mean (``encoded``) per category, including null."""
    grouped = train_df.filter(F.col(target_col).isNotNull()).groupBy(column)
    return materialize(
        grouped.agg(
            F.count("*").alias("train_rows"), F.avg(target_col).alias("encoded")
        )
    )


def apply_target_encoding(df: DataFrame, means_df: DataFrame) -> DataFrame:
    """Add ``train_rows`` and ``encoded``. Unseen categories get a count of 0 and the global training target mean."""
    global_mean = means_df.agg(
        F.sum(F.col("encoded") * F.col("train_rows")) / F.sum("train_rows")
    ).first()[0]
    return _join_lookup(df, means_df, means_df.columns[0]).withColumns(
        {
            "train_rows": F.coalesce("train_rows", F.lit(0)),
            "encoded": F.coalesce("encoded", F.lit(global_mean)),
        }
    )
