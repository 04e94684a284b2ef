"""Data profiling ahead of modelling. Each operator processes all its columns in the same scan."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.functions.columns import (
    ColumnOrName,
    all_not_null,
    constant,
    numeric_columns,
    text_columns,
    to_column,
    total,
)
from tablemill.functions.parsing import NULL_PLACEHOLDERS
from tablemill.functions.shares import ratio_at_least
from tablemill.ml.blocks import aggregate_moments
from tablemill.operators.joins import null_safe_join
from tablemill.operators.ordering import add_group_row_number
from tablemill.operators.quantiles import QUARTILES, quantiles_from_counts
from tablemill.operators.reshaping import unpivot_columns, stack_aggregates
from tablemill.sources.files import create_local_dataframe
from tablemill.workspace import materialize


def _pad_missing_column_stats(stats: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a row of nulls for each column missing from ``stats``, which has at most one row per column."""
    names_df = create_local_dataframe(
        stats.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return names_df.join(F.broadcast(stats), "column_name", "left")


def summarize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each numeric column's count, mean, sample standard deviation, min, max and exact quartiles."""
    values = unpivot_columns(df, columns, "double").filter(F.col("value").isNotNull())
    counts = materialize(values.groupBy("column_name", "value").count())
    weight, value = F.col("count"), F.col("value")
    basic_stats = counts.groupBy("column_name").agg(
        F.sum(weight).alias("value_count"),
        (F.sum(weight * value) / F.sum(weight)).alias("mean"),
        F.min(value).alias("minimum"),
        F.max(value).alias("maximum"),
    )
    variance = F.try_divide(
        F.sum(weight * (value - F.col("mean")) ** 2), F.sum(weight) - 1
    )
    grouped = counts.join(F.broadcast(basic_stats), "column_name").groupBy(
        *basic_stats.columns
    )
    stats = grouped.agg(F.sqrt(variance).alias("deviation")).join(
        quantiles_from_counts(counts, ["column_name"], "value", QUARTILES),
        "column_name",
    )
    return (
        _pad_missing_column_stats(stats, columns)
        .fillna(0, "value_count")
        .select(
            "column_name",
            "value_count",
            "mean",
            "deviation",
            "minimum",
            *QUARTILES,
            "maximum",
        )
    )


def profile(df: DataFrame) -> DataFrame:
    """Return each column's data type, null count, distinct count, min, max and most frequent value.

    For string columns, min and max refer to string length. Finding the exact mode requires counting every value,
    so the distinct count is also exact at no extra cost.
    """
    counts = (
        unpivot_columns(df, df.columns, "string")
        .groupBy("column_name", "value")
        .count()
    )
    name, value = F.col("column_name"), F.col("value")
    value_or_length = F.when(name.isin(numeric_columns(df)), value.try_cast("double"))
    value_or_length = value_or_length.when(name.isin(text_columns(df)), F.length(value))
    mode = F.max(F.when(value.isNotNull(), F.struct("count", "value")))
    stats = counts.groupBy("column_name").agg(
        F.sum(F.when(value.isNull(), F.col("count"))).alias("null_count"),
        F.count(value).alias("distinct_count"),
        F.min(value_or_length).alias("minimum"),
        F.max(value_or_length).alias("maximum"),
        mode["value"].alias("top_value"),
        mode["count"].alias("top_count"),
    )
    data_type = F.try_element_at(constant(dict(df.dtypes), "map<string,string>"), name)
    return (
        _pad_missing_column_stats(stats, df.columns)
        .fillna(0, ["null_count", "distinct_count", "top_count"])
        .select(name, data_type.alias("data_type"), *stats.columns[1:])
    )


def profile_missing_values(
    df: DataFrame,
    placeholders: Collection[str] = NULL_PLACEHOLDERS,
    sparse_share: float = 0.6,
) -> DataFrame:
    """Return each column's null and placeholder counts, its missing-value ratio and a ``too_sparse`` flag."""
    string_cols = text_columns(df)

    def build_count_exprs(name: str) -> dict[str, Column]:
        is_placeholder = (
            to_column(name).isin(*placeholders) if name in string_cols else F.lit(False)
        )
        return {
            "null_count": F.count_if(to_column(name).isNull()),
            "placeholder_count": F.count_if(is_placeholder),
            "_rows": F.count("*"),
        }

    return (
        stack_aggregates(df, {name: build_count_exprs(name) for name in df.columns})
        .withColumn("missing_count", F.col("null_count") + F.col("placeholder_count"))
        .withColumn("missing_share", F.try_divide("missing_count", "_rows"))
        .withColumn(
            "too_sparse",
            (F.col("_rows") > 0)
            & ratio_at_least("missing_count", "_rows", sparse_share),
        )
        .drop("_rows")
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a frequency table for each column. ``place`` ranks by ``count``, then by ``value`` with nulls last."""
    counts = (
        unpivot_columns(df, columns, "string").groupBy("column_name", "value").count()
    )
    return add_group_row_number(
        counts, ["column_name"], [F.desc("count"), F.asc_nulls_last("value")]
    )


def histogram(df: DataFrame, column: ColumnOrName, bins: int) -> DataFrame:
    """Count the values in ``bins`` equal-width bins, including empty ones. The last bin includes the maximum."""
    values = df.select(to_column(column).cast("double").alias("x")).dropna()
    low, high = values.agg(F.min("x"), F.max("x")).first()
    if low is None:
        return create_local_dataframe(
            df.sparkSession,
            [],
            "bin int, lower_edge double, upper_edge double, count bigint",
        )
    bin_index = F.floor(F.try_divide(bins * (F.col("x") - low), F.lit(high - low)))
    counts = values.groupBy(
        F.least(bin_index, F.lit(bins - 1)).cast("int").alias("bin")
    ).count()
    edges = df.sparkSession.range(bins, numPartitions=1).select(
        F.col("id").cast("int").alias("bin"),
        (low + F.col("id") * (high - low) / bins).alias("lower_edge"),
        (low + (F.col("id") + 1) * (high - low) / bins).alias("upper_edge"),
    )
    return edges.join(F.broadcast(counts), "bin", "left").fillna(0, "count")


def grid_density(
    df: DataFrame, x: str, y: str, value_col: str, cells_per_unit: int
) -> DataFrame:
    """Count the points and sum ``value_col`` in each non-empty square grid cell (``cell_y``, ``cell_x``)."""
    cells = [
        F.floor(F.col(axis) * cells_per_unit).alias(name)
        for name, axis in (("cell_y", y), ("cell_x", x))
    ]
    points = df.filter(all_not_null([x, y, value_col]))
    return points.groupBy(*cells).agg(
        F.count("*").alias("count"), F.sum(value_col).alias("total")
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over the ``pair_count`` rows where both are non-null.

    The result is null if there are fewer than two such rows or either column is constant across them.
    """
    names = sorted(columns)
    pairs = list(combinations(range(len(names)), 2))
    numeric_df = df.select(*(to_column(name).cast("double") for name in names))

    def to_pairs(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        values = np.array([column.fill_null(0).to_numpy() for column in batch.columns])
        is_valid = np.array(
            [
                column.is_valid().to_numpy(zero_copy_only=False)
                for column in batch.columns
            ]
        )
        return (
            values[[a, b]].compress(is_valid[a] & is_valid[b], axis=1).T
            for a, b in pairs
        )

    def compute_correlation(scatter: np.ndarray) -> float | None:
        denominator = np.sqrt(np.diag(scatter)).prod()
        return scatter[0, 1] / denominator if denominator else None

    pair_moments = zip(
        pairs, aggregate_moments(numeric_df, 2, to_pairs, len(pairs)) if pairs else []
    )
    rows = [
        (names[a], names[b], int(moments.count), compute_correlation(moments.scatter))
        for (a, b), moments in pair_moments
    ]
    return create_local_dataframe(
        df.sparkSession,
        rows,
        "column_a string, column_b string, pair_count bigint, correlation double",
    )


def predictive_power(
    df: DataFrame, columns: Sequence[str], target: str, is_train: Column
) -> DataFrame:
    """Score from 0 to 1 how well each column alone predicts ``target`` on the held-out rows.

    The prediction is the exact median target of the training rows with the same value (null-safe), falling back to
    the global training median. ``score`` is the relative reduction in MAE against that global median baseline.
    """
    labelled = df.filter(F.col(target).isNotNull()).withColumns(
        {"_train": is_train, "_target": F.col(target)}
    )
    by = ["column_name", "value"]
    median_spec = {"_median": 0.5}
    counts = unpivot_columns(
        labelled, columns, "string", ["_train", "_target"]
    ).groupBy(*by, "_train", "_target")
    counts = materialize(counts.count())
    train = counts.filter("_train").drop("_train")
    test = counts.filter(~F.col("_train"))

    # Each column's counts cover every row exactly once, so any column gives the global target distribution.
    baseline = (
        train.filter(F.col("column_name") == columns[0])
        .groupBy("_target")
        .agg(total("count").alias("count"))
    )
    baseline = quantiles_from_counts(
        baseline, [], "_target", median_spec, midpoint=True
    ).first()[0]
    baseline = F.lit(baseline).cast("double")

    def compute_mae(prediction: Column) -> Column:
        return F.sum(F.col("count") * F.abs(F.col("_target") - prediction)) / F.sum(
            "count"
        )

    errors = (
        null_safe_join(
            test,
            quantiles_from_counts(train, by, "_target", median_spec, midpoint=True),
            by,
            "left",
        )
        .groupBy("column_name")
        .agg(
            compute_mae(F.coalesce("_median", baseline)).alias("mae"),
            compute_mae(baseline).alias("baseline_mae"),
        )
    )
    mae = F.col("mae")
    baseline_mae = F.col("baseline_mae")
    score = F.when(mae < baseline_mae, 1 - mae / baseline_mae).when(
        mae >= baseline_mae, 0.0
    )
    return _pad_missing_column_stats(errors.withColumn("score", score), columns)
