"""Per-group least squares from merged per-partition QR factors, so no task has to hold an entire large group."""

from __future__ import annotations

import operator
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.functions.columns import sum_columns, all_not_null
from tablemill.ml.blocks import FactoredMoments, as_matrix
from tablemill.ml.routing import ROWS_PER_PART, GroupPartitions


def fit_linear_per_group(
    df: DataFrame,
    by: Sequence[str],
    features: Sequence[str],
    label: str,
    key: str | None = None,
    rows_per_part: int = 25 * ROWS_PER_PART,
) -> DataFrame:
    """Fit each group, returning ``n_used`` (rows without nulls), ``intercept``, ``weights`` and training ``mse``.

    The fit is null if there is no unique solution: too few rows, or a constant or collinear feature.
    Large groups are hash-partitioned by ``key``, or by their feature and label values if no key is given.
    """
    values = F.array(*(F.col(name).cast("double") for name in [*features, label]))
    train_df = df.filter(all_not_null([*by, *features, label]))
    train_df = train_df.select(
        *by, values.alias("_values"), F.xxhash64(key or values).alias("_draw")
    )

    def summarize(partition: pa.Table) -> FactoredMoments:
        return FactoredMoments.of(as_matrix(partition.sort_by("_draw")["_values"]))

    def solve(moments: FactoredMoments) -> tuple:
        fit = moments.least_squares()
        return moments.count, *(
            fit[:3] if fit.is_unique else (None, [None] * len(features), None)
        )

    schema = "n_used bigint, intercept double, weights array<double>, mse double"
    return GroupPartitions.deal(train_df, by, "_draw", rows_per_part).reduce(
        summarize, operator.add, solve, schema
    )


def score_linear_per_group(
    df: DataFrame, models_df: DataFrame, by: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Add a ``prediction`` from each row's group model; null if the group has no model or any feature is null."""
    terms = (F.col("_fit.weights")[i] * F.col(name) for i, name in enumerate(features))
    joined_df = df.join(
        models_df.select(*by, F.struct("intercept", "weights").alias("_fit")),
        list(by),
        "left",
    )
    return joined_df.select(
        *df.columns, sum_columns([F.col("_fit.intercept"), *terms]).alias("prediction")
    )
