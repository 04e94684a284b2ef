"""Exact and approximate quantiles.

Spark's ``percentile`` and ``median`` collect all distinct values of a group in one task. The exact quantiles
here use cumulative value counts instead, so they also scale to continuous, high-cardinality columns.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.functions.columns import constant, to_column
from tablemill.functions.shares import ratio_exceeds, ratio_at_least
from tablemill.operators.ordering import add_running_totals
from tablemill.operators.reshaping import unpivot_columns, stack_aggregates
from tablemill.sources.files import create_local_dataframe
from tablemill.workspace import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# Maximum number of upstream tasks whose sketches are merged in a single task.
TASKS_PER_SKETCH = 1024


def quantiles_from_counts(
    counts: DataFrame,
    by: Sequence[str],
    column: str,
    probabilities: Mapping[str, float],
    midpoint: bool = False,
) -> DataFrame:
    """Compute named quantiles per group from a frequency table with one ``count`` per group and non-null value.

    A quantile is the smallest value whose cumulative relative frequency reaches the probability. With ``midpoint``,
    a probability that falls exactly between two values gives their mean, as for the median of an even-sized sample.
    """
    cumulative_counts = add_running_totals(counts, by, [column], ["count"])

    def build_quantile_expr(probability: float):
        lower = F.min(
            F.when(
                ratio_at_least("count_so_far", "count_total", probability),
                F.col(column),
            )
        )
        upper = F.min(
            F.when(
                ratio_exceeds("count_so_far", "count_total", probability), F.col(column)
            )
        )
        return (lower / 2 + F.coalesce(upper, lower) / 2) if midpoint else lower

    return cumulative_counts.groupBy(*by).agg(
        *(build_quantile_expr(p).alias(name) for name, p in probabilities.items())
    )


def group_quantiles(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    probabilities: Mapping[str, float],
    midpoint: bool = False,
) -> DataFrame:
    """Compute exact quantiles of one column per group. Nulls are ignored and all-null groups are omitted."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(*by, column).count()
    return quantiles_from_counts(counts, by, column, probabilities, midpoint)


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float],
    midpoint: bool = False,
) -> DataFrame:
    """Compute exact quantiles of several columns in one scan, with one row per ``column_name`` that has a value."""
    counts = (
        unpivot_columns(df, columns, "double").groupBy("column_name", "value").count()
    )
    return quantiles_from_counts(
        counts.dropna(subset="value"), ["column_name"], "value", probabilities, midpoint
    )


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Return ``value_count`` and an array of quantile ``estimates`` per ``column_name``, using mergeable sketches.

    Each estimate is a value from the column whose rank is off by at most ``rank_error`` times the count. Sketches are
    merged within groups of tasks and converted to weighted values, over which exact quantiles are computed.
    """
    # Both merging and converting to weighted values add error, so build sketches with higher accuracy than requested.
    num_steps = math.ceil(4 / rank_error)
    probability_grid = constant(
        [(step + 1) / num_steps for step in range(num_steps)], "array<double>"
    )
    aggregates = {
        name: {
            "value_count": F.count(to_column(name)),
            "values": F.percentile_approx(
                to_column(name).cast("double"), probability_grid, num_steps
            ),
        }
        for name in columns
    }
    task_groups = df.withColumn(
        "_tasks", F.floor(F.spark_partition_id() / TASKS_PER_SKETCH)
    ).groupBy("_tasks")
    sketches = materialize(stack_aggregates(task_groups, aggregates))

    named_probabilities = {f"share_{i}": p for i, p in enumerate(probabilities)}
    estimates = quantiles_from_counts(
        _sketches_to_weighted_values(sketches, num_steps),
        ["column_name"],
        "value",
        named_probabilities,
    )
    estimates = estimates.select(
        "column_name", F.array(*named_probabilities).alias("estimates")
    )
    zero_counts = create_local_dataframe(
        df.sparkSession,
        [(name, 0) for name in columns],
        "column_name string, value_count bigint",
    )
    totals = (
        zero_counts.union(sketches.drop("values"))
        .groupBy("column_name")
        .agg(F.sum("value_count").alias("value_count"))
    )
    return totals.join(F.broadcast(estimates), "column_name", "left")


def _sketches_to_weighted_values(sketches: DataFrame, num_steps: int) -> DataFrame:
    """Explode evenly spaced sketch quantiles, weighting each ``value`` by the ``count`` of rows it represents."""
    points = sketches.select(
        "column_name", "value_count", F.posexplode("values").alias("step", "value")
    )
    lower_rank, upper_rank = (
        F.ceil(F.col("value_count") * (F.col("step") + offset) / num_steps)
        for offset in (0, 1)
    )
    return (
        points.groupBy("column_name", "value")
        .agg(F.sum(upper_rank - lower_rank).alias("count"))
        .filter("count > 0")
    )
